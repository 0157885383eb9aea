"""Lines that documents share, kept once; documents can be added and taken out again.

An index in shared storage logs which document refers to which line, as an exact account of references. Per shard of
the lines, cuckoo filters hold the lines that enough documents refer to. Cleaning a document asks the filters first, and
only lines that pass are looked up in the account, so a document of unique lines costs no look-up. Taking documents
out lowers the counts and removes lines from the filters, so what was dropped elsewhere for their sake comes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_128_digest

from tidemark.llm.cuckoo import CuckooStack
from tidemark.llm.statistics import WHITE_SPACE
from tidemark.llm.tables import slices, stored
from tidemark.sources.snapshots import latest_version, published_versions, version_path, write_version

REFERENCES = "key binary, doc long, change int"
FILTERS = "shards int, shard int, filter binary"
#: Lines for which a shard of the filters is made, and the fewest shards. An index that outgrows twice its shards gets new ones.
SHARD_LINES, FEWEST_SHARDS = 250_000, 16


def line_key(line: str, min_chars: int) -> bytes | None:
    """What equal lines have in common: stripped of ASCII white space, A-Z lower-cased. None if it is too short."""
    bare = line.encode("utf-8", "replace").strip(WHITE_SPACE).lower()
    if len(bare) < min_chars or len(bare.decode()) < min_chars:
        return None
    return xxh3_128_digest(bare)


class LineIndex:
    """An index of the lines in a set of documents, below the folder `path`.

    Lines of fewer than `min_chars` characters are left alone. A line held by `min_documents` documents or more stays
    in the one with the smallest id only. Both arguments must stay the same for an index. The filters are kept in shards, as
    many as the lines need; their number is stored with them.
    """

    def __init__(self, spark: SparkSession, path: str, min_chars: int = 10, min_documents: int = 2):
        self.spark, self.path, self.min_chars, self.min_documents = spark, path, min_chars, min_documents

    def _log(self) -> DataFrame | None:
        base = f"{self.path}/references"
        paths = [version_path(base, v) for v in published_versions(self.spark, base)]
        return self.spark.read.schema(REFERENCES).parquet(*paths) if paths else None

    def _references(self) -> DataFrame:
        """Live references: (key, doc) pairs of documents that were added and not taken out."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], "key binary, doc long")
        return log.groupBy("key", "doc").agg(F.sum("change").alias("n")).where("n > 0").select("key", "doc")

    def _filters(self) -> DataFrame:
        base = f"{self.path}/filters"
        version = latest_version(self.spark, base)
        if version is None:
            return self.spark.createDataFrame([], FILTERS)
        return self.spark.read.schema(FILTERS).parquet(version_path(base, version))

    def shards(self) -> int:
        """The number of shards that the filters are kept in; 0 as long as no line is shared."""
        return self._filters().agg(F.max("shards")).first()[0] or 0

    @staticmethod
    def _shard(shards: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(max(1, shards))).cast("int")

    def _shared(self, references: DataFrame) -> DataFrame:
        return references.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first")).where(F.col("n") >= self.min_documents)

    def _lines(self, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Distinct (key, doc) pairs of documents with an id."""
        min_chars = self.min_chars

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                keys = [list({line_key(line, min_chars) for line in (t or "").split("\n")} - {None}) for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(keys, pa.list_(pa.binary()))], ["doc", "keys"])

        given = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc is not null")
        return given.mapInArrow(run, "doc long, keys array<binary>").select(F.explode("keys").alias("key"), "doc")

    def _change(self, docs: DataFrame, id_col: str, text_col: str, change: int) -> None:
        """Log references and bring the filters in line with the lines that are shared from now on."""
        before = self._references()
        lines = stored(self._lines(docs, id_col, text_col).distinct(), "lines")
        lines = lines.join(before, ["key", "doc"], "left_anti" if change > 0 else "left_semi")
        touched = stored(lines, "touched")
        was = self._shared(before.join(touched.select("key").distinct(), "key", "left_semi")).select("key")
        was = stored(was, "was")
        write_version(self.spark, f"{self.path}/references", touched.withColumn("change", F.lit(change)))
        shards, filters, add = self.shards(), self._filters(), change > 0
        needed = max(FEWEST_SHARDS, -(-self._log().count() // SHARD_LINES))
        if needed > 2 * shards:
            shards, filters, add = needed, filters.limit(0), True
            moved = self._shared(self._references()).select("key")
        else:
            now = stored(self._shared(self._references().join(touched.select("key").distinct(), "key", "left_semi")).select("key"), "now")
            moved = (now if add else was).join(was if add else now, "key", "left_anti")

        def run(keys: pa.Table, filters: pa.Table) -> pa.Table:
            stack = CuckooStack(filters.column("filter").to_pylist())
            for key in keys.column("key").to_pylist():
                stack.add(key) if add else stack.remove(key)
            rows = stack.stored()
            shard = (keys if keys.num_rows else filters).column("shard")[0].as_py()
            return pa.table({"shards": pa.array([shards] * len(rows), pa.int32()), "shard": pa.array([shard] * len(rows), pa.int32()),
                             "filter": pa.array(rows, pa.binary())})

        write_version(self.spark, f"{self.path}/filters", moved.withColumn("shard", self._shard(shards)).groupBy("shard").cogroup(
            filters.groupBy("shard")).applyInArrow(run, FILTERS))

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Count the lines of documents. A document that the index holds already is not counted again."""
        self._change(docs, id_col, text_col, 1)

    def take_out(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Undo the addition of documents, given with the texts they had. Others are ignored."""
        self._change(docs, id_col, text_col, -1)

    def cleaned(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counts: bool = True) -> DataFrame:
        """docs with the text left after dropping shared lines, and with `counts` the columns n_lines and n_dropped.

        Lines end at line feeds only; an empty table stays empty. A null or empty text is one empty line and comes back empty. Rows without an id
        lose nothing; rows with the same id are one document. All other columns are kept, but for any that are named like
        the new ones.
        """
        added = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())] if counts else []
        docs = docs.drop(*(f.name for f in added))
        lines = stored(self._lines(docs, id_col, text_col), "lines")
        shards = self.shards()
        # Where more lines are asked about than the index was made for, a shard's filters serve several groups of them.
        groups = F.lit(max(1, -(-lines.count() // (max(1, shards) * SHARD_LINES * 2))))
        asked = lines.select("key").distinct().withColumns({"shard": self._shard(shards), "part": F.pmod(F.xxhash64("key", F.lit(1)), groups)})
        filters = self._filters().withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), groups.cast("long") - 1)))

        def probe(keys: pa.Table, filters: pa.Table) -> pa.Table:
            stack = CuckooStack(filters.column("filter").to_pylist())
            return pa.table({"key": pa.array([k for k in keys.column("key").to_pylist() if k in stack], pa.binary())})

        passed = stored(asked.groupBy("shard", "part").cogroup(filters.groupBy("shard", "part")).applyInArrow(probe, "key binary"), "passed")
        shared = self._shared(self._references().join(passed, "key", "left_semi"))
        dropped = stored(lines.join(shared, "key").where("doc <> first").groupBy("doc").agg(F.collect_set("key").alias("__dropped")), "dropped")
        min_chars, names = self.min_chars, docs.columns
        text_at = names.index(text_col)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_col):
                texts, held_lines, gone = [], [], []
                for text, keys in zip(batch.column(text_at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                    held, lines = set(keys or ()), (text or "").split("\n")
                    kept = [x for x in lines if line_key(x, min_chars) not in held] if held else lines
                    texts.append("\n".join(kept))
                    held_lines.append(len(lines))
                    gone.append(len(lines) - len(kept))
                columns = batch.columns[:-1]
                columns[text_at] = pa.array(texts, pa.string())
                new = [pa.array(held_lines, pa.int64()), pa.array(gone, pa.int64())] if counts else []
                yield pa.RecordBatch.from_arrays([*columns, *new], [*names, *(["n_lines", "n_dropped"] if counts else [])])

        dropped = dropped.withColumnRenamed("doc", "__doc")
        marked = docs.join(dropped, F.col(id_col) == F.col("__doc"), "left").drop("__doc")
        return marked.mapInArrow(run, StructType([*docs.schema, *added]))
