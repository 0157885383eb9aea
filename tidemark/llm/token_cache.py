"""Token counts of texts, encoded once per distinct text and tokenizer and kept for later runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.encoders import made_once, shared_file, vocabulary_path
from tidemark.llm.tables import slices, stored

CACHE_COLUMNS = "tokenizer string, digest string, n_tokens long"


def _processor(file: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=file)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The counts stored at `path`; an empty table where nothing has been stored yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], CACHE_COLUMNS)
    return spark.read.schema(CACHE_COLUMNS).parquet(path)


def count_tokens(docs: DataFrame, cache: str, id_col: str = "doc_id", text_col: str = "text",
                 model: str | None = None, limit: int = 4096) -> DataFrame:
    """One row per row of docs: the id, n_bytes, n_tokens and over_limit (more than `limit` tokens).

    A null text is normalised to an empty one; nothing else about a text may change its count, so the digest covers
    every byte. Digests of texts and of the tokenizer's file are joined to the counts stored in the folder `cache`. Of
    each distinct text that is missing there, one copy is encoded, and its count is appended; where all are known, no
    text is encoded or moved. Rows with null or repeated ids are counted like others, and an empty table gives no rows. Other
    columns of docs are ignored.
    """
    spark = docs.sparkSession
    shared = shared_file(spark, model or vocabulary_path("piece_bpe_32k.model"))
    version = hashlib.sha256(shared.value["file"]).hexdigest()
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    digested = stored(texts.select("doc", F.sha2("text", 256).alias("digest"), F.octet_length("text").cast("long").alias("n_bytes")), "digests")
    known = read_cache(spark, cache).where(F.col("tokenizer") == version).select("digest", "n_tokens")

    missing = stored(digested.join(known, "digest", "left_anti").groupBy("digest").agg(F.min("doc").alias("doc")), "missing")
    to_encode = missing.count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = made_once(shared, _processor)
        for batch in slices(batches, "text", 2_000_000):
            ids = processor.encode(batch.column("text").to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(map(len, ids), pa.int64())], ["digest", "n_tokens"])

    if to_encode:
        wanted, named = missing.select("doc").where("doc is not null").distinct(), texts.where("doc is not null")
        # Texts are joined to the shorter list, the ids to encode or those to leave out, so that they stay where they are read.
        if 2 * to_encode <= digested.count():
            picked = named.join(wanted, "doc", "left_semi")
        else:
            picked = named.join(stored(digested.select("doc").where("doc is not null").distinct().join(wanted, "doc", "left_anti"), "spared"), "doc", "left_anti")
        nameless = texts.where("doc is null").join(missing.where("doc is null").select("digest"), F.sha2("text", 256) == F.col("digest"), "left_semi")
        counted = picked.select("doc", "text").unionByName(nameless).select(F.sha2("text", 256).alias("digest"), "text").mapInArrow(
            run, "digest string, n_tokens long")
        counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    counts = read_cache(spark, cache).where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return digested.join(counts, "digest").select(F.col("doc").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
