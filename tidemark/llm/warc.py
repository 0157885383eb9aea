"""Web archives in WARC files, and audits that find where two replicas of an archive differ.

Every record is hashed. Hashes of neighbouring records, in their order, are hashed together level by level up to one
root per file. Two replicas are compared from their roots down, and only branches that differ are followed. The records
found there are matched by id and content, wherever in the file they lie.

Each record is a gzip member of its own, so damage to stored bytes costs the records that it hits and no others.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import slices, stored

#: Children of a branch.
FAN_OUT = 16
_ID = re.compile(rb"^warc-record-id:[ \t]*([^\r\n]*)\r\n", re.I | re.M)
_BLANK_LINE = b"\r\n\r\n"
#: zlib's name for the gzip format, and how a member written here starts.
_GZIP = 31
_START = re.compile(rb"\x1f\x8b\x08\x00")


def _records(url: Column, body: Column, record_id: Column) -> Column:
    """A WARC resource record per page, without the two line ends that close it."""
    line = "\r\n"
    return F.concat(F.lit(f"WARC/1.1{line}WARC-Type: resource{line}WARC-Record-ID: <urn:page:"), record_id, F.lit(f">{line}WARC-Target-URI: "),
                    F.regexp_replace(url, r"[\r\n]", ""), F.lit(f"{line}WARC-Date: 1970-01-01T00:00:00Z{line}Content-Type: text/html{line}Content-Length: "),
                    F.octet_length(body).cast("string"), F.lit(line * 2), body)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, which is always zero."""
    for batch in slices(batches, "value"):
        packed = []
        for record in batch.column("value").cast(pa.binary()).to_pylist():
            member = zlib.compress(record + _BLANK_LINE, wbits=_GZIP)
            # A member ends with its length, whose last byte is zero below 16 MB. After a longer one comes an empty member.
            packed.append((member + zlib.compress(b"", wbits=_GZIP) if member[-1] else member)[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["value"])


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> None:
    """Write pages as compressed WARC files, one per partition and in its order. Null columns are written as empty.

    A file is read back by one task, so a partition should hold some tens of megabytes. Nothing is shuffled.
    """
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (id_col, url_col, body_col)}
    packed = pages.select(_records(text[url_col], text[body_col], text[id_col]).alias("value")).mapInArrow(_pack, "value binary")
    # The text writer copies bytes as they are; its line end is the zero byte that each member lacks.
    packed.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("compression", "none").text(path)


def _members(content: memoryview) -> Iterator[tuple[int, int, bytes | None]]:
    """Start, end and content of a file's gzip members. What can't be read has no content and ends where the next may start."""
    at = 0
    while at < len(content):
        begin, following = at, None
        marks = (m.start() for m in _START.finditer(content, at + 1))
        unpack, parts = zlib.decompressobj(_GZIP), []
        try:
            # A member's own bytes may look like a start, so reading goes on until the member ends.
            while not unpack.eof and at < len(content):
                stop = next(marks, len(content))
                following = following or stop
                parts.append(unpack.decompress(content[at:stop]))
                at = stop
            sound = unpack.eof
        except zlib.error:
            sound = False
        at = at - len(unpack.unused_data) if sound else following
        yield begin, at, b"".join(parts) if sound else None


def _readable(member: memoryview) -> bytes:
    """What a damaged member holds before the damage shows."""
    unpack, found = zlib.decompressobj(_GZIP), bytearray()
    try:
        for i in range(len(member)):
            found += unpack.decompress(member[i:i + 1])
    except zlib.error:
        pass
    return bytes(found)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, file in zip(batch.column("archive").to_pylist(), batch.column("content")):
            content, rows = memoryview(file.as_buffer()).cast("B"), []
            for start, end, record in _members(content):
                if record == b"":
                    continue
                head = _readable(content[start:end]) if record is None else record
                gap = head.find(_BLANK_LINE)
                name = _ID.search(head, 0, gap + 2 if gap >= 0 else len(head))
                rows.append((archive, len(rows), start, end - start, name[1].decode("utf-8", "replace") if name else None,
                             None if record is None else hashlib.sha256(record).digest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                ["archive", "position", "start", "length", "record_id", "digest"])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """archive, position, start, length, record_id and SHA-256 digest of every record.

    start and length are the record's place in the stored file, the digest is that of its content. A record that can't be
    read has a null digest, and a null id unless the id comes before the damage. Local files are read without the file
    system's own checksums, which would refuse a damaged file as a whole.
    """
    raw = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
    files = spark.read.format("binaryFile").options(**raw).option("pathGlobFilter", "part-*").load(path)
    return files.select(F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).alias("archive"), "content").mapInArrow(
        _parse, "archive string, position long, start long, length long, record_id string, digest binary")


def tree_levels(records: DataFrame) -> list[DataFrame]:
    """Hash trees of archives: the records' level first, then each level of ranges, up to one root per archive.

    A range's digest covers its children's digests in order.
    """
    digest = F.coalesce("digest", F.lit(b""))
    levels = [stored(records.select("archive", F.col("position").alias("node"), digest.alias("digest")), "level")]
    while not levels[-1].where("node > 0").isEmpty():
        children = F.array_sort(F.collect_list(F.struct("node", "digest")))
        up = levels[-1].groupBy("archive", F.floor(F.col("node") / FAN_OUT).alias("parent")).agg(children.alias("children"))
        digest = F.unhex(F.sha2(F.unhex(F.array_join(F.transform("children", lambda c: F.hex(c["digest"])), "")), 256))
        levels.append(stored(up.select("archive", F.col("parent").alias("node"), digest.alias("digest")), "level"))
    return levels


def differing_places(left: DataFrame, right: DataFrame) -> DataFrame:
    """(archive, position) where two replicas don't hold the same record, found from the roots down."""
    a, b = tree_levels(left), tree_levels(right)
    spark = left.sparkSession
    depth = max(len(a), len(b))
    # The lower tree's root is compared at its own height; above it there is nothing to compare with.
    suspects = None
    for height in range(depth - 1, -1, -1):
        sides = []
        for levels in (a, b):
            nodes = levels[height] if height < len(levels) else spark.createDataFrame([], levels[0].schema)
            if suspects is not None:
                nodes = nodes.withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(suspects, ["archive", "parent"], "left_semi")
            sides.append(nodes.select("archive", "node", F.col("digest").alias("seen")))
        one, two = sides
        differ = one.join(two.withColumnRenamed("seen", "other"), ["archive", "node"], "full").where(~F.col("seen").eqNullSafe(F.col("other")))
        suspects = stored(differ.select("archive", F.col("node").alias("parent")), "suspects")
    return suspects.withColumnRenamed("parent", "position")


def _matched(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """The records of two sides with their status: equal ones are paired first, then those that share an id.

    Records that repeat are paired in their order. One without an id has no partner but an equal one.
    """
    both = ours.withColumn("side", F.lit("ours")).unionByName(theirs.withColumn("side", F.lit("theirs")))
    same = ["archive", "record_id", "digest"]
    both = both.withColumn("nth", F.row_number().over(Window.partitionBy("side", *same).orderBy("position")))
    both = stored(both.withColumn("equal", (F.count("digest").over(Window.partitionBy(*same, "nth")) == 2)), "matches")
    who = F.coalesce("record_id", F.concat_ws(" ", "side", "position"))
    rest = both.where("not equal").withColumn("who", who)
    rest = rest.withColumn("nth", F.row_number().over(Window.partitionBy("side", "archive", "who").orderBy("position")))
    place = F.struct("position", "record_id", "start", "length")
    damaged = F.max(F.col("digest").isNull()).alias("damaged")
    pairs = rest.groupBy("archive", "who", "nth").agg(*(F.max(F.when(F.col("side") == side, place)).alias(side) for side in ("ours", "theirs")), damaged)
    status = F.when(F.col("damaged"), "damaged").when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "unexpected").otherwise("changed")
    return both.where("equal and side = 'ours'").select("archive", place.alias("place"), F.lit("intact").alias("status")).unionByName(
        pairs.select("archive", F.coalesce("ours", "theirs").alias("place"), status.alias("status"))).select("archive", "place.*", "status")


def audit(spark: SparkSession, path: str, replica: str) -> DataFrame:
    """One row per record of either replica: archive, position, record_id, start, length and status.

    status is intact, changed (other bytes under the same id), damaged (can't be read in one of the two), missing (not in
    the replica's file) or unexpected (only there). If damage hides a record's id, it has a row without one, and its
    partner counts as missing or unexpected. A record that only moved within its file is intact. Places are those in the first archive, and in the replica
    for unexpected records. Empty archives give no rows.
    """
    ours, theirs = stored(read_records(spark, path), "records"), stored(read_records(spark, replica), "records")
    # Unreadable records look alike in the trees, so they are added by themselves.
    unreadable = ours.unionByName(theirs).where("digest is null").select("archive", "position")
    places = stored(differing_places(ours, theirs).unionByName(unreadable).distinct(), "places")
    found = _matched(*(side.join(places, ["archive", "position"], "left_semi") for side in (ours, theirs)))
    columns = ["archive", "position", "record_id", "start", "length", "status"]
    return ours.join(places, ["archive", "position"], "left_anti").withColumn("status", F.lit("intact")).select(*columns).unionByName(found.select(*columns))
