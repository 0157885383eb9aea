"""Near-duplicate documents: MinHash signatures, banding, verified links and connected components.

Every document becomes the set of its word shingles. Documents with equal sets are one node. Universal hash minima
of the sets are cut into bands, and nodes that agree on a whole band share a bucket. Buckets are resolved with a
number of comparisons that follows their size: in each round a node is compared with the centre nearest to it by
signature, and nodes already in one component are not compared again. What is left apart after the last round is
compared where the rarest shingles allow a link. A link counts only when the full shingle sets reach the similarity asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tidemark.llm.components import components
from tidemark.llm.shingles import shingle_set
from tidemark.llm.tables import slices, stored

BANDS = 40
ROWS = 6
#: Signature bits compared before full sets are: one bit of each minimum, in whole 64-bit words.
WORDS = BANDS * ROWS // 64
#: Standard errors by which a signature may understate the similarity before a pair is given up.
SLACK = 5.0

#: Rounds of comparisons with centres before the rest is compared shingle by shingle.
TURNS = 4


def _multipliers() -> tuple[np.ndarray, np.ndarray]:
    """Parameters of the universal hash functions x -> (a * x + b) mod 2^64 >> 32, with odd a."""
    drawn = np.random.default_rng(20_240_229).integers(0, 2**63, (2, BANDS * ROWS), np.uint64)
    return drawn[0] * np.uint64(2) + np.uint64(1), drawn[1]


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row per non-empty set: the minimum of each hash function over its shingles."""
    a, b = _multipliers()
    joined = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), BANDS * ROWS), np.uint64)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat((joined * a[k] + b[k]) >> np.uint64(32), starts)
    return out.astype(np.uint32)


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            sets = [shingle_set(t, size) for t in batch.column("text").to_pylist()]
            full = [s for s in sets if len(s)]
            minima = _minima(full) if full else np.empty((0, BANDS * ROWS), np.uint32)
            bands = iter([[xxh3_64_intdigest(row[i:i + ROWS].tobytes(), i) - 2**63 for i in range(0, len(row), ROWS)]
                          for row in minima])
            bits = iter(np.packbits((minima[:, :WORDS * 64] >> 7 & 1).astype(np.uint8), axis=1).view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
                pa.array([next(bits) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], ["doc", "n_shingles", "set_key", "bands", "bits"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2_000_000):
            sets = [shingle_set(t, size).view(np.int64) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sets, pa.list_(pa.int64()))], ["doc", "shingles"])
    return run


def _apart(left: str, right: str) -> F.Column:
    """Number of signature bits in which two nodes differ."""
    return sum((F.bit_count(F.col(left)[i].bitwiseXOR(F.col(right)[i])) for i in range(WORDS)), F.lit(0))


def _most_apart(similarity: float) -> int:
    """Signature bits that a pair of this similarity may differ in."""
    differ, n = (1 - similarity) / 2, WORDS * 64
    return int(n * differ + SLACK * (n * differ * (1 - differ)) ** 0.5) + 1


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (high, low) pairs whose full shingle sets are similar enough."""
    pairs = (pairs.join(sets.select(F.col("doc").alias("high"), F.col("shingles").alias("a")), "high")
             .join(sets.select(F.col("doc").alias("low"), F.col("shingles").alias("b")), "low"))
    common = F.size(F.array_intersect("a", "b")).cast("long")
    return pairs.select("high", "low", common.alias("common"), (F.size("a") + F.size("b")).alias("sizes")).where(
        100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("high", "low")


def _possible(sets: DataFrame, percent: int) -> DataFrame:
    """The (high, low) pairs of different components that can be similar enough, judged by their rarest shingles.

    Shingles are ordered from rare to common. What lies before the first one that two sets share is in one of them only,
    so its places bound what they have in common. Per shingle, holders of its main component don't meet each other.
    """
    every = sets.select("doc", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    of_doc = Window.partitionBy("doc")
    placed = every.join(common, "shingle").withColumn("left", F.count(F.lit(1)).over(of_doc) + 1 - F.row_number().over(
        of_doc.orderBy("holders", "shingle"))).where(100 * F.col("left") >= percent * F.col("n"))
    placed = stored(placed.select("doc", "component", "n", "left", "shingle"), "rarest")
    parts = placed.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("size"))
    main = parts.groupBy("shingle").agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("size", "component")).alias("main")).where(
        "parts > 1").select("shingle", F.col("main.component").alias("main"))
    aside = placed.join(main, "shingle").where("component <> main").select(
        "shingle", F.col("doc").alias("x"), F.col("component").alias("x_part"), F.col("n").alias("m"), F.col("left").alias("x_left"))
    most = F.least("left", "x_left")
    return placed.join(aside, "shingle").where((F.col("component") != F.col("x_part")) & (
        100 * most >= percent * (F.col("n") + F.col("m") - most))).select(
        F.greatest("doc", "x").alias("high"), F.least("doc", "x").alias("low")).distinct()


def _labelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    found = labels.select(F.col("node").alias("doc"), "component")
    return members.join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))


def _open_buckets(members: DataFrame, turn: int) -> DataFrame:
    """Buckets that hold more than one component: a centre drawn anew each turn, and the largest component."""
    parts = members.groupBy("bucket", "component").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.xxhash64("doc", F.lit(turn)).alias("draw"), "doc", "bits")).alias("one"))
    return parts.groupBy("bucket").agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("n", "component", "one")).alias("main")
                                       ).where("parts > 1").select(
        "bucket", F.col("main.component").alias("main"), F.col("main.one.doc").alias("centre"),
        F.col("main.one.bits").alias("centre_bits"))


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after more links: components are joined, and their nodes follow them."""
    ends = labels.select(F.col("node"), F.col("component"))
    joined = links
    for end in ("high", "low"):
        joined = joined.join(ends.withColumnsRenamed({"node": end, "component": "to"}), end, "left").withColumn(
            end, F.coalesce("to", end)).drop("to")
    moved = stored(components(joined), "moved").select(F.col("node").alias("component"), F.col("component").alias("to"))
    follow = labels.join(moved, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    new = moved.select(F.col("component").alias("node"), F.col("to").alias("component"))
    return stored(follow.unionByName(new).distinct(), "labels")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of docs: the id, n_shingles, component_id and kept.

    Documents are linked when 100 * shared shingles >= percent * shingles in either. component_id is the smallest id
    reachable over links, itself included; kept marks the document that has this id. A text with fewer words than a
    shingle is one shingle. Texts that are null or have no word are linked with nothing and kept. So are rows whose
    id is null, with a null component_id. Repeated rows give repeated results. Other columns of docs are ignored.
    """
    spark: SparkSession = docs.sparkSession
    given = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    signed = stored(given.mapInArrow(
        _sign(words), "doc long, n_shingles long, set_key binary, bands array<long>, bits array<long>"), "signed")
    keyed = signed.where("doc is not null and set_key is not null")
    first = stored(keyed.groupBy("set_key").agg(F.min("doc").alias("first")), "sets")
    nodes = keyed.join(first.select(F.col("first").alias("doc")), "doc", "left_semi").dropDuplicates(["doc"])
    banded = nodes.select("doc", "bits", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = stored(banded.join(stored(shared, "buckets"), "bucket"), "members")
    wanted = stored(members.select("doc").distinct(), "wanted")
    sets = stored(given.join(wanted, "doc", "left_semi").dropDuplicates(["doc"]).mapInArrow(
        _sets(words), "doc long, shingles array<long>"), "shingles")

    most = _most_apart(percent / 100)
    labels = spark.createDataFrame([], "node long, component long")
    for turn in range(TURNS):
        at = _labelled(members, labels)
        near = at.join(_open_buckets(at, turn), "bucket").where("component <> main").withColumn(
            "apart", _apart("bits", "centre_bits")).where(F.col("apart") <= most)
        pairs = near.groupBy("doc").agg(F.min(F.struct("apart", "centre")).alias("best")).select(
            F.col("doc").alias("high"), F.col("best.centre").alias("low"))
        links = stored(_confirmed(pairs, sets, percent), "links")
        if links.isEmpty():
            break
        labels = _merge(labels, links)

    at = _labelled(members, labels)
    left = stored(at.join(_open_buckets(at, TURNS).select("bucket"), "bucket").select("doc", "component").distinct(), "apart")
    pairs = stored(_possible(sets.join(left, "doc"), percent), "pairs")
    links = stored(_confirmed(pairs, sets, percent), "links")
    if not links.isEmpty():
        labels = _merge(labels, links)

    by_set = first.join(labels.withColumnRenamed("node", "first"), "first", "left").select(
        "set_key", F.coalesce("component", "first").alias("component_id"))
    out = signed.select("doc", "n_shingles", F.when(F.col("doc").isNotNull(), F.col("set_key")).alias("set_key")).join(
        by_set, "set_key", "left").withColumn("component_id", F.coalesce("component_id", "doc"))
    return out.select(F.col("doc").alias(id_col), "n_shingles", "component_id",
                      F.col("component_id").eqNullSafe(F.col("doc")).alias("kept"))
