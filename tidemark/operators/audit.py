"""Tamper-evident audit chains.

An entry's hash is the lower-case hex SHA-256 of ``prev_hash + '|' + canonical``, where canonical is the
canonical JSON of {action, details, object_ref} (:mod:`tidemark.functions.canonical`). Each chain (one per
workspace) is ordered by entry_id and starts from 64 zeros, so any later edit, deletion or reordering breaks a
link. Actor and time are outside the hash.

Verification has no sequential dependency: each entry is checked against its own recomputed hash and against
the stored hash of the previous entry of its chain. Appending is sequential within a chain, so it runs in
parallel across chains with the running hash carried across Arrow batches of one task.
"""

from __future__ import annotations

import hashlib
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.canonical import audit_canonical
from tidemark.functions.shipping import ship_by_value

GENESIS = "0" * 64
# Window partitions for "previous entry" lookups hold at most this many consecutive entry ids, so a chain
# holding a large share of all entries is still spread over many tasks.
SEQUENCE_BUCKET = 1 << 20


def chain_hash(prev_hash: Column, canonical: Column) -> Column:
    return F.sha2(F.encode(F.concat(prev_hash, F.lit("|"), canonical), "UTF-8"), 256)


def recompute_hashes(log: DataFrame) -> DataFrame:
    """Every entry with ``computed_hash`` from its stored prev_hash and content, and ``matches``."""
    canonical = audit_canonical(F.col("action"), F.col("object_ref"), F.col("details"))
    computed = chain_hash(F.col("prev_hash"), canonical)
    return log.withColumn("computed_hash", computed).withColumn(
        "matches", F.coalesce(F.col("computed_hash") == F.col("hash"), F.lit(False)))


def with_previous(df: DataFrame, group: str, order: str, value: str, out: str,
                  bucket: int = SEQUENCE_BUCKET) -> DataFrame:
    """df with ``out`` = ``value`` of the previous row (by ``order``) of the same ``group``; NULL for the first.

    Rows are windowed per (group, order // bucket), so no window partition exceeds ``bucket`` rows whatever
    the group sizes. The first row of each bucket takes the last value of the nearest earlier bucket of its
    group from a small per-bucket summary (one row per group and bucket).
    """
    b = F.floor(F.col(order) / F.lit(bucket)).cast("long")
    staged = df.withColumn("__b", b)
    w = Window.partitionBy(group, "__b").orderBy(order)
    rows = staged.withColumn("__lag", F.lag(value).over(w)).withColumn("__first", F.row_number().over(w) == 1)
    last = staged.groupBy(group, "__b").agg(F.max_by(value, order).alias("__last"))
    carry = last.withColumn("__carry", F.lag("__last").over(Window.partitionBy(group).orderBy("__b"))).select(
        group, "__b", "__carry")
    joined = rows.join(carry, [group, "__b"], "left")
    return joined.withColumn(out, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__lag"))).drop(
        "__b", "__lag", "__first", "__carry")


def verify_chains(log: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """One row per workspace: (workspace_id, entries, valid, first_broken_entry_id).

    ``heads`` optionally gives (workspace_id, head_hash): the hash the first entry must link to (64 zeros
    otherwise). A chain cut off at its tail still verifies.
    """
    checked = recompute_hashes(log.select("entry_id", "workspace_id", "action", "object_ref", "details",
                                          "prev_hash", "hash"))
    linked = with_previous(checked, "workspace_id", "entry_id", "hash", "__expected_prev")
    start = F.lit(GENESIS)
    if heads is not None:
        linked = linked.join(heads.select("workspace_id", F.col("head_hash").alias("__head")), "workspace_id", "left")
        start = F.coalesce(F.col("__head"), F.lit(GENESIS))
    expected = F.coalesce(F.col("__expected_prev"), start)
    broken = ~(F.coalesce(F.col("prev_hash") == expected, F.lit(False)) & F.col("matches"))
    return linked.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("entries"),
        (F.count_if(broken) == 0).alias("valid"),
        F.min(F.when(broken, F.col("entry_id"))).alias("first_broken_entry_id"),
    )


def chain_segments(log: DataFrame, span: int = 1 << 16) -> DataFrame:
    """What a chain's check needs to know of each range of `span` entry ids, one row (a segment) per chain and range.

    workspace_id, first_entry_id, last_entry_id, first_prev (what the first entry links to), last_hash, entries and
    first_broken, the first entry that breaks the chain inside the segment. No task sorts more than a range of a chain.
    """
    checked = recompute_hashes(log.select("entry_id", "workspace_id", "action", "object_ref", "details", "prev_hash", "hash")).withColumn(
        "range", F.floor(F.col("entry_id") / span))
    before = F.lag("hash").over(Window.partitionBy("workspace_id", "range").orderBy("entry_id"))
    first = F.row_number().over(Window.partitionBy("workspace_id", "range").orderBy("entry_id")) == 1
    linked = first | F.coalesce(F.col("prev_hash") == before, F.lit(False))
    return checked.withColumn("broken", ~(F.col("matches") & linked)).groupBy("workspace_id", "range").agg(
        F.min("entry_id").alias("first_entry_id"), F.max("entry_id").alias("last_entry_id"), F.min_by("prev_hash", "entry_id").alias("first_prev"),
        F.max_by("hash", "entry_id").alias("last_hash"), F.count(F.lit(1)).alias("entries"),
        F.min(F.when(F.col("broken"), F.col("entry_id"))).alias("first_broken")).drop("range")


def join_segments(segments: DataFrame) -> DataFrame:
    """One segment per chain from segments that follow each other; a segment that does not link to the one before breaks the chain.

    Joining is associative, so segments can be joined as they come: the result is a segment like any other.
    """
    before = F.lag("last_hash").over(Window.partitionBy("workspace_id").orderBy("first_entry_id"))
    first = F.row_number().over(Window.partitionBy("workspace_id").orderBy("first_entry_id")) == 1
    loose = ~(first | F.coalesce(F.col("first_prev") == before, F.lit(False)))
    return segments.withColumn("broken", F.when(loose, F.col("first_entry_id")).otherwise(F.col("first_broken"))).groupBy("workspace_id").agg(
        F.min("first_entry_id").alias("first_entry_id"), F.max("last_entry_id").alias("last_entry_id"),
        F.min_by("first_prev", "first_entry_id").alias("first_prev"), F.max_by("last_hash", "first_entry_id").alias("last_hash"),
        F.sum("entries").alias("entries"), F.min("broken").alias("first_broken"))


def chain_heads(log: DataFrame) -> DataFrame:
    """Each chain's head: largest entry_id, its stored hash and created_at, and the chain's entry count."""
    return log.groupBy("workspace_id").agg(
        F.max("entry_id").alias("head_entry_id"),
        F.max_by("hash", "entry_id").alias("head_hash"),
        F.count(F.lit(1)).alias("entries"),
        F.max_by("created_at", "entry_id").alias("last_created_at"),
    )


_APPEND_SCHEMA = "entry_id long, workspace_id string, canonical string, prev_hash string, hash string, place long"


def _link_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    chain, prev, place = object(), GENESIS, 0
    for pdf in batches:
        before, hashes, places = [], [], []
        for ws, head, canonical in zip(pdf["workspace_id"], pdf["__head"], pdf["canonical"]):
            if ws != chain:
                chain, prev, place = ws, head if isinstance(head, str) else GENESIS, 0
            if not isinstance(canonical, str):
                raise ValueError(f"audit details of workspace {ws} are not valid JSON")
            before.append(prev)
            prev = hashlib.sha256(f"{prev}|{canonical}".encode("utf-8")).hexdigest()
            place += 1
            hashes.append(prev)
            places.append(place)
        yield pdf[["entry_id", "workspace_id", "canonical"]].assign(prev_hash=before, hash=hashes, place=places)


def append_chains(entries: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Stamp entries (workspace_id, entry_id, action, object_ref, details) with prev_hash and hash.

    Each chain starts from its head hash in ``heads`` (workspace_id, head_hash) or 64 zeros. Canonical texts are made
    before rows are gathered by chain, whatever the chain lengths; only the hash links are made in sequence, in one
    Arrow-batched pass per partition, so no chain is held in memory.
    Returns (entry_id, workspace_id, canonical, prev_hash, hash, place), place counting a chain's new entries from 1.
    """
    canonical = audit_canonical(F.col("action"), F.col("object_ref"), F.col("details"))
    base = entries.select("workspace_id", "entry_id", canonical.alias("canonical"))
    if heads is not None:
        ends = heads.select(F.col("workspace_id").alias("__ws"), F.col("head_hash").alias("__head"))
        base = base.join(ends, F.col("workspace_id").eqNullSafe(F.col("__ws")), "left").drop("__ws")
    else:
        base = base.withColumn("__head", F.lit(None).cast("string"))
    ordered = base.repartition("workspace_id").sortWithinPartitions("workspace_id", "entry_id")
    return ordered.mapInPandas(_link_partition, _APPEND_SCHEMA)


ship_by_value(__name__)
