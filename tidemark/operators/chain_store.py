"""Stored audit chains that grow by appending.

Every append is a published version below the store's folder and holds only its own entries, so stored entries are
never rewritten. A stopped append leaves nothing visible. One writer at a time may append to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.canonical import audit_canonical
from tidemark.operators.audit import SEQUENCE_BUCKET, append_chains
from tidemark.sources.snapshots import published_versions, version_path, write_version

KEY = ["workspace_id", "entry_id"]
COLUMNS = ["entry_id", "workspace_id", "append_no", "position", "canonical", "prev_hash", "hash"]


def _numbered(log: DataFrame) -> DataFrame:
    """log with the 1-based position of each entry in its chain; windows hold a bounded range of entry ids."""
    staged = log.withColumn("__b", F.floor(F.col("entry_id") / SEQUENCE_BUCKET))
    before = Window.partitionBy("__w").orderBy("__c").rowsBetween(Window.unboundedPreceding, -1)
    counts = staged.groupBy(F.col("workspace_id").alias("__w"), F.col("__b").alias("__c")).count().withColumn(
        "__before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("workspace_id", "__b").orderBy("entry_id"))
    joined = staged.withColumn("__place", place).join(
        counts, F.col("workspace_id").eqNullSafe(F.col("__w")) & F.col("__b").eqNullSafe(F.col("__c")))
    return joined.select(*log.columns, (F.col("__before") + F.col("__place")).alias("position"))


class ChainStore:
    """Audit chains, one per workspace, on shared storage (see module doc)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def entries(self) -> DataFrame | None:
        """All stored entries with the number of their append and their position in the chain."""
        versions = published_versions(self.spark, self.path)
        return self.spark.read.parquet(*(version_path(self.path, v) for v in versions)) if versions else None

    def adopt(self, log: DataFrame) -> None:
        """Start an empty store with entries that already have hashes. They are kept as they are, even where they are wrong."""
        if published_versions(self.spark, self.path):
            raise ValueError(f"{self.path} already holds chains")
        canonical = audit_canonical(F.col("action"), F.col("object_ref"), F.col("details"))
        kept = _numbered(log.select(*KEY, canonical.alias("canonical"), "prev_hash", "hash"))
        write_version(self.spark, self.path, kept.withColumn("append_no", F.lit(0)).select(COLUMNS))

    def append(self, entries: DataFrame) -> None:
        """Add entries behind the stored end of their chains, in entry_id order. Entries already stored are left out."""
        held = self.entries()
        new, heads, number = entries, None, 0
        if held is not None:
            known = held.select(*(F.col(c).alias(f"__{c}") for c in KEY))
            new = entries.join(known, F.col("workspace_id").eqNullSafe(F.col("__workspace_id")) & (F.col("entry_id") == F.col("__entry_id")), "left_anti")
            heads = held.groupBy("workspace_id").agg(F.max_by("hash", "position").alias("head_hash"), F.max("position").alias("held"))
            number = held.agg(F.max("append_no")).first()[0]
            number = 1 if number is None else number + 1
        if new.isEmpty():
            return
        added = append_chains(new, heads).withColumn("append_no", F.lit(number))
        if heads is None:
            added = added.withColumnRenamed("place", "position")
        else:
            ends = heads.select(F.col("workspace_id").alias("__w"), "held")
            added = added.join(ends, F.col("workspace_id").eqNullSafe(F.col("__w")), "left").withColumn(
                "position", F.coalesce("held", F.lit(0)) + F.col("place"))
        write_version(self.spark, self.path, added.select(COLUMNS))
