"""Reconciliation of what the source holds against what the target actually holds.

Keys compare as text. Source and target key sets are tagged and unioned, then grouped once by (object, key):
intersection and both differences come out of a single shuffle, with duplicate keys combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_KEYS = 50


def classify_keys(source: DataFrame, target: DataFrame) -> DataFrame:
    """(object_name, record_key, class) for every key in either side: loaded, missing or unexpected.

    ``source`` and ``target`` have columns (object_name, record_key); repeats are allowed.
    """
    tagged = source.select("object_name", "record_key", F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
        target.select("object_name", "record_key", F.lit(0).alias("s"), F.lit(1).alias("t"))
    )
    g = tagged.groupBy("object_name", "record_key").agg(F.max("s").alias("s"), F.max("t").alias("t"))
    cls = (F.when((F.col("s") == 1) & (F.col("t") == 1), F.lit("loaded"))
           .when(F.col("s") == 1, F.lit("missing")).otherwise(F.lit("unexpected")))
    return g.select("object_name", "record_key", cls.alias("class"))


def status(missing: Column, unexpected: Column, failed: Column, loaded: Column) -> Column:
    """'reconciled' when nothing is unmatched and nothing failed, else 'partial' when any key loaded,
    else 'failed'."""
    return (F.when((missing + unexpected == 0) & (failed == 0), F.lit("reconciled"))
            .when(loaded > 0, F.lit("partial")).otherwise(F.lit("failed")))


def summarize(classes: DataFrame, objects: list[str], failed_counts: dict[str, int] | None = None) -> DataFrame:
    """One row per object with the five counts, unmatched_count and status; objects with no keys on either
    side are reported as reconciled."""
    failed_counts = failed_counts or {}
    aggs = []
    for i, o in enumerate(objects):
        mine = F.col("object_name") == F.lit(o)
        aggs += [
            F.count_if(mine & (F.col("class") == "loaded")).alias(f"l{i}"),
            F.count_if(mine & (F.col("class") == "missing")).alias(f"m{i}"),
            F.count_if(mine & (F.col("class") == "unexpected")).alias(f"u{i}"),
        ]
    one = classes.agg(*aggs)
    structs = []
    for i, o in enumerate(objects):
        lo, mi, un = F.col(f"l{i}"), F.col(f"m{i}"), F.col(f"u{i}")
        fc = F.lit(int(failed_counts.get(o, 0))).cast("long")
        structs.append(F.struct(
            F.lit(o).alias("object_name"), (lo + mi).alias("source_count"), (lo + un).alias("actual_count"),
            lo.alias("loaded_count"), fc.alias("failed_count"), mi.alias("missing_count"),
            un.alias("unexpected_count"), (mi + un).alias("unmatched_count"), status(mi, un, fc, lo).alias("status"),
        ))
    return one.select(F.inline(F.array(*structs)))


def samples(classes: DataFrame, k: int = SAMPLE_KEYS) -> DataFrame:
    """First k missing and first k unexpected keys per object in code-point order.

    The ``row_number() <= k`` filter is planned as a window group limit: each task keeps k keys per group
    before the shuffle.
    """
    w = Window.partitionBy("object_name", "class").orderBy("record_key")
    return (
        classes.where(F.col("class").isin("missing", "unexpected"))
        .withColumn("sample_rank", F.row_number().over(w))
        .where(F.col("sample_rank") <= k)
        .select("object_name", "class", F.col("sample_rank").cast("int"), "record_key")
    )


def control_totals(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per currency (NULL is its own group): exact amount totals and row counts of both sides.

    Inputs have (currency, amount). One tagged union and one grouping; no join.
    """
    dec = "decimal(38,2)"
    tagged = source.select("currency", F.col("amount").cast(dec).alias("a"), F.lit(True).alias("src")).unionByName(
        target.select("currency", F.col("amount").cast(dec).alias("a"), F.lit(False).alias("src"))
    )
    g = tagged.groupBy("currency").agg(
        F.coalesce(F.sum(F.when(F.col("src"), F.col("a"))), F.lit(0)).cast(dec).alias("source_total"),
        F.coalesce(F.sum(F.when(~F.col("src"), F.col("a"))), F.lit(0)).cast(dec).alias("target_total"),
        F.count_if(F.col("src")).alias("source_rows"),
        F.count_if(~F.col("src")).alias("target_rows"),
    )
    return g.select("currency", "source_total", "target_total",
                    (F.col("target_total") - F.col("source_total")).cast(dec).alias("difference"),
                    "source_rows", "target_rows")


def key_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Keys whose target state differs from the source: missing, unexpected, duplicated or amount_changed.

    ``source``: one row per key (record_key, amount). ``target``: target rows (record_key, target_id, amount).
    The target is first reduced to one row per key (row count and the amount of the smallest target_id),
    combined map-side, then fully outer-joined to the source on the key.
    """
    t = target.groupBy("record_key").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("amount", "target_id").alias("target_amount"))
    s = source.select("record_key", F.col("amount").alias("source_amount"), F.lit(True).alias("in_source"))
    j = s.join(t, "record_key", "full_outer")
    drift = (F.when(F.col("n").isNull(), F.lit("missing"))
             .when(F.col("in_source").isNull(), F.lit("unexpected"))
             .when(F.col("n") >= 2, F.lit("duplicated"))
             .when(~F.col("source_amount").eqNullSafe(F.col("target_amount")), F.lit("amount_changed")))
    return j.select("record_key", drift.alias("drift"), "source_amount", "target_amount").where(
        F.col("drift").isNotNull())
