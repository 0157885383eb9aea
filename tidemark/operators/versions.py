"""Choosing the current version of re-extracted records, and finding likely duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import strip_ws


def latest_per_key(df: DataFrame, key: str, order: list[str], ties: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple. Rows that tie on it are normally copies of each other;
    if not, the greatest ``ties`` tuple decides, or without one a hash of the row, so the choice is always the same.

    Select the columns that are needed first: every column kept travels with its row.

    A ``max_by`` aggregate rather than a ranking window: it is combined map-side, so a key holding a large
    share of the rows costs no more than any other key, and only one row per key per task is shuffled.
    """
    cols = df.columns
    rank = F.struct(*order, *(ties or [F.xxhash64(*cols)]))
    picked = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("__row"))
    return picked.select(*[F.col("__row")[c].alias(c) for c in cols])


def latest_invoices(invoices: DataFrame, ties: list[str] | None = None) -> DataFrame:
    """Latest extracted version of each invoice: greatest last_update_date, then extracted_at."""
    return latest_per_key(invoices, "invoice_id", ["last_update_date", "extracted_at"], ties)


def duplicate_number_candidates(invoices: DataFrame) -> DataFrame:
    """Different invoice ids of one supplier whose numbers match after stripping white space and
    upper-casing: (vendor_id, normalized_number, invoice_count, invoice_ids)."""
    keyed = invoices.where(F.col("vendor_id").isNotNull() & F.col("invoice_num").isNotNull()).select(
        "vendor_id", F.upper(strip_ws(F.col("invoice_num"))).alias("normalized_number"), "invoice_id"
    ).distinct()
    counts = keyed.groupBy("vendor_id", "normalized_number").agg(F.count(F.lit(1)).alias("invoice_count"))
    dup = counts.where(F.col("invoice_count") > 1)
    members = keyed.join(dup, ["vendor_id", "normalized_number"], "inner")
    return members.groupBy("vendor_id", "normalized_number", "invoice_count").agg(
        F.array_sort(F.collect_list("invoice_id")).alias("invoice_ids")
    )
