"""Mapping jobs: string operations, cross-references, invoice versions and the Gold invoice dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import mapping as M
from tidemark.operators import versions as V
from tidemark.plans.quality_reports import WS_SQL
from tidemark.session import case_sensitive_session, workspace_dir
from tidemark.sources.estate import read_table
from tidemark.sources.snapshots import replace_dataset


def map_string_ops(spark: SparkSession, root: str) -> DataFrame:
    """trim, upper and lower of every distinct supplier name, as the Gold mapping applies them."""
    names = read_table(spark, root, "ap_suppliers").select("vendor_name").distinct()
    c = F.col("vendor_name")
    return names.select(
        c, M.string_op(c, "trim").alias("trimmed"), M.string_op(c, "upper").alias("upper_name"),
        M.string_op(c, "lower").alias("lower_name"),
    )


def map_xref(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct supplier country and its target code through the 'country' cross-reference.

    Source and target names differ only in case, so the result comes from a case-sensitive session. A session that reads a
    stored result needs ``spark.sql.caseSensitive`` too.
    """
    spark = case_sensitive_session(spark)
    countries = read_table(spark, root, "ap_suppliers").select("country").distinct()
    xref = read_table(spark, root, "xref_values")
    return M.translate(countries, "country", xref, "country", "??", "Country").select("country", "Country")


MAP_XREF_SQL = """
SELECT s.country, coalesce(x.target_value, '??') AS "Country"
FROM (SELECT DISTINCT country FROM ap_suppliers) s
LEFT JOIN (SELECT DISTINCT source_value, target_value FROM xref_values WHERE name = 'country') x
  ON s.country = x.source_value
"""


def xref_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cross-reference entries translating one source value to different targets."""
    return M.xref_conflicts(read_table(spark, root, "xref_values"))


XREF_CONFLICTS_SQL = """
SELECT name, source_value, list_sort(list(DISTINCT target_value)) AS targets, count(*) AS rows
FROM xref_values GROUP BY name, source_value HAVING count(DISTINCT target_value) > 1
"""


def _invoice_mappings(spark, root):
    return M.mappings_for(read_table(spark, root, "field_mappings"), "ap_invoices")


def apply_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice row mapped to the target invoice shape (repeats kept)."""
    inv = read_table(spark, root, "ap_invoices")
    return M.apply_mappings(inv, _invoice_mappings(spark, root), read_table(spark, root, "xref_values"))


def _xref_sql(col: str, name: str, default: str) -> str:
    return (f"coalesce((SELECT any_value(target_value) FROM xref_values x WHERE x.name = '{name}' "
            f"AND x.source_value = CAST(i.{col} AS VARCHAR)), '{default}')")


APPLY_MAPPINGS_SELECT = f"""
SELECT invoice_id AS "InvoiceId", trim(invoice_num, {WS_SQL}) AS "InvoiceNumber", vendor_id AS "SupplierId",
       invoice_amount AS "InvoiceAmount",
       {_xref_sql('invoice_currency_code', 'invoice_currency_code', 'USD')} AS "InvoiceCurrency",
       {_xref_sql('invoice_type_lookup_code', 'invoice_type', 'Standard')} AS "InvoiceType",
       {_xref_sql('terms_name', 'payment_terms', 'IMMEDIATE')} AS "PaymentTerms",
       invoice_date AS "InvoiceDate", source AS "Description", 'Main Business Unit' AS "BusinessUnit"
"""

APPLY_MAPPINGS_SQL = APPLY_MAPPINGS_SELECT + " FROM ap_invoices i"


def invoice_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The latest extracted version of each invoice; exact repeats and superseded versions dropped."""
    return V.latest_invoices(read_table(spark, root, "ap_invoices"))


LATEST_INVOICES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY last_update_date DESC, extracted_at DESC) AS rn
  FROM ap_invoices) WHERE rn = 1
"""
INVOICE_LATEST_VERSION_SQL = LATEST_INVOICES_SQL


def invoice_gold_write(spark: SparkSession, root: str) -> DataFrame:
    """Map the latest invoice versions and publish them as the Gold invoice dataset, replacing earlier Gold."""
    latest = invoice_latest_version(spark, root)
    gold = M.apply_mappings(latest, _invoice_mappings(spark, root), read_table(spark, root, "xref_values"))
    return replace_dataset(spark, f"{workspace_dir(spark)}/gold/ap_invoices", gold)


INVOICE_GOLD_WRITE_SQL = f"WITH i AS ({LATEST_INVOICES_SQL}) " + APPLY_MAPPINGS_SELECT + " FROM i"


def duplicate_invoice_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Likely duplicate invoices: one supplier's different invoice ids with matching normalized numbers."""
    return V.duplicate_number_candidates(V.latest_invoices(read_table(spark, root, "ap_invoices").select(
        "invoice_id", "vendor_id", "invoice_num", "last_update_date", "extracted_at")))


DUPLICATE_INVOICE_CANDIDATES_SQL = f"""
WITH l AS ({LATEST_INVOICES_SQL}),
k AS (SELECT DISTINCT vendor_id, upper(trim(invoice_num, {WS_SQL})) AS normalized_number, invoice_id FROM l
      WHERE vendor_id IS NOT NULL AND invoice_num IS NOT NULL)
SELECT vendor_id, normalized_number, count(*) AS invoice_count, list_sort(list(invoice_id)) AS invoice_ids
FROM k GROUP BY vendor_id, normalized_number HAVING count(*) > 1
"""
