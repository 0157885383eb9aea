"""Profiling and readiness reports, and user SQL over Bronze and Gold snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import profile as P
from tidemark.operators.profile_history import ProfileHistory
from tidemark.plans import mapping_jobs
from tidemark.plans.protection_jobs import SUPPLIER_POLICY
from tidemark.plans.quality_reports import load_rules, rule_results
from tidemark.session import new_run_dir, workspace_dir
from tidemark.sources import bronze as B
from tidemark.sources.estate import read_table

DATASETS = ["ap_suppliers", "ap_invoices"]


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Exact profile of every invoice column."""
    return P.profile(read_table(spark, root, "ap_invoices"))


def profile_columns_approx(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every invoice column with estimated distinct counts (about 1% relative error)."""
    return P.profile(read_table(spark, root, "ap_invoices"), exact_distinct=False).select(
        "column_name", "rows", "nulls", "empties", "approx_distinct")


INVOICE_COLUMN_TYPES = [
    ("invoice_id", "int"), ("invoice_num", "str"), ("vendor_id", "int"), ("vendor_site_code", "str"),
    ("invoice_type_lookup_code", "str"), ("invoice_date", "date"), ("gl_date", "date"), ("invoice_amount", "dec"),
    ("amount_paid", "dec"), ("invoice_currency_code", "str"), ("exchange_rate", "dbl"),
    ("payment_status_flag", "str"), ("terms_name", "str"), ("description", "str"), ("source", "str"),
    ("creation_date", "ts"), ("last_update_date", "ts"), ("extracted_at", "ts"),
]


def _profile_sql(col: str, kind: str) -> str:
    ok = f"NOT isnan({col})" if kind == "dbl" else "true"
    fmt = {
        "str": "{}", "int": "CAST({} AS VARCHAR)", "dec": "CAST({} AS VARCHAR)", "date": "CAST({} AS VARCHAR)",
        "dbl": "printf('%.6f', {})", "ts": "strftime({}, '%Y-%m-%d %H:%M:%S.%f')",
    }[kind]
    lo = fmt.format(f"min({col}) FILTER (WHERE {ok})")
    hi = fmt.format(f"max({col}) FILTER (WHERE {ok})")
    empt = f"count(*) FILTER (WHERE {col} = '')" if kind == "str" else "0"
    ml = f"max(length({col}))" if kind == "str" else "NULL::INTEGER"
    return (f"SELECT '{col}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {col} IS NULL) AS nulls, "
            f"{empt} AS empties, count(DISTINCT {col}) AS distinct_values, {lo} AS min_value, {hi} AS max_value, "
            f"{ml} AS max_length FROM ap_invoices")


PROFILE_COLUMNS_SQL = " UNION ALL ".join(_profile_sql(c, k) for c, k in INVOICE_COLUMN_TYPES)


def readiness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset column, the profile with the stored rules that check it; written as a dataset for sign-off."""
    profiles = None
    for d in DATASETS:
        p = P.profile(read_table(spark, root, d)).select(
            F.lit(d).alias("dataset"), "column_name", "rows", "nulls", "distinct_values")
        profiles = p if profiles is None else profiles.unionByName(p)
    rules = load_rules(spark, root)
    pairs = [(d, c, r.rule_id) for d, rs in rules.items() for r in rs for c in r.key_columns]
    rule_columns = spark.createDataFrame(pairs, "dataset string, column_name string, rule_id long")
    results = rule_results(spark, root).select("rule_id", "passed", "failed")
    report = P.readiness(profiles, rule_columns, results)
    # Columns named only by rules are absent from the data: all rows NULL, no distinct values.
    counts = None
    for d in DATASETS:
        c = read_table(spark, root, d).agg(F.count(F.lit(1)).alias("__n")).select(F.lit(d).alias("dataset"), "__n")
        counts = c if counts is None else counts.unionByName(c)
    filled = report.join(counts, "dataset", "left").select(
        "dataset", "column_name",
        F.coalesce("rows", "__n").alias("rows"), F.coalesce("nulls", "__n").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "rules", "failed_rows", "pass_rate")
    run_dir = new_run_dir(spark, "readiness")
    filled.write.mode("errorifexists").parquet(run_dir)
    return spark.read.parquet(run_dir)


def sql_over_snapshots(spark: SparkSession, root: str, sql: str | None = None) -> DataFrame:
    """Run user SQL over snapshots, registered as views: the Bronze ones bronze_ap_invoices and bronze_ap_suppliers, and the Gold
    invoices gold_ap_invoices. Supplier columns that are protected elsewhere are left out. The default SQL compares, per
    supplier country and Gold currency, the invoices snapshotted with the invoices mapped."""
    for table, dropped in ("ap_invoices", []), ("ap_suppliers", list(SUPPLIER_POLICY)):
        base = f"{workspace_dir(spark)}/bronze/{table}_open"
        v = B.write_bronze(spark, base, table, read_table(spark, root, table).drop(*dropped), key_version="none")
        B.read_bronze(spark, base, v).createOrReplaceTempView(f"bronze_{table}")
    mapping_jobs.invoice_gold_write(spark, root).createOrReplaceTempView("gold_ap_invoices")
    return spark.sql(sql or DEFAULT_SNAPSHOT_SQL)


DEFAULT_SNAPSHOT_SQL = """
SELECT s.country, g.InvoiceCurrency AS currency, count(*) AS gold_invoices, sum(g.InvoiceAmount) AS gold_amount,
       max(b.extractions) AS most_extractions, sum(b.bronze_rows) AS bronze_rows
FROM gold_ap_invoices g LEFT JOIN (
  SELECT invoice_id, count(DISTINCT extracted_at) AS extractions, count(*) AS bronze_rows
  FROM bronze_ap_invoices GROUP BY invoice_id) b ON b.invoice_id = g.InvoiceId
LEFT JOIN (
  SELECT vendor_id, max(upper(trim(country))) AS country FROM bronze_ap_suppliers GROUP BY vendor_id) s ON s.vendor_id = g.SupplierId
GROUP BY s.country, g.InvoiceCurrency
"""


def invoice_profile_growth(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The profile of all invoice rows so far after each day's extract, from one stored summary per day.

    Days that the history in the folder `base` holds are not read again; by default a new history is begun.
    """
    history = ProfileHistory(spark, base or new_run_dir(spark, "invoice-profile"))
    invoices, last = read_table(spark, root, "ap_invoices"), history.last()
    if last is not None:
        # A plain bound on the stored column, so that files and row groups of earlier days are skipped.
        ended = dt.datetime.combine(last, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        invoices = invoices.where(F.col("extracted_at") >= F.lit(ended))
    day = F.to_date(F.to_utc_timestamp("extracted_at", F.current_timezone()))
    history.add(invoices.withColumn("extract_date", day), "extract_date")
    return history.profile().withColumnRenamed("version", "extract_date")
