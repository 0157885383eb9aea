"""Reconciliation jobs: source keys against the target state read back, financial totals and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import strip_ws
from tidemark.operators import reconcile as R
from tidemark.operators.versions import latest_invoices
from tidemark.plans.mapping_jobs import LATEST_INVOICES_SQL
from tidemark.plans.quality_reports import WS_SQL
from tidemark.session import new_run_dir
from tidemark.sources.estate import read_table

OBJECTS = ["ap_invoices", "suppliers"]


#: What totals and drift need of an invoice; other columns are never read.
AMOUNT_COLUMNS = ("invoice_id", "last_update_date", "extracted_at", "invoice_currency_code", "invoice_amount")


def source_keys(spark: SparkSession, root: str) -> DataFrame:
    """(object_name, record_key) of the source: invoice ids as text; supplier numbers stripped."""
    inv = read_table(spark, root, "ap_invoices").select(
        F.lit("ap_invoices").alias("object_name"), F.col("invoice_id").cast("string").alias("record_key"))
    sup = read_table(spark, root, "ap_suppliers").select(
        F.lit("suppliers").alias("object_name"), strip_ws(F.col("segment1")).alias("record_key"))
    return inv.unionByName(sup)


def target_keys(spark: SparkSession, root: str) -> DataFrame:
    """(object_name, record_key) of every target record, read fresh, keys exactly as stored."""
    return read_table(spark, root, "target_records").where(F.col("object_name").isin(OBJECTS)).select(
        "object_name", "record_key")


def reconcile_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice key classed loaded, missing (source only) or unexpected (target only)."""
    src = source_keys(spark, root).where(F.col("object_name") == "ap_invoices")
    tgt = target_keys(spark, root).where(F.col("object_name") == "ap_invoices")
    return R.classify_keys(src, tgt).select("record_key", "class")


_KEYS_SQL = f"""
src AS (SELECT DISTINCT 'ap_invoices' AS object_name, CAST(invoice_id AS VARCHAR) AS record_key FROM ap_invoices
        UNION SELECT DISTINCT 'suppliers', trim(segment1, {WS_SQL}) FROM ap_suppliers),
tgt AS (SELECT DISTINCT object_name, record_key FROM target_records WHERE object_name IN ('ap_invoices', 'suppliers')),
cls AS (SELECT coalesce(s.object_name, t.object_name) AS object_name, coalesce(s.record_key, t.record_key) AS record_key,
               CASE WHEN s.record_key IS NOT NULL AND t.record_key IS NOT NULL THEN 'loaded'
                    WHEN s.record_key IS NOT NULL THEN 'missing' ELSE 'unexpected' END AS class
        FROM src s FULL OUTER JOIN tgt t ON s.object_name = t.object_name AND s.record_key = t.record_key)
"""

RECONCILE_KEYS_SQL = f"WITH {_KEYS_SQL} SELECT record_key, class FROM cls WHERE object_name = 'ap_invoices'"


def _classes(spark, root):
    return R.classify_keys(source_keys(spark, root), target_keys(spark, root))


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts and status per object (not persisted)."""
    return R.summarize(_classes(spark, root), OBJECTS)


def reconcile_run(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile each object against the target read back and store the evidence.

    Evidence under ``<workspace>/reconcile/run-<id>/``: the summary, key samples and control totals. The
    returned frame is the stored summary read back.
    """
    run_dir = new_run_dir(spark, "reconcile")
    classes = _classes(spark, root)
    R.summarize(classes, OBJECTS).coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/summary")
    R.samples(classes).write.mode("errorifexists").parquet(f"{run_dir}/samples")
    control_totals(spark, root).write.mode("errorifexists").parquet(f"{run_dir}/control_totals")
    return spark.read.parquet(f"{run_dir}/summary")


RECONCILE_RUN_SQL = f"""
WITH {_KEYS_SQL},
objs AS (SELECT 'ap_invoices' AS object_name UNION ALL SELECT 'suppliers'),
c AS (SELECT o.object_name,
        count(*) FILTER (WHERE class = 'loaded') AS l, count(*) FILTER (WHERE class = 'missing') AS m,
        count(*) FILTER (WHERE class = 'unexpected') AS u
      FROM objs o LEFT JOIN cls ON cls.object_name = o.object_name GROUP BY o.object_name)
SELECT object_name, l + m AS source_count, l + u AS actual_count, l AS loaded_count, 0 AS failed_count,
       m AS missing_count, u AS unexpected_count, m + u AS unmatched_count,
       CASE WHEN m + u = 0 THEN 'reconciled' WHEN l > 0 THEN 'partial' ELSE 'failed' END AS status
FROM c
"""


def reconcile_samples(spark: SparkSession, root: str) -> DataFrame:
    """First fifty missing and first fifty unexpected keys per object, in text order."""
    return R.samples(_classes(spark, root))


RECONCILE_SAMPLES_SQL = f"""
WITH {_KEYS_SQL}
SELECT object_name, class, sample_rank, record_key FROM (
  SELECT *, row_number() OVER (PARTITION BY object_name, class ORDER BY record_key) AS sample_rank
  FROM cls WHERE class IN ('missing', 'unexpected')) WHERE sample_rank <= 50
"""


def read_back_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per object: expected keys, distinct keys the target holds, its row count and the expected keys it lacks."""
    classes = _classes(spark, root)
    per_class = classes.groupBy("object_name").agg(
        F.count_if(F.col("class") != "unexpected").alias("expected_count"),
        F.count_if(F.col("class") != "missing").alias("found_count"),
        F.count_if(F.col("class") == "missing").alias("gap_count"),
    )
    rows = target_keys(spark, root).groupBy("object_name").agg(F.count(F.lit(1)).alias("target_rows"))
    objs = spark.createDataFrame([(o,) for o in OBJECTS], "object_name string")
    return (objs.join(per_class, "object_name", "left").join(rows, "object_name", "left")
            .select("object_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("expected_count", "found_count", "target_rows", "gap_count")]))


READ_BACK_COVERAGE_SQL = f"""
WITH {_KEYS_SQL},
objs AS (SELECT 'ap_invoices' AS object_name UNION ALL SELECT 'suppliers')
SELECT o.object_name,
  (SELECT count(*) FROM cls WHERE cls.object_name = o.object_name AND class <> 'unexpected') AS expected_count,
  (SELECT count(*) FROM cls WHERE cls.object_name = o.object_name AND class <> 'missing') AS found_count,
  (SELECT count(*) FROM target_records t WHERE t.object_name = o.object_name) AS target_rows,
  (SELECT count(*) FROM cls WHERE cls.object_name = o.object_name AND class = 'missing') AS gap_count
FROM objs o
"""


def target_read_back(spark: SparkSession, root: str) -> DataFrame:
    """Target records for every requested invoice key (repeats kept), re-read from the target state."""
    requested = read_table(spark, root, "ap_invoices").select(F.col("invoice_id").cast("string").alias("requested_key"))
    target = read_table(spark, root, "target_records").where(F.col("object_name") == "ap_invoices").select(
        "record_key", "target_id", "amount", "status")
    return requested.join(target, requested["requested_key"] == target["record_key"], "inner").select(
        "requested_key", "target_id", "amount", "status")


TARGET_READ_BACK_SQL = """
SELECT CAST(i.invoice_id AS VARCHAR) AS requested_key, t.target_id, t.amount, t.status
FROM ap_invoices i JOIN target_records t ON t.object_name = 'ap_invoices' AND t.record_key = CAST(i.invoice_id AS VARCHAR)
"""


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Invoice amount totals per currency: latest source versions against target rows."""
    src = latest_invoices(read_table(spark, root, "ap_invoices").select(*AMOUNT_COLUMNS), list(AMOUNT_COLUMNS[3:])).select(
        F.upper(strip_ws(F.col("invoice_currency_code"))).alias("currency"),
        F.col("invoice_amount").alias("amount"))
    tgt = read_table(spark, root, "target_records").where(F.col("object_name") == "ap_invoices").select(
        F.col("currency_code").alias("currency"), "amount")
    return R.control_totals(src, tgt)


CONTROL_TOTALS_SQL = f"""
WITH l AS ({LATEST_INVOICES_SQL}),
s AS (SELECT upper(trim(invoice_currency_code, {WS_SQL})) AS currency, invoice_amount AS amount, true AS src FROM l
      UNION ALL SELECT currency_code, amount, false FROM target_records WHERE object_name = 'ap_invoices')
SELECT currency, CAST(coalesce(sum(amount) FILTER (WHERE src), 0) AS DECIMAL(38,2)) AS source_total,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT src), 0) AS DECIMAL(38,2)) AS target_total,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT src), 0) - coalesce(sum(amount) FILTER (WHERE src), 0) AS DECIMAL(38,2)) AS difference,
       count(*) FILTER (WHERE src) AS source_rows, count(*) FILTER (WHERE NOT src) AS target_rows
FROM s GROUP BY currency
"""


def invoice_target_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice key whose target state differs from the latest source version, and how."""
    src = latest_invoices(read_table(spark, root, "ap_invoices").select(*AMOUNT_COLUMNS), list(AMOUNT_COLUMNS[3:])).select(
        F.col("invoice_id").cast("string").alias("record_key"), F.col("invoice_amount").alias("amount"))
    tgt = read_table(spark, root, "target_records").where(F.col("object_name") == "ap_invoices").select(
        "record_key", "target_id", "amount")
    return R.key_drift(src, tgt)


INVOICE_TARGET_DRIFT_SQL = f"""
WITH l AS ({LATEST_INVOICES_SQL}),
s AS (SELECT CAST(invoice_id AS VARCHAR) AS record_key, invoice_amount AS source_amount FROM l),
t AS (SELECT record_key, count(*) AS n, arg_min_null(amount, target_id) AS target_amount FROM target_records
      WHERE object_name = 'ap_invoices' GROUP BY record_key),
j AS (SELECT coalesce(s.record_key, t.record_key) AS record_key, s.record_key IS NOT NULL AS in_s, n,
             source_amount, target_amount FROM s FULL OUTER JOIN t ON s.record_key = t.record_key)
SELECT record_key, CASE WHEN n IS NULL THEN 'missing' WHEN NOT in_s THEN 'unexpected' WHEN n >= 2 THEN 'duplicated'
                        ELSE 'amount_changed' END AS drift, source_amount, target_amount
FROM j WHERE n IS NULL OR NOT in_s OR n >= 2 OR source_amount IS DISTINCT FROM target_amount
"""


def supplier_target_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every supplier number whose target state differs from the source: missing (source only), unexpected
    (target only) or duplicated (held by two or more target records). Source numbers are stripped of
    surrounding white space; target keys are compared exactly as stored."""
    src = read_table(spark, root, "ap_suppliers").select(
        strip_ws(F.col("segment1")).alias("record_key"), F.lit(None).cast("decimal(18,2)").alias("amount")).distinct()
    tgt = read_table(spark, root, "target_records").where(F.col("object_name") == "suppliers").select(
        "record_key", "target_id", F.lit(None).cast("decimal(18,2)").alias("amount"))
    return R.key_drift(src, tgt).select("record_key", "drift")


SUPPLIER_TARGET_DRIFT_SQL = f"""
WITH s AS (SELECT DISTINCT trim(segment1, {WS_SQL}) AS record_key FROM ap_suppliers),
t AS (SELECT record_key, count(*) AS n FROM target_records WHERE object_name = 'suppliers' GROUP BY record_key)
SELECT coalesce(s.record_key, t.record_key) AS record_key,
       CASE WHEN t.n IS NULL THEN 'missing' WHEN s.record_key IS NULL THEN 'unexpected' ELSE 'duplicated' END AS drift
FROM s FULL OUTER JOIN t ON s.record_key = t.record_key
WHERE t.n IS NULL OR s.record_key IS NULL OR t.n >= 2
"""
