"""Supplier load jobs: validation, upsert, idempotent submission, rejects, replay and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import reconcile as R
from tidemark.operators import target as T
from tidemark.session import new_run_dir
from tidemark.sources.estate import read_table

REQUIRED = ["SupplierNumber", "SupplierName", "TaxId"]
STATE_FIELDS = ["SupplierNumber", "SupplierName", "TaxId", "Country", "SupplierType", "CreditLimit", "Active",
                "submission_line_id"]
LINE_ORDER = ["line_no", "submission_line_id"]


def supplier_target(spark: SparkSession, path: str) -> T.Target:
    return T.Target(spark, path, "SupplierNumber", REQUIRED, STATE_FIELDS)


def load_validate(spark: SparkSession, root: str) -> DataFrame:
    """Every payload line with its missing required fields and whether it is valid."""
    lines = read_table(spark, root, "load_submissions")
    return T.validate(lines, REQUIRED).select("submission_line_id", "valid", "missing")


def load_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Every valid line applied by key in submission order (idempotency ignored): the last line per key."""
    lines = T.validate(read_table(spark, root, "load_submissions"), REQUIRED).where(F.col("valid"))
    return T.upsert_latest(lines, "SupplierNumber", ["submission_line_id"], STATE_FIELDS)


LOAD_UPSERT_SQL = """
SELECT "SupplierNumber", arg_max_null("SupplierName", submission_line_id) AS "SupplierName",
       arg_max_null("TaxId", submission_line_id) AS "TaxId", arg_max_null("Country", submission_line_id) AS "Country",
       arg_max_null("SupplierType", submission_line_id) AS "SupplierType",
       arg_max_null("CreditLimit", submission_line_id) AS "CreditLimit", arg_max_null("Active", submission_line_id) AS "Active",
       max(submission_line_id) AS submission_line_id
FROM load_submissions
WHERE coalesce("SupplierNumber", '') <> '' AND coalesce("SupplierName", '') <> '' AND coalesce("TaxId", '') <> ''
GROUP BY "SupplierNumber"
"""


def submit_all(spark: SparkSession, root: str, target_path: str | None = None) -> tuple[T.Target, DataFrame]:
    """Submit every batch of load_submissions, in batch order, to a target (a new empty one by default)."""
    target = supplier_target(spark, target_path or new_run_dir(spark, "target"))
    receipts = target.submit(read_table(spark, root, "load_submissions"), "batch_id", LINE_ORDER)
    return target, receipts


def supplier_load_submit(spark: SparkSession, root: str) -> DataFrame:
    """Load all supplier batches idempotently into a new target; one receipt per batch."""
    _, receipts = submit_all(spark, root)
    return receipts


_FIRST_BATCHES_SQL = """
first AS (SELECT idempotency_key, min(batch_id) AS first_batch FROM load_submissions GROUP BY idempotency_key),
chk AS (SELECT *, coalesce("SupplierNumber", '') <> '' AND coalesce("SupplierName", '') <> ''
                  AND coalesce("TaxId", '') <> '' AS valid FROM load_submissions),
per_batch AS (SELECT batch_id, idempotency_key, count(*) FILTER (WHERE valid) AS accepted,
                     count(*) FILTER (WHERE NOT valid) AS rejected FROM chk GROUP BY batch_id, idempotency_key)
"""

SUPPLIER_LOAD_SUBMIT_SQL = f"""
WITH {_FIRST_BATCHES_SQL}
SELECT b.batch_id, b.idempotency_key, 'job-' || b.idempotency_key AS job_id, 'file-' || b.idempotency_key AS file_id,
       f.accepted, f.rejected, b.batch_id <> fi.first_batch AS replayed
FROM per_batch b JOIN first fi USING (idempotency_key)
JOIN per_batch f ON f.idempotency_key = b.idempotency_key AND f.batch_id = fi.first_batch
"""


def load_errors(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of every load job with the reason, as stored by the load."""
    target, receipts = submit_all(spark, root)
    receipts.count()
    return target.rejects().select("job_id", "submission_line_id", "SupplierNumber", "error")


def _missing_list_sql(cols):
    parts = [f"CASE WHEN coalesce(\"{c}\", '') = '' THEN ['''{c}'''] ELSE [] END" for c in cols]
    return "list_concat(" + ", ".join(parts) + ")"


LOAD_ERRORS_SQL = f"""
WITH {_FIRST_BATCHES_SQL}
SELECT 'job-' || c.idempotency_key AS job_id, c.submission_line_id, c."SupplierNumber",
       'missing [' || array_to_string({_missing_list_sql(REQUIRED)}, ', ') || ']' AS error
FROM chk c JOIN first f ON f.idempotency_key = c.idempotency_key AND f.first_batch = c.batch_id
WHERE NOT c.valid
"""


def replay_rejects(target: T.Target, corrected: DataFrame) -> DataFrame:
    """Resubmit corrected rejected lines, one batch per original job under key 'replay-' + job_id, in job_id
    order. ``corrected`` has the rejected lines with job_id. Returns one row per replayed job:
    (job_id, replay_job_id, accepted, rejected)."""
    lines = corrected.withColumn("idempotency_key", F.concat(F.lit("replay-"), F.col("job_id"))).withColumn(
        "replay_batch", F.col("job_id"))
    receipts = target.submit(lines.drop("job_id"), "replay_batch", LINE_ORDER)
    return receipts.select(F.expr("substring(idempotency_key, 8)").alias("job_id"),
                           F.col("job_id").alias("replay_job_id"), "accepted", "rejected")


def reconcile_target(spark: SparkSession, root: str, target: T.Target, failed_count: DataFrame) -> DataFrame:
    """Reconcile the source supplier numbers of load_submissions with the target state read back.

    ``failed_count``: one row, one column ``failed``. Evidence is written under the workspace; the stored
    summary is returned.
    """
    src = read_table(spark, root, "load_submissions").where(
        F.col("SupplierNumber").isNotNull() & (F.col("SupplierNumber") != "")).select(
        F.lit("suppliers").alias("object_name"), F.col("SupplierNumber").alias("record_key"))
    state = target.state()
    tgt = state.select(F.lit("suppliers").alias("object_name"), F.col("SupplierNumber").alias("record_key"))
    classes = R.classify_keys(src, tgt)
    failed = failed_count.first()[0] or 0
    summary = R.summarize(classes, ["suppliers"], {"suppliers": int(failed)}).drop("object_name", "unmatched_count")
    run_dir = new_run_dir(spark, "reconcile")
    summary.write.mode("errorifexists").parquet(f"{run_dir}/summary")
    R.samples(classes).write.mode("errorifexists").parquet(f"{run_dir}/samples")
    return spark.read.parquet(f"{run_dir}/summary").select(
        "source_count", "actual_count", "loaded_count", "missing_count", "unexpected_count", "failed_count", "status")


def load_run_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Each load batch on its own: lines announced, received and rejected, and its suppliers found in the target.

    A batch is reconciled when all announced lines came, none was rejected and every supplier is in the target. The
    report is stored as evidence and read back.
    """
    announced = read_table(spark, root, "load_batches").groupBy("batch_id").agg(F.max("line_count").cast("long").alias("expected_count"))
    lines = T.validate(read_table(spark, root, "load_submissions"), REQUIRED)
    received = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("received_count"), F.count_if(~F.col("valid")).alias("failed_count"))
    held = read_table(spark, root, "target_records").where("object_name = 'suppliers'").select(
        F.col("record_key").alias("SupplierNumber"), F.lit(True).alias("held")).distinct()
    found = lines.where("SupplierNumber <> ''").select("batch_id", "SupplierNumber").distinct().join(held, "SupplierNumber", "left").groupBy(
        "batch_id").agg(F.count(F.lit(1)).alias("source_count"), F.count("held").alias("loaded_count"))
    counts = ["received_count", "failed_count", "source_count", "loaded_count"]
    per_batch = announced.unionByName(received, True).unionByName(found, True).groupBy("batch_id").agg(
        F.max("expected_count").alias("expected_count"), *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts))
    unmatched = F.col("source_count") - F.col("loaded_count")
    status = F.when((F.col("failed_count") == 0) & (unmatched == 0) & (F.col("received_count") == F.col("expected_count")), "reconciled").when(
        F.col("loaded_count") > 0, "partial").otherwise("failed")
    run_dir = new_run_dir(spark, "reconcile-batches")
    per_batch.withColumns({"unmatched_count": unmatched, "status": status}).write.mode("errorifexists").parquet(run_dir)
    return spark.read.parquet(run_dir)


LOAD_RUN_RECONCILE_SQL = """
WITH lines AS (
  SELECT batch_id, nullif("SupplierNumber", '') AS n,
         coalesce("SupplierNumber", '') = '' OR coalesce("SupplierName", '') = '' OR coalesce("TaxId", '') = '' AS failed
  FROM load_submissions),
held AS (SELECT DISTINCT record_key AS n, true AS held FROM target_records WHERE object_name = 'suppliers'),
per_batch AS (
  SELECT batch_id, count(*) AS received, count(*) FILTER (WHERE failed) AS failed, count(DISTINCT n) AS source,
         count(DISTINCT n) FILTER (WHERE held) AS loaded
  FROM lines LEFT JOIN held USING (n) GROUP BY batch_id),
announced AS (SELECT batch_id, max(line_count) AS expected FROM load_batches GROUP BY batch_id),
both_sides AS (
  SELECT coalesce(a.batch_id, p.batch_id) AS batch_id, expected, coalesce(received, 0) AS received, coalesce(failed, 0) AS failed,
         coalesce(source, 0) AS source, coalesce(loaded, 0) AS loaded
  FROM announced a FULL JOIN per_batch p ON a.batch_id IS NOT DISTINCT FROM p.batch_id)
SELECT *, source - loaded AS unmatched,
       CASE WHEN failed = 0 AND source = loaded AND received = expected THEN 'reconciled' WHEN loaded > 0 THEN 'partial' ELSE 'failed' END
FROM both_sides
"""
