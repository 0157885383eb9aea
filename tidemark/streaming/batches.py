"""Supplier batches that are loaded once every announced line has arrived, in whatever order lines and announcements come.

What arrives is appended to a log, one version per micro-batch. Beside it, one row per supplier batch counts its lines and
knows where in the log they begin. A complete batch's lines are read from there once, so waiting lines are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import target as T
from tidemark.plans import load_jobs
from tidemark.session import checkpoint_dir
from tidemark.sources.snapshots import version_path
from tidemark.streaming.jobs import EpochTable, job_dir, run_available, stream_table

#: Line numbers that are ordered together when lines beyond the announced count are told apart.
LINE_RANGE = 100_000


def _since(table: EpochTable, epoch: int) -> DataFrame:
    """The rows that this micro-batch and later ones logged."""
    versions = [v for v in table.versions() if int(v[:12]) >= epoch]
    return table.spark.read.parquet(*(version_path(table.base, v) for v in versions))


def _is_complete() -> Column:
    return F.coalesce(F.col("received_count") >= F.col("expected_count"), F.lit(False))


def _counted(events: DataFrame, epoch: int) -> DataFrame:
    is_line = F.col("submission_line_id").isNotNull()
    return T.validate(events, load_jobs.REQUIRED).groupBy("batch_id").agg(
        F.max("announced_key").alias("announced_key"), F.max("line_count").cast("long").alias("expected_count"),
        F.count_if(is_line).alias("received_count"), F.count_if(is_line & F.col("valid")).alias("valid_count"),
        F.min(F.when(is_line, F.lit(epoch))).alias("first_epoch"))


def _merged(counts: DataFrame) -> DataFrame:
    return counts.groupBy("batch_id").agg(
        F.max("announced_key").alias("announced_key"), F.max("expected_count").alias("expected_count"),
        F.sum("received_count").alias("received_count"), F.sum("valid_count").alias("valid_count"), F.min("first_epoch").alias("first_epoch"))


def _placed(lines: DataFrame) -> DataFrame:
    """lines with their `position` in their batch. Ranges of line numbers are counted first, so that no task orders a whole batch."""
    lines = lines.withColumn("range", F.floor(F.col("line_no") / LINE_RANGE))
    earlier = Window.partitionBy("batch_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("batch_id", "range").agg(F.count(F.lit(1)).alias("held")).select(
        "batch_id", "range", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("batch_id", "range").orderBy(*load_jobs.LINE_ORDER)
    return lines.join(ranges, ["batch_id", "range"]).withColumn("position", F.col("before") + F.row_number().over(within)).drop("range", "before")


def stream_batch_completion(spark: SparkSession, root: str, base: str | None = None, checkpoint: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Load each supplier batch when all announced lines are there, and report how far every batch has come.

    Of batches announced under one idempotency key the first complete one is loaded. Lines beyond the announced count go to the
    table `surplus` in the job's folder. A stopped run goes on where it was: a micro-batch that is repeated finds its own log
    and receipts, so no batch is loaded twice.
    """
    base = base or job_dir(spark, "batch-completion", root)
    target = load_jobs.supplier_target(spark, base + "/target")
    log, progress, surplus = (EpochTable(spark, f"{base}/{name}") for name in ("log", "progress", "surplus"))

    def handle(events: DataFrame, epoch: int) -> None:
        if progress.done(epoch):
            return
        if not log.done(epoch):
            log.write(events, epoch)
        arrived, held = _since(log, epoch), progress.read()
        counts = _counted(arrived, epoch)
        checkpoint_dir(spark)
        now = (counts if held is None else _merged(held.unionByName(counts))).checkpoint()
        before = now.limit(0) if held is None else held.where(_is_complete())
        ready = now.where(_is_complete()).join(before.select("batch_id"), "batch_id", "left_anti")
        chosen = ready.join(before.select("announced_key"), "announced_key", "left_anti").groupBy("announced_key").agg(
            F.min("batch_id").alias("batch_id")).select("batch_id", F.lit(True).alias("loads"))
        ready = ready.join(chosen, "batch_id", "left").select("batch_id", "announced_key", "expected_count", "loads", "first_epoch")
        start = ready.agg(F.min("first_epoch")).first()[0]
        late = arrived.where("submission_line_id is not null").join(before.select("batch_id"), "batch_id", "left_semi").select(lines.columns)
        if start is not None:
            # The key that counts is the one announced, not the one a line carries.
            complete = _placed(_since(log, start).where("submission_line_id is not null").select(lines.columns).drop("idempotency_key").join(
                ready.withColumnRenamed("announced_key", "idempotency_key"), "batch_id"))
            complete = complete.checkpoint()
            target.submit(complete.where("loads and position <= expected_count").select(lines.columns), "batch_id", load_jobs.LINE_ORDER)
            late = late.unionByName(complete.where("position > expected_count").select(lines.columns))
        if not surplus.done(epoch):
            surplus.write(late, epoch)
        progress.write(now, epoch)

    lines = stream_table(spark, root, "load_submissions", files_per_batch)
    announced = stream_table(spark, root, "load_batches", files_per_batch).select(
        "batch_id", "line_count", F.col("idempotency_key").alias("announced_key"))
    run_available(lines.unionByName(announced, allowMissingColumns=True), handle, checkpoint or base + "/progress-log")

    batches = progress.read()
    loaded = batches.where(_is_complete()).select("announced_key", F.lit(True).alias("key_loaded")).distinct()
    status = F.when(F.col("expected_count").isNull(), "unannounced").when(F.col("received_count") < F.col("expected_count"), "waiting").when(
        F.col("received_count") > F.col("expected_count"), "surplus").otherwise("complete")
    return batches.join(loaded, "announced_key", "left").select(
        "batch_id", "expected_count", "received_count", "valid_count", (F.col("received_count") - F.col("valid_count")).alias("invalid_count"),
        status.alias("status"), F.coalesce("key_loaded", F.lit(False)).alias("key_loaded"))


STREAM_BATCH_COMPLETION_SQL = """
WITH received AS (
  SELECT batch_id, count(*) AS received, count(*) FILTER (
    WHERE coalesce("SupplierNumber", '') <> '' AND coalesce("SupplierName", '') <> '' AND coalesce("TaxId", '') <> '') AS valid
  FROM load_submissions GROUP BY batch_id),
progress AS (
  SELECT coalesce(b.batch_id, r.batch_id) AS batch_id, b.idempotency_key, b.line_count AS expected,
         coalesce(received, 0) AS received, coalesce(valid, 0) AS valid
  FROM load_batches b FULL JOIN received r ON r.batch_id = b.batch_id),
loaded AS (SELECT DISTINCT idempotency_key, true AS loaded FROM progress WHERE received >= expected)
SELECT batch_id, expected, received, valid, received - valid,
       CASE WHEN expected IS NULL THEN 'unannounced' WHEN received = expected THEN 'complete'
            WHEN received < expected THEN 'waiting' ELSE 'surplus' END,
       coalesce(loaded, false)
FROM progress LEFT JOIN loaded USING (idempotency_key)
"""
