"""Jobs that follow a growing input: batches completed by late lines, and profiles merged from stored summaries."""

import datetime as dt

import pytest
from comparison import assert_same, duck, rows_of_spark
from pyspark.sql import functions as F
from tidemark.operators.profile_history import ProfileHistory
from tidemark.plans import load_jobs, profile_jobs
from tidemark.streaming.batches import STREAM_BATCH_COMPLETION_SQL, stream_batch_completion

LINE = ("submission_line_id long, batch_id long, idempotency_key string, line_no int, submitted_at timestamp, object_name string, "
        "SupplierNumber string, SupplierName string, TaxId string, Country string, SupplierType string, CreditLimit double, Active boolean")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_batch_completion_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(stream_batch_completion(spark, root), duck(root), STREAM_BATCH_COMPLETION_SQL)


def test_batches_load_once_when_their_last_line_arrives(spark, tmp_path):
    """Made-up batches whose lines and announcements arrive in mixed order over several runs."""
    base = f"{tmp_path}/state"

    def arrive(lines=(), announced=()):
        rows = [(b * 100 + n, b, "on the line", n, None, "suppliers", f"N{b}-{n}", "Name", "T" if n != 3 else None, "DE", "X", 1.0, True)
                for b, n in lines]
        spark.createDataFrame(rows, LINE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/load_submissions.parquet")
        spark.createDataFrame([(b, key, "suppliers", count, None) for b, key, count in announced], (
            "batch_id long, idempotency_key string, object_name string, line_count int, announced_at timestamp")).coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/load_batches.parquet")
        report = stream_batch_completion(spark, str(tmp_path), base=base).collect()
        state = load_jobs.supplier_target(spark, base + "/target").state()
        held = set() if state is None else {r["SupplierNumber"] for r in state.collect()}
        return {r["batch_id"]: (r["received_count"], r["invalid_count"], r["status"], r["key_loaded"]) for r in report}, held

    report, held = arrive(lines=[(1, 2), (2, 1)], announced=[(1, "a", 3)])
    assert report == {1: (1, 0, "waiting", False), 2: (1, 0, "unannounced", False)} and held == set()
    report, held = arrive(lines=[(1, 3), (1, 1)], announced=[(3, "c", 1)])
    assert report[1] == (3, 1, "complete", True) and held == {"N1-1", "N1-2"}
    # The second batch shares the first one's key, so it counts as loaded without being loaded again.
    report, held = arrive(lines=[(1, 4), (3, 1), (3, 2)], announced=[(2, "a", 1)])
    assert report == {1: (4, 1, "surplus", True), 2: (1, 0, "complete", True), 3: (2, 0, "surplus", True)}
    assert held == {"N1-1", "N1-2", "N3-1"}
    surplus = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(f"{base}/surplus")
    assert {r["SupplierNumber"] for r in surplus.collect()} == {"N1-4", "N3-2"}


def test_invoice_profile_is_close_to_the_exact_one(spark, sf001):
    grown = profile_jobs.invoice_profile_growth(spark, sf001)
    invoices = spark.read.parquet(f"{sf001}/ap_invoices.parquet")
    days = [r[0] for r in grown.select("extract_date").distinct().orderBy("extract_date").collect()]
    for day in days[len(days) // 2], days[-1]:
        so_far = invoices.where(F.to_date("extracted_at") <= F.lit(day))
        exact = {r["column_name"]: r for r in profile_jobs.P.profile(so_far).collect()}
        for r in grown.where(F.col("extract_date") == F.lit(day)).collect():
            want = exact[r["column_name"]]
            assert (r["rows"], r["nulls"]) == (want["rows"], want["nulls"])
            assert abs(r["approx_distinct"] - want["distinct_values"]) <= 0.05 * want["distinct_values"]
            if r["approx_median"] is not None:
                value = F.col(r["column_name"]).cast("double")
                numbers = so_far.where(value.isNotNull() & ~F.isnan(value))
                below, above, n = numbers.agg(F.count_if(value < r["approx_median"]), F.count_if(value > r["approx_median"]), F.count(F.lit(1))).first()
                assert max(below, above) <= 0.51 * n


def test_a_repeated_version_counts_once(spark, tmp_path):
    def day(number, *values):
        return spark.createDataFrame([(dt.date(2026, 1, number), v) for v in values], "day date, v double")

    history = ProfileHistory(spark, str(tmp_path))
    history.add(day(1, None), "day")
    history.add(day(2, 1.0, float("nan"), float("nan"), None), "day")
    history.add(day(2, 7.0, 8.0), "day")
    history.add(day(3, 2.0, 3.0), "day")
    assert rows_of_spark(history.profile().drop("column_name")) == rows_of_spark(spark.createDataFrame([
        (dt.date(2026, 1, 1), 1, 1, 0.0, None), (dt.date(2026, 1, 2), 5, 2, 2.0, 1.0), (dt.date(2026, 1, 3), 7, 2, 4.0, 2.0)],
        "version date, rows long, nulls long, d double, m double"))
