"""Streaming jobs do work in proportion to the rows that arrive: small files share a micro-batch, and no keyed state is copied
from one micro-batch to the next."""

import datetime as dt
import os

import pytest
from tidemark.plans.reconcile_jobs import AMOUNT_COLUMNS
from tidemark.streaming.batches import stream_batch_completion


def _day(n):
    return dt.datetime(2026, 1, n)


@pytest.fixture
def invoices(spark, tmp_path):
    """Made-up invoices in four files: invoice 1 arrives in three versions, the newest in the second file."""
    for rows in [(1, _day(1), _day(1), "eur", 10)], [(1, _day(3), _day(3), "EUR", 30)], [(1, _day(2), _day(4), "USD", 20)], [(2, _day(1), _day(4), " eur", 5)]:
        spark.createDataFrame(rows, "{} long, {} timestamp, {} timestamp, {} string, {} int".format(*AMOUNT_COLUMNS)).coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/ap_invoices.parquet")
    return str(tmp_path)


def _micro_batches(table):
    return len(os.listdir(f"{table}/_published"))


def _state_stores(job):
    return [folder for folder, _, _ in os.walk(job) if folder.endswith("/state")]


@pytest.fixture
def supplier_lines(spark, tmp_path):
    """Made-up lines of three announced supplier batches, one file each."""
    for b in 1, 2, 3:
        spark.createDataFrame([(b, b, f"key {b}", 1, _day(b), "suppliers", f"N{b}", "Name", "T", "DE", "X", 1.0, True)], (
            "submission_line_id long, batch_id long, idempotency_key string, line_no int, submitted_at timestamp, object_name string, SupplierNumber string, "
            "SupplierName string, TaxId string, Country string, SupplierType string, CreditLimit double, Active boolean")).coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/load_submissions.parquet")
        spark.createDataFrame([(b, f"key {b}", "suppliers", 1, _day(b))], (
            "batch_id long, idempotency_key string, object_name string, line_count int, announced_at timestamp")).coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/load_batches.parquet")
    return str(tmp_path)


def test_small_files_of_batches_are_completed_together(spark, supplier_lines):
    report = stream_batch_completion(spark, supplier_lines, base=f"{supplier_lines}/job")
    assert {(r["batch_id"], r["status"]) for r in report.collect()} == {(1, "complete"), (2, "complete"), (3, "complete")}
    assert _micro_batches(f"{supplier_lines}/job/log") == 1
