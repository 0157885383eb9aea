"""Each job compared with the SQL that states its result, on the small estate and on the odd copy
(nulls, repeated rows and repeated keys)."""

import os

import pytest

from comparison import assert_same, data_root, duck
from tidemark.plans import  mapping_jobs, profile_jobs

# Jobs that keep one of several rows tied on the version timestamps: the odd copy has such ties between rows
# that differ, so only the small estate (where tied rows are exact repeats) has one right answer.
TIED_VERSION_CASES = [
    (mapping_jobs.invoice_latest_version, mapping_jobs.INVOICE_LATEST_VERSION_SQL),
    (mapping_jobs.invoice_gold_write, mapping_jobs.INVOICE_GOLD_WRITE_SQL),
]


def _ids(cases):
    return [fn.__name__ for fn, _ in cases]


@pytest.mark.parametrize("fn,sql", TIED_VERSION_CASES, ids=_ids(TIED_VERSION_CASES))
def test_versioned_job_matches_sql(spark, fn, sql):
    root = os.path.join(data_root(), "sf0.001")
    assert_same(fn(spark, root), duck(root), sql)


def test_latest_version_keys_and_timestamps_on_odd_rows(spark, odd):
    got = mapping_jobs.invoice_latest_version(spark, odd).select("invoice_id", "last_update_date", "extracted_at")
    sql = f"SELECT invoice_id, last_update_date, extracted_at FROM ({mapping_jobs.LATEST_INVOICES_SQL})"
    assert_same(got, duck(odd), sql)


def test_estimated_distinct_counts_within_five_percent(spark):
    root = os.path.join(data_root(), "sf0.01")
    est = {r["column_name"]: r["approx_distinct"] for r in profile_jobs.profile_columns_approx(spark, root).collect()}
    exact = {r["column_name"]: r["distinct_values"] for r in profile_jobs.profile_columns(spark, root).collect()}
    assert est.keys() == exact.keys()
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n, (c, est[c], n)
