"""Physical-plan properties: what runs where, how often the data is scanned and what reaches the scan."""

import os
import re

import pytest

from comparison import data_root
from tidemark.plans import  mapping_jobs, reconcile_jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_chain_verification_windows_are_bucketed(spark, root):
    from tidemark.operators import audit as A

    plan = plan_of(A.verify_chains(spark.read.parquet(f"{root}/audit_log.parquet")))
    windows = re.findall(r"Window \[[^\n]*", plan)
    assert windows and all("__b" in w for w in windows if "workspace_id" in w)


def test_lookups_broadcast_with_the_table_filter_pushed_down(spark, root):
    plan = plan_of(mapping_jobs.apply_mappings(spark, root))
    assert plan.count("BroadcastHashJoin") == 3
    assert re.search(r"PushedFilters: [^\n]*EqualTo\(name,", plan)


def test_key_bytes_never_appear_in_plans(spark, root):
    import hashlib

    from tidemark.operators.protect import KeyRing
    from tidemark.plans import protection_jobs

    # Keys made up for the test.
    keys = KeyRing(data_key=hashlib.sha256(b"plan-test-data").digest(),
                   index_key=hashlib.sha256(b"plan-test-index").digest())
    df = protection_jobs.encrypt_by_policy(spark, root, keys)
    text = df._jdf.queryExecution().toString().lower()
    ipad = bytes(b ^ 0x36 for b in keys.index_key.ljust(64, b"\0"))
    for secret in (keys.data_key, keys.index_key, ipad):
        assert secret.hex()[:16] not in text
    assert "subquery" in text


def test_control_totals_read_only_what_they_need(spark, sf001):
    plan = reconcile_jobs.control_totals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "invoice_amount" in plan and "description" not in plan and "invoice_num" not in plan
