"""Write-once snapshots: a stopped write stays invisible, a restart under the same version holds every row
exactly once, and a published version is never written again."""

import tempfile

import pytest

from comparison import rows_of_spark
from tidemark.sources import bronze as B
from tidemark.sources.snapshots import published_versions


def test_restart_after_a_stop_neither_loses_nor_repeats_rows(spark, sf001):
    inv = spark.read.parquet(f"{sf001}/ap_invoices.parquet")
    base = tempfile.mkdtemp(prefix="bronze-") + "/ap_invoices"
    version = "20270101T000000000000Z-restart"
    # A write that stopped part way: half the rows in an attempt folder, no manifest.
    inv.limit(inv.count() // 2).write.parquet(f"{base}/v={version}/attempt=stopped")
    assert published_versions(spark, base) == []
    with pytest.raises(ValueError):
        B.read_bronze(spark, base, version)
    B.write_bronze(spark, base, "ap_invoices", inv, key_version="none", version_id=version)
    assert rows_of_spark(B.read_bronze(spark, base, version)) == rows_of_spark(inv)
    # A second run with the same id is a no-op; the integrity check sees the stopped attempt as unlisted.
    B.write_bronze(spark, base, "ap_invoices", inv.limit(3), key_version="none", version_id=version)
    assert B.read_bronze(spark, base, version).count() == inv.count()
    statuses = {r["status"] for r in B.integrity_check(spark, base, version).collect()}
    assert statuses == {"ok", "unlisted"}
    m = B.manifest_summary(spark, base, version).first()
    assert m["row_count"] == inv.count() and m["checksums_ok"]
