"""Audit chain jobs over the stored action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import audit as A
from tidemark.session import new_run_dir, workspace_dir
from tidemark.sources.estate import read_table
from tidemark.sources.snapshots import write_version, version_path


def audit_hash(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed chain hash of every audit entry and whether it matches the stored one."""
    return A.recompute_hashes(read_table(spark, root, "audit_log")).select("entry_id", "computed_hash", "matches")


def audit_chain_heads(spark: SparkSession, root: str) -> DataFrame:
    """Each chain's current head, for appending new entries after it."""
    return A.chain_heads(read_table(spark, root, "audit_log"))


AUDIT_CHAIN_HEADS_SQL = """
SELECT workspace_id, max(entry_id) AS head_entry_id, arg_max(hash, entry_id) AS head_hash, count(*) AS entries,
       arg_max(created_at, entry_id) AS last_created_at
FROM audit_log GROUP BY workspace_id
"""


def audit_chain_verify(spark: SparkSession, root: str) -> DataFrame:
    """Verify every workspace's chain and store the report for sign-off; returns the stored report."""
    report = A.verify_chains(read_table(spark, root, "audit_log"))
    run_dir = new_run_dir(spark, "audit-verify")
    report.write.mode("errorifexists").parquet(run_dir)
    return spark.read.parquet(run_dir)


def audit_chain_append(spark: SparkSession, root: str) -> DataFrame:
    """Re-stamp the logged entries into new chains (one per workspace) and store them append-only.

    Entries keep their canonical text; each run writes a new published version of the chain table, so
    stored entries are never rewritten.
    """
    entries = read_table(spark, root, "audit_log").select("workspace_id", "entry_id", "action", "object_ref",
                                                          "details")
    stamped = A.append_chains(entries)
    base = f"{workspace_dir(spark)}/audit/chains"
    v = write_version(spark, base, stamped)
    return spark.read.parquet(version_path(base, v)).select("entry_id", "workspace_id", "prev_hash", "hash")
