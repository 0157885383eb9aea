"""The whole supplier migration as one job: encrypted Bronze, quality check, Gold mapping, load, read-back,
reconciliation and a verified audit chain. Every stage writes its own evidence and is safe to rerun: a rerun
makes new versions and never rewrites earlier ones."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import audit as A
from tidemark.operators import protect as P
from tidemark.operators import quality as Q
from tidemark.operators import reconcile as R
from tidemark.operators import target as T
from tidemark.plans import protection_jobs as PJ
from tidemark.plans.quality_reports import load_rules
from tidemark.session import new_run_dir, workspace_dir
from tidemark.sources import bronze as B
from tidemark.sources.estate import read_table
from tidemark.sources.snapshots import replace_dataset, write_version, version_path

GOLD_REQUIRED = ["SupplierNumber", "SupplierName", "TaxId"]


def migrate_suppliers(spark: SparkSession, root: str, keys: P.KeyRing, idempotency_key: str = "e2e-1") -> DataFrame:
    """Run every stage on all supplier rows and return one summary row (see module doc)."""
    # Extract: encrypted, write-once Bronze with manifest.
    bronze_base, version = PJ.supplier_bronze(spark, root, keys)
    bronze_rows = int(B.published_manifest(spark, bronze_base, version).select("row_count").first()[0])

    # Quality: stored rules of the supplier dataset, results and samples stored per run.
    rules = load_rules(spark, root).get("ap_suppliers", [])
    sup = read_table(spark, root, "ap_suppliers")
    dq_dir = new_run_dir(spark, "dq")
    Q.evaluate(sup, rules).write.mode("errorifexists").parquet(f"{dq_dir}/results")
    Q.failing_samples(sup, rules, ["extracted_at", "vendor_id"], "vendor_id").write.mode("errorifexists").parquet(
        f"{dq_dir}/samples")
    rules_failing = spark.read.parquet(f"{dq_dir}/results").where(F.col("failed") > 0).count()

    # Map: decrypt Bronze, map, publish Gold.
    mapped = PJ.supplier_gold(spark, root, keys, bronze_base, version, keep=("extracted_at", "vendor_id"))
    gold_fields = [c for c in mapped.columns if c not in ("extracted_at", "vendor_id")]
    # This Gold keeps the order columns, so that the load reads it instead of decrypting and mapping again.
    gold = replace_dataset(spark, f"{workspace_dir(spark)}/gold/supplier_migration", mapped)
    gold_rows = gold.count()

    # Load: one batch of all Gold rows, ordered by (extracted_at, vendor_id), into an empty target.
    target = T.Target(spark, new_run_dir(spark, "target"), "SupplierNumber", GOLD_REQUIRED, gold_fields)
    lines = gold.withColumn("idempotency_key", F.lit(idempotency_key)).withColumn("batch", F.lit(1))
    receipt = target.submit(lines, "batch", ["extracted_at", "vendor_id"]).first()
    accepted, rejected = int(receipt["accepted"]), int(receipt["rejected"])

    # Read back the Gold keys from the target state, fresh.
    requested = gold.select("SupplierNumber").where(F.col("SupplierNumber").isNotNull())
    state = target.state()
    read_back = requested.join(state.select("SupplierNumber"), "SupplierNumber", "inner")

    # Reconcile source keys against the keys read back.
    src = gold.where(F.col("SupplierNumber").isNotNull() & (F.col("SupplierNumber") != "")).select(
        F.lit("suppliers").alias("object_name"), F.col("SupplierNumber").alias("record_key"))
    act = read_back.select(F.lit("suppliers").alias("object_name"), F.col("SupplierNumber").alias("record_key"))
    classes = R.classify_keys(src, act)
    rec_dir = new_run_dir(spark, "reconcile")
    R.summarize(classes, ["suppliers"], {"suppliers": rejected}).write.mode("errorifexists").parquet(
        f"{rec_dir}/summary")
    R.samples(classes).write.mode("errorifexists").parquet(f"{rec_dir}/samples")
    rec = spark.read.parquet(f"{rec_dir}/summary").first()

    # Audit: one entry per stage on a new chain, appended, stored, then verified from storage.
    chain = f"migration-{uuid.uuid4().hex}"
    stages = [
        ("extract", f"bronze/ap_suppliers/{version}", {"rows": bronze_rows, "key_version": keys.key_version}),
        ("dq", "ap_suppliers", {"rules_failing": rules_failing}),
        ("map", "gold/supplier_migration", {"rows": gold_rows}),
        ("load", f"job-{idempotency_key}", {"accepted": accepted, "rejected": rejected}),
        ("readback", "suppliers", {"rows": read_back.count()}),
        ("reconcile", "suppliers", {"status": rec["status"], "missing": int(rec["missing_count"])}),
    ]
    entries = spark.createDataFrame(
        [(chain, i + 1, a, ref, json.dumps(d)) for i, (a, ref, d) in enumerate(stages)],
        "workspace_id string, entry_id long, action string, object_ref string, details string")
    base = f"{workspace_dir(spark)}/audit/migrations"
    v = write_version(spark, base, A.append_chains(entries).join(entries, ["workspace_id", "entry_id"]))
    stored = spark.read.parquet(version_path(base, v))
    verdict = A.verify_chains(stored).first()

    return spark.createDataFrame(
        [(bronze_rows, rules_failing, gold_rows, accepted, rejected, int(rec["source_count"]),
          int(rec["loaded_count"]), int(rec["missing_count"]), rec["status"], int(verdict["entries"]),
          bool(verdict["valid"]))],
        "bronze_rows long, rules_failing long, gold_rows long, accepted long, rejected long, source_count long, "
        "loaded_count long, missing_count long, status string, audit_entries long, audit_valid boolean")
