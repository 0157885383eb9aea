"""Bringing a loaded target up to date: only what changed at the source since the first extract is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.protect import KeyRing
from tidemark.operators.target import Target
from tidemark.plans import protection_jobs as PJ
from tidemark.session import new_run_dir

GOLD_FIELDS = ["SupplierNumber", "SupplierName", "TaxId", "Country", "SupplierType", "Email"]
ORDER = ["last_update_date", "extracted_at", "vendor_id"]


def supplier_delta_load(spark: SparkSession, root: str, keys: KeyRing, target_path: str | None = None, idempotency_key: str = "delta-1") -> DataFrame:
    """Load the suppliers added or changed since the first extract into the target that holds that extract.

    Both extracts are snapshotted, encrypted, and compared. Rows of added and changed suppliers are mapped and upserted, the
    later one replacing the whole record; rows without a number, name or tax id are rejected. Suppliers removed at the
    source are listed below the workspace and stay in the target. Returns one row per supplier number that the delta wrote,
    with `action` 'created' or 'updated'. A target given by `target_path` keeps its state from run to run: the first extract
    is loaded into it once, and a delta under a used key changes nothing and gives the same rows.
    """
    snapshots = PJ.supplier_snapshots(spark, root, keys)
    evidence = new_run_dir(spark, "supplier-delta")
    PJ.supplier_version_diff(spark, root, keys, snapshots).select("vendor_id", "change").write.mode("errorifexists").parquet(f"{evidence}/changes")
    changes = spark.read.parquet(f"{evidence}/changes")
    changes.where("change = 'removed'").select("vendor_id").write.mode("errorifexists").parquet(f"{evidence}/removed")

    first, following = (PJ.supplier_gold(spark, root, keys, *snapshot, keep=tuple(ORDER)) for snapshot in snapshots)
    target = Target(spark, target_path or new_run_dir(spark, "target"), "SupplierNumber", PJ.REQUIRED_SUPPLIER_FIELDS, GOLD_FIELDS)
    delta = following.join(changes.where("change <> 'removed'"), "vendor_id", "left_semi")
    for key, lines in ("first-extract", first), (idempotency_key, delta):
        target.submit(lines.withColumns({"idempotency_key": F.lit(key), "batch": F.lit(1)}), "batch", ORDER)
    written = target.written_by(idempotency_key)
    if written is None:  # nothing was added or changed
        written = target.state().limit(0).withColumn("created", F.lit(True))
    return written.select("SupplierNumber", F.when(F.col("created"), "created").otherwise("updated").alias("action"), *GOLD_FIELDS[1:])
