"""Bronze: immutable, checksummed Parquet snapshots of source extracts.

Layout of one dataset::

    <base>/v=<version_id>/attempt=<attempt_id>/part-*.zstd.parquet   data files of one write attempt
    <base>/_published/<version_id>/part-*.json                         manifest, written last

A version becomes visible only when its manifest exists, and the manifest names the attempt folder holding
its data. A stopped job leaves an unlisted attempt folder that no reader sees; starting again with the same
version id writes a fresh attempt and publishes it, so the version holds every input row exactly once. A
version that is already published is never written again.

The manifest records dataset name, version id, key version, row count (counted from the written files),
schema fingerprint, creation time and the SHA-256 of every data file.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.snapshots import is_published, new_version_id

MAX_RECORDS_PER_FILE = 1_000_000


def schema_fingerprint_text(schema: StructType) -> str:
    """'name:type' of every column in order, joined by ',' (Spark simple type names)."""
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in schema.fields)


def schema_fingerprint(schema: StructType) -> str:
    import hashlib

    return hashlib.sha256(schema_fingerprint_text(schema).encode("utf-8")).hexdigest()[:16]


def _manifest_path(base: str, version_id: str) -> str:
    return f"{base.rstrip('/')}/_published/{version_id}"


def file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """(path, file_name, sha256) of every file under a version folder, recursively; file_name is relative
    to the version folder. Hidden and underscore-prefixed files (commit markers, checksums) are skipped.

    Digests are computed on the executors from the binaryFile source, one row per file; part files are
    bounded by ``maxRecordsPerFile`` when written, so each file fits in one value.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.col("path"),
        F.substring_index(F.col("path"), "/v=", -1).alias("__tail"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    ).select("path", F.regexp_replace(F.col("__tail"), r"^[^/]*/", "").alias("file_name"), "sha256")


def published_manifest(spark: SparkSession, base: str, version_id: str) -> DataFrame | None:
    if not is_published(spark, base, version_id):
        return None
    return spark.read.json(_manifest_path(base, version_id))


def write_bronze(spark: SparkSession, base: str, dataset_name: str, df: DataFrame, *, key_version: str,
                 version_id: str | None = None, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> str:
    """Snapshot df as a new Bronze version and publish its manifest; returns the version id.

    Passing the version id of an interrupted run resumes it: a new attempt is written and published. Passing
    the id of a published version is a no-op, so a finished version is never rewritten.
    """
    version_id = version_id or new_version_id()
    if published_manifest(spark, base, version_id) is not None:
        return version_id
    attempt = f"{base.rstrip('/')}/v={version_id}/attempt={uuid.uuid4().hex}"
    (df.write.mode("errorifexists").option("compression", "zstd")
     .option("maxRecordsPerFile", max_records_per_file).parquet(attempt))
    written = spark.read.parquet(attempt)
    sums = file_checksums(spark, attempt).select("file_name", "sha256")
    row_count = written.count()
    files = sums.agg(F.array_sort(F.collect_list(F.struct("file_name", "sha256"))).alias("files"))
    manifest = files.select(
        F.lit(dataset_name).alias("dataset_name"),
        F.lit(version_id).alias("version_id"),
        F.lit(key_version).alias("key_version"),
        F.lit(row_count).cast("long").alias("row_count"),
        F.lit(schema_fingerprint(written.schema)).alias("schema_fingerprint"),
        F.lit(attempt).alias("data_path"),
        F.lit(dt.datetime.now(dt.timezone.utc).isoformat()).alias("created_at"),
        F.col("files"),
    )
    manifest.coalesce(1).write.mode("errorifexists").json(_manifest_path(base, version_id))
    return version_id


def read_bronze(spark: SparkSession, base: str, version_id: str) -> DataFrame:
    """Rows of a published Bronze version (an unpublished version is an error)."""
    m = published_manifest(spark, base, version_id)
    if m is None:
        raise ValueError(f"Bronze version {version_id} of {base} is not published")
    path = m.select("data_path").first()[0]
    return spark.read.parquet(path)


def manifest_summary(spark: SparkSession, base: str, version_id: str) -> DataFrame:
    """One row: dataset_name, version_id, row_count, schema_fingerprint, file_count, checksums_ok,
    key_version; checksums_ok recomputes every listed file's digest from its bytes."""
    m = published_manifest(spark, base, version_id)
    if m is None:
        raise ValueError(f"Bronze version {version_id} of {base} is not published")
    status = integrity_check(spark, base, version_id)
    listed_ok = status.where(F.col("status") != "unlisted").agg(
        F.coalesce(F.bool_and(F.col("status") == "ok"), F.lit(True))).first()[0]
    return m.select(
        "dataset_name", "version_id", F.col("row_count").cast("long"), "schema_fingerprint",
        F.size("files").cast("int").alias("file_count"), F.lit(bool(listed_ok)).alias("checksums_ok"),
        "key_version")


def integrity_check(spark: SparkSession, base: str, version_id: str) -> DataFrame:
    """One row per file listed in the manifest or present in the version folder:
    (file_name, status, sha256_actual) with status ok, changed, missing (listed, absent) or unlisted.

    Every file under the version folder is compared with the manifest by a full outer join on its name.
    """
    m = published_manifest(spark, base, version_id)
    if m is None:
        raise ValueError(f"Bronze version {version_id} of {base} is not published")
    listed = m.select(F.inline("files")).select(F.col("file_name"), F.col("sha256").alias("expected"))
    present = file_checksums(spark, f"{base.rstrip('/')}/v={version_id}").select("file_name", F.col("sha256").alias("sha256_actual"))
    j = listed.join(present, "file_name", "full_outer")
    status = (F.when(F.col("expected").isNull(), F.lit("unlisted"))
              .when(F.col("sha256_actual").isNull(), F.lit("missing"))
              .when(F.col("expected") == F.col("sha256_actual"), F.lit("ok")).otherwise(F.lit("changed")))
    return j.select("file_name", status.alias("status"), "sha256_actual")


def integrity_report(spark: SparkSession, base: str, version_id: str) -> DataFrame:
    """The result of an integrity check, stored as evidence beside the versions and read back. Each check adds a report."""
    path = f"{base.rstrip('/')}/_integrity/{version_id}/report-{uuid.uuid4().hex}"
    integrity_check(spark, base, version_id).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
