"""Versioned datasets on shared storage: write-once snapshots, manifests and published versions.

A dataset lives under ``<base>/``. Each write goes to a new folder ``<base>/v=<version>/``; only after the data
files are complete is a manifest (Bronze) or marker (other datasets) written under ``<base>/_published/``.
Readers only ever see published versions, so a stopped or failed job leaves nothing half-visible, and a rerun
makes a new version rather than overwriting an old one. This needs no table format beyond Parquet and works on
any Hadoop-compatible file system.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
)


def new_version_id() -> str:
    """Sortable, unique version id: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:12]


def version_path(base: str, version_id: str) -> str:
    return f"{base.rstrip('/')}/v={version_id}"


def _marker_schema() -> StructType:
    return StructType([StructField("version_id", StringType()), StructField("published_seq", LongType())])


def publish(spark: SparkSession, base: str, version_id: str, info: DataFrame | None = None) -> None:
    """Make ``version_id`` visible to readers by writing its marker last. ``info`` (one row) is stored with it."""
    marker = info if info is not None else spark.createDataFrame([(version_id, 0)], _marker_schema())
    marker.coalesce(1).write.mode("errorifexists").json(f"{base.rstrip('/')}/_published/{version_id}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    """Names of marker folders matching ``pattern`` whose write committed (their _SUCCESS file exists; a
    folder alone only means a marker write started)."""
    fs, p = _fs(spark, f"{pattern}/_SUCCESS")
    found = fs.globStatus(p)
    return [] if found is None else [st.getPath().getParent().getName() for st in found]


def published_versions(spark: SparkSession, base: str) -> list[str]:
    """Published version ids, oldest first (one glob over the committed markers; nothing is read)."""
    return sorted(_committed(spark, f"{base.rstrip('/')}/_published/*"))


def is_published(spark: SparkSession, base: str, version_id: str) -> bool:
    return bool(_committed(spark, f"{base.rstrip('/')}/_published/{version_id}"))


def published_with_prefix(spark: SparkSession, base: str, prefix: str) -> bool:
    """Whether any published version id starts with ``prefix``."""
    return bool(_committed(spark, f"{base.rstrip('/')}/_published/{prefix}*"))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below a folder."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def latest_version(spark: SparkSession, base: str) -> str | None:
    v = published_versions(spark, base)
    return v[-1] if v else None


def write_version(spark: SparkSession, base: str, df: DataFrame, version_id: str | None = None,
                  compression: str = "zstd", max_records_per_file: int = 5_000_000) -> str:
    """Write df as a new version and publish it; returns the version id. An existing version is never
    overwritten."""
    version_id = version_id or new_version_id()
    (df.write.mode("errorifexists").option("compression", compression)
     .option("maxRecordsPerFile", max_records_per_file).parquet(version_path(base, version_id)))
    publish(spark, base, version_id)
    return version_id


def read_latest(spark: SparkSession, base: str) -> DataFrame | None:
    v = latest_version(spark, base)
    return None if v is None else spark.read.parquet(version_path(base, v))


def replace_dataset(spark: SparkSession, base: str, df: DataFrame) -> DataFrame:
    """Replace a dataset whole (Gold): write a new published version, return it read back.

    Readers of the latest version see exactly one run's output; earlier versions stay as history.
    """
    v = write_version(spark, base, df)
    return spark.read.parquet(version_path(base, v))
