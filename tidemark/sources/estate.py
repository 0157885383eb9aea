"""Reading the migration estate: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` of the estate at `root` with the schema stored in its files."""
    return spark.read.parquet(table_path(root, name))
