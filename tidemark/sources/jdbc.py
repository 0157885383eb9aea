"""Extraction from a relational source over JDBC, behind the read-only statement screen.

The statement is screened on the driver before any connection is opened; a refused statement is an error
and reads nothing. The read is split into ranges of a numeric column so executors fetch in parallel; the
ranges partition the column's values, so rows are neither lost nor repeated (rows with a NULL split value
go to the first range). Partitioned reads run as separate source sessions, so the source must be quiet or
the statement must pin a consistent view; ``session_init`` runs first in every session (for example, a
read-only transaction statement of the source's dialect).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.catalog import is_readonly_select

FETCH_SIZE = 1000


def screen(spark: SparkSession, sql: str) -> bool:
    """Whether a statement passes the read-only screen (evaluated without touching any source)."""
    df = spark.createDataFrame([(sql,)], "sql_text string")
    return bool(df.select(is_readonly_select(F.col("sql_text"))).first()[0])


def extract(spark: SparkSession, url: str, sql: str, *, partition_column: str | None = None,
            lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
            properties: dict[str, str] | None = None, session_init: str | None = None,
            fetch_size: int = FETCH_SIZE) -> DataFrame:
    """Rows of one screened SELECT/WITH statement, with the source's column names and types."""
    if not screen(spark, sql):
        raise ValueError("statement refused: only a single read-only SELECT or WITH query may be extracted")
    body = sql.strip().rstrip(";").strip()
    # The line break ends a comment that the statement may close with.
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", f"({body}\n) extract_q")
              .option("fetchsize", fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if session_init:
        reader = reader.option("sessionInitStatement", session_init)
    if partition_column is not None and num_partitions > 1:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partitioned read needs lower_bound and upper_bound of the split column")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()
