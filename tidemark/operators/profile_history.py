"""Profiles that grow with a dataset: each version is summed up once, and summaries are merged instead of rows read again.

A summary holds row and NULL counts, a HyperLogLog sketch of the distinct values and, for numbers, a KLL sketch of their
distribution. Merging keeps the sketches' errors, so it doesn't matter how rows are cut into versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from tidemark.sources.snapshots import published_versions, version_path, write_version

#: Distinct counts have a standard error of 0.8%.
DISTINCT_BITS = 14
#: Ranks of quantiles are off by 0.3% at most, with 99% confidence.
QUANTILE_SIZE = 1000


def _number(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if not isinstance(field.dataType, NumericType):
        return F.lit(None).cast("double")
    finite = ~F.isnan(value) if isinstance(field.dataType, (DoubleType, FloatType)) else F.lit(True)
    return F.when(finite, value.cast("double"))


def summarize(rows: DataFrame, version: str) -> DataFrame:
    """One summary per value of the column `version` and other column: (version, column_name, rows, nulls, seen, spread)."""
    fields = [f for f in rows.schema.fields if f.name != version]
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(fields):
        value = F.col(f"`{field.name}`")
        aggregates += [F.count_if(value.isNull()).alias(f"n{i}"),
                       F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_BITS).alias(f"d{i}")]
        if isinstance(field.dataType, NumericType):
            aggregates.append(F.kll_sketch_agg_double(_number(field), F.lit(QUANTILE_SIZE)).alias(f"q{i}"))
    per_column = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"d{i}").alias("seen"),
                           (F.col(f"q{i}") if isinstance(f.dataType, NumericType) else F.lit(None).cast("binary")).alias("spread"))
                  for i, f in enumerate(fields)]
    return rows.groupBy(F.col(version).alias("version")).agg(*aggregates).select("version", "rows", F.inline(F.array(*per_column)))


class ProfileHistory:
    """Stored summaries of a dataset whose versions are dated and arrive in the order of their dates."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def _summaries(self) -> DataFrame | None:
        versions = published_versions(self.spark, self.base)
        return self.spark.read.parquet(*(version_path(self.base, v) for v in versions)) if versions else None

    def last(self) -> dt.date | None:
        """The date of the newest version held."""
        held = self._summaries()
        return None if held is None else held.agg(F.max("version")).first()[0]

    def add(self, rows: DataFrame, version: str) -> None:
        """Sum up the versions that are newer than those held. `version` is a date column; older and repeated versions change nothing."""
        last = self.last()
        write_version(self.spark, self.base, summarize(rows if last is None else rows.where(F.col(version) > F.lit(last)), version))

    def profile(self) -> DataFrame:
        """After each version, per column: (version, column_name, rows, nulls, approx_distinct, approx_median) of all rows so far.

        The median is NULL for columns that aren't numbers and where there is no number yet.
        """
        so_far = Window.partitionBy("column_name").orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        merged = self._summaries().select(
            "version", "column_name", F.sum("rows").over(so_far).alias("rows"), F.sum("nulls").over(so_far).alias("nulls"),
            F.hll_sketch_estimate(F.hll_union_agg("seen").over(so_far)).cast("double").alias("approx_distinct"),
            F.kll_merge_agg_double("spread").over(so_far).alias("spread"))
        return merged.withColumn("approx_median", F.when(F.kll_sketch_get_n_double("spread") > 0, F.kll_sketch_get_quantile_double(
            "spread", F.lit(0.5)))).drop("spread")
