"""Column profiles: row, NULL and empty counts, distinct counts, minimum, maximum and longest text.

All columns are profiled by one aggregate over one scan. Minimum and maximum are reported as text: strings
as they are (code-point order), integers as digits, decimals at their scale, dates yyyy-MM-dd, timestamps
yyyy-MM-dd HH:mm:ss.SSSSSS in UTC, doubles with six decimals; NaN is left out of minimum and maximum and
counts as one distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

APPROX_RSD = 0.01


def _comparable(c: Column, t: DataType) -> Column:
    if isinstance(t, (DoubleType, FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def _as_text(c: Column, t: DataType) -> Column:
    if isinstance(t, StringType):
        return c
    if isinstance(t, (DoubleType, FloatType)):
        return F.format_string("%.6f", c.cast("double"))
    if isinstance(t, TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(t, TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def distinct_counts(df: DataFrame, exact: bool = True) -> DataFrame:
    """(column_name, distinct_values) of every column: distinct non-NULL values.

    Values are unpivoted to (column, value) pairs so the work is one grouping keyed by column instead of one
    distinct aggregate per column. Exact counts group on the value's text (NaN is one value); estimates keep
    one HyperLogLog++ sketch per column over a 64-bit hash of the value (relative standard deviation 1%).
    """
    names = [f.name for f in df.schema.fields]
    if exact:
        pairs = F.array(*[F.struct(F.lit(i).alias("c"), F.col(f"`{n}`").cast("string").alias("v"))
                          for i, n in enumerate(names)])
        vals = df.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct()
        counts = vals.groupBy("c").agg(F.count(F.lit(1)).alias("d"))
    else:
        pairs = F.array(*[F.struct(F.lit(i).alias("c"), F.xxhash64(F.col(f"`{n}`")).alias("h"),
                                   F.col(f"`{n}`").isNotNull().alias("present")) for i, n in enumerate(names)])
        vals = df.select(F.inline(pairs)).where(F.col("present"))
        counts = vals.groupBy("c").agg(F.approx_count_distinct("h", APPROX_RSD).alias("d"))
    idx = df.sparkSession.createDataFrame([(i, n) for i, n in enumerate(names)], "c int, column_name string")
    return idx.join(counts, "c", "left").select("column_name", F.coalesce(F.col("d"), F.lit(0)).cast("long")
                                                 .alias("distinct_values"))


def profile(df: DataFrame, exact_distinct: bool = True) -> DataFrame:
    """One row per column of df: (column_name, rows, nulls, empties, distinct_values, min_value, max_value,
    max_length); with ``exact_distinct=False`` the distinct count is a HyperLogLog++ estimate
    (``approx_distinct``, relative standard deviation 1%)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c, t = F.col(f"`{f.name}`"), f.dataType
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(c == "") if isinstance(t, StringType) else F.lit(0).cast("long")).alias(f"e{i}"))
        aggs.append(F.min(_comparable(c, t)).alias(f"lo{i}"))
        aggs.append(F.max(_comparable(c, t)).alias(f"hi{i}"))
        aggs.append((F.max(F.char_length(c)) if isinstance(t, StringType) else F.lit(None).cast("int")).alias(f"l{i}"))
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.col("__rows").alias("rows"), F.col(f"n{i}").alias("nulls"),
            F.col(f"e{i}").cast("long").alias("empties"),
            _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
            _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
            F.col(f"l{i}").cast("int").alias("max_length"),
        )
        for i, f in enumerate(fields)
    ]
    basic = one.select(F.inline(F.array(*rows)))
    out = basic.join(distinct_counts(df, exact_distinct), "column_name").select(
        "column_name", "rows", "nulls", "empties", "distinct_values", "min_value", "max_value", "max_length")
    if not exact_distinct:
        out = out.withColumn("approx_distinct", F.col("distinct_values").cast("double")).drop("distinct_values")
    return out


def readiness(profiles: DataFrame, rule_columns: DataFrame, results: DataFrame) -> DataFrame:
    """Per (dataset, column): the profile joined with the rules that check the column.

    ``profiles``: (dataset, column_name, rows, nulls, distinct_values); ``rule_columns``: (dataset,
    column_name, rule_id), one row per column a rule names; ``results``: (rule_id, passed, failed).
    Columns only named by rules (absent from the dataset) appear with rows all NULL.
    """
    per_col = rule_columns.join(results, "rule_id").groupBy("dataset", "column_name").agg(
        F.count(F.lit(1)).alias("rules"), F.sum("failed").alias("failed_rows"), F.sum("passed").alias("p"))
    j = profiles.join(per_col, ["dataset", "column_name"], "full_outer")
    return j.select(
        "dataset", "column_name", "rows", "nulls", "distinct_values",
        F.coalesce(F.col("rules"), F.lit(0)).cast("long").alias("rules"),
        F.coalesce(F.col("failed_rows"), F.lit(0)).cast("long").alias("failed_rows"),
        F.when(F.col("rules") > 0, F.col("p") / (F.col("p") + F.col("failed_rows"))).cast("double").alias("pass_rate"),
    )
