"""Mapping source rows to a target shape with field mappings and cross-references.

A mapping is ``{source_field, target_field, kind, transform}``:

- ``one_to_one`` copies the source value, optionally applying ``op`` trim, upper or lower to its text;
- ``static`` gives ``transform.value``;
- ``xref`` / ``lookup`` translate the value's text through the cross-reference named ``transform.xref``
  (the source field's name when absent), by exact match; no match, NULL, or an unknown table gives
  ``transform.default``. A match to an empty target gives ''.

Output has one row per input row (lookups never multiply rows) and only the target fields, in first-mapped
order; a target mapped twice takes the later mapping. How a cross-reference is joined is left to the optimizer.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.text import col_or_null, strip_ws, text_of

KINDS = ("one_to_one", "static", "xref", "lookup")
STRING_OPS = ("trim", "upper", "lower")


@dataclass(frozen=True)
class Mapping:
    source_field: str
    target_field: str
    kind: str = "one_to_one"
    transform: dict = field(default_factory=dict, hash=False, compare=False)

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown mapping kind {self.kind!r} for {self.target_field}")
        op = self.transform.get("op")
        if self.kind == "one_to_one" and op is not None and op not in STRING_OPS:
            raise ValueError(f"unknown mapping op {op!r} for {self.target_field}")

    @property
    def xref_name(self) -> str:
        return self.transform.get("xref") or self.source_field

    @staticmethod
    def from_json(source_field, target_field, kind, transform_json) -> "Mapping":
        return Mapping(source_field, target_field, kind, json.loads(transform_json) if transform_json else {})


def string_op(c: Column, op: str | None) -> Column:
    """trim (all Unicode white space at both ends), upper or lower (full Unicode case mapping)."""
    if op is None:
        return c
    if op == "trim":
        return strip_ws(c)
    if op == "upper":
        return F.upper(c)
    if op == "lower":
        return F.lower(c)
    raise ValueError(f"unknown mapping op {op!r}")


def xref_conflicts(xref: DataFrame) -> DataFrame:
    """(name, source_value) pairs with more than one distinct target, their sorted targets and row count."""
    return (
        xref.groupBy("name", "source_value")
        .agg(F.array_sort(F.collect_set("target_value")).alias("targets"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("targets") > 1)
    )


def checked_xref(xref: DataFrame, names: list[str]) -> DataFrame:
    """Distinct (name, source_value, target_value) of the named tables; a conflicting entry is an error."""
    used = xref.where(F.col("name").isin(names)).select("name", "source_value", "target_value").distinct()
    # Rows are distinct here, so a second one is another target, NULL included.
    bad = used.groupBy("name", "source_value").count().where("count > 1").limit(5).collect()
    if bad:
        raise ValueError(f"cross-reference maps one value to several targets: {[tuple(r)[:2] for r in bad]}")
    return used


def apply_mappings(df: DataFrame, mappings: list[Mapping], xref: DataFrame | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Map every row of df to the target fields (see module doc); ``keep`` source columns are appended
    unchanged (for ordering or lineage)."""
    final: dict[str, Mapping] = {}
    for m in mappings:
        final[m.target_field] = m
    lookups = [m for m in final.values() if m.kind in ("xref", "lookup")]
    out = df
    exprs: dict[str, Column] = {}
    if lookups:
        if xref is None:
            raise ValueError("lookups need a cross-reference table")
        table = checked_xref(xref, sorted({m.xref_name for m in lookups}))
        for i, m in enumerate(lookups):
            src, dtype = col_or_null(df, m.source_field)
            key = f"__xk{i}"
            out = out.withColumn(key, text_of(src, dtype))
            side = table.where(F.col("name") == m.xref_name).select(
                F.col("source_value").alias(f"__xs{i}"), F.col("target_value").alias(f"__xt{i}"),
                F.lit(True).alias(f"__xm{i}"),
            )
            out = out.join(side, out[key] == side[f"__xs{i}"], "left")
            default = m.transform.get("default")
            exprs[m.target_field] = F.when(F.col(f"__xm{i}"), F.col(f"__xt{i}")).otherwise(
                F.lit(default).cast("string")
            )
    for m in final.values():
        if m.kind == "static":
            v = m.transform.get("value")
            exprs[m.target_field] = F.lit(v if v is None or isinstance(v, str) else json.dumps(v)).cast("string")
        elif m.kind == "one_to_one":
            src, dtype = col_or_null(df, m.source_field)
            op = m.transform.get("op")
            exprs[m.target_field] = string_op(text_of(src, dtype), op) if op else src
    return out.select(*[exprs[t].alias(t) for t in final], *[F.col(k) for k in keep])


def mappings_for(field_mappings: DataFrame, object_name: str) -> list[Mapping]:
    """Mapping specs of one target object in mapping_id order (configuration, read to the driver)."""
    rows = field_mappings.where(F.col("object_name") == object_name).orderBy("mapping_id").collect()
    return [Mapping.from_json(r["source_field"], r["target_field"], r["kind"], r["transform"]) for r in rows]


def translate(df: DataFrame, column: str, xref: DataFrame, name: str, default: str | None,
              output: str) -> DataFrame:
    """df with ``output`` = the cross-reference translation of ``column``'s text (default when unmatched)."""
    m = Mapping(column, output, "xref", {"xref": name, "default": default})
    table = checked_xref(xref, [m.xref_name])
    src, dtype = col_or_null(df, m.source_field)
    side = table.where(F.col("name") == m.xref_name).select(
        F.col("source_value").alias("__xs"), F.col("target_value").alias("__xt"), F.lit(True).alias("__xm"))
    j = df.withColumn("__xk", text_of(src, dtype)).join(side, F.col("__xk") == F.col("__xs"), "left")
    value = F.when(F.col("__xm"), F.col("__xt")).otherwise(F.lit(m.transform.get("default")).cast(StringType()))
    return j.withColumn(m.target_field, value).drop("__xk", "__xs", "__xt", "__xm")
