"""Comparing Spark results with plain SQL over the same tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

ESTATE_TABLES = [
    "ap_suppliers", "ap_invoices", "target_records", "load_submissions", "audit_log", "column_catalog",
    "extract_statements", "dq_rules", "field_mappings", "xref_values", "load_batches", "dq_results",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ESTATE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in result: {sorted(gs - ws, key=repr)[:5]}; "
            f"only expected: {sorted(ws - gs, key=repr)[:5]}"
        )
