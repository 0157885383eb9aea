"""Jobs without a SQL statement of their result, compared with Python models over the whole tables (regular
and odd copies)."""

import datetime as dt
import json
import os
import re

import duckdb
import pytest

from comparison import data_root
from tidemark.plans import discovery, mapping_jobs, protection_jobs

FOLDERS = ["sf0.001", "odd"]


def rows(root, table, cols):
    return duckdb.sql(f"SELECT {cols} FROM '{root}/{table}.parquet'").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_string_ops_on_supplier_names(spark, folder):
    root = os.path.join(data_root(), folder)
    got = sorted((tuple(r) for r in mapping_jobs.map_string_ops(spark, root).collect()), key=repr)
    names = {r[0] for r in rows(root, "ap_suppliers", "vendor_name")}
    want = sorted(((n, None if n is None else n.strip(), None if n is None else n.upper(),
                    None if n is None else n.lower()) for n in names), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_index_cardinality(spark, folder):
    root = os.path.join(data_root(), folder)
    got = {r[0]: tuple(r[1:]) for r in protection_jobs.blind_index_cardinality_check(spark, root).collect()}
    assert set(got) == {"tax_id", "vat_registration_num", "iban", "email_address"}
    for c, (non_null, distinct, top) in got.items():
        vals = [r[0].strip().lower() for r in rows(root, "ap_suppliers", c) if r[0] is not None]
        counts = {}
        for v in vals:
            counts[v] = counts.get(v, 0) + 1
        assert (non_null, distinct, top) == (len(vals), len(counts), max(counts.values(), default=0))
