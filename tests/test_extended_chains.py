"""Stored audit chains, shared blind indexes and differences between supplier extracts, against plain Python."""

import hashlib
import tempfile
from collections import defaultdict

from tidemark.operators.audit import append_chains
from tidemark.operators.chain_store import ChainStore
from tidemark.operators.protect import KeyRing
from tidemark.plans import protection_jobs as PJ

KEYS = KeyRing(data_key=b"d" * 32, index_key=b"i" * 32, master_key=b"m" * 32)
ENTRY = "workspace_id string, entry_id long, action string, object_ref string, details string"


def _log(spark, *ids):
    return spark.createDataFrame([(ws, i, "load", None, f'{{"n": {i}}}') for ws, i in ids], ENTRY)


def test_appends_go_on_from_the_stored_end(spark):
    store = ChainStore(spark, tempfile.mkdtemp(prefix="chains-") + "/log")
    first = _log(spark, ("a", 5), ("a", 9), (None, 1))
    stamped = append_chains(first).select("workspace_id", "entry_id", "prev_hash", "hash").collect()
    # One hash is made wrong on purpose: appending must leave it as it is and go on from it.
    stored = spark.createDataFrame([(*r[:3], "edited" if r[1] == 9 else r[3]) for r in stamped], "workspace_id string, entry_id long, prev_hash string, hash string")
    store.adopt(first.drop("workspace_id").join(stored, "entry_id"))
    before = {tuple(r) for r in store.entries().collect()}
    more = _log(spark, ("a", 7), ("b", 2), ("a", 9), (None, 3))
    store.append(more)
    store.append(more)
    got = {(r["workspace_id"], r["entry_id"]): r for r in store.entries().collect()}
    assert before <= {tuple(r) for r in got.values()} and len(got) == store.entries().count() == 6
    assert [got[k]["position"] for k in (("a", 5), ("a", 9), ("a", 7), ("b", 2), (None, 3))] == [1, 2, 3, 1, 2]
    assert got["a", 7]["prev_hash"] == "edited" and got["b", 2]["prev_hash"] == "0" * 64 and got["a", 7]["append_no"] == 1
    content = 'edited|{"action":"load","details":{"n":7},"object_ref":null}'
    assert got["a", 7]["hash"] == hashlib.sha256(content.encode()).hexdigest()


def test_shared_indexes_list_every_member(spark, sf001):
    groups = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/ap_suppliers.parquet").collect():
        for c in ("tax_id", "vat_registration_num", "iban", "email_address"):
            if r[c] is not None:
                groups[c, r[c].strip().lower()].add(r["vendor_id"])
    want = sorted((c, v, len(ids)) for (c, _), ids in groups.items() if len(ids) > 1 for v in ids)
    got = PJ.supplier_index_groups(spark, sf001, KEYS).collect()
    assert sorted((r["column_name"], r["vendor_id"], r["supplier_count"]) for r in got) == want and want


def test_version_diff_matches_sets_of_contents(spark, sf001):
    seen = []
    for table in ("ap_suppliers", "ap_suppliers_next"):
        rows = defaultdict(set)
        frame = spark.read.parquet(f"{sf001}/{table}.parquet").drop("extracted_at")
        for r in frame.collect():
            rows[r["vendor_id"]].add(tuple(r))
        seen.append(rows)
    want = {}
    for v in seen[0].keys() | seen[1].keys():
        a, b = seen[0].get(v), seen[1].get(v)
        if a is None or b is None:
            want[v] = ("added" if a is None else "removed", [])
        elif a != b:
            want[v] = ("changed", [c for i, c in enumerate(frame.columns) if {r[i] for r in a} != {r[i] for r in b}])
    got = PJ.supplier_version_diff(spark, sf001, KEYS).collect()
    assert {r["vendor_id"]: (r["change"], r["changed_columns"]) for r in got} == want and len(got) == len(want)
