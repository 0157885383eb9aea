"""Target loads, reconciliation, audit chains and connected components on small built rows."""

import hashlib
import json
import tempfile

from pyspark.sql import functions as F

from tidemark.operators import audit as A
from tidemark.operators import reconcile as R
from tidemark.operators import target as T
from tidemark.operators.connected import connected_components

LINE_SCHEMA = ("submission_line_id long, batch_id long, idempotency_key string, line_no int, "
               "SupplierName string, TaxId string")


def _target(spark, required=("SupplierName", "TaxId")):
    return T.Target(spark, tempfile.mkdtemp(prefix="target-"), "SupplierName", list(required),
                    ["SupplierName", "TaxId", "submission_line_id"])


ORDER = ["line_no", "submission_line_id"]


def _held(target):
    return {r["SupplierName"]: (r["TaxId"], r["submission_line_id"]) for r in target.state().collect()}


def test_three_batches_of_one_load(spark):
    """Batch 11 repeats the key of batch 10 and changes nothing; within and across batches the later line wins."""
    t = _target(spark)
    lines = spark.createDataFrame([
        (1, 10, "mon", 2, "Nordwind", "N-2"), (2, 10, "mon", 1, "Nordwind", "N-1"), (3, 10, "mon", 3, "", "N-3"),
        (4, 11, "mon", 1, "Nordwind", "N-4"), (5, 12, "tue", 1, "Suedlicht", "S-1"), (6, 12, "tue", 2, None, None)], LINE_SCHEMA)
    receipts = {r["batch_id"]: (r["accepted"], r["rejected"], r["replayed"]) for r in t.submit(lines, "batch_id", ORDER).collect()}
    assert receipts == {10: (2, 1, False), 11: (2, 1, True), 12: (1, 1, False)}
    assert _held(t) == {"Nordwind": ("N-2", 1), "Suedlicht": ("S-1", 5)}
    assert sorted(r["submission_line_id"] for r in t.rejects().collect()) == [3, 6]


def test_trial_of_a_load_uses_up_no_key(spark):
    t = _target(spark)
    t.submit(spark.createDataFrame([(1, 1, "a", 1, "Nordwind", "N-1")], LINE_SCHEMA), "batch_id", ORDER).count()
    part = spark.createDataFrame([(2, 2, "b", 1, "Nordwind", "N-9")], LINE_SCHEMA)
    assert {r["TaxId"] for r in t.state_with(part, "batch_id", ORDER).collect()} == {"N-9"}
    assert _held(t) == {"Nordwind": ("N-1", 1)}
    whole = part.unionByName(spark.createDataFrame([(3, 2, "b", 2, "Ostsee", "O-1")], LINE_SCHEMA))
    assert t.submit(whole, "batch_id", ORDER).first()["replayed"] is False
    assert _held(t) == {"Nordwind": ("N-9", 2), "Ostsee": ("O-1", 3)}


def test_reconciliation_counts(spark):
    def rows(keys):
        return spark.createDataFrame([("ledger", k) for k in keys], "object_name string, record_key string")

    found = R.classify_keys(rows(["7", "8", "9", "10"]), rows(["8", "9", "10", "11"]))
    summary = R.summarize(found, ["ledger"]).first()
    assert (summary["loaded_count"], summary["missing_count"], summary["status"]) == (3, 1, "partial")
    assert {r["record_key"] for r in R.samples(found, 50).collect()} == {"7", "11"}


def _canonical(action, ref, details):
    d = {} if not details else json.loads(details)
    return json.dumps({"action": action, "details": d, "object_ref": ref}, sort_keys=True, separators=(",", ":"),
                      ensure_ascii=True)


def test_audit_append_and_verify_detect_edits(spark):
    entries = spark.createDataFrame(
        [("c", 1, "extract", "suppliers", '{"rows": 2, "note": "é", "big": 10000000.0}'), ("c", 2, "dq", "suppliers", None),
         ("d", 5, "load", None, "{}")],
        "workspace_id string, entry_id long, action string, object_ref string, details string")
    stamped = A.append_chains(entries).join(entries, ["workspace_id", "entry_id"])
    rows = {r["entry_id"]: r for r in stamped.collect()}
    h1 = hashlib.sha256(("0" * 64 + "|" + _canonical("extract", "suppliers", rows[1]["details"])).encode()).hexdigest()
    assert rows[1]["hash"] == h1 and rows[2]["prev_hash"] == h1
    assert '"big":10000000.0' in rows[1]["canonical"] and "\\u00e9" in rows[1]["canonical"]
    ok = {r["workspace_id"]: (r["valid"], r["first_broken_entry_id"]) for r in A.verify_chains(stamped).collect()}
    assert ok == {"c": (True, None), "d": (True, None)}
    edited = stamped.withColumn("details", F.when(F.col("entry_id") == 1, F.lit('{"rows": 999}')).otherwise(F.col("details")))
    bad = {r["workspace_id"]: (r["valid"], r["first_broken_entry_id"]) for r in A.verify_chains(edited).collect()}
    assert bad["c"] == (False, 1) and bad["d"] == (True, None)
    deleted = stamped.where(F.col("entry_id") != 1)
    assert A.verify_chains(deleted).where("workspace_id = 'c'").first()["first_broken_entry_id"] == 2
    cut_tail = stamped.where(F.col("entry_id") != 2)
    assert A.verify_chains(cut_tail).where("workspace_id = 'c'").first()["valid"]


def test_previous_in_sequence_across_small_buckets(spark):
    rows = [("g", i * 3, f"v{i}") for i in range(30)] + [("h", 1, "w")]
    df = spark.createDataFrame(rows, "g string, o long, v string")
    got = {(r["g"], r["o"]): r["p"] for r in A.with_previous(df, "g", "o", "v", "p", bucket=4).collect()}
    want = {("g", i * 3): (f"v{i-1}" if i else None) for i in range(30)}
    want[("h", 1)] = None
    assert got == want


def test_connected_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("explode(array(id, id + 1)) as node", "id as link").where("node <> 150")
    got = {r["node"]: r["component"] for r in connected_components(chain).collect()}
    assert got == {n: 0 if n < 150 else 151 for n in range(301) if n != 150}


def test_connected_components_match_union_find(spark):
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (5, "e"), (6, "e"), (7, "f"), (8, "z")]
    df = spark.createDataFrame(edges + [(1, None)], "node long, link string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_link = {}
    for n, l in edges:
        by_link.setdefault(l, []).append(n)
        find(n)
    for ns in by_link.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            parent[max(a, b)] = min(a, b)
    assert got == {n: find(n) for n in parent}
