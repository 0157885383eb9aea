"""A target that grows by what each load changes, delta loads and key recovery, on small built rows and the estate tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators import audit as A
from tidemark.operators import protect as P
from tidemark.operators import target as T
from tidemark.operators.mapping import apply_mappings, mappings_for
from tidemark.plans import delta_jobs
from tidemark.plans import protection_jobs as PJ
from tidemark.session import new_run_dir
from tidemark.sources import bronze as B
from tidemark.sources.snapshots import published_versions, stored_bytes

KEYS = P.KeyRing(data_key=b"d" * 32, index_key=b"i" * 32, master_key=b"m" * 32)


def _lines(spark, low, high, text, batch=1):
    return spark.range(low, high).select(
        F.concat(F.lit("S"), "id").alias("number"), F.concat(F.lit(text), F.sha2(F.col("id").cast("string"), 256)).alias("name"), "id",
        F.lit(f"{text}-{low}").alias("idempotency_key"), F.lit(batch).alias("batch"))


def _held(frame):
    return {r["number"]: r["name"][:3] for r in frame.collect()}


def test_a_small_load_writes_little_and_reads_back_whole(spark):
    target = T.Target(spark, tempfile.mkdtemp(prefix="target-"), "number", ["number"], ["number", "name"])
    for low, high, text in (0, 20_000, "one"), (19_900, 20_100, "two"), (20_050, 20_060, "thr"):
        target.submit(_lines(spark, low, high, text), "batch", ["id"])
    loads = published_versions(spark, target.path)
    sizes = [stored_bytes(spark, f"{target.path}/state/v={v}") for v in loads]
    assert sizes[1] < 0.03 * sizes[0] and not published_versions(spark, f"{target.path}/compacted")
    want = {f"S{i}": "thr" if 20_050 <= i < 20_060 else "two" if i >= 19_900 else "one" for i in range(20_100)}
    assert _held(target.state()) == want and target.state().count() == len(want)
    written = target.written_by("two-19900").groupBy("created").count().collect()
    assert {r["created"]: r["count"] for r in written} == {True: 100, False: 100}
    assert target.written_by("never") is None

    target.submit(_lines(spark, 5_000, 15_000, "big"), "batch", ["id"])
    assert len(published_versions(spark, f"{target.path}/compacted")) == 1
    want |= {f"S{i}": "big" for i in range(5_000, 15_000)}
    assert _held(target.state()) == want
    # A used key changes nothing, and earlier loads are still told apart.
    target.submit(_lines(spark, 5_000, 15_000, "big").withColumn("name", F.lit("other")), "batch", ["id"])
    assert _held(target.state()) == want and target.written_by("two-19900").where("created").count() == 100
    target.submit(_lines(spark, 1, 3, "end"), "batch", ["id"])
    assert _held(target.state()) == want | {"S1": "end", "S2": "end"}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_delta_load_equals_row_by_row_upserts(spark, request, folder):
    root = request.getfixturevalue(folder)
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet") for t in ("ap_suppliers", "ap_suppliers_next", "field_mappings", "xref_values")}
    contents = []
    for name in "ap_suppliers", "ap_suppliers_next":
        rows = {}
        for r in tables[name].drop("extracted_at").collect():
            rows.setdefault(r["vendor_id"], set()).add(tuple(r))
        contents.append(rows)
    changed = {v for v, rows in contents[1].items() if contents[0].get(v) != rows}

    def gold(name):
        mapped = apply_mappings(tables[name], mappings_for(tables["field_mappings"], "suppliers"), tables["xref_values"], tuple(delta_jobs.ORDER))
        rows = [r for r in mapped.collect() if r["SupplierNumber"] and r["SupplierName"] and r["TaxId"]]
        return sorted(rows, key=lambda r: (r["last_update_date"], r["extracted_at"], r["vendor_id"]))

    before = {r["SupplierNumber"] for r in gold("ap_suppliers")}
    want = {}
    for r in gold("ap_suppliers_next"):
        if r["vendor_id"] in changed:
            number = r["SupplierNumber"]
            want[number] = (number, "updated" if number in before else "created", *(r[f] for f in delta_jobs.GOLD_FIELDS[1:]))
    path = new_run_dir(spark, "target")
    for _ in range(2):
        got = delta_jobs.supplier_delta_load(spark, root, KEYS, path).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want.values(), key=str) and want


def test_recovery_needs_each_column_key(spark, odd):
    suppliers = spark.read.parquet(f"{odd}/ap_suppliers.parquet").select("vendor_id", "iban", "phone", "tax_id")
    columns = ["iban", "phone", "tax_id"]
    deks = spark.createDataFrame([(c, c.encode().ljust(32, b"k")) for c in columns], "domain string, dek binary")
    base = new_run_dir(spark, "own-keys")
    version = B.write_bronze(spark, base, "ap_suppliers", P.encrypt_by_own_keys(suppliers, deks, columns), key_version="v1")
    path = new_run_dir(spark, "wrapped")
    # The wrapped key of phone is cut short on purpose, and that of iban is left out.
    P.wrap_keys(deks.where("domain <> 'iban'"), KEYS.master_key, "v1").withColumn(
        "wrapped", F.expr("if(domain = 'phone', substring(wrapped, 1, 40), wrapped)")).write.parquet(path)
    report = {r["column_name"]: tuple(r)[1:] for r in PJ.recovery_drill(spark, base, version, spark.read.parquet(path), KEYS, columns).collect()}
    held = {c: suppliers.where(F.col(c).isNotNull()).count() for c in columns}
    assert report == {"iban": ("missing", held["iban"], 0), "phone": ("damaged", held["phone"], 0), "tax_id": ("ok", held["tax_id"], held["tax_id"])}
    with pytest.raises(Exception, match="no data key for column phone"):
        P.encrypt_by_own_keys(suppliers, deks.where("domain <> 'phone'"), columns).collect()


@pytest.mark.parametrize("span", [1, 7, 1 << 16])
def test_segments_of_any_length_verify_like_whole_chains(spark, odd, span):
    log = spark.read.parquet(f"{odd}/audit_log.parquet")
    segments = A.chain_segments(log, span)
    middle = log.agg(F.percentile_approx("entry_id", 0.5)).first()[0]
    early = A.join_segments(segments.where(F.col("last_entry_id") <= middle))
    joined = A.join_segments(early.unionByName(segments.where(F.col("last_entry_id") > middle)))
    got = {r["workspace_id"]: (r["entries"], r["first_broken"] if r["first_prev"] == A.GENESIS else r["first_entry_id"]) for r in joined.collect()}
    assert got == {r["workspace_id"]: (r["entries"], r["first_broken_entry_id"]) for r in A.verify_chains(log).collect()}
