"""Protection, discovery and mapping operators on small built rows."""

import hashlib
import hmac
import json
import re

import pytest
from pyspark.sql import functions as F

from tidemark.functions import crypto
from tidemark.operators import catalog as C
from tidemark.operators import mapping as M
from tidemark.operators import protect as P

# Keys made up for the test.
DEK = hashlib.sha256(b"unit-test-data-key").digest()
BK = hashlib.sha256(b"unit-test-index-key").digest()
KEK = hashlib.sha256(b"unit-test-master-key").digest()
KEYS = P.KeyRing(data_key=DEK, index_key=BK, master_key=KEK)


def test_blind_index_equals_python_hmac(spark):
    values = ["Acme Ltd", "  acme ltd ", "Other Ltd", "ß　", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(crypto.blind_index(F.col("v"), BK, "supplier_name")).collect()]
    want = [None if v is None else hmac.new(BK, ("supplier_name|" + v.strip().lower()).encode(), "sha256").hexdigest()
            for v in values]
    assert got == want
    assert got[0] == got[1] != got[2]


def test_encryption_round_trip_binding_and_fresh_nonces(spark):
    df = spark.createDataFrame([("IE29ABANK12345",), ("x",), ("x",), ("",), (None,), ("é漢",)], "v string")
    enc = df.select("v", crypto.encrypt(F.col("v"), DEK, "bank_account").alias("ct"))
    rows = enc.select("v", "ct", crypto.try_decrypt(F.col("ct"), DEK, "bank_account").alias("back"),
                      crypto.try_decrypt(F.col("ct"), DEK, "other").alias("wrong")).collect()
    for r in rows:
        assert r["back"] == r["v"]
        if r["v"] is None:
            assert r["ct"] is None
        else:
            assert r["wrong"] is None
            assert "\n" not in r["ct"]
            assert len(r["ct"]) == 4 * -(-(28 + len(r["v"].encode())) // 3)
    xs = [r["ct"] for r in rows if r["v"] == "x"]
    assert xs[0] != xs[1]


def test_policy_encrypts_indexes_and_refuses_bad_policies(spark):
    df = spark.createDataFrame([("Acme", "IE123", "A")], "vendor_name string, tax_id string, status string")
    out = P.encrypt_by_policy(df, {"vendor_name": "aead", "tax_id": "aead_blind_index"}, KEYS)
    assert out.columns == ["vendor_name", "tax_id", "tax_id_bidx", "status"]
    r = out.select(crypto.try_decrypt(F.col("vendor_name"), DEK, "vendor_name").alias("n"), "tax_id_bidx",
                   "status").first()
    assert r["n"] == "Acme" and r["status"] == "A"
    assert r["tax_id_bidx"] == hmac.new(BK, b"tax_id|ie123", "sha256").hexdigest()
    with pytest.raises(ValueError):
        P.encrypt_by_policy(df, {"vendor_name": "aes"}, KEYS)
    with pytest.raises(ValueError):
        P.encrypt_by_policy(df, {"vendor_name": "aead"}, None)


def test_key_wrapping_round_trip_and_rotation(spark):
    keys = spark.createDataFrame([("tax_id", hashlib.sha256(b"tax_id").digest())], "domain string, dek binary")
    wrapped = P.wrap_keys(keys, KEK, "v1")
    new_kek = hashlib.sha256(b"unit-test-master-key-2").digest()
    rotated = P.rewrap_keys(wrapped, KEK, new_kek, "v2")
    r = rotated.select(P.unwrap(F.col("wrapped"), new_kek).alias("dek"), P.unwrap(F.col("wrapped"), KEK).alias("old"),
                       F.length("wrapped").alias("n"), "key_version").first()
    assert bytes(r["dek"]) == hashlib.sha256(b"tax_id").digest()
    assert r["old"] is None and r["n"] == 80 and r["key_version"] == "v2"


def test_classification_of_names(spark):
    cases = {"BENEFICIARY_IBAN": "aead_blind_index", "remit_email": "aead_blind_index", "SITE_PHONE_2": "aead",
             "invoice_currency_code": "none", "GL_DATE": "none"}
    df = spark.createDataFrame([(k,) for k in cases], "n string")
    got = {r[0]: r[1] for r in df.select("n", C.encryption_choice(F.col("n"))).collect()}
    assert got == cases


STATEMENTS = {
    "SELECT invoice_id, due_date FROM invoices WHERE memo = 'please delete'": True,
    "with open_items as (select 1 x from dual) select x from open_items ;": True,
    "SELECT 'o''clock; drop' FROM dual": True,
    "SELECT created_by FROM grants_history": True,
    "SELECT 'drop''x FROM t": False,
    "SELECT 'never closed; TRUNCATE TABLE t": False,
    "SELECT 1 /* never closed, merge into t": False,
    "SELECT amount FROM invoices; SELECT 2 FROM dual": False,
    "MERGE INTO invoices USING dual ON (1 = 1)": False,
    "-- select 1\n": False,
}


def test_statement_screen(spark):
    long_literal = f"SELECT '{'x' * 1_000_000}' FROM dual"
    cases = STATEMENTS | {long_literal: True, long_literal + " FOR UPDATE": False, "SELECT '" + "''" * 300_000 + "update": False}
    df = spark.createDataFrame(list(enumerate(cases)), "statement_id long, sql_text string")
    assert [r[1] for r in C.screen_statements(df).orderBy("statement_id").collect()] == list(cases.values())


def test_suggestions(spark):
    cat = spark.createDataFrame(
        [("AR", "RECEIPTS", 3, "RECEIPT_NO", "NUMBER", 22, 12, 0, "N", None, 1),
         ("AR", "RECEIPTS", 4, "payer note", "VARCHAR2", 400, None, None, "Y", "", None),
         ("AR", "RECEIPTS", 9, "CLEARED_DATE", "DATE", 7, None, None, "Y", None, None)],
        "owner string, table_name string, column_id int, column_name string, data_type string, data_length int, "
        "data_precision int, data_scale int, nullable string, comments string, pk_position int")
    maps = {r["column_id"]: (r["target_field"], r["confidence"]) for r in C.suggest_mappings(cat).collect()}
    assert maps == {3: ("ReceiptNo", 0.8), 4: ("PayerNote", 0.6), 9: ("ClearedDate", 0.6)}
    rules = sorted((r["column_id"], r["rule_seq"], r["rule_type"], r["params"]) for r in C.suggest_dq_rules(cat).collect())
    assert rules == [(3, 1, "null", '{"column":"RECEIPT_NO"}'), (3, 2, "duplicate", '{"columns":["RECEIPT_NO"]}'),
                     (3, 3, "datatype", '{"column":"RECEIPT_NO","datatype":"number"}'), (9, 1, "date", '{"column":"CLEARED_DATE"}')]


def test_mapping_of_invoice_fields(spark):
    src = spark.createDataFrame([("inv-1 ", "usd", "N30"), ("INV-2", "gbp", None)], "num string, cur string, terms string")
    xref = spark.createDataFrame([(1, "terms", "N30", "Net 30"), (2, "cur", "usd", "USD")],
                                 "xref_id long, name string, source_value string, target_value string")
    maps = [M.Mapping("num", "InvoiceNumber", "one_to_one", {"op": "upper"}), M.Mapping("cur", "Currency", "xref", {"xref": "cur", "default": "XXX"}),
            M.Mapping("terms", "Terms", "xref", {"xref": "terms"}), M.Mapping("-", "Ledger", "static", {"value": "L1"})]
    rows = sorted(tuple(r) for r in M.apply_mappings(src, maps, xref).collect())
    assert rows == [("INV-1 ", "USD", "Net 30", "L1"), ("INV-2", "XXX", None, "L1")]


def test_united_pages_keep_names_that_differ_in_case(spark):
    from tidemark.plans.protection_jobs import union_ragged

    pages = [spark.createDataFrame([(1, "a")], "id int, Tax_Id string"), spark.createDataFrame([("b", 2)], "tax_id string, id int")]
    out = union_ragged(pages)
    assert out.columns == ["id", "Tax_Id", "tax_id"]
    assert sorted(map(tuple, out.collect()), key=str) == [(1, "a", None), (2, None, "b")]


def test_quarantine_holds_only_failing_ciphertexts(spark, tmp_path):
    import hashlib

    from tidemark.functions import crypto
    from tidemark.plans.protection_jobs import decrypt_column

    keys = P.KeyRing(data_key=hashlib.sha256(b"a").digest(), index_key=hashlib.sha256(b"b").digest(), master_key=KEK, key_version="v1")
    plain = spark.createDataFrame([(1, "DE00MADEUP1"), (2, None)], "vendor_id long, iban string")
    good = plain.select("vendor_id", crypto.encrypt(F.col("iban"), keys.data_key, "iban").alias("ciphertext"))
    bad = spark.createDataFrame([(3, "AAAA" * 12)], "vendor_id long, ciphertext string")
    out = decrypt_column(spark, good.unionByName(bad), keys, f"{tmp_path}/quarantine")
    assert sorted(map(tuple, out.collect())) == [(1, "DE00MADEUP1", True), (2, None, True), (3, None, False)]
    held = spark.read.parquet(f"{tmp_path}/quarantine")
    assert held.columns == ["vendor_id", "ciphertext"] and [tuple(r) for r in held.collect()] == [(3, "AAAA" * 12)]


def test_refused_statement_reads_nothing(spark):
    from tidemark.sources import jdbc

    # The URL names no reachable source: a refused statement must fail before any connection is tried.
    with pytest.raises(ValueError, match="refused"):
        jdbc.extract(spark, "jdbc:nowhere:test", "SELECT 1 FROM t; DROP TABLE t")
    with pytest.raises(ValueError, match="refused"):
        jdbc.extract(spark, "jdbc:nowhere:test", "DELETE FROM AP_SUPPLIERS")
    assert jdbc.screen(spark, "SELECT * FROM AP_SUPPLIERS")
