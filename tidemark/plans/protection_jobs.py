"""Protection and snapshot jobs over the supplier and invoice extracts.

Jobs that encrypt or index take a :class:`~tidemark.operators.protect.KeyRing`; keys come from the caller's key
store and are never written. Outputs go to the session's workspace (see :mod:`tidemark.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import crypto
from tidemark.operators import catalog as C
from tidemark.operators import mapping as M
from tidemark.operators import protect as P
from tidemark.operators.connected import connected_components
from tidemark.session import new_run_dir, workspace_dir
from tidemark.sources import bronze as B
from tidemark.sources.estate import read_table
from tidemark.sources.snapshots import replace_dataset, version_path, write_version

# Encryption policy of the supplier extract: personal data is encrypted, match keys also get blind indexes.
SUPPLIER_POLICY = {
    "vendor_name": "aead", "vendor_name_alt": "aead", "phone": "aead", "address_line1": "aead",
    "tax_id": "aead_blind_index", "vat_registration_num": "aead_blind_index", "iban": "aead_blind_index",
    "email_address": "aead_blind_index",
}


def encrypt_column(spark: SparkSession, root: str, keys: P.KeyRing) -> DataFrame:
    """Supplier bank accounts encrypted under the data key, bound to the column name 'iban'."""
    sup = read_table(spark, root, "ap_suppliers")
    return sup.select("vendor_id", "iban", crypto.encrypt(F.col("iban"), keys.data_key, "iban").alias("ciphertext"))


def decrypt_column(spark: SparkSession, protected: DataFrame, keys: P.KeyRing, quarantine: str | None = None) -> DataFrame:
    """Decrypt (vendor_id, ciphertext) rows of the 'iban' column; rows failing authentication are written to
    a quarantine folder, as they came, and kept with ok false and a NULL value. Decrypted values are only returned,
    never written. Returns (vendor_id, iban, ok)."""
    checked = P.decrypt_or_quarantine(protected.withColumn("iban_ct", F.col("ciphertext")), "iban_ct",
                                      keys.data_key, "iban")
    failing = checked.where(~F.col("ok")).select("vendor_id", "ciphertext")
    failing.write.mode("errorifexists").parquet(quarantine or new_run_dir(spark, "quarantine"))
    return checked.select("vendor_id", F.col("iban_ct").alias("iban"), "ok")


def blind_index(spark: SparkSession, root: str, keys: P.KeyRing) -> DataFrame:
    """Blind index of every distinct supplier tax id (domain 'tax_id')."""
    ids = read_table(spark, root, "ap_suppliers").select("tax_id").where(F.col("tax_id").isNotNull()).distinct()
    return ids.select("tax_id", crypto.blind_index(F.col("tax_id"), keys.index_key, "tax_id").alias("tax_id_bidx"))


def encrypt_by_policy(spark: SparkSession, root: str, keys: P.KeyRing) -> DataFrame:
    """Supplier rows under the policy vendor_name aead, tax_id aead_blind_index, country none."""
    sup = read_table(spark, root, "ap_suppliers").select("vendor_id", "vendor_name", "tax_id", "country")
    return P.encrypt_by_policy(sup, {"vendor_name": "aead", "tax_id": "aead_blind_index", "country": "none"}, keys)


def blind_index_columns(spark: SparkSession, df: DataFrame) -> list[str]:
    """Columns of df that discovery classifies as match keys (aead_blind_index), in df order."""
    names = spark.createDataFrame([(c,) for c in df.columns], "column_name string")
    marked = {r[0] for r in names.where(C.encryption_choice(F.col("column_name")) == "aead_blind_index").collect()}
    return [c for c in df.columns if c in marked]


def blind_index_cardinality_check(spark: SparkSession, root: str) -> DataFrame:
    """Cardinality of each supplier column chosen for a blind index, as its index would reveal it."""
    sup = read_table(spark, root, "ap_suppliers")
    return P.index_cardinality(sup, blind_index_columns(spark, sup))


def supplier_dedup_clusters(spark: SparkSession, root: str, keys: P.KeyRing) -> DataFrame:
    """Suppliers linked, directly or through others, by a shared tax id, bank account or email blind index.

    Each (vendor, index) pair is an edge of a bipartite graph; clusters are its connected components,
    labelled by their smallest vendor_id. Only suppliers in clusters of two or more are returned.
    """
    sup = read_table(spark, root, "ap_suppliers")
    idx = F.array(*[
        F.when(F.col(c).isNotNull(), F.concat(F.lit(c + ":"), crypto.blind_index(F.col(c), keys.index_key, c)))
        for c in ("tax_id", "iban", "email_address")
    ])
    edges = sup.select(F.col("vendor_id").alias("node"), F.explode(idx).alias("link")).where(F.col("link").isNotNull())
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("vendor_id"), F.col("component").alias("cluster_id"), "cluster_size")


def supplier_index_groups(spark: SparkSession, root: str, keys: P.KeyRing) -> DataFrame:
    """All members of every blind index that two or more suppliers share, with their number; nothing is decrypted."""
    sup = read_table(spark, root, "ap_suppliers").where("vendor_id is not null")
    columns = [c for c, choice in SUPPLIER_POLICY.items() if choice == "aead_blind_index"]
    indexes = F.array(*(F.struct(F.lit(c).alias("column_name"), crypto.blind_index(F.col(c), keys.index_key, c).alias("blind_index")) for c in columns))
    members = sup.select("vendor_id", F.inline(indexes)).where("blind_index is not null").distinct()
    shared = members.groupBy("column_name", "blind_index").agg(F.count(F.lit(1)).alias("supplier_count")).where("supplier_count > 1")
    return members.join(shared, ["column_name", "blind_index"]).select("column_name", "blind_index", "vendor_id", "supplier_count")


def supplier_version_diff(spark: SparkSession, root: str, keys: P.KeyRing, snapshots: list[tuple[str, str]] | None = None) -> DataFrame:
    """Suppliers added, removed or changed between two extracts, each kept as an encrypted snapshot.

    Plaintexts are compared, since equal values have different ciphertexts; they are never written. The time of
    extraction is no content. changed_columns lists the columns whose sets of values differ, in table order.
    `snapshots` names two written ones as (base, version); without it both extracts are written first.
    """
    sides = []
    for number, (base, version) in enumerate(snapshots or supplier_snapshots(spark, root, keys)):
        plain = P.decrypt_by_policy(B.read_bronze(spark, base, version), SUPPLIER_POLICY, keys)
        sides.append(plain.drop("extracted_at", *(c for c in plain.columns if c.endswith("_bidx"))).withColumns(
            {"in_first": F.lit(number == 0), "in_second": F.lit(number == 1)}))
    columns = [c for c in sides[0].columns if c not in ("vendor_id", "in_first", "in_second")]
    where = [F.max("in_first").alias("in_first"), F.max("in_second").alias("in_second")]
    contents = sides[0].unionByName(sides[1]).groupBy("vendor_id", *columns).agg(*where)
    differs = F.col("in_first") != F.col("in_second")
    changes = contents.groupBy("vendor_id").agg(*where, F.max(differs).alias("differs")).where("differs").select(
        "vendor_id", F.when(~F.col("in_second"), "removed").when(~F.col("in_first"), "added").otherwise("changed").alias("change"))
    values = F.array(*(F.struct(F.lit(i).alias("at"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)))
    per_column = contents.join(changes.where("change = 'changed'").select("vendor_id"), "vendor_id", "left_semi").select(
        "vendor_id", "in_first", "in_second", F.inline(values)).groupBy("vendor_id", "at", "value").agg(*where).where(differs)
    names = F.array(*map(F.lit, columns))
    listed = per_column.groupBy("vendor_id").agg(F.array_sort(F.collect_set("at")).alias("at")).select(
        "vendor_id", F.transform("at", lambda i: F.get(names, i)).alias("changed_columns"))
    return changes.join(listed, "vendor_id", "left").select(
        "vendor_id", "change", F.coalesce("changed_columns", F.array().cast("array<string>")).alias("changed_columns"))


def wrap_keys(spark: SparkSession, data_keys: DataFrame, keys: P.KeyRing) -> DataFrame:
    """Wrap (domain, dek) data keys under the master key and publish the wrapped-key table.

    Returns the stored rows (domain, key_version, wrapped) with ``unwrap_ok``: unwrapping the stored text
    with the master key gives back the data key. Plain keys are never written.
    """
    base = f"{workspace_dir(spark)}/keys"
    v = write_version(spark, base, P.wrap_keys(data_keys, keys.master_key, keys.key_version).coalesce(1))
    stored = spark.read.parquet(version_path(base, v))
    check = stored.join(data_keys, "domain", "left")
    return check.select("domain", "key_version", "wrapped",
                        F.coalesce(P.unwrap(F.col("wrapped"), keys.master_key) == F.col("dek"), F.lit(False))
                        .alias("unwrap_ok"))


def rotate_keys(spark: SparkSession, wrapped: DataFrame, old: P.KeyRing, new: P.KeyRing) -> DataFrame:
    """Re-wrap stored data keys under a new master key and publish them as one new version of the key table.

    Returns (domain, key_version, wrapped, unwrap_ok, old_key_fails): the new text unwraps under the new
    master key to the same data key, and no longer under the old one. Data files are not touched.
    """
    base = f"{workspace_dir(spark)}/keys"
    rotated = P.rewrap_keys(wrapped.select("domain", "wrapped"), old.master_key, new.master_key, new.key_version)
    v = write_version(spark, base, rotated.coalesce(1))
    stored = spark.read.parquet(version_path(base, v))
    before = wrapped.select("domain", P.unwrap(F.col("wrapped"), old.master_key).alias("__dek"))
    j = stored.join(before, "domain", "left")
    return j.select(
        "domain", "key_version", "wrapped",
        F.coalesce(P.unwrap(F.col("wrapped"), new.master_key) == F.col("__dek"), F.lit(False)).alias("unwrap_ok"),
        P.unwrap(F.col("wrapped"), old.master_key).isNull().alias("old_key_fails"),
    )


def supplier_snapshots(spark: SparkSession, root: str, keys: P.KeyRing) -> list[tuple[str, str]]:
    """Encrypted snapshots of the first and the next supplier extract, as (base, version) each."""
    return [supplier_bronze(spark, root, keys, table=table) for table in ("ap_suppliers", "ap_suppliers_next")]


def supplier_bronze(spark: SparkSession, root: str, keys: P.KeyRing, version_id: str | None = None, table: str = "ap_suppliers") -> tuple[str, str]:
    """Encrypt a supplier extract by :data:`SUPPLIER_POLICY` and snapshot it; returns (base, version)."""
    protected = P.encrypt_by_policy(read_table(spark, root, table), SUPPLIER_POLICY, keys)
    base = f"{workspace_dir(spark)}/bronze/{table}"
    v = B.write_bronze(spark, base, table, protected, key_version=keys.key_version, version_id=version_id)
    return base, v


def supplier_extract_to_bronze(spark: SparkSession, root: str, keys: P.KeyRing) -> DataFrame:
    """Snapshot the protected supplier extract as a new Bronze version and read it back.

    Returns vendor_id, decrypted vendor_name and tax_id, the stored tax_id and email blind indexes, and the
    stored length of the vendor_name ciphertext.
    """
    base, v = supplier_bronze(spark, root, keys)
    snap = B.read_bronze(spark, base, v)
    return snap.select(
        "vendor_id",
        crypto.decrypt(F.col("vendor_name"), keys.data_key, "vendor_name").alias("vendor_name"),
        crypto.decrypt(F.col("tax_id"), keys.data_key, "tax_id").alias("tax_id"),
        "tax_id_bidx", "email_address_bidx",
        F.char_length("vendor_name").cast("int").alias("vendor_name_ct_len"),
    )


def supplier_gold(spark: SparkSession, root: str, keys: P.KeyRing, bronze_base: str, version: str,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Decrypt a supplier Bronze version and map it to the target supplier shape (not written)."""
    snap = B.read_bronze(spark, bronze_base, version)
    plain = P.decrypt_by_policy(snap, SUPPLIER_POLICY, keys)
    mappings = M.mappings_for(read_table(spark, root, "field_mappings"), "suppliers")
    return M.apply_mappings(plain, mappings, read_table(spark, root, "xref_values"), keep)


def gold_mapping_write(spark: SparkSession, root: str, keys: P.KeyRing) -> DataFrame:
    """Snapshot suppliers to Bronze, decrypt, map and publish the Gold supplier dataset, replacing earlier Gold."""
    base, v = supplier_bronze(spark, root, keys)
    gold = supplier_gold(spark, root, keys, base, v)
    return replace_dataset(spark, f"{workspace_dir(spark)}/gold/suppliers", gold)


REQUIRED_SUPPLIER_FIELDS = ["SupplierNumber", "SupplierName", "TaxId"]


def preload_check(spark: SparkSession, root: str, keys: P.KeyRing) -> DataFrame:
    """Predicted load rejects: Gold supplier rows whose required fields are NULL or '' (one aggregate)."""
    base, v = supplier_bronze(spark, root, keys)
    gold = supplier_gold(spark, root, keys, base, v)
    missing = [F.col(f).isNull() | (F.col(f) == "") for f in REQUIRED_SUPPLIER_FIELDS]
    any_missing = missing[0]
    for m in missing[1:]:
        any_missing = any_missing | m
    counts = gold.agg(F.count(F.lit(1)).alias("n"), F.count_if(any_missing).alias("rows_with_any"),
                      *[F.count_if(m).alias(f"f{i}") for i, m in enumerate(missing)])
    rows = [F.struct(F.lit(f).alias("target_field"), (F.col("n") - F.col(f"f{i}")).alias("passed"),
                     F.col(f"f{i}").alias("predicted_rejects"), F.col("rows_with_any"))
            for i, f in enumerate(REQUIRED_SUPPLIER_FIELDS)]
    return counts.select(F.inline(F.array(*rows)))


def invoice_extract_to_bronze(spark: SparkSession, root: str, version_id: str | None = None) -> DataFrame:
    """Snapshot every invoice row (nothing cleaned) as a Bronze version and return the published rows.

    Giving the id of an interrupted run resumes it without losing or repeating rows.
    """
    inv = read_table(spark, root, "ap_invoices")
    base = f"{workspace_dir(spark)}/bronze/ap_invoices"
    v = B.write_bronze(spark, base, "ap_invoices", inv, key_version="none", version_id=version_id)
    return B.read_bronze(spark, base, v)


def bronze_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the supplier extract unprotected (key version 'v1') and describe the written version."""
    sup = read_table(spark, root, "ap_suppliers")
    base = f"{workspace_dir(spark)}/bronze/ap_suppliers_plain"
    v = B.write_bronze(spark, base, "ap_suppliers", sup, key_version="v1")
    return B.manifest_summary(spark, base, v)


def union_ragged(pages: list[DataFrame]) -> DataFrame:
    """Unite extraction pages with different column sets: columns in first-seen order, absent values NULL.

    Names match exactly, so names that differ in case stay apart; columns go by their place until all are united.
    """
    names = list(dict.fromkeys(name for page in pages for name in page.columns))
    placed = [page.toDF(*(f"c{names.index(name)}" for name in page.columns)) for page in pages]
    out = placed[0]
    for page in placed[1:]:
        out = out.unionByName(page, allowMissingColumns=True)
    return out.select(*(f"c{i}" for i in range(len(names)))).toDF(*names)


def recovery_drill(spark: SparkSession, base: str, version: str, wrapped: DataFrame, keys: P.KeyRing, columns: list[str]) -> DataFrame:
    """Which columns of a Bronze snapshot can be restored from stored wrapped keys and the master key alone.

    Each column has its own data key, the row of `wrapped` (domain, wrapped) with the column's name. One row per column:
    key_status ('ok', 'damaged' when it does not unwrap, 'missing'), stored_values and restored_values. Encryption is
    authenticated, so a value that decrypts is exactly what was stored. The report is written for sign-off and read
    back; restored values and unwrapped keys stay inside the plan.
    """
    snapshot = B.read_bronze(spark, base, version)
    restored = {c: crypto.try_decrypt(F.col(c), P.stored_key(wrapped, c, keys.master_key), c) for c in columns}
    counts = snapshot.agg(*(F.count(c).alias(f"stored_{c}") for c in columns), *(F.count(restored[c]).alias(f"restored_{c}") for c in columns))
    rows = counts.select(F.inline(F.array(*(F.struct(
        F.lit(c).alias("column_name"), F.col(f"stored_{c}").alias("stored_values"), F.col(f"restored_{c}").alias("restored_values")) for c in columns))))
    status = wrapped.groupBy(F.col("domain").alias("column_name")).agg(
        F.when(F.max(P.unwrap(F.col("wrapped"), keys.master_key)).isNotNull(), "ok").otherwise("damaged").alias("key_status"))
    run_dir = new_run_dir(spark, "key-recovery")
    rows.join(status, "column_name", "left").select(
        "column_name", F.coalesce("key_status", F.lit("missing")).alias("key_status"), "stored_values", "restored_values").coalesce(1).write.mode(
        "errorifexists").parquet(run_dir)
    return spark.read.parquet(run_dir)
