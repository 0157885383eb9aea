"""Column protection by policy: authenticated encryption, blind indexes and wrapped data keys.

A policy maps column names to ``none``, ``aead`` or ``aead_blind_index``. Protected values are encrypted
from their text form with the column name as associated data; ``aead_blind_index`` columns also get a
``<column>_bidx`` sibling right after them. NULL stays NULL and '' is encrypted. An unknown choice, or a
protecting policy without keys, is an error rather than a silent plaintext write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import crypto
from tidemark.functions.text import text_of

CHOICES = ("none", "aead", "aead_blind_index")
WRAP_AAD = "dek-wrap"


@dataclass(frozen=True)
class KeyRing:
    """Keys a protection job needs: the data key for column values, the blind-index key, and the master key
    that wraps data keys for storage. Keys are 32 bytes; callers fetch them from their key store."""

    data_key: bytes | None = None
    index_key: bytes | None = None
    master_key: bytes | None = None
    key_version: str = "v1"

    def __repr__(self) -> str:
        return f"KeyRing(key_version={self.key_version!r})"


def check_policy(policy: dict[str, str], keys: KeyRing | None) -> None:
    for col, choice in policy.items():
        if choice not in CHOICES:
            raise ValueError(f"unknown encryption choice {choice!r} for column {col!r}")
    needs_data = any(c != "none" for c in policy.values())
    needs_index = any(c == "aead_blind_index" for c in policy.values())
    if needs_data and (keys is None or keys.data_key is None):
        raise ValueError("the policy encrypts columns but no data key was given")
    if needs_index and (keys is None or keys.index_key is None):
        raise ValueError("the policy adds blind indexes but no index key was given")


def encrypt_by_policy(df: DataFrame, policy: dict[str, str], keys: KeyRing | None,
                      index_domains: dict[str, str] | None = None) -> DataFrame:
    """Apply the policy to df in one projection. Columns absent from the policy are kept unchanged.

    The blind-index domain of a column is its name unless ``index_domains`` overrides it, so differently
    named columns holding the same kind of value can share a domain and be matched.
    """
    check_policy(policy, keys)
    index_domains = index_domains or {}
    out: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        choice = policy.get(f.name, "none")
        if choice == "none":
            out.append(c)
            continue
        text = text_of(c, f.dataType)
        out.append(crypto.encrypt(text, keys.data_key, f.name).alias(f.name))
        if choice == "aead_blind_index":
            domain = index_domains.get(f.name, f.name)
            out.append(crypto.blind_index(text, keys.index_key, domain).alias(f"{f.name}_bidx"))
    return df.select(*out)


def decrypt_by_policy(df: DataFrame, policy: dict[str, str], keys: KeyRing, columns: list[str] | None = None
                      ) -> DataFrame:
    """Decrypt protected columns back to their text (failing authentication raises an error)."""
    names = columns or [c for c, ch in policy.items() if ch != "none"]
    return df.select(*[
        crypto.decrypt(F.col(f"`{f.name}`"), keys.data_key, f.name).alias(f.name)
        if f.name in names and policy.get(f.name, "none") != "none" else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def decrypt_or_quarantine(df: DataFrame, column: str, key: bytes, aad: str) -> DataFrame:
    """df with ``column`` decrypted and ``ok``: false (value NULL) when the ciphertext fails authentication.

    NULL ciphertext gives NULL and ok true. Nothing fails the job; callers route ``~ok`` rows to quarantine.
    """
    ct = F.col(column)
    plain = crypto.try_decrypt(ct, key, aad)
    return df.withColumn("ok", ct.isNull() | plain.isNotNull()).withColumn(column, plain)


def wrap_keys(data_keys: DataFrame, master_key: bytes, key_version: str) -> DataFrame:
    """(domain, key_version, wrapped) from (domain, dek binary): base64 of nonce, ciphertext and tag of each
    data key under the master key, with fixed associated data. Only the wrapped form leaves this function."""
    return data_keys.select("domain", F.lit(key_version).alias("key_version"),
                            crypto.encrypt_binary(F.col("dek"), master_key, WRAP_AAD).alias("wrapped"))


def unwrap(wrapped: Column, master_key: bytes) -> Column:
    """The data key of a wrapped value, or NULL when it does not authenticate under this master key."""
    return crypto.try_decrypt_binary(wrapped, master_key, WRAP_AAD)


def stored_key(wrapped: DataFrame, domain: str, master_key: bytes) -> Column:
    """A column's own data key, unwrapped inside the plan from the stored table (domain, wrapped); NULL when it is missing
    or does not unwrap. Several rows of one domain count as one key, the greatest that unwraps."""
    return wrapped.where(F.col("domain") == domain).agg(F.max(unwrap(F.col("wrapped"), master_key)).alias("dek")).scalar()


def encrypt_by_own_keys(df: DataFrame, data_keys: DataFrame, columns: list[str]) -> DataFrame:
    """df with each of `columns` encrypted under its own key, the row of data_keys (domain, dek) with its name.

    A column without a key is an error, since its values would be lost.
    """
    def key(column: str) -> Column:
        found = F.max(F.when(F.col("domain") == column, F.col("dek")))
        return data_keys.agg(F.coalesce(found, F.raise_error(F.lit(f"no data key for column {column}")).cast("binary")).alias("dek")).scalar()

    return df.select(*(crypto.encrypt(text_of(F.col(f"`{f.name}`"), f.dataType), key(f.name), f.name).alias(f.name)
                       if f.name in columns else F.col(f"`{f.name}`") for f in df.schema.fields))


def rewrap_keys(wrapped: DataFrame, old_master: bytes, new_master: bytes, key_version: str) -> DataFrame:
    """Re-wrap every stored data key under a new master key in one projection; data files are not touched.
    A key that fails to unwrap under the old master key is an error."""
    dek = crypto.try_decrypt_binary(F.col("wrapped"), old_master, WRAP_AAD)
    checked = F.when(dek.isNotNull(), dek).otherwise(
        F.raise_error(F.concat(F.lit("data key does not unwrap under the old master key: "), F.col("domain"))))
    return wrapped.select("domain", F.lit(key_version).alias("key_version"),
                          crypto.encrypt_binary(checked.cast("binary"), new_master, WRAP_AAD).alias("wrapped"))


def index_cardinality(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: non-NULL rows, distinct normalized values and rows of the most frequent normalized value.

    Values are normalized as blind indexes normalize them (stripped, lower-cased), so the counts are exactly
    what an index would reveal. One unpivot and two aggregations; a hot value is combined map-side.
    """
    from tidemark.functions.text import normalize_key

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), normalize_key(F.col(c)).alias("v")) for c in columns])
    long = df.select(F.inline(pairs)).where(F.col("v").isNotNull())
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("non_null_rows"), F.count(F.lit(1)).alias("distinct_values"),
        F.max("n").cast("long").alias("top_value_rows"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                         for c in ("non_null_rows", "distinct_values", "top_value_rows")])
