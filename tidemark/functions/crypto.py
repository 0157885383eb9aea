"""Column expressions for authenticated encryption and keyed blind indexes.

Encryption is AES-256-GCM with a fresh random 12-byte nonce per value; the stored text is standard padded
base64 of nonce, ciphertext and 16-byte tag, with no line breaks. Associated data binds a ciphertext to its
column, so a value moved to another column fails to decrypt.

A blind index is the hex HMAC-SHA256, under a separate index key, of 'domain|' plus the stripped, lower-cased
value. It lets protected columns be joined and deduplicated without decrypting. HMAC is built from two SHA-256
passes (RFC 2104), so it runs inside the JVM.

Keys enter plans as scalar subqueries over a one-row frame rather than as literals, so key bytes never show in
``explain()`` output or plan logs, and a cipher over a constant is never folded into one ciphertext.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import normalize_key

_BLOCK = 64


def derive_key(passphrase: str) -> bytes:
    """A 32-byte key as the SHA-256 of a passphrase (for keys agreed as text)."""
    return hashlib.sha256(passphrase.encode("utf-8")).digest()


_KEY_COLUMNS: dict[tuple[int, bytes], Column] = {}


def key_column(key: bytes) -> Column:
    """Key bytes as a scalar subquery; one per session and key, so a query evaluates each key once."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("an active Spark session is needed to build key expressions")
    slot = (id(spark), bytes(key))
    if slot not in _KEY_COLUMNS:
        _KEY_COLUMNS[slot] = spark.createDataFrame([(bytes(key),)], "k binary").scalar()
    return _KEY_COLUMNS[slot]


def _check_key(key: bytes | Column) -> Column:
    """The key as a column. A key that is a column already, such as one unwrapped inside the plan, is taken as it is."""
    if isinstance(key, Column):
        return key
    if not isinstance(key, (bytes, bytearray)) or len(key) != 32:
        raise ValueError("an AES-256 key of exactly 32 bytes is required")
    return key_column(key)


def b64(binary: Column) -> Column:
    """Standard padded base64 without the line breaks Spark inserts every 76 characters."""
    return F.regexp_replace(F.base64(binary), r"[\r\n]", "")


def encrypt(value: Column, key: bytes | Column, aad: str) -> Column:
    """base64(nonce || AES-256-GCM ciphertext || tag) of the UTF-8 bytes of value; NULL stays NULL,
    '' is encrypted."""
    k = _check_key(key)
    ct = F.aes_encrypt(F.encode(value, "UTF-8"), k, F.lit("GCM"), F.lit("DEFAULT"), F.lit(b""), F.lit(aad))
    return F.when(value.isNotNull(), b64(ct))


def encrypt_binary(value: Column, key: bytes, aad: str) -> Column:
    """base64(nonce || ciphertext || tag) of binary data (used to wrap data keys)."""
    k = _check_key(key)
    ct = F.aes_encrypt(value, k, F.lit("GCM"), F.lit("DEFAULT"), F.lit(b""), F.lit(aad))
    return F.when(value.isNotNull(), b64(ct))


def try_decrypt_binary(ciphertext: Column, key: bytes | Column, aad: str) -> Column:
    """Plain bytes of a base64 ciphertext, or NULL when it is malformed or fails authentication."""
    k = _check_key(key)
    raw = F.try_to_binary(ciphertext, F.lit("base64"))
    return F.try_aes_decrypt(raw, k, F.lit("GCM"), F.lit("DEFAULT"), F.lit(aad))


def try_decrypt(ciphertext: Column, key: bytes | Column, aad: str) -> Column:
    """UTF-8 text of a ciphertext, or NULL when it fails authentication (wrong key, wrong associated data,
    tampering)."""
    return F.decode(try_decrypt_binary(ciphertext, key, aad), "UTF-8")


def decrypt(ciphertext: Column, key: bytes, aad: str) -> Column:
    """UTF-8 text of a ciphertext; a ciphertext that fails authentication raises an error."""
    k = _check_key(key)
    raw = F.unbase64(ciphertext)
    return F.decode(F.aes_decrypt(raw, k, F.lit("GCM"), F.lit("DEFAULT"), F.lit(aad)), "UTF-8")


def hmac_sha256_hex(message: Column, key: bytes) -> Column:
    """Lower-case hex HMAC-SHA256 of a binary message under key (RFC 2104)."""
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    padded = key.ljust(_BLOCK, b"\x00")
    ipad = bytes(b ^ 0x36 for b in padded)
    opad = bytes(b ^ 0x5C for b in padded)
    inner = F.unhex(F.sha2(F.concat(key_column(ipad), message), 256))
    return F.sha2(F.concat(key_column(opad), inner), 256)


def blind_index(value: Column, key: bytes, domain: str) -> Column:
    """Keyed blind index of a text value in a domain: HMAC-SHA256 of 'domain|' + stripped lower-cased
    value. NULL gives NULL."""
    msg = F.encode(F.concat(F.lit(domain + "|"), normalize_key(value)), "UTF-8")
    return F.when(value.isNotNull(), hmac_sha256_hex(msg, key))


def base64_length(n_bytes: Column) -> Column:
    """Length of the base64 text of an encrypted value of n plaintext bytes: 4 * ceil((28 + n) / 3)."""
    return (F.lit(4) * F.ceil((F.lit(28) + n_bytes) / F.lit(3))).cast("int")
