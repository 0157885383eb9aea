"""Canonical JSON text, as hashed by audit chains and stored in rule suggestions.

Canonical means compact (no spaces), keys sorted at every depth, non-ASCII written as \\uXXXX escapes (surrogate
pairs beyond U+FFFF), integers as digits and floats in shortest round-trip form. Parsing arbitrary nested JSON
and re-serialising it this way has no built-in Spark equivalent, so it runs as an Arrow-batched pandas UDF: a
small per-value helper; hashing and everything around it stays in the JVM.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.shipping import ship_by_value


def canonical_text(obj) -> str:
    return json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=True)


def audit_canonical_value(action, object_ref, details) -> str | None:
    """Canonical JSON of {action, details, object_ref}; details '' or NULL count as {}; None when the stored
    details are not JSON."""
    if details is None or details == "":
        parsed = {}
    else:
        try:
            parsed = json.loads(details)
        except ValueError:
            return None
    return canonical_text({"action": action, "details": parsed, "object_ref": object_ref})


@F.pandas_udf(StringType())
def _audit_canonical(action: pd.Series, object_ref: pd.Series, details: pd.Series) -> pd.Series:
    out = [
        audit_canonical_value(
            None if a is None or (isinstance(a, float) and pd.isna(a)) else a,
            None if o is None or (isinstance(o, float) and pd.isna(o)) else o,
            None if d is None or (isinstance(d, float) and pd.isna(d)) else d,
        )
        for a, o, d in zip(action, object_ref, details)
    ]
    return pd.Series(out, dtype=object)


def audit_canonical(action: Column, object_ref: Column, details: Column) -> Column:
    """Canonical JSON text of an audit entry's hashed content."""
    return _audit_canonical(action, object_ref, details)


@F.pandas_udf(StringType())
def _json_quote(values: pd.Series) -> pd.Series:
    return pd.Series([None if v is None else json.dumps(v, ensure_ascii=True) for v in values], dtype=object)


def json_quote(c: Column) -> Column:
    """A text value as an ASCII-escaped JSON string literal (with quotes). Plain printable ASCII without
    quotes or backslashes is quoted in the JVM; only other values go through Python."""
    plain = c.rlike(r'^[\x20-\x7e]*$') & ~c.rlike(r'["\\]')
    return F.when(plain, F.concat(F.lit('"'), c, F.lit('"'))).otherwise(_json_quote(c))


ship_by_value(__name__)
