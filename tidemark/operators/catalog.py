"""Source discovery over a data dictionary: one row per source column.

The dictionary has the shape of a relational catalog view (owner, table_name, column_id, column_name,
data_type, data_length, data_precision, data_scale, nullable, comments, pk_position). Every operator here is a
projection or a grouping over it, so a whole source estate is described in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.canonical import json_quote
from tidemark.functions.text import WHITESPACE, strip_ws

# Name substrings that mark a column as a match key (encrypted, with a blind index for joins).
BLIND_INDEX_MARKERS = ["tax_id", "taxid", "vat", "iban", "bank_account", "account_number", "email", "duns",
                       "external_ref", "ssn", "pps"]
# Name substrings that mark a column as personal data (encrypted, no index).
SENSITIVE_MARKERS = ["name", "address", "addr", "phone", "contact", "dob", "birth"]

# Words that must not occur in an extraction statement (as whole words, any case).
FORBIDDEN_SQL_WORDS = ["insert", "update", "delete", "merge", "upsert", "drop", "alter", "create", "truncate",
                       "grant", "revoke", "call", "exec", "execute", "begin", "declare", "commit", "rollback",
                       "savepoint", "lock"]


def _any_substring(c: Column, words: list[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | F.contains(c, F.lit(w))
    return out


def encryption_choice(column_name: Column) -> Column:
    """'aead_blind_index', 'aead' or 'none' from substrings of the lower-cased column name."""
    lower = F.lower(column_name)
    return (
        F.when(_any_substring(lower, BLIND_INDEX_MARKERS), F.lit("aead_blind_index"))
        .when(_any_substring(lower, SENSITIVE_MARKERS), F.lit("aead"))
        .otherwise(F.lit("none"))
    )


def classify_columns(catalog: DataFrame) -> DataFrame:
    return catalog.select("owner", "table_name", "column_id", "column_name",
                          encryption_choice(F.col("column_name")).alias("encryption"))


def catalog_tables(catalog: DataFrame) -> DataFrame:
    """Distinct tables of each owner with their 1-based rank in code-point order of names."""
    tables = catalog.select("owner", "table_name").distinct()
    w = Window.partitionBy("owner").orderBy("table_name")
    return tables.withColumn("table_rank", F.row_number().over(w).cast("int"))


def effective_length(data_type: Column, length: Column, precision: Column, scale: Column) -> Column:
    """'p,s' for NUMBER with a precision (NULL scale is 0), else the data length as digits."""
    is_number = F.upper(data_type).startswith("NUMBER") & precision.isNotNull()
    return F.when(
        is_number, F.concat(precision.cast("string"), F.lit(","), F.coalesce(scale, F.lit(0)).cast("string"))
    ).otherwise(length.cast("string"))


def catalog_columns(catalog: DataFrame) -> DataFrame:
    """Columns in order with type, effective length, nullability, key flag and comment."""
    w = Window.partitionBy("owner", "table_name").orderBy("column_id")
    return catalog.select(
        "owner",
        "table_name",
        F.row_number().over(w).cast("int").alias("column_position"),
        "column_name",
        "data_type",
        effective_length(F.col("data_type"), F.col("data_length"), F.col("data_precision"),
                         F.col("data_scale")).alias("length"),
        (F.col("nullable") == "Y").alias("is_nullable"),
        F.col("pk_position").isNotNull().alias("is_key"),
        F.col("comments").alias("description"),
    )


def _ws_class() -> str:
    return "".join(f"\\u{ord(ch):04x}" for ch in WHITESPACE)


def target_field_name(column_name: Column) -> Column:
    """PascalCase target name: lower-case, split at runs of underscores or white space, drop empty parts,
    upper-case each part's first character."""
    parts = F.split(F.lower(column_name), f"[_{_ws_class()}]+")
    parts = F.filter(parts, lambda p: p != F.lit(""))
    parts = F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(parts, "")


def suggest_mappings(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "owner", "table_name", "column_id",
        F.col("column_name").alias("source_field"),
        target_field_name(F.col("column_name")).alias("target_field"),
        F.lit("one_to_one").alias("kind"),
        F.when(F.col("pk_position").isNotNull(), F.lit(0.8)).otherwise(F.lit(0.6)).alias("confidence"),
    )


def suggest_dq_rules(catalog: DataFrame) -> DataFrame:
    """Rules suggested per column from its key flag and type, numbered within the column."""
    q = json_quote(F.col("column_name"))
    is_key = F.col("pk_position").isNotNull()
    dtype = F.upper(F.col("data_type"))

    def rule(cond, rtype, params):
        return F.when(cond, F.struct(F.lit(rtype).alias("rule_type"), params.alias("params")))

    rules = F.array(
        rule(is_key, "null", F.concat(F.lit('{"column":'), q, F.lit("}"))),
        rule(is_key, "duplicate", F.concat(F.lit('{"columns":['), q, F.lit("]}"))),
        rule(dtype.startswith("NUMBER"), "datatype", F.concat(F.lit('{"column":'), q, F.lit(',"datatype":"number"}'))),
        rule(F.contains(dtype, F.lit("DATE")), "date", F.concat(F.lit('{"column":'), q, F.lit("}"))),
    )
    rules = F.filter(rules, lambda r: r.isNotNull())
    return catalog.select("owner", "table_name", "column_id", F.posexplode(rules).alias("pos", "r")).select(
        "owner", "table_name", "column_id", (F.col("pos") + 1).cast("int").alias("rule_seq"),
        F.col("r.rule_type").alias("rule_type"), F.col("r.params").alias("params"),
    )


def schema_fingerprint(catalog: DataFrame) -> DataFrame:
    """Per table: column count and the first 16 hex digits of SHA-256 over 'name:type' in column order."""
    g = catalog.groupBy("owner", "table_name").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.array_sort(F.collect_list(F.struct("column_id", F.concat_ws(":", "column_name", "data_type").alias("nt")))).alias(
            "cols"
        ),
    )
    text = F.array_join(F.transform("cols", lambda x: x["nt"]), ",")
    return g.select("owner", "table_name", "column_count",
                    F.substring(F.sha2(F.encode(text, "UTF-8"), 256), 1, 16).alias("fingerprint"))


# Comments and quoted literals, matched left to right: whichever starts first wins. A literal that is never closed is
# matched to the end of the text as group 1, and kept.
_STRIP_PATTERN = r"(?s)/\*.*?\*/|--[^\n]*+|'(?:[^']++|'')*+'|('(?:[^']++|'')*+\z)"
_WORD_EDGE_L = r"(?<![\p{L}\p{N}_])"
_WORD_EDGE_R = r"(?![\p{L}\p{N}_])"


def screened_body(sql_text: Column) -> Column:
    """Statement text without comments and literals, trimmed, trailing semicolons dropped."""
    body = strip_ws(F.regexp_replace(sql_text, _STRIP_PATTERN, "$1"))
    return strip_ws(F.regexp_replace(body, ";+$", ""))


def is_readonly_select(sql_text: Column) -> Column:
    """True only for a single SELECT or WITH statement holding none of the forbidden words."""
    body = screened_body(sql_text)
    starts = body.rlike(r"(?i)^(select|with)" + _WORD_EDGE_R)
    forbidden = body.rlike(r"(?i)" + _WORD_EDGE_L + "(" + "|".join(FORBIDDEN_SQL_WORDS) + ")" + _WORD_EDGE_R)
    blank = strip_ws(sql_text) == F.lit("")
    ok = (body != F.lit("")) & ~F.contains(body, F.lit(";")) & starts & ~forbidden & ~blank
    return F.coalesce(ok, F.lit(False))


def screen_statements(statements: DataFrame) -> DataFrame:
    return statements.select("statement_id", is_readonly_select(F.col("sql_text")).alias("allowed"))
