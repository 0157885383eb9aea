"""Discovery jobs over the source data dictionary and stored extraction statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import catalog as C
from tidemark.sources.estate import read_table


def catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Source tables of each owner in name order, as a discovery screen lists them."""
    return C.catalog_tables(read_table(spark, root, "column_catalog"))


CATALOG_TABLES_SQL = """
SELECT owner, table_name, row_number() OVER (PARTITION BY owner ORDER BY table_name) AS table_rank
FROM (SELECT DISTINCT owner, table_name FROM column_catalog)
"""


def catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every source column in order with type, effective length, nullability, key flag and comment."""
    return C.catalog_columns(read_table(spark, root, "column_catalog"))


CATALOG_COLUMNS_SQL = """
SELECT owner, table_name, row_number() OVER (PARTITION BY owner, table_name ORDER BY column_id) AS column_position,
       column_name, data_type,
       CASE WHEN upper(data_type) LIKE 'NUMBER%' AND data_precision IS NOT NULL
            THEN CAST(data_precision AS VARCHAR) || ',' || CAST(coalesce(data_scale, 0) AS VARCHAR)
            ELSE CAST(data_length AS VARCHAR) END AS length,
       nullable = 'Y' AS is_nullable, pk_position IS NOT NULL AS is_key, comments AS description
FROM column_catalog
"""


def classify_columns(spark: SparkSession, root: str) -> DataFrame:
    """Suggested encryption choice for every source column, from its name alone."""
    return C.classify_columns(read_table(spark, root, "column_catalog"))


def _contains_any(words):
    return " OR ".join(f"contains(lower(column_name), '{w}')" for w in words)


CLASSIFY_COLUMNS_SQL = f"""
SELECT owner, table_name, column_id, column_name,
       CASE WHEN {_contains_any(C.BLIND_INDEX_MARKERS)} THEN 'aead_blind_index'
            WHEN {_contains_any(C.SENSITIVE_MARKERS)} THEN 'aead' ELSE 'none' END AS encryption
FROM column_catalog
"""


def suggest_mappings(spark: SparkSession, root: str) -> DataFrame:
    """A one-to-one PascalCase target field per source column, with a confidence for approval."""
    return C.suggest_mappings(read_table(spark, root, "column_catalog"))


def suggest_dq_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules suggested per source column from its key flag and type."""
    return C.suggest_dq_rules(read_table(spark, root, "column_catalog"))


def schema_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Per source table, a fingerprint of its column names and types in order, to detect drift."""
    return C.schema_fingerprint(read_table(spark, root, "column_catalog"))


SCHEMA_FINGERPRINT_SQL = """
SELECT owner, table_name, count(*) AS column_count,
       substr(sha256(string_agg(column_name || ':' || data_type, ',' ORDER BY column_id)), 1, 16) AS fingerprint
FROM column_catalog GROUP BY owner, table_name
"""


def screen_sql(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stored extraction statement is a single read-only SELECT or WITH query."""
    return C.screen_statements(read_table(spark, root, "extract_statements"))
