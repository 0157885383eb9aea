"""From raw documents to training sequences: quality, line and near-duplicate filters, then packing.

Each stage takes the documents that the one before it kept. All but the last return documents with the same columns.
Rows that share an id are one document, which goes when all of its rows are rejected; rows with a null id always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.line_dedup import LineIndex
from tidemark.llm.minhash import near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.risk_rules import apply_rules
from tidemark.llm.rule_ensemble import score_quality
from tidemark.llm.tables import stored
from tidemark.session import new_run_dir


def _kept(docs: DataFrame, verdicts: DataFrame, keep: str) -> DataFrame:
    """docs without those whose id is rejected by the condition `keep`."""
    rejected = verdicts.groupBy("doc_id").agg(F.max(F.expr(keep)).alias("keep")).where("doc_id is not null and not keep")
    return docs.join(stored(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rule ensemble, learnt from the labels, finds more likely good than bad."""
    return _kept(docs, score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), "predicted = 1")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules with cutoffs proven on the labels."""
    return _kept(docs, apply_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), "kept")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; n_chars follows the text."""
    index = LineIndex(spark, new_run_dir(spark, "line-index"))
    index.add(docs)
    cleaned = index.cleaned(docs, counts=False)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return _kept(docs, near_duplicates(docs), "kept")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in training sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`, each one's result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
