"""Corpus jobs over a folder of tables: each applies one operator to a whole table and reports its result per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.alignment import align_tokens, judge_links
from tidemark.llm.bpe import encode_and_decode
from tidemark.llm.line_dedup import LineIndex
from tidemark.llm.minhash import near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.passages import find_passages
from tidemark.llm.pivots import near_vectors
from tidemark.llm.risk_rules import apply_rules
from tidemark.llm.rule_ensemble import score_quality
from tidemark.llm.sharding import balanced_shards
from tidemark.llm.tables import stored
from tidemark.llm.token_cache import count_tokens
from tidemark.session import new_run_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word pairs, with the one to keep."""
    return near_duplicates(_table(spark, sf_dir, "documents"), words=2)


def document_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = encode_and_decode(_table(spark, sf_dir, "documents"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return pack(_table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, counted into a new cache."""
    return count_tokens(_table(spark, sf_dir, "documents"), new_run_dir(spark, "token-counts"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors of one label that point almost the same way, with the one to keep."""
    return near_vectors(_table(spark, sf_dir, "embeddings"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score per document from rules learnt on two thirds of the labels; the other third is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether it is kept."""
    return apply_rules(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's line counts and the digest of the text left without lines of earlier documents."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    index = LineIndex(spark, new_run_dir(spark, "line-index"))
    index.add(docs)
    return index.cleaned(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A place for every document in 24 shards with equal row counts, equal texts together where they fit."""
    placed = balanced_shards(_table(spark, sf_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document match, and how usual the links between them are in the corpus."""
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(align_tokens(_table(spark, sf_dir, "documents")).withColumn("groups_sha256", groups).drop("groups"), "aligned")
    return judge_links(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words that lie in a passage of a benchmark item, and the items that it holds passages of."""
    found = find_passages(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
