"""A quality classifier made of sparse rules.

Trees over text statistics are grown on labelled documents. Every path from a root to a node is a rule, a conjunction
of comparisons. A logistic regression with a lasso penalty keeps the few rules that matter and weighs them. The result
is one column expression, so scoring a corpus is a projection.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.statistics import COUNTS, share, shares, with_text_counts
from tidemark.llm.tables import stored

#: Labelled documents that a model is fitted on at most; the ones with the smallest hash of their id are taken.
SAMPLE = 20_000
TREES = 24
DEPTH = 4
PENALTY = 0.0005


def measures() -> dict[str, Column]:
    """The statistics that rules compare."""
    return shares() | {"distinct_share": share("n_distinct_words", "n_words"), "words": F.col("n_words").cast("double"),
                       "lines": F.col("n_lines").cast("double")}


def _paths(node, names: list[str], path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """The conditions on the way to every node below this one."""
    if not node.getClass().getSimpleName() == "InternalNode":
        return [path] if path else []
    split = node.split()
    test = f"{names[split.featureIndex()]} {{}} {split.threshold()!r}D"
    return ([path] if path else []) + _paths(node.leftChild(), names, (*path, test.format("<="))) + _paths(
        node.rightChild(), names, (*path, test.format(">")))


def fit_rules(labelled: DataFrame, label: str) -> tuple[float, dict[str, float]]:
    """The intercept and the weight of each rule kept, a SQL condition over the measures.

    Without rows of both classes there are no rules, and the intercept says which class was seen, if any.
    """
    found = {int(r[0]) for r in labelled.select(label).distinct().collect()}
    if len(found) < 2:
        return {frozenset(): 0.0, frozenset({0}): -5.0, frozenset({1}): 5.0}[frozenset(found)], {}
    names = list(measures())
    rows = labelled.select(array_to_vector(F.array(*names)).alias("features"), F.col(label).cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, subsamplingRate=0.5).fit(rows)
    rules = sorted({" and ".join(sorted(p)) for t in forest.trees for p in _paths(t._call_java("rootNode"), names)})
    if not rules:
        return 0.0, {}
    hits = labelled.select(array_to_vector(F.array(*(F.expr(r).cast("double") for r in rules))).alias("features"),
                           F.col(label).cast("double").alias("label"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(stored(hits, "rules"))
    return float(model.intercept), {r: float(w) for r, w in zip(rules, model.coefficients) if w}


def compiled(intercept: float, weights: dict[str, float]) -> Column:
    """The score, from 0 to 1, as an expression over the measures."""
    total = sum((F.when(F.expr(rule), weight).otherwise(0.0) for rule, weight in weights.items()), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", learn_from: Column | None = None) -> DataFrame:
    """One row per row of docs: the id, score (0 to 1, higher for label 1) and predicted (1 from a score of 0.5).

    The model learns from labelled documents for which `learn_from`, a condition over the column id_col, holds. Ids and
    labels are used for nothing else. Labels other than 0 and 1 are ignored. Null and empty texts are scored by the
    same rules as others, rows with null or repeated ids too. Other columns of docs are ignored.
    """
    counted = stored(with_text_counts(docs, text_col, doc=F.col(id_col).cast("long")), "counts")
    measured = counted.select("doc", *(c.alias(name) for name, c in measures().items()))
    known = labels.where(F.lit(True) if learn_from is None else learn_from).select(
        F.col(id_col).cast("long").alias("doc"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    sample = measured.join(known, "doc").orderBy(F.xxhash64("doc"), "doc", "label").limit(SAMPLE)
    score = compiled(*fit_rules(stored(sample, "labelled"), "label"))
    return measured.select(F.col("doc").alias(id_col), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
