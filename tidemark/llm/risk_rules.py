"""Quality rules whose cutoffs are proven on labelled documents to reject few good ones.

A rule rejects texts whose measure lies above a cutoff. All cutoffs of a stratum are tightened together, from the most
lenient to the strictest, along a path that doesn't depend on the documents. Each step is tried on the good documents of
a labelled holdout and stands as long as an exact binomial test shows that its rules together reject no more than the
risk; testing ends at the first that fails. The error of the tests is shared out over the strata, so all cutoffs hold at
once. With four strata, 144 good documents are enough to prove a first cutoff.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.statistics import COUNTS, shares, with_text_counts
from tidemark.llm.tables import stored

#: Share of a stratum's good documents that all rules together may reject, and the chance that any cutoff breaks this.
RISK = 0.03
ERROR = 0.05

#: The measures with a cutoff, and a value that ordinary prose seldom exceeds: the cutoffs at the middle step.
USUAL = {"symbol_share": 0.02, "punctuation_share": 0.06, "upper_share": 0.06, "repeat_share": 0.1,
         "dup_line_share": 0.2, "word_length": 7.0}
#: What all cutoffs grow by from one step to the next, and the last step, from which on values count as one.
GROWTH = 1.05
MOST_STEPS = 200


def binomial_tail(rejected: int, total: int, risk: float) -> float:
    """The chance of at most `rejected` rejections among `total` documents when each is rejected with chance `risk`."""
    if total == 0:
        return 1.0
    base = math.lgamma(total + 1)
    terms = [base - math.lgamma(i + 1) - math.lgamma(total - i + 1) + i * math.log(risk) + (total - i) * math.log1p(-risk)
             for i in range(rejected + 1)]
    most = max(terms)
    return min(1.0, math.exp(most) * math.fsum(math.exp(t - most) for t in terms))


def strictest_step(good: dict[int, int], risk: float, error: float) -> int | None:
    """The lowest step that good documents may reach, given how many reach each; None if no cutoff can be proven."""
    total, above, found = sum(good.values()), 0, None
    for step in range(MOST_STEPS, 0, -1):
        if binomial_tail(above, total, risk) > error:
            break
        found = step
        above += good.get(step, 0)
    return found


def _step() -> Column:
    """The step whose cutoffs a text just passes, set by the measure that is furthest above its usual value."""
    furthest = F.greatest(F.lit(GROWTH ** -MOST_STEPS), *(shares()[name] / usual for name, usual in USUAL.items()))
    step = F.ceil(F.log(furthest) / math.log(GROWTH)) + MOST_STEPS // 2
    return F.greatest(F.lit(0), F.least(F.lit(MOST_STEPS), step)).cast("int")


def cutoffs(good: DataFrame) -> dict[str | None, int]:
    """The strictest proven step per stratum, from the steps of good documents."""
    seen: dict[str | None, dict[int, int]] = {}
    for r in good.groupBy("stratum", "step").count().collect():
        seen.setdefault(r.stratum, {})[r.step] = r["count"]
    found = {stratum: strictest_step(steps, RISK, ERROR / len(seen)) for stratum, steps in seen.items()}
    return {stratum: step for stratum, step in found.items() if step is not None}


def apply_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                stratum_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """One row per row of docs: the id, the counts of its text, base_failed and kept.

    base_failed marks texts of fewer than 10 words, and those with more than a fifth of their words in repeated
    windows. Others are kept unless a measure lies above the cutoff proven for their stratum. A stratum, a null one
    included, without enough labelled good documents has no cutoffs. The collected counts are bounded by the number of
    strata, which must be a small set such as languages. Null texts count as empty; rows with null or repeated ids are
    judged like others. Other columns of docs are ignored.
    """
    counted = stored(with_text_counts(docs, text_col, doc=F.col(id_col).cast("long"), stratum=F.col(stratum_col).cast("string")), "counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = counted.withColumns({"base_failed": failed, "step": _step()})
    good = labels.where(F.col(label_col) == 1).select(F.col(id_col).cast("long").alias("doc")).distinct()
    rejected = F.lit(False)
    for stratum, step in cutoffs(judged.where("not base_failed").join(good, "doc", "left_semi")).items():
        rejected = rejected | (F.col("stratum").eqNullSafe(F.lit(stratum)) & (F.col("step") > step))
    return judged.select(F.col("doc").alias(id_col), *COUNTS, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))
