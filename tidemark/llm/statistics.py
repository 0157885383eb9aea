"""Counts over whole texts that tell running prose from junk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import window_hashes, word_hashes
from tidemark.llm.tables import slices

#: ASCII characters that a count covers.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
PUNCTUATION = b"!\"'(),-./:;=?@[\\]^_`{}~+" + SYMBOLS

WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines",
          "n_upper", "n_digits", "n_punctuation")


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of WINDOW words which occurs twice or more; its first occurrence counts too."""
    if len(words) <= WINDOW:
        return 0
    _, at, seen = np.unique(window_hashes(words, WINDOW), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(seen[at] > 1)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + WINDOW, -1)
    return int((np.cumsum(steps) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text; a null text counts as an empty one."""
    text = text or ""
    raw = text.encode("utf-8", "replace")
    holds = {kind: len(raw) - len(raw.translate(None, kind)) for kind in (WHITE_SPACE, SYMBOLS, UPPER, DIGITS, PUNCTUATION)}
    words = word_hashes(text, lower=False)
    lines = [line for line in raw.split(b"\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - holds[WHITE_SPACE], holds[SYMBOLS], len(lines) - len(set(lines)), repeated_words(words),
            len(np.unique(words)), len(lines), holds[UPPER], holds[DIGITS], holds[PUNCTUATION])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        counts = np.array([text_counts(t) for t in batch.column("text").to_pylist()], np.int64).T
        kept = batch.schema.get_field_index("text")
        yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *map(pa.array, counts)],
                                         [*batch.schema.names[:kept], *COUNTS])


def with_text_counts(docs: DataFrame, text_col: str, **keep: F.Column) -> DataFrame:
    """The kept columns, under the names given, and one column for each of COUNTS."""
    given = docs.select(*(c.alias(name) for name, c in keep.items()), F.col(text_col).cast("string").alias("text"))
    kinds = [f"`{name}` {kind}" for name, kind in given.dtypes[:-1]] + [f"{name} long" for name in COUNTS]
    return given.mapInArrow(_count, ", ".join(kinds))


def share(part: str, whole: str) -> F.Column:
    """part / whole, and 0 where there is nothing."""
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def shares() -> dict[str, F.Column]:
    """Measures of a text that don't depend on its length, from its COUNTS."""
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "punctuation_share": share("n_punctuation", "word_chars"),
        "upper_share": share("n_upper", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "word_length": share("word_chars", "n_words"),
    }
