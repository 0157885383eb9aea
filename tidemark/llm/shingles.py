"""Words and word shingles as 64-bit hashes, in numpy."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers of the polynomial over word hashes and of the final mixing step.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One hash per word; words are runs of anything but ASCII white space, A-Z lower-cased on request."""
    raw = (text or "").encode("utf-8", "replace")
    words = (raw.lower() if lower else raw).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of `size` consecutive words; of the whole sequence where it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = out * _STEP + words[i:i + count]
    out = (out ^ (out >> _SHIFT)) * _MIX
    return out ^ (out >> _SHIFT)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(window_hashes(word_hashes(text), size))
