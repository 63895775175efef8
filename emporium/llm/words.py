"""Words and word windows of texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word; words are separated by ASCII white space."""
    words = text.encode("utf-8", "replace").split() if text else []
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per window of ``length`` consecutive words, in order; none if there are fewer words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out = out * _STEP + words[i:i + count]
        out ^= out >> np.uint64(29)
    out *= _STEP
    return out ^ (out >> np.uint64(32))


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """A mask of the ``size`` words that lie in a window of ``length`` words at one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0
