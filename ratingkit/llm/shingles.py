"""Word shingles of a text as 64-bit hashes, for use inside Arrow functions."""

from __future__ import annotations

import numpy as np
import xxhash


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted.

    Words are separated by ASCII white space; A-Z are lower-cased. A text with
    fewer words has its whole word sequence as its only shingle, and a text
    without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k:len(words) - size + 1 + k])
    return np.unique(out)
