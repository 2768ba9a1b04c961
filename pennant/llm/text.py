"""Words, shingles and 64-bit hashes of texts as numpy arrays, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import xxhash

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words between ASCII white space (space and 0x09-0x0D); `lower` folds A-Z only."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` consecutive values, in order; empty if there are fewer."""
    count = len(values) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * GOLDEN + values[i : i + count]
    return mix(out)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's `size`-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; one without words has
    none.
    """
    values = hashes(words(text, lower=True))
    if 0 < len(values) < size:
        return windows(values, len(values)) + np.uint64(len(values))
    return np.unique(windows(values, size))
