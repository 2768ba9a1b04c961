"""Document fingerprints that follow edit distance: order min-hash."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.arrow import declared, map_rows
from pennant.llm.text import GOLDEN, mix, windows

K = 8  # characters in a k-mer; a power of two
SKETCHES = 64
FACTORS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)
LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _numbered_kmers(text: str) -> np.ndarray:
    """A hash of each k-mer with the number of its occurrence, in text order; a text shorter than a
    k-mer is one k-mer."""
    codes = mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + GOLDEN)
    if len(codes) < K:
        codes = windows(codes, len(codes)) + np.uint64(len(text))
    else:
        size = 1
        while size < K:
            codes = codes[:-size] * GOLDEN + codes[size:]
            size *= 2
    place = np.argsort(codes, kind="stable")
    value, number = codes[place], np.arange(len(codes))
    first = np.maximum.accumulate(np.where(np.append(True, value[1:] != value[:-1]), number, 0))
    codes[place] = mix(value + (number - first).astype(np.uint64) * GOLDEN)
    return codes


def fingerprint(text: str | None) -> np.ndarray:
    """One 32-bit hash per sketch.

    Each sketch picks the two occurrence-numbered k-mers with the least hashes and hashes them in
    text order, so texts agree on it only if they share both k-mers in the same order. An empty or
    NULL text has zeros.
    """
    if not text:
        return np.zeros(SKETCHES, np.uint32)
    value = _numbered_kmers(text)
    first, second = np.empty(SKETCHES, np.int64), np.empty(SKETCHES, np.int64)
    drawn = np.empty_like(value)
    for i, factor in enumerate(FACTORS):
        np.multiply(value, factor, out=drawn)
        first[i] = least = drawn.argmin()
        drawn[least] = LARGEST
        second[i] = drawn.argmin()
    a, b = value[np.minimum(first, second)], value[np.maximum(first, second)]
    return ((mix(a * GOLDEN + b) >> np.uint64(32)) | np.uint64(1)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of sketches on which two fingerprints agree."""
    return float((a == b).mean())


def compare_texts(docs: DataFrame, others: list[str], id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprints of each row's text and of its other text columns, with their likeness.

    Returns `doc_id`, `fingerprint` (hexadecimal) and for each name in `others` `<name>_fingerprint`
    and `near_<name>` (0 to 1). Equal texts have equal fingerprints; NULL texts count as empty.
    The columns in `keep` follow.
    """

    def compare(ids: list, *columns: list) -> list[list]:
        known: dict[str, np.ndarray] = {}

        def of(text: str | None) -> np.ndarray:
            if (text := text or "") not in known:
                known[text] = fingerprint(text)
            return known[text]

        marks = [[of(t) for t in c] for c in columns[: len(others) + 1]]
        out = [ids, [m.astype(">u4").tobytes().hex() for m in marks[0]]]
        for other in marks[1:]:
            out += [[m.astype(">u4").tobytes().hex() for m in other], [likeness(a, b) for a, b in zip(marks[0], other, strict=True)]]
        return [*out, *columns[len(others) + 1 :]]

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col), *others, *keep)
    schema = "doc_id long, fingerprint string" + "".join(f", {n}_fingerprint string, near_{n} double" for n in others) + declared(rows, keep)
    return map_rows(rows, schema, compare)
