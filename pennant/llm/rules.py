"""Quality rules from how well a text compresses."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column

from pennant.llm.arrow import of_text
from pennant.llm.text import hashes, windows, words

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Limits of compressed size / size for texts of at least `min_bytes` UTF-8 bytes."""

    min_bytes: int
    lowest: float
    highest: float


# Prose compresses to about 0.7 of its size at 150 bytes, 0.5 at 1-2 kB and 0.4 at 20 kB. Short
# texts leave the compressor little to refer back to, so their ratios lie higher and spread wider;
# below the first band nothing can be told from the ratio. Encoded bytes (base64) stay above 0.75.
BANDS = (
    Band(100, 0.40, 1.10),
    Band(300, 0.42, 0.90),
    Band(1000, 0.38, 0.74),
    Band(4000, 0.34, 0.70),
)


def _outside(ratio: float, size: int, bands: tuple[Band, ...]) -> str | None:
    band = next((b for b in reversed(bands) if size >= b.min_bytes), None)
    if band is None or band.lowest <= ratio <= band.highest:
        return None
    return "repetitive" if ratio < band.lowest else "incompressible"


def _repeated_words(tokens: list[bytes], size: int) -> int:
    """Words that lie in a `size`-word window found twice or more in the text."""
    seen = windows(hashes(tokens), size)
    if len(seen) < 2:
        return 0
    _, place, times = np.unique(seen, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[place] > 1)
    edge = np.zeros(len(tokens) + 1, np.int64)
    edge[starts] += 1
    np.subtract.at(edge, starts + size, 1)
    return int((np.cumsum(edge[:-1]) > 0).sum())


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def compression_rules(text: Column, bands: tuple[Band, ...] = BANDS, chunk_bytes: int = 4096, bad_chunks: float = 0.5, window: int = 5) -> Column:
    """Judge a text by zstandard ratios of the whole text and of its fixed-size chunks.

    A text is rejected as repetitive or incompressible if its whole ratio, or that of more than
    `bad_chunks` of its chunks, lies outside the limits for that length. Chunks find a long text
    that repeats a page at a time, or that hides a long encoded block.

    Returns a struct: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` (words
    in `window`-word windows found twice or more), `ratio` (NULL for an empty text), `n_chunks`,
    `n_bad_chunks` and `reason` (NULL: accepted). NULL texts count as empty, and empty texts are
    accepted here: they have no ratio.
    """

    def judge(text: str) -> tuple:
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)
        raw, tokens = text.encode("utf-8", "surrogatepass"), words(text)
        ratio = len(compressor.compress(raw)) / len(raw) if raw else None
        reason = _outside(ratio, len(raw), bands) if raw else None
        chunks = [raw[i : i + chunk_bytes] for i in range(0, len(raw), chunk_bytes)] if len(raw) > chunk_bytes else []
        found = [x for c in chunks if (x := _outside(len(compressor.compress(c)) / len(c), len(c), bands))]
        if reason is None and len(found) > bad_chunks * len(chunks):
            reason = max(sorted(set(found)), key=found.count)
        return (
            len(tokens), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            _repeated_lines(text), _repeated_words(tokens, window), ratio, len(chunks), len(found), reason,
        )

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " ratio double, n_chunks int, n_bad_chunks int, reason string"
    )
    return of_text(text, schema, judge)


def base_failed(judged: Column, min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Whether a text has too few words, or too many of them in repeated windows."""
    return (judged["n_words"] < min_words) | (100 * judged["n_repeat_words"] > max_repeat_percent * judged["n_words"])


def accepted(judged: Column) -> Column:
    """Whether both the base rule and the compression bands accept a text."""
    return ~base_failed(judged) & judged["reason"].isNull()
