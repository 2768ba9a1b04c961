"""Packing token sequences into training windows with little padding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.tokens import encoder, tokenizer_dir

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def combinations(lengths: np.ndarray, counts: np.ndarray, window: int, partners: int = 6) -> np.ndarray:
    """Pairs and triples of present lengths that fill `window` exactly, as rows of three lengths.

    0 stands for no third piece. Triples join each length with the `partners` most frequent ones.
    """
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    rest = window - lengths
    pairs = [(a, r, 0) for a, r in zip(lengths, rest, strict=True) if a <= r and present[r]]
    common = lengths[np.argsort(-counts, kind="stable")[:partners]]
    triples = {tuple(sorted((a, b, window - a - b))) for a in lengths for b in common if 0 < window - a - b and present[window - a - b]}
    return np.array([*pairs, *sorted(triples)], np.int64).reshape(-1, 3)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern to use up the histogram.

    Multiplicative updates keep every count non-negative and never raise the squared error.
    """
    weight = np.array(histogram, float)
    weight[0] = 0
    used = patterns > 0
    pull = np.where(used, weight[patterns], 0).sum(1)
    times = np.full(len(patterns), weight.sum() / (3 * max(1, len(patterns))) + 1e-9)
    for _ in range(rounds):
        have = np.bincount(patterns.ravel(), np.repeat(times, 3), len(weight))
        times *= pull / np.maximum(np.where(used, have[patterns], 0).sum(1), 1e-12)
    return times


def plan(sizes: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (item, start, length) that hold every token of `sizes` once.

    Long items first give whole windows. The ends left over fill windows by the rounded repeat
    counts; what remains is packed greedily, largest piece first, and the piece that no longer
    fits is cut. The last, partly filled window is cut into powers of two, which need no padding.
    """
    sequences, ends = [], defaultdict(list)
    for item, size in enumerate(sizes):
        whole = size // window * window
        sequences += [[(item, start, window)] for start in range(0, whole, window)]
        if size > whole:
            ends[size - whole].append((item, whole))
    histogram = np.zeros(window + 1, np.int64)
    for length, pieces in ends.items():
        histogram[length] = len(pieces)
    lengths = np.flatnonzero(histogram)
    patterns = combinations(lengths, histogram[lengths], window)
    if len(patterns):
        times = np.rint(repeat_counts(patterns, histogram)).astype(int)
        for k in np.argsort(-times, kind="stable"):
            if not times[k]:
                break
            parts = [int(x) for x in patterns[k] if x]
            for _ in range(times[k]):
                if any(len(ends[x]) < parts.count(x) for x in parts):
                    break
                sequences.append([(*ends[x].pop(), x) for x in parts])

    free = sum(1 << x for x in ends if ends[x])  # bit x: a piece of length x is left
    current, room = [], window
    while free:
        fits = free & ((2 << room) - 1)
        length = (fits or free).bit_length() - 1
        item, start = ends[length].pop()
        if not ends[length]:
            free ^= 1 << length
        taken = min(length, room)
        current.append((item, start, taken))
        if taken < length:
            ends[length - taken].append((item, start + taken))
            free |= 1 << (length - taken)
        room -= taken
        if not room:
            sequences.append(current)
            current, room = [], window
    return sequences + _powers(current)


def _powers(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a partly filled sequence into sequences whose lengths are powers of two."""
    total, out = sum(p[2] for p in pieces), []
    pieces = pieces[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        out.append([])
        while room:
            item, start, length = pieces.pop()
            taken = min(length, room)
            out[-1].append((item, start, taken))
            if taken < length:
                pieces.append((item, start + taken, length - taken))
            room -= taken
    return out


def pack(docs: DataFrame, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", window: int = 1024, end_id: int = 0, block_docs: int = 4096, block_tokens: int = 4_000_000) -> DataFrame:
    """Pack every document's token ids, closed by `end_id`, into sequences of at most `window`.

    Returns one row per piece: `doc_id`, `start` (ids of the document before it), `length`, `ids`
    (little-endian unsigned 32-bit), `doc_tokens`, `sequence_id` and `offset` in that sequence. A
    sequence is full or its length is a power of two. NULL and empty texts give the end id alone.

    Each task packs its documents in blocks of at most `block_docs` documents or `block_tokens`
    tokens (one longer document is a block of its own), so no shuffle is needed and memory doesn't
    grow with the input. Sequence ids are unique, not consecutive.
    """
    path = tokenizer_dir(folder)

    def rows(block: list[tuple], first: int) -> tuple[int, pa.RecordBatch]:
        sequences = plan([len(ids) // 4 for _, ids in block], window)
        columns = [[] for _ in range(7)]
        for number, pieces in enumerate(sequences, first):
            offset = 0
            for item, start, length in pieces:
                doc, ids = block[item]
                for column, value in zip(columns, (doc, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, number, offset), strict=True):
                    column.append(value)
                offset += length
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        return first + len(sequences), pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, held = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                block.append((doc, np.array([*encoder(path).ids(text.as_py()), end_id], "<u4").tobytes()))
                held += len(block[-1][1]) // 4
                if len(block) >= block_docs or held >= block_tokens:
                    number, out = rows(block, number)
                    yield out
                    block, held = [], 0
        if block:
            yield rows(block, number)[1]

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, SCHEMA)
