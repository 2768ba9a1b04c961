"""Ranked search for the documents that share most with each query, by signatures of bits.

1. Every document becomes a Bloom signature of its terms and of how often they occur. Signatures of
   documents of like size are stored as slices: one row of bits per hash value, one bit per document.
2. The slices of a query's terms tell which documents may hold them. A slice is never too low, so the sum
   of weights over the slices bounds the score of every document from above.
3. The documents with the highest bounds are scored exactly. The k-th best of these scores is reached
   by k documents at least, so a document whose bound is lower is out.
4. All documents that are left are scored exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.llm.arrow import map_rows, small
from pennant.llm.text import GOLDEN, hashes, mix
from pennant.session import materialize

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")  # of UTF-8 text
LEVELS = np.array([1, 2, 3, 4, 6, 10, 20])  # a signature tells whether a term occurs at least so often
HASHES = 4  # bits that an entry sets
BITS = 18  # bits per entry, so that about one in 500 absent entries seems present
BLOCK = 1024  # documents whose slices are stored together
CELLS = 32_000_000  # bits of such a block before they are packed
FIRST = 4  # times k documents are scored to find a score that k documents reach
BLOCK_SCHEMA = "ids binary, texts binary, lengths binary, height int, slices binary, counts array<long>"


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased."""
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _entries(words: list[bytes]) -> np.ndarray:
    """Hashes of words, one row per level."""
    return mix(hashes(words)[None, :] + LEVELS.astype(np.uint64)[:, None] * GOLDEN)


def _places(entries: np.ndarray, height: int) -> np.ndarray:
    """The slices that each entry sets, on a new first axis."""
    steps = np.arange(HASHES, dtype=np.uint64).reshape(-1, *[1] * entries.ndim)
    return (mix(entries + steps * GOLDEN) % np.uint64(height)).astype(np.int64)


def _height(entries: int) -> int:
    """Number of slices for documents with about as many entries, in steps of a factor of 2^0.5."""
    return math.ceil(BITS * 2 ** (math.ceil(2 * math.log2(entries)) / 2))


def slice_documents(docs: DataFrame, wanted: list[bytes]) -> DataFrame:
    """Blocks of documents as bit slices, and for each task one row of `counts` instead: in how many
    documents each `wanted` term occurs, the documents with terms, and all their terms."""
    numbers = {t: i for i, t in enumerate(wanted)}

    def block(height: int, members: list[tuple]) -> dict:
        ids, texts, lengths, entries = zip(*members, strict=True)
        bits = np.zeros((height, len(members)), bool)
        owner = np.repeat(np.arange(len(members)), [len(e) for e in entries])
        bits[_places(np.concatenate(entries), height), owner] = True
        return {
            "ids": np.array(ids, np.int64).tobytes(), "texts": b"".join(texts), "lengths": np.array(lengths, np.int64).tobytes(),
            "height": height, "slices": np.packbits(bits, axis=1).tobytes(), "counts": None,
        }

    kinds = [pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.list_(pa.int64())]
    schema = pa.schema([(c.split()[0], k) for c, k in zip(BLOCK_SCHEMA.split(", "), kinds, strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, open_blocks = np.zeros(len(wanted) + 2, np.int64), {}
        for batch in batches:
            for doc, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                found = terms(text)
                if not found:
                    continue
                times = Counter(found)
                counts[[numbers[t] for t in times.keys() & numbers.keys()]] += 1
                counts[-2:] += 1, len(found)
                if doc is None:
                    continue
                often = np.fromiter(times.values(), np.int64, len(times))
                entries = _entries(list(times))[often >= LEVELS[:, None]]
                height = _height(len(entries))
                members = open_blocks.setdefault(height, [])
                members.append((doc, xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass")), len(found), entries))
                if len(members) == BLOCK or len(members) * height > CELLS:
                    yield pa.RecordBatch.from_pylist([block(height, open_blocks.pop(height))], schema)
        for height, members in open_blocks.items():
            yield pa.RecordBatch.from_pylist([block(height, members)], schema)
        yield pa.RecordBatch.from_pylist([{"counts": counts.tolist()}], schema)

    return docs.mapInArrow(run, BLOCK_SCHEMA)


@dataclass(frozen=True)
class Queries:
    """Term weights of each query and the figures of the corpus that scores depend on."""

    words: list[bytes]
    weights: np.ndarray
    members: list[np.ndarray]  # numbers of each query's terms
    documents: int
    total: int

    def norm(self, length: np.ndarray | int) -> np.ndarray | int:
        """The length of a document against the mean, in percent, halfway to 100."""
        return 50 + 50 * length * self.documents // self.total

    def score(self, query: int, times: Counter, length: int) -> int:
        norm = int(self.norm(length))
        found = ((int(self.weights[t]), times[self.words[t]]) for t in self.members[query])
        return sum(w * (10**9 * n // (1000 * n + 20 * norm)) for w, n in found if n)

    def bounds(self, lengths: np.ndarray, height: int, slices: np.ndarray) -> np.ndarray:
        """Upper bound of the score of each query (row) and document of a block (column)."""
        present = np.bitwise_and.reduce(slices[_places(_entries(self.words), height)], axis=0)
        present = np.unpackbits(present, axis=-1, count=len(lengths))  # level, term, document
        norm = self.norm(lengths)
        most = [np.full(len(lengths), n) for n in LEVELS[1:] - 1] + [np.maximum(lengths, LEVELS[-1])]
        gains = np.array([10**9 * n // (1000 * n + 20 * norm) for n in most])
        gains = np.diff(gains, axis=0, prepend=0).astype(np.float64)
        out = np.zeros((len(self.members), len(lengths)))
        for query, chosen in enumerate(self.members):
            sums = np.tensordot(self.weights[chosen].astype(np.float64), present[:, chosen].astype(np.float64), (0, 1))
            out[query] = (sums * gains).sum(0)
        return out


def _highest(blocks: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, doc_id, bound) of the k highest bounds of each query in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, ids = np.zeros((len(queries.members), 0)), np.zeros((len(queries.members), 0), np.int64)
        for own, _, bounds in _bounded(batches, queries):
            best = np.concatenate([best, bounds], axis=1)
            ids = np.concatenate([ids, np.broadcast_to(own, bounds.shape)], axis=1)
            if best.shape[1] > k:
                top = np.argpartition(-best, k - 1, axis=1)[:, :k]
                best, ids = np.take_along_axis(best, top, 1), np.take_along_axis(ids, top, 1)
        query, place = np.nonzero(best)
        yield pa.record_batch([pa.array(query.astype(np.int32)), pa.array(ids[query, place]), pa.array(best[query, place])], names=["query", "doc_id", "bound"])

    return blocks.mapInArrow(run, "query int, doc_id long, bound double")


def _not_excluded(blocks: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """(query, doc_id, text_hash) of all documents whose bound reaches the query's `least` score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, bounds in _bounded(batches, queries):
            query, place = np.nonzero(bounds >= least[:, None])
            found = [texts[16 * p : 16 * p + 16] for p in place.tolist()]
            yield pa.record_batch([pa.array(query.astype(np.int32)), pa.array(ids[place]), pa.array(found, pa.binary())], names=["query", "doc_id", "text_hash"])

    return blocks.mapInArrow(run, "query int, doc_id long, text_hash binary")


def _bounded(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
    for batch in batches:
        for ids, texts, lengths, height, slices in zip(*(batch[c].to_pylist() for c in ("ids", "texts", "lengths", "height", "slices")), strict=True):
            bits = np.frombuffer(slices, np.uint8).reshape(height, -1)
            yield np.frombuffer(ids, np.int64), texts, queries.bounds(np.frombuffer(lengths, np.int64), height, bits)


def _scored(docs: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """(query, doc_id, score) of each pair, from the document's text."""
    chosen = materialize(pairs.groupBy(F.col("doc_id").alias("chosen_id")).agg(F.collect_set("query").alias("queries")))
    number = chosen.agg(F.sum(F.size("queries"))).first()[0] or 0
    rows = docs.join(small(chosen, number), F.col("doc_id") == F.col("chosen_id")).select("doc_id", "text", "queries")

    def score(ids: list, texts: list, wanted: list) -> list[list]:
        out = [[], [], []]
        for doc, text, own in zip(ids, texts, wanted, strict=True):
            found = terms(text)
            times = Counter(found)
            for query in own:
                for column, value in zip(out, (query, doc, queries.score(query, times, len(found))), strict=True):
                    column.append(value)
        return out

    return map_rows(rows, "query int, doc_id long, score long", score).where("score > 0")


def _ranked(rows: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)


def _search(docs: DataFrame, items: list, k: int) -> DataFrame | None:
    texts = [sorted(set(terms(i["text"]))) for i in items]
    words = sorted(set().union(*texts))
    blocks = materialize(slice_documents(docs, words))
    sums = blocks.select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    counts = np.zeros(len(words) + 2, np.int64)
    counts[[r["pos"] for r in sums]] = [r["n"] for r in sums]
    found, documents, total = counts[:-2], int(counts[-2]), int(counts[-1])
    if not total or not words:
        return None
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in found.tolist()])
    numbers = {t: i for i, t in enumerate(words)}
    queries = Queries(words, weights, [np.array([numbers[t] for t in own], np.int64) for own in texts], documents, total)

    blocks = blocks.where("ids IS NOT NULL").drop("counts")
    first = _ranked(_highest(blocks, queries, FIRST * k), ["query"], [F.desc("bound"), "doc_id"], FIRST * k)
    reached = _ranked(_scored(docs, first, queries), ["query"], [F.desc("score")], k).where(F.col("rank") == k)
    least = np.ones(len(items))
    for row in reached.select("query", "score").collect():
        least[row["query"]] = row["score"]
    # Equal texts have equal scores, so only the k least ids of each can be among the best.
    left = _ranked(_not_excluded(blocks, queries, least), ["query", "text_hash"], ["doc_id"], k)
    best = _ranked(_scored(docs, left, queries), ["query"], [F.desc("score"), "doc_id"], k)
    ids = docs.sparkSession.createDataFrame([(n, i["id"]) for n, i in enumerate(items)], "query int, item_id long")
    return best.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text", at_once: int = 2000) -> DataFrame:
    """The `k` documents with the highest scores above 0 for each query.

    A query's terms count once each. With N documents that have terms, df of them holding a term, the
    term's weight is floor(1000 * ln((2N + 2) / (2df + 1))). A document in which it occurs tf times adds
    weight * (10^9 tf div (1000 tf + 20 m)), where m is 50 + (50 n N div L), n its number of terms and L that of
    all documents.

    Returns `item_id`, `rank` (from 1; equal scores by ascending id), `doc_id` and `score`. Documents with a
    NULL id count in N, df and L, but are not returned. NULL and empty texts have no terms, so such
    queries and documents give no rows. Of repeated queries each gives its rows.

    Queries are taken `at_once` at a time, each time with one pass over all documents.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).cast("long").alias("id"), F.col(query_text_col).alias("text"))
    parts = math.ceil(asked.count() / at_once)
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in range(parts):
        items = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        found = _search(docs, items, k) if items else None
        out = out if found is None else out.unionByName(found)
    return out
