"""Phrases whose words stand together more often than their parts would suggest.

Counts of word sequences are kept as sorted streams. The stream of sequences of one length, in order of
their first words, is merged with the next shorter one, which gives the counts of all beginnings and,
the other way round, of all extensions to the right. The same merge in order of the last words gives
the counts of all endings and extensions to the left. No step looks a count up in a table in memory.

Sequences are counted length by length. A bit map of bounded size tells which shorter ones are frequent,
so most rare sequences are ruled out before they are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.llm.arrow import map_rows
from pennant.llm.text import hashes, windows
from pennant.session import materialize

BREAK = b"."  # stands for all characters that end a piece; no word holds it
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
CHUNK_BYTES = 4_000_000  # text that a task counts at a time
FILTER_BITS = 1 << 28  # 32 MB at most, however many sequences are frequent
BUCKETS = 16  # parts of a language that are ranked on their own first


@dataclass(frozen=True)
class Filter:
    """A set of word sequences of one length as a bit map: never misses one, may hold a few others."""

    words: int
    bits: np.ndarray

    def holds(self, lang: str, tokens: np.ndarray) -> np.ndarray:
        """For each place in a text of word hashes, whether the sequence there may be in the set."""
        place = sequence_hashes(lang, tokens, self.words) % np.uint64(8 * len(self.bits))
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def sequence_hashes(lang: str, tokens: np.ndarray, words: int) -> np.ndarray:
    return windows(tokens, words) ^ hashes([lang.encode()])[0]


def frequent_filter(frequent: DataFrame, words: int) -> Filter:
    """The filter of `frequent` (lang, phrase), 16 bits for each phrase up to `FILTER_BITS` in all."""
    size = min(FILTER_BITS, max(1 << 15, 1 << (16 * frequent.count()).bit_length()))

    def places(langs: list, phrases: list) -> list[list]:
        found = [sequence_hashes(lang, hashes(phrase.encode().split(b" ")), words)[0] for lang, phrase in zip(langs, phrases, strict=True)]
        return [[int(h) % size + 1 for h in found]]

    bits = map_rows(frequent.select("lang", "phrase"), "bit long", places)
    maps = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map"))
    table = np.zeros((size >> 15, 4096), np.uint8)
    for row in maps.collect():
        table[row["bucket"] - 1] = np.frombuffer(row["map"], np.uint8)
    return Filter(words, table.reshape(-1))


def _runs(lang: str, tokens: list[bytes], words: int, known: Filter | None) -> tuple[pa.Array, np.ndarray]:
    """Distinct runs of so many words, and their counts."""
    encoded = pa.array(tokens, pa.binary()).dictionary_encode()
    vocabulary, ids = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
    inside = np.array([w != BREAK for w in vocabulary], bool)[ids]
    starts = np.lib.stride_tricks.sliding_window_view(inside, words).all(1) if len(ids) >= words else np.zeros(0, bool)
    if known and len(starts):
        held = known.holds(lang, hashes(vocabulary)[ids])
        starts &= held[:-1] & held[1:]  # both the run without its last and that without its first word
    places = np.flatnonzero(starts)
    codes = ids[places].astype(np.int64)
    for i in range(1, words):
        codes = np.unique(codes, return_inverse=True)[1] * len(vocabulary) + ids[places + i]
    _, first, times = np.unique(codes, return_index=True, return_counts=True)
    parts = [encoded.dictionary.take(pa.array(ids[places[first] + i])) for i in range(words)]
    return pc.binary_join_element_wise(*parts, b" ").cast(pa.string()), times


def count_runs(docs: DataFrame, words: int, known: Filter | None = None) -> DataFrame:
    """(lang, phrase, times): how often each run of `words` words occurs in each language of `docs` (lang,
    text). Runs with a shorter run that `known` rules out are left out.

    A-Z are lower-cased. A run lies within a piece of text without any of `.,;:!?` and line breaks.
    """

    def counted(texts: dict[str, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, pieces in texts.items():
            tokens = BREAK.join(pieces).lower().translate(BREAKS).replace(BREAK, b" . ").split()
            phrases, times = _runs(lang, tokens, words, known)
            yield pa.record_batch([pa.array([lang] * len(times), pa.string()), phrases, pa.array(times)], names=["lang", "phrase", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = {}, 0
        for batch in batches:
            for lang, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()).to_pylist(), strict=True):
                texts.setdefault(lang, []).append(text)
                held += len(text)
                if held > CHUNK_BYTES:
                    yield from counted(texts)
                    texts, held = {}, 0
        yield from counted(texts)

    # A chunk has one row for a phrase, however frequent, so no task gets more than its share, and
    # counting once more before the rows move would merge few of them.
    counts = docs.mapInArrow(run, "lang string, phrase string, times long").repartition("lang", "phrase")
    return counts.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))


def association(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a^2 / (left * right)) in exact arithmetic of 38 digits."""
    a, left, right = (c.cast("decimal(38,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(38,0)") * a * a, left * right)


def collocations(docs: DataFrame, max_words: int = 3, min_times: int = 10, covered: int = 50, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The `top` phrases of 2 to `max_words` words of each language by how strongly their parts attract.

    A phrase of `a` occurrences, at least `min_times`, is cut into a first part, which occurs `l` times,
    and a rest, which occurs `r` times; its score is floor(1000000 * a * a / (l * r)) for the cut that gives
    the least, the first such one in ties. A phrase is left out if a longer one that holds it has at least
    `covered` percent of its occurrences.

    Returns `lang`, `rank` (from 1; equal scores by `a`, then phrase), `phrase`, `a`, `l`, `r`, `n` (all
    words of the language) and `score`. NULL and empty texts hold no words; NULL languages are `und`;
    repeated rows count each time; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    single = materialize(count_runs(texts, 1))
    totals = single.groupBy("lang").agg(F.sum("times").alias("n"))
    # No part of a phrase is rarer than the phrase, so rare words and phrases can be left out at once.
    # starts: counts of a phrase's first 1, 2, ... words; ends: of its last 1, 2, ... words.
    streams = [single.where(F.col("times") >= min_times).select("lang", "phrase", F.array("times").alias("starts"), F.array("times").alias("ends"))]
    for words in range(2, max_words + 1):
        counts = count_runs(texts, words, frequent_filter(streams[-1], words - 1)).where(F.col("times") >= min_times)
        stream = counts.select("*", F.substring_index("phrase", " ", words - 1).alias("head"), F.substring_index("phrase", " ", 1 - words).alias("tail"))
        heads = streams[-1].select("lang", F.col("phrase").alias("head"), "starts").hint("merge")
        tails = streams[-1].select("lang", F.col("phrase").alias("tail"), "ends").hint("merge")
        merged = stream.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
        both = [F.concat(c, F.array("times")).alias(c) for c in ("starts", "ends")]
        streams.append(materialize(merged.select("lang", "phrase", "times", "head", "tail", *both)))

    found = []
    for words, stream in enumerate(streams[1:], 2):
        cuts = []
        for k in range(1, words):
            left, right = F.get("starts", F.lit(k - 1)), F.get("ends", F.lit(words - k - 1))
            cuts.append(F.struct(association(F.col("times"), left, right).alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
        rows = stream.select("lang", "phrase", F.col("times").alias("a"), F.array_min(F.array(*cuts)).alias("cut"))
        if words < max_words:
            inner = streams[words].select("lang", F.explode(F.array("head", "tail")).alias("phrase"), "times")
            longer = inner.groupBy("lang", "phrase").agg(F.max("times").alias("longer")).hint("merge")
            rows = rows.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a"))).drop("longer")
        found.append(rows)
    best, order = reduce(DataFrame.unionByName, found), [F.desc("cut.score"), F.desc("a"), "phrase"]
    for part in ([F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS))], []):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", *part).orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
