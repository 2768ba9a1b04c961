"""Language identification as a mixture of languages fitted to each document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.llm.arrow import map_rows, small
from pennant.llm.text import GOLDEN, mix
from pennant.session import materialize

NOT_LETTERS = regex.compile(r"\P{L}+")  # "²" and "½" are no letters
UNKNOWN = "und"


def ngram_counts(text: str | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter pairs and triples (word edges included) of the lower-cased text, with counts."""
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    pairs = codes[:-1] * GOLDEN + codes[1:]
    triples = pairs[:-1] * GOLDEN + codes[2:]
    return np.unique((mix(np.concatenate([pairs, triples])) % np.uint64(size)).astype(np.int64), return_counts=True)


@dataclass(frozen=True)
class Model:
    """Probability of each hashed n-gram in each language, one row per language."""

    languages: list[str]
    likelihood: np.ndarray

    def mixture(self, text: str | None, rounds: int = 12, penalty: float = 3.0) -> list[tuple[str, float]]:
        """The document's languages with their shares, largest first; empty without letters.

        Expectation-maximisation fits the shares of a set of languages. The set grows by the
        language that raises the likelihood most while the gain exceeds `penalty * ln(n-grams)`.
        """
        index, times = ngram_counts(text, self.likelihood.shape[1])
        if not len(index) or not self.languages:
            return []
        table, total = self.likelihood[:, index], times.sum()
        alone = np.log(table) @ times
        chosen, shares, best = [int(alone.argmax())], np.ones(1), alone.max()
        while len(chosen) < len(self.languages):
            mixed = shares @ table[chosen]
            gains = np.log(0.8 * mixed + 0.2 * table) @ times
            gains[chosen] = -np.inf
            trial = [*chosen, int(gains.argmax())]
            guess = np.append(0.8 * shares, 0.2)
            for _ in range(rounds):
                part = guess[:, None] * table[trial]
                guess = (part / part.sum(0)) @ times / total
            found = np.log(guess @ table[trial]) @ times
            if found - best <= penalty * np.log(total + 1):
                break
            chosen, shares, best = trial, guess, found
        order = np.argsort(-shares, kind="stable")
        return [(self.languages[chosen[i]], min(1.0, float(shares[i]))) for i in order]


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_rows: int = 1000, size: int = 1 << 16, smoothing: float = 0.5) -> Model:
    """Count n-grams per language over at most `max_rows` of its texts, those with the least hash.

    Copies of a text count once. Rows with a NULL text or language are left out. The model has `size` numbers per language.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    # Texts whose hash is too large to be among the first are left out before any text moves: of a
    # language with n distinct texts, about three times `max_rows` go on. An estimate of n is
    # enough for that: it is off by a few percent.
    rows = rows.withColumn("place", F.xxhash64("text"))
    sizes = materialize(rows.groupBy("lang").agg(F.approx_count_distinct("place").alias("n")))
    likely = F.col("place").cast("double") <= 2.0**64 * F.least(F.lit(1.0), 3 * max_rows / F.col("n")) - 2.0**63
    near = rows.join(small(sizes, sizes.count()), "lang").where(likely).dropDuplicates(["lang", "place"])
    first = Window.partitionBy("lang").orderBy("place")
    sample = near.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= max_rows)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(size)
        for text in group["text"]:
            index, times = ngram_counts(text, size)
            counts[index] += times
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "counts": [counts.tobytes()]})

    fitted = sorted(sample.select("lang", "text").groupBy("lang").applyInPandas(count, "lang string, counts binary").collect())
    table = np.array([np.frombuffer(bytes(r["counts"])) for r in fitted]).reshape(len(fitted), size) + smoothing
    return Model([r["lang"] for r in fitted], table / table.sum(1, keepdims=True))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `lang_pred`, `score` (share of that language) and `languages` (all with shares).

    Texts that are NULL or have no letter get `und` with score 0.
    """

    def judge(ids: list, texts: list) -> list[list]:
        found = [model.mixture(t) for t in texts]
        return [
            ids, [f[0][0] if f else UNKNOWN for f in found], [f[0][1] if f else 0.0 for f in found],
            [[{"lang": name, "share": share} for name, share in f] for f in found],
        ]

    schema = "doc_id long, lang_pred string, score double, languages array<struct<lang:string,share:double>>"
    return map_rows(docs.select(F.col(id_col).cast("long"), F.col(text_col)), schema, judge)
