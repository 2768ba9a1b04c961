"""A text quality classifier: logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.arrow import of_text
from pennant.llm.text import hashes, windows

# Runs of letters and digits, and runs of ASCII punctuation, so that "word!!" gives two tokens.
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[!-/:-@\[-`{-~]+")
REPEAT = np.uint64(1)


@dataclass(frozen=True)
class Model:
    """Weights by hashed feature; the last one is the intercept."""

    weights: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability of label 1; an empty text gets the intercept's."""
        index, value = features(text, len(self.weights) - 1)
        return float(1 / (1 + np.exp(-np.clip(self.weights[index] @ value, -35, 35))))


def features(text: str | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sparse vector of unit length over `size` hashed words and word pairs, then an intercept.

    A token that repeats the one before it counts as the same pair whatever the token is.
    """
    tokens = hashes(TOKEN.findall((text or "").encode("utf-8", "surrogatepass")))
    pairs = windows(tokens, 2)
    pairs[tokens[1:] == tokens[:-1]] = REPEAT
    index, times = np.unique((np.concatenate([tokens, pairs]) % np.uint64(size)).astype(np.int64), return_counts=True)
    value = np.sqrt(times)
    norm = np.sqrt(times.sum()) or 1.0
    return np.append(index, size), np.append(value / norm, 1.0)


def _fit(examples: Iterator[tuple[str, int]], size: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Follow the regularised leader, one example at a time (McMahan et al., 2013)."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(ni)) / alpha + l2))

    for text, label in examples:
        i, x = features(text, size)
        w = weights(z[i], n[i])
        g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
        n[i] += g * g
    return weights(z, n).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 12_000, size: int = 1 << 18, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> Model:
    """Fit on at most `max_rows` labelled rows, those with the least hash of their id.

    One task reads the sample in hash order and returns the weights, whose number is `size`. Rows
    of `labels` with a NULL id or label are left out. Without any labelled row every score is 0.5.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
        .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    )
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b["text"].to_pylist(), b["label"].to_pylist(), strict=True))
        yield pa.RecordBatch.from_pydict({"weights": [_fit(rows, size, alpha, beta, l1, l2).tobytes()]})

    ordered = sample.select("text", "label", F.xxhash64("id").alias("place"), "id").repartition(1).sortWithinPartitions("place", "id", "text")
    fitted = ordered.select("text", "label").mapInArrow(fit, "weights binary").first()
    return Model(np.frombuffer(bytes(fitted["weights"]), np.float32) if fitted else np.zeros(size + 1, np.float32))


def score(text: Column, model: Model) -> Column:
    """Probability (0 to 1) of label 1 for each text; NULL texts count as empty."""
    return of_text(text, "score double", lambda t: (model.score(t),))["score"]
