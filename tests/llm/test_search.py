"""Ranked search against scoring every document, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from pennant.llm.search import search

SCHEMA = "doc_id long, text string, query int, rank int, score int, bound int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    number, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for (doc, c), n in zip(counts, sizes, strict=True):
            score = 0
            for t in set(terms(text)) & c.keys():
                m = 100 - 50 + 50 * n * number // total
                score += math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k,at_once", [(5, 2000), (40, 3)])
def test_ranks_match_scoring_all_documents(spark, k, at_once):
    draw = random.Random(k)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "漢字", "The", "x2"]
    texts = [" ".join(words[min(int(draw.expovariate(0.02)), 304)] + draw.choice(["", "", ".", "-a", "\n"]) for _ in range(draw.choice([3, 40, 200]))) for _ in range(300)]
    rows = list(enumerate([*texts, None, "", " .,", "the " * 30_000, *[texts[3]] * 60]))
    rows += [(None, texts[0]), (None, texts[1]), rows[4]]
    items = [(i, t[:150]) for i, t in enumerate(texts[:6])] + [(10, None), (11, ""), (12, "The the THE w3"), (13, "unheard"), (13, "w5 é")]
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], SCHEMA).repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(tuple(r) for r in search(docs, asked, k, at_once=at_once).collect()) == plain(rows, items, k)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(docs, items).count() == 0
    assert search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
