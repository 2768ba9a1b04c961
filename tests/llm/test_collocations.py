"""Phrases against a plain count of all word sequences, on small made-up texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pennant.llm.collocations import association, collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, times int, rank int"


def plain(rows, max_words, min_times, top):
    counts = {}
    for text, lang in rows:
        c = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for i in range(len(words)):
                for k in range(1, max_words + 1):
                    if i + k <= len(words):
                        c[tuple(words[i : i + k])] += 1
    out = []
    for lang, c in counts.items():
        n = sum(v for p, v in c.items() if len(p) == 1)
        candidates = {p: a for p, a in c.items() if len(p) > 1 and a >= min_times}
        found = []
        for p, a in candidates.items():
            holders = [f for q, f in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * f >= 50 * a for f in holders):
                continue
            score, _, left, right = min((1_000_000 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def texts(seed):
    draw = random.Random(seed)
    words = ["New", "York", "new", "city", "hall", "É", "é", "漢字", "a\x1cb", "the", "the", "of", " x"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ; ", "\r\n"]
    return "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(200)))


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_phrases_match_a_plain_count(spark, max_words):
    rows = [(texts(i), ["en", "de", None][i % 3]) for i in range(60)]
    rows += [(None, "en"), ("", "en"), (" ., ", "fr"), ("word " * 30, "de"), ("New York City " * 40_000, "es"), *[rows[0]] * 5]
    table = spark.createDataFrame([(i, t, lang, "p", 1, 2) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = collocations(table, max_words, min_times=4, top=40)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, max_words, 4, 40)


def test_scores_are_exact_beyond_64_bits(spark):
    values = [(10**13 + 7, 10**13 + 9, 10**13 + 11), (3, 7, 11), (10, 10, 10)]
    table = spark.createDataFrame(values, "a long, l long, r long")
    found = [r[0] for r in table.select(association(F.col("a"), F.col("l"), F.col("r"))).collect()]
    assert found == [1_000_000 * a * a // (left * right) for a, left, right in values]


def test_no_rows_without_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, "once only", "en", "", 1, 1)], SCHEMA)).count() == 0
