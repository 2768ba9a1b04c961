"""The corpus operators on small made-up rows, against brute force, round trips or held-out rows."""

import base64
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pennant.llm import classifier, duplicates, fingerprints, graph, languages, licenses, mixing, packing, rules, tokens, urls

SCHEMA = "doc_id long, text string, lang string, source string, mix string, root int, size int, block int, ids int"
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) for _ in range(words))


def edited(text: str, seed: int, edits: int) -> str:
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


# Odd rows: NULL, empty and white-space texts, a very long word, a very long text, repeated rows, a
# NULL id and a NULL source, next to columns whose names the operators use themselves.
ODD = [None, "", " \n\t", "x", "a b c d", "y" * 50_000, prose(1, 30_000), "é\x1c ß 漢字 😀", "tail  \n\n space ", prose(2), prose(2)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*ODD, *[edited(prose(k), k * 100 + i, i % 6) for k in range(3, 9) for i in range(8)]]
    rows = [(i, t, "en", "ab"[i % 2] if i else None, "m", 1, 2, 3, 4) for i, t in enumerate(texts)]
    rows += [rows[9], (None, prose(2), None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, empty):
    rows = [(r["doc_id"], shingles(r["text"])) for r in docs.collect()]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            x, y = rows[a][1], rows[b][1]
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted(((r[0], len(r[1]), least[g]) for r, g in zip(rows, group, strict=True)), key=str)
    found = duplicates.near_duplicates(docs)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()), key=str) == expected
    # A small `most` deals every group to several tasks; the result stays.
    split = duplicates.near_duplicates(docs, most=3)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in split.collect()), key=str) == expected
    kept = duplicates.keep_one(docs, found)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({least[g] for g in group})
    assert duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_at_lower_thresholds(spark):
    # 30 pairs that share 60 of 100 shingles; no band of 8 registers agrees in about half of them.
    texts = [" ".join(f"{k}-{i}" for i in range(start, start + 84)) for k in range(30) for start in (0, 20)]
    assert {len(shingles(a) & shingles(b)) for a, b in zip(texts[::2], texts[1::2], strict=True)} == {60}
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = duplicates.near_duplicates(table, percent=60)
    assert sorted(r["doc_id"] for r in found.where("kept").collect()) == list(range(0, 60, 2))
    assert duplicates.near_duplicates(table, percent=61).where("kept").count() == 60


def test_signatures_estimate_similarity():
    a, b = np.arange(250, dtype=np.uint64), np.arange(50, 300, dtype=np.uint64)
    one, two = duplicates.signatures([a, b])
    assert abs((one == two).mean() - 200 / 300) < 0.1
    assert (duplicates.signatures([a, a])[0] == one).all()


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 300), (None, 5)]
    found = {r["node"]: r["root"] for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 160), 100), 300: 300}


def test_token_counts_follow_edits(docs, empty):
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    edits = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(n).alias("length"), F.lit(t).alias("insert")) for s, n, t in [(0, 3, "in front"), (70, 500, " "), (10**6, 5, " at the end"), (40, 0, "mid\n\n"), (5, 1, None)]])
    edits = F.when(F.col("doc_id") != 3, edits)
    counted = tokens.count_tokens(docs.withColumn("edits", edits), keep=("edits",))
    for row in tokens.recount(counted).join(docs.select("doc_id", F.col("text").alias("before")).distinct(), "doc_id").collect():
        assert row["n_tokens"] == len(full.encode(row["before"] or "", add_special_tokens=False).ids)
        assert row["edited_tokens"] == len(full.encode(row["text"] or "", add_special_tokens=False).ids)
        assert sum(row["leaf_chars"]) == len(row["text"] or "")
    long = tokens.recount(counted).where("doc_id = 6").first()
    assert long["encoded_chars"] < 0.05 * len(long["text"])
    assert tokens.recount(tokens.count_tokens(empty.withColumn("edits", edits), keep=("edits",))).count() == 0


def test_mixing_reaches_its_weights(spark, docs, empty):
    rows = [(i, prose(i, 20), "big" if i % 10 else "small") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, max_repeats=3.0, block_size=2000).groupBy("source").agg(F.count("*"), F.count_distinct("doc_id"), F.max("mix.pass"))
    found = {r[0]: tuple(r[1:]) for r in mixed.collect()}
    assert found["big"] == (1800, 1800, 0)
    assert found["small"] == (600, 200, 2)
    even = mixing.mix_sources(table, target_entropy=0.6, block_size=2000).groupBy("source").count().collect()
    share = min(r["count"] for r in even) / sum(r["count"] for r in even)
    assert 0.27 < share < 0.31  # -p ln p - (1-p) ln (1-p) = 0.6 at p = 0.29
    result = mixing.mix_sources(docs, max_repeats=2.0)
    assert set(result.columns) == set(docs.columns)
    assert docs.drop("mix").exceptAll(result.drop("mix")).count() == 0
    assert mixing.mix_sources(empty, max_repeats=2.0).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs)


def test_mixing_uses_no_python_on_rows(docs):
    plan = mixing.mix_sources(docs, max_repeats=2.0)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_packing_keeps_every_token_once(docs, empty):
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    pieces = packing.pack(whole, block_docs=20).collect()
    for row in whole.collect():
        own = sorted((p for p in pieces if p["doc_id"] == row["doc_id"]), key=lambda p: p["start"])
        ids = [*full.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        assert b"".join(bytes(p["ids"]) for p in own) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert [p["start"] for p in own] == [sum(p["length"] for p in own[:i]) for i in range(len(own))]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 1024 and total & (total - 1) == 0
    assert packing.pack(empty).count() == 0


def test_licenses(spark, docs, empty):
    # Made-up documents with well-known notices.
    texts = [
        "First.\nReleased under the MIT License.\nLast.",
        "All rights reserved.",
        "Text\nThis work is licensed under the GNU General Public License, version 2.",
        "© 2021 Someone\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software",
        "Her driving licence expired and she drove home without it again.",
        prose(3, 3000) + ". This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. " + prose(4, 3000) + ". All rights reserved. " + prose(5),
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.find_licenses(table).collect()
    assert [(r["license"], r["added"]) for r in rows if r["doc_id"] == 5] == [("MPL-2.0", []), ("all-rights-reserved", [])]
    found = {r["doc_id"]: r for r in rows if r["doc_id"] != 5}
    assert {k: r["license"] for k, r in found.items()} == {0: "MIT", 1: "all-rights-reserved", 2: "GPL-2.0", 3: "MIT"}
    assert texts[0][found[0]["start"] :][: found[0]["length"]] == "Released under the MIT License."
    assert found[0]["missing"] == found[0]["added"] == []
    assert licenses.find_licenses(docs).count() == licenses.find_licenses(empty).count() == 0


def test_licenses_in_any_case():
    for name, wording in licenses.TEMPLATES:
        for text in (wording, wording.lower(), wording.upper()):
            found = licenses.notices(text)
            assert [(n[2], n[4], n[5]) for n in found] == [(name, [], [])], text


def test_url_rules_and_aliases(spark):
    table = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
    rules_table = spark.createDataFrame(table, "verdict string, host string, path string")
    addresses = [None, "", "no scheme/de/", "http://A.Example.ORG/en/12?x", "http://example.org/en/2", "http://x.com/de/1", "http://x.com/fr/1#a", "http://notorg/", "ftp://com/de/", "http://y.net/a", "http://y.net/b", "http://z.net/", "http://y.net/a", "http://éX.com?/de/"]
    pages = spark.createDataFrame([(i, u, None, "r") for i, u in enumerate(addresses)], "page_id long, url string, html string, rule string")
    links = spark.createDataFrame([("http://y.net/a", "http://y.net/c"), ("http://y.net/c", "http://x.com/de/1"), ("http://y.net/b", "http://x.com/de/9"), ("http://y.net/b", "http://q.org/")], "url string, target string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages, rules_table, links).collect()}
    assert found[0] == found[1] == found[2] == ("", "", None, "allow")
    assert found[3] == ("a.example.org", "/en/12", "example.org/en/1", "block")
    assert found[4] == ("example.org", "/en/2", "org/", "allow")
    assert found[5] == ("x.com", "/de/1", "com/de/", "block")
    assert found[6] == ("x.com", "/fr/1", "com/fr/", "allow")
    assert found[7] == ("notorg", "/", None, "allow")
    assert found[8] == ("com", "/de/", "com/de/", "block")
    assert found[9] == found[12] == ("y.net", "/a", None, "block")  # through two links
    assert found[10] == ("y.net", "/b", None, "allow")  # an allowed address wins over a blocked one
    assert found[13] == ("éx.com", "", None, "allow")
    assert len(found) == len(addresses)


def test_page_links(spark):
    html = "<HTML><link href='https://a.org/real' rel=\"canonical\"><meta http-equiv=refresh content='0; url=https://a.org/next'>"
    pages = spark.createDataFrame([("http://www.a.org/x/?utm_source=f#top", html, 1), (None, html, 2), ("http://b.org/", None, 3)], "url string, html string, target int")
    found = {(r["url"], r["target"]) for r in urls.page_links(pages).collect()}
    first = "http://www.a.org/x/?utm_source=f#top"
    assert found == {(first, "https://a.org/real"), (first, "https://a.org/next"), (first, "https://a.org/x"), ("http://b.org/", "https://b.org")}


def test_classifier_on_held_out_rows(spark, docs, empty):
    rows = [(i, prose(i, 40) if i % 3 else " ".join(w + "!!" for w in prose(i, 40).upper().split())) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("good")).union(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, good int"))
    model = classifier.train(table, labels, "good")
    held_out = table.where("doc_id >= 400").select("doc_id", classifier.score(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in held_out)
    odd = docs.withColumn("s", classifier.score(F.col("text"), model))
    assert odd.where("s BETWEEN 0 AND 1").count() == docs.count()
    assert classifier.train(empty, labels, "good").score("x") == 0.5


def test_fingerprints(docs, empty):
    text = prose(1, 300)
    near = [fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(edited(text, 1, n))) for n in (0, 5, 40, 250)]
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[3] < 0.1
    words = text.split()
    moved = " ".join([*words[150:], *words[:150]])  # the same k-mers in another order
    assert fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(moved)) < 0.75
    rows = fingerprints.compare_texts(docs.withColumn("same", F.col("text")), ["same"], keep=("lang",)).collect()
    assert len(rows) == docs.count() and all(r["near_same"] == 1 and r["fingerprint"] == r["same_fingerprint"] for r in rows)
    assert fingerprints.compare_texts(empty, ["lang"]).count() == 0


def test_fingerprints_of_near_copies_of_any_length():
    text = prose(1, 400)
    for size in (250, 512, 700, 1020, 1030):  # k-mer counts around powers of two and away from them
        near = fingerprints.likeness(fingerprints.fingerprint(text[:size]), fingerprints.fingerprint(text[: size + 15]))
        assert near > 0.8, size


def test_quality_rules_match_plain_counts(docs, empty):
    text = "a b c d e\na b c d e\nf # <g>\n\n"
    rows = docs.union(docs.limit(1).withColumn("doc_id", F.lit(900).cast("long")).withColumn("text", F.lit(text)))
    for row in rows.withColumn("r", rules.compression_rules(F.col("text"))).collect():
        value, found = row["text"] or "", row["r"]
        words = value.encode().split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = {w: 0 for w in windows}
        for w in windows:
            times[w] += 1
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [x for x in value.split("\n") if x.encode().split()]
        assert found["n_words"] == len(words)
        assert found["word_chars"] == sum(len(w.decode()) for w in words)
        assert found["n_symbols"] == sum(c in "#*$%&|<>" for c in value)
        assert found["n_dup_lines"] == len(lines) - len(set(lines))
        assert found["n_repeat_words"] == len(repeated)
    assert empty.select(rules.compression_rules(F.col("text"))).count() == 0


def test_compression_bands(spark):
    draw = random.Random(5)
    noise = base64.b64encode(draw.randbytes(3000)).decode()
    clean = " ".join("".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 8))) for _ in range(1500))
    table = spark.createDataFrame([("spam " * 400, "repetitive"), (noise, "incompressible"), (clean, None), (clean[:150], None), ("short", None), (clean + "ab" * 20_000, "repetitive")], "text string, expected string")
    for row in table.withColumn("r", rules.compression_rules(F.col("text"))).collect():
        assert row["r"]["reason"] == row["expected"], row["text"][:40]


def test_languages_and_mixtures(spark, docs, empty):
    # Two made-up languages with letter patterns of their own.
    def text(seed, kinds):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(kind) for _ in range(3)) for kind in kinds for _ in range(60))

    one, two = ["ka", "lo", "mi"], ["stra", "ück", "ent"]
    rows = [(i, text(i, [one if i % 2 else two]), "xx" if i % 2 else "yy") for i in range(120)]
    table = spark.createDataFrame([*rows, (500, None, "xx"), (501, "ka", None), (502, "² ½ 12 _!", "xx")], "doc_id long, text string, lang string")
    model = languages.train(table.where("doc_id < 80 OR doc_id >= 500"))
    found = {r["doc_id"]: r for r in languages.identify(table, model).collect()}
    assert all(found[i]["lang_pred"] == ("xx" if i % 2 else "yy") and found[i]["score"] == 1 for i in range(80, 120))
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0) for i in (500, 502))
    assert [name for name, _ in model.mixture(text(1, [one, one, two]))] == ["xx", "yy"]
    assert languages.identify(docs, model).count() == docs.count()
    assert languages.identify(docs, languages.train(empty)).where("lang_pred != 'und'").count() == 0


def test_languages_made_up_mostly_of_copies(spark):
    rows = [(f"{lang} {prose(i, 5)}", lang) for lang in ("xx", "yy") for i in range(40)]
    copies = spark.range(20_000).select(F.lit("copied").alias("text"), F.lit("xx").alias("lang"))
    table = spark.createDataFrame(rows, "text string, lang string")
    model = languages.train(table.union(copies), max_rows=20)
    assert model.languages == ["xx", "yy"]
    once = languages.train(table.union(copies.limit(1)), max_rows=20)
    assert (model.likelihood == once.likelihood).all()


def test_crc_of_ids_is_that_of_little_endian_numbers(spark):
    raw = b"".join(i.to_bytes(4, "little") for i in (1, 50256, 0))
    assert spark.createDataFrame([(raw,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(raw)
