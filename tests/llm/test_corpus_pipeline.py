"""The pipeline's stages on the small stored tables."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from pennant.llm import mixing


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    words = [f"w{i}" for i in range(250)]
    texts = [" ".join(words[start : start + 184]) for start in (0, 20, 61)]  # 160 of 200 shingles shared, then 139 of 221
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.near_duplicates(spark, table, "").collect()) == [0, 2]


def test_documents_are_in_the_order_of_the_mixture(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = sorted((tuple(r["mix"]), r["doc_id"]) for r in mixing.mix_sources(docs, max_repeats=2.0).select("mix", "doc_id").collect())
    assert [r["doc_id"] for r in corpus_pipeline.source_mixing(spark, docs, folder).collect()] == [doc for _, doc in mixed]


def test_stages_in_turn(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] <= counts[4]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_keep_odd_rows_and_columns_in_order(spark, tmp_path):
    # Made-up texts; the columns have names that the stages might use for their own.
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "do", "mi", "re", "su") for b in ("l", "n", "ra", "to", "vi", "k")]
    good = [" ".join(draw.choice(words) + str(draw.randrange(99)) for _ in range(n)) for n in (60, 200, 30_000)]
    texts = [*good, good[1], None, "", "x " * 5000, "too short"]
    extra = ["judged", "_judged", "score", "_score", "_text_hash", "text_hash", "kept_id", "mix", "_mix", "before"]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in extra)
    rows = [(i, t, None, None if i == 0 else "a", None, *[f"{c}{i}" for c in extra]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, int(i < 4), 0) for i in range(8)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {"quality rules": {0, 1, 2, 3}, "near duplicates": {0, 1, 2, 4, 5, 6, 7}, "source mixing": set(range(8))}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns, name
        found = out.collect()
        assert {tuple(r) for r in found} <= set(rows), name
        if name in kept:
            assert {r["doc_id"] for r in found} == kept[name], name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    pieces = corpus_pipeline.sequence_packing(spark, docs, "")
    assert {r["doc_id"]: r["n"] for r in pieces.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}.keys() == set(range(8))
    assert {r["doc_id"] for r in pieces.where("doc_tokens = 1").collect()} == {4, 5}
    assert corpus_pipeline.sequence_packing(spark, docs.limit(0), "").count() == 0
