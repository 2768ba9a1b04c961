"""From raw documents to packed training sequences.

Quality rules and a quality classifier remove poor documents, one document of each group of near
duplicates stays, sources are mixed to their target weights, and the result is packed into windows
of 1024 tokens. Each stage is stored as Parquet before the next one reads it. All but the last keep the
columns of their input as they are, whatever their names; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm import classifier, duplicates, mixing, packing, rules
from pennant.llm.arrow import unused
from pennant.session import new_run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the word rules and the compression bands accept. NULL and empty texts go."""
    name = unused(docs, "judged")
    judged = docs.withColumn(name, rules.compression_rules(F.col("text")))
    return judged.where(rules.accepted(F.col(name))).drop(name)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, scores as good (0.7 or more).
    NULL texts count as empty; all empty texts have the same score."""
    model = classifier.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality")
    name = unused(docs, "score")
    return docs.withColumn(name, classifier.score(F.col("text"), model)).where(F.col(name) >= 0.7).drop(name)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which have a similarity of 0.8 or more.
    NULL and empty texts are near no other; of rows that repeat an id and its text one stays."""
    return duplicates.keep_one(docs, duplicates.near_duplicates(docs, percent=80))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice, in the order of the mixture.
    A NULL source is a source of its own; documents without words come once."""
    name = unused(docs, "mix")
    return mixing.mix_sources(docs, max_repeats=2.0, mix_col=name).orderBy(name).drop(name)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids with their sequence and offset.
    NULL and empty texts give the closing id alone."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; stages are kept in the checkpoint folder."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
