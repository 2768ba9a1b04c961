"""The corpus operators over stored tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm import classifier, collocations, duplicates, languages, licenses, mixing, packing, rules, search, urls, vectors

# Verdict, host and path of the site rules.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(column: str, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text; -1 for a NULL id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(-1))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85 of 5-word shingles."""
    return duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its places in a mixture that repeats no source more than twice."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), max_repeats=2.0).select("doc_id", "source", "mix.*")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents with their place and wording differences."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 1024 tokens, with a CRC-32 of their ids."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's url by the site rules and by its other addresses."""
    pages = _table(spark, tables_dir, "pages")
    rules_table = F.broadcast(spark.createDataFrame(URL_RULES, "verdict string, host string, path string"))
    return urls.judge_urls(pages, rules_table, urls.page_links(pages)).drop("url")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; fold 2 of 4 is held out of training."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = classifier.train(docs, labels.where(_fold("doc_id", 4) != 2), "quality")
    scored = docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), classifier.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and compression figures of every document, and whether the rules keep it."""
    judged = _table(spark, tables_dir, "documents").select("doc_id", rules.compression_rules(F.col("text")).alias("r"))
    return judged.select("doc_id", "r.*", rules.base_failed(F.col("r")).alias("base_failed"), rules.accepted(F.col("r")).alias("kept"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; fold 0 of 5 is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    model = languages.train(docs.where(_fold("doc_id", 5) != 0))
    return languages.identify(docs, model).select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "languages")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.93 or more to others of their label."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"))
