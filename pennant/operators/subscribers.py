"""Recap recipients: active subscribers and the ';'-joined recipient string."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_subscribers(email_list: DataFrame, is_test: bool = False) -> DataFrame:
    """Rows with is_active = 1 (and is_test_email = 1 in test mode); NULL flags do not
    qualify. Rows stay unchanged, repeats included."""
    keep = F.col("is_active") == 1
    if is_test:
        keep = keep & (F.col("is_test_email") == 1)
    return email_list.where(keep)


def _partition_count(df: DataFrame, fallback: int = 200) -> int:
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(fallback))
    return int(setting) if str(setting).isdigit() else fallback


def recipient_list(email_list: DataFrame, is_test: bool = False, chunks: int | None = None) -> DataFrame:
    """One row, recipients: the active addresses sorted by code point and joined with ';'
    ('' when there are none). NULL addresses are skipped; others are used as stored.

    The sort is a range partitioning into `chunks` runs (default: the shuffle partition
    count); each run is joined in its own task and only the run strings meet in the last
    step, so no task sorts the whole list.
    """
    emails = active_subscribers(email_list, is_test).where(F.col("email").isNotNull()).select("email")
    n = chunks or _partition_count(email_list)
    runs = (
        emails.repartitionByRange(n, "email")
        .withColumn("_run", F.spark_partition_id())
        .groupBy("_run")
        .agg(F.expr("listagg(email, ';') WITHIN GROUP (ORDER BY email)").alias("_text"))
    )
    joined = runs.agg(F.expr("listagg(_text, ';') WITHIN GROUP (ORDER BY _run)").alias("recipients"))
    return joined.select(F.coalesce(F.col("recipients"), F.lit("")).alias("recipients"))
