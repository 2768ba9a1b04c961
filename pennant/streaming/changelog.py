"""An idempotent change log written by micro-batches, and its latest value per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_cols: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to `<folder>/batch_id=<id>`, replacing any earlier attempt
    of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(f"{folder.rstrip('/')}/batch_id={int(batch_id)}")


def read_log(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All batches of a log as one DataFrame with its batch_id column."""
    return spark.read.schema(schema).option("basePath", folder).parquet(f"{folder.rstrip('/')}/batch_id=*")


def latest(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The value columns of the newest batch per key."""
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
