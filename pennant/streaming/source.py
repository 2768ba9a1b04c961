"""Score files as a stream, and the start of a streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """The rows of files that arrive in a folder, at most `max_files` files a micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path)


def start_query(df: DataFrame, handler, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    """Hand each micro-batch to `handler`; with `available_now`, stop once all that has arrived is done."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
