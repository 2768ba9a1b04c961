"""Copying the source tables, so that analyses need not read the database again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import schemas
from pennant.sources.tables import read_table
from pennant.sources.versions import latest_version, new_version

ARRIVED = "arrived"  # the report of a snapshot, written last
TASK_ROWS = 500_000  # rows compared in one task, on average


def _row_counts(table: DataFrame, name: str) -> DataFrame:
    """One row: table_name, num_rows and num_distinct_rows, NULLs counting as equal.

    Rows hardly repeat, so they are dealt out before they are grouped, to as many tasks as the table needs:
    grouping them where they are read would hold all rows of a file's part in memory for nothing.
    """
    dealt = table.repartition(table.count() // TASK_ROWS + 2, *table.columns)
    rows = dealt.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    return rows.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("num_rows"),
        F.count(F.lit(1)).alias("num_distinct_rows"),
    )


def take_snapshot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy every recap table of `source` (a folder or a `jdbc:` url) into a new version under
    `target`, and return what arrived: table_name, num_rows, num_distinct_rows.

    Rows are copied unchanged, with the declared names and types.
    """
    folder = new_version(spark, target)
    for name in schemas.TABLES:
        read_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")
    counts = [_row_counts(read_table(spark, folder, name), name) for name in schemas.TABLES]
    reduce(DataFrame.unionAll, counts).write.parquet(f"{folder}/{ARRIVED}.parquet")
    return spark.read.parquet(f"{folder}/{ARRIVED}.parquet")


def snapshot_folder(spark: SparkSession, target: str) -> str:
    """The tables folder of the latest complete snapshot, to pass to any analysis."""
    return latest_version(spark, target, ARRIVED)
