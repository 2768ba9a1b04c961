"""Tables stored in parts, each of which lies in the version folder that wrote it last.

A version's manifest says where all parts are. It is written last and completes the version, so parts
that did not change stay where they are, and a write that stops leaves the version before it in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pennant.sources.versions import latest_version

COPY = "copy:"  # marks the folder of such tables where a tables folder is expected
MANIFEST = "parts"
MANIFEST_SCHEMA = "table_name string, part string, folder string, num_rows long, hash_a decimal(38,0), hash_b decimal(38,0)"


def manifest(spark: SparkSession, target: str) -> DataFrame:
    """Where each part lies and what it holds; no rows if nothing is stored yet."""
    try:
        folder = latest_version(spark, target, MANIFEST)
    except FileNotFoundError:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}.parquet")


def read_parts(spark: SparkSession, target: str, name: str, declared: T.StructType, rows: list) -> DataFrame:
    """The table's rows in the parts of the manifest's `rows`."""
    paths = [f"{target.rstrip('/')}/{r['folder']}/{name}.parquet/part={r['part']}" for r in rows]
    return spark.read.schema(declared).parquet(*paths) if paths else spark.createDataFrame([], declared)


def stored_parts(spark: SparkSession, target: str, name: str, declared: T.StructType) -> DataFrame:
    """The whole table as the latest complete version has it."""
    return read_parts(spark, target, name, declared, manifest(spark, target).where(f"table_name = '{name}'").collect())
