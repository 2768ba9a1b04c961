"""Stored results that a rerun replaces as a whole.

Each run writes its tables into a new version folder, and the table named last completes it. A
reader takes the latest complete version, so it never meets a half-written one, and a failed rerun
leaves the earlier result in place. Old versions are for the owner of the folder to remove.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _version_names(spark: SparkSession, folder: str, complete: str | None = None) -> list[str]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    names = sorted(n for n in names if n.startswith("version="))
    if complete is None:
        return names
    return [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{n}/{complete}.parquet/_SUCCESS"))]


def new_version(spark: SparkSession, folder: str) -> str:
    """A folder for the next version; nothing is created yet."""
    folder = folder.rstrip("/")
    names = _version_names(spark, folder)
    number = int(names[-1].split("=")[1]) + 1 if names else 1
    return f"{folder}/version={number:08d}"


def latest_version(spark: SparkSession, folder: str, complete: str) -> str:
    """The folder of the latest version whose table `complete`, written last, is there."""
    folder = folder.rstrip("/")
    names = _version_names(spark, folder, complete)
    if not names:
        raise FileNotFoundError(f"no complete version in {folder}")
    return f"{folder}/{names[-1]}"
