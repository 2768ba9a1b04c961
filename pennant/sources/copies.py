"""Keeping a copy of the source tables up to date without copying them whole again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import schemas
from pennant.session import materialize
from pennant.sources.parts import MANIFEST, MANIFEST_SCHEMA, manifest, read_parts
from pennant.sources.tables import read_table
from pennant.sources.versions import new_version

KEY_PARTS = 8
TASK_ROWS = 1_000_000  # rows compared in one task, on average
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
CHANGES_SCHEMA = "table_name string, league_id long, rows_added long, rows_removed long"


def part_of(table: DataFrame) -> Column:
    """The part that a row belongs to: the week of its load (by its Monday), so that new loads leave earlier
    parts alone; for tables without load times, a hash of the first column."""
    if "loaded_at" in table.columns:
        return F.date_format(F.date_trunc("week", "loaded_at"), "yyyy-MM-dd")
    return F.lpad(F.pmod(F.xxhash64(table.columns[0]), F.lit(KEY_PARTS)).cast("string"), 2, "0")


def _whole_row(table: DataFrame) -> list[Column]:
    """What to hash of a row: its values and, as hashes skip NULLs, which of them are NULL."""
    return [F.col(c) for c in table.columns] + [F.isnull(c) for c in table.columns]


def _contents(table: DataFrame, name: str, part: Column) -> DataFrame:
    """Rows of each part, and two sums of hashes that hardly any other rows share."""

    def total(*seed: Column) -> Column:
        return F.sum(F.xxhash64(*seed, *_whole_row(table)).cast("decimal(38,0)")).cast("decimal(38,0)")

    sums = table.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("num_rows"), total().alias("hash_a"), total(F.lit(1)).alias("hash_b"))
    return sums.select(F.lit(name).alias("table_name"), "*")


@contextmanager
def open_files(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Let each task write up to `most` parts side by side. With one file open at a time, Spark would first
    sort all rows by part, which takes far more memory and disk than the files."""
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, most)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def row_changes(new: DataFrame, old: DataFrame | None, name: str) -> DataFrame:
    """Rows that `new` and `old` don't share, counted by league (NULL for tables without leagues). Whole rows
    are compared, NULLs as equal; of repeated rows only the surplus counts. `old` is None
    if nothing was stored.

    Two hashes of 96 bits together stand for a row, so that little is shuffled. Most rows occur once on each
    side; so they are dealt out first, as grouping them where they are read would only fill memory.
    """
    league = F.col("league_id") if "league_id" in new.columns else F.lit(None).cast("long")
    key = [F.lit(name).alias("table_name"), league.alias("league_id")]
    if old is None:
        return new.groupBy(*key).agg(F.count(F.lit(1)).alias("rows_added"), F.lit(0).cast("long").alias("rows_removed"))
    row = [F.xxhash64(*_whole_row(new)).alias("_a"), F.hash(*_whole_row(new)).alias("_b")]
    signed = new.select(*key, *row, F.lit(1).alias("_sign")).unionAll(old.select(*key, *row, F.lit(-1).alias("_sign")))
    signed = signed.repartition(signed.count() // TASK_ROWS + 2, "_a")
    surplus = signed.groupBy("table_name", "league_id", "_a", "_b").agg(F.sum("_sign").alias("_n")).where("_n != 0")
    return surplus.groupBy("table_name", "league_id").agg(
        F.sum(F.greatest("_n", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("rows_removed")
    )


def refresh_copy(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Make the copy under `target` equal to the tables of `source` (a folder or a `jdbc:` url).

    Returns table_name, league_id, rows_added and rows_removed for every league (or table without leagues)
    whose rows differed. The first refresh of an empty folder copies everything. Each table is read once to
    compare its parts with what the manifest says about the stored ones; only parts that differ are
    written and compared row by row. Analyses read the copy as `copy:<target>`.

    Parts are as many as weeks with loads, so the driver can list them.
    """
    stored, folder = manifest(spark, target).collect(), new_version(spark, target)
    version, kept, changes = folder.rsplit("/", 1)[1], [], []
    for name, declared in schemas.TABLES.items():
        table = read_table(spark, source, name)
        part = part_of(table)
        old = {r["part"]: r for r in stored if r["table_name"] == name}
        found = {r["part"]: r for r in _contents(table, name, part).collect()}

        def same(a, b) -> bool:
            return a is not None and b is not None and all(a[c] == b[c] for c in ("num_rows", "hash_a", "hash_b"))

        changed = [p for p in found.keys() | old.keys() if not same(found.get(p), old.get(p))]
        kept += [tuple(r) for p, r in old.items() if p not in changed]
        written = sorted(p for p in changed if p in found)
        if written:
            rows = table.withColumn("part", part).where(F.col("part").isin(written))
            with open_files(spark):
                rows.write.partitionBy("part").parquet(f"{folder}/{name}.parquet")
        if changed:
            # What was written counts, not what the source had a moment before.
            new = read_parts(spark, target, name, declared, [{"folder": version, "part": p} for p in written])
            contents = _contents(new, name, part_of(new)).withColumn("folder", F.lit(version))
            kept += [(r["table_name"], r["part"], r["folder"], r["num_rows"], r["hash_a"], r["hash_b"]) for r in contents.collect()]
            replaced = [old[p] for p in changed if p in old]
            before = read_parts(spark, target, name, declared, replaced) if replaced else None
            changes.append(materialize(row_changes(new, before, name)))
    spark.createDataFrame(kept, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{folder}/{MANIFEST}.parquet")
    return reduce(DataFrame.unionByName, changes, spark.createDataFrame([], CHANGES_SCHEMA))
