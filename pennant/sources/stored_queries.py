"""Stored queries: SQL texts kept by name and run with bound league and week parameters.

The texts use the named markers :league_ids (an array of league ids, NULL for all leagues)
and :week (a week number, NULL for each league's current week). The tables are registered as
temporary views under their own names before the text runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant import schemas
from pennant.sources.tables import Tables
from pennant.sources.versions import new_version

STORED = "pennant.sources.stored"


def stored_names() -> list[str]:
    """Names of the stored queries."""
    return sorted(p.name[:-4] for p in resources.files(STORED).iterdir() if p.name.endswith(".sql"))


def stored_text(name: str) -> str:
    """The SQL text of stored query `name`."""
    if name not in stored_names():
        raise KeyError(f"no stored query named {name!r}; known: {', '.join(stored_names())}")
    return resources.files(STORED).joinpath(f"{name}.sql").read_text()


def register_views(t: Tables) -> None:
    """Register the six tables as temporary views under their table names."""
    for attr, name in Tables._NAMES.items():
        if name in schemas.TABLES:
            getattr(t, attr).createOrReplaceTempView(name)


def run_named_query(
    spark: SparkSession,
    t: Tables,
    name: str,
    league_ids: Sequence[int] | None = None,
    week: int | None = None,
) -> DataFrame:
    """Run stored query `name` with :league_ids and :week bound."""
    register_views(t)
    ids = None if league_ids is None else F.array(*[F.lit(int(x)) for x in league_ids])
    wk = None if week is None else int(week)
    return spark.sql(stored_text(name), args={"league_ids": ids, "week": wk})


def run_all(spark: SparkSession, t: Tables, current_week: DataFrame, target: str) -> DataFrame:
    """Run every stored query for each league's current week and store the results.

    Each result is a table named for its query in a new version under `target`. Returns, per query
    and league with a current week, the number of rows it gave: query_name, league_id, week_num,
    num_rows.
    """
    folder = new_version(spark, target)
    leagues = current_week.where(F.col("week_num").isNotNull())
    found = None
    for name in stored_names():
        run_named_query(spark, t, name).write.parquet(f"{folder}/{name}.parquet")
        counts = spark.read.parquet(f"{folder}/{name}.parquet").groupBy("league_id").agg(F.count(F.lit(1)).alias("num_rows"))
        rows = leagues.join(counts, "league_id", "left").select(
            F.lit(name).alias("query_name"), "league_id", "week_num", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows")
        )
        found = rows if found is None else found.unionAll(rows)
    found.write.parquet(f"{folder}/row_counts.parquet")
    return spark.read.parquet(f"{folder}/row_counts.parquet")
