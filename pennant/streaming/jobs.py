"""Streaming jobs over arriving score rows.

- live_team_week_points: running active-lineup points per team and week, a stateful
  streaming aggregation whose changed groups are logged per micro-batch.
- current week: the set of days seen per league-week kept in streaming state; the latest
  complete week is read from the newest day count of each league-week.
- luck standings: every late row changes the median and the ranks of its league's week, but no
  other week's. Weekly rows are stored by batch and week; each batch reads only the weeks it
  touched, works out the results of the touched league-weeks anew and logs them. The standings
  are the sums of each league-week's newest results.

Every job takes the stream's source folder (or glob), its static tables, a checkpoint folder
for the query's progress and state, and an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pennant import config, schemas
from pennant.functions import columns as C
from pennant.operators import standings, weeks
from pennant.operators.skew import salted_join
from pennant.streaming import changelog
from pennant.streaming.source import read_source, start_query


# Live team-week points --------------------------------------------------------------------

POINTS_LOG = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("week_num", T.IntegerType()),
        T.StructField("points", T.DecimalType(22, 2)),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_live_team_week_points(
    spark: SparkSession,
    source: str,
    matchup: DataFrame,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Sum active daily player points per (league_id, team_id, week_num) as rows arrive.

    The running sums live in the streaming state store (one entry per team-week); each
    micro-batch logs the groups it changed.
    """
    rows = read_source(spark, source, schemas.PLAYER_SCORE, max_files)
    active = rows.where(
        (F.col("agg_type") == config.DAILY) & C.is_active_slot(F.col("lineup_slot_id"))
    ).select("league_id", "matchup_id", "team_id", "points")
    matched = weeks.with_week(active, matchup)
    sums = matched.groupBy("league_id", "team_id", "week_num").agg(
        F.sum("points").cast("decimal(22,2)").alias("points")
    )
    log = f"{output.rstrip('/')}/points_log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, log, batch_id)

    return start_query(sums, handle, checkpoint, "update", available_now)


def live_team_week_points(spark: SparkSession, output: str) -> DataFrame:
    """The current running points per team-week."""
    log = changelog.read_log(spark, f"{output.rstrip('/')}/points_log", POINTS_LOG)
    return changelog.latest(log, ["league_id", "team_id", "week_num"], ["points"])


# Current week -------------------------------------------------------------------------------

DAYS_LOG = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("week_num", T.IntegerType()),
        T.StructField("num_days", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_current_week(
    spark: SparkSession,
    source: str,
    matchup: DataFrame,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the distinct scoring days of every league-week in streaming state; each batch
    logs the new day counts of the league-weeks it changed. A day set holds at most the days
    of one week, so the state is bounded by the number of league-weeks."""
    rows = read_source(spark, source, schemas.TEAM_SCORE, max_files).select("league_id", "matchup_id", "scoring_period_id")
    days = weeks.with_week(rows, matchup).groupBy("league_id", "week_num").agg(
        F.collect_set("scoring_period_id").alias("_days")
    )
    counts = days.select("league_id", "week_num", F.size("_days").cast("bigint").alias("num_days"))
    log = f"{output.rstrip('/')}/days_log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, log, batch_id)

    return start_query(counts, handle, checkpoint, "update", available_now)


def current_week(spark: SparkSession, output: str, min_days: int = config.MIN_DAYS) -> DataFrame:
    """Each league's latest complete week from the newest day counts."""
    log = changelog.read_log(spark, f"{output.rstrip('/')}/days_log", DAYS_LOG)
    counts = changelog.latest(log, ["league_id", "week_num"], ["num_days"])
    return weeks.latest_complete_week(counts, min_days).select("league_id", "week_num")


# Luck standings -----------------------------------------------------------------------------

WEEKLY_ROWS = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("matchup_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("agg_type", T.StringType()),
        T.StructField("points", schemas.POINTS),
        T.StructField("batch_id", T.LongType()),
        T.StructField("week_num", T.IntegerType()),
    ]
)

WEEK_RESULTS = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("week_num", T.IntegerType()),
        *[T.StructField(c, T.LongType()) for c in standings.SUM_COLUMNS],
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_luck_standings(
    spark: SparkSession,
    source: str,
    matchup: DataFrame,
    team: DataFrame,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep season luck standings current while team score rows arrive.

    Each micro-batch (1) stores its weekly rows under its batch id, partitioned by week, and (2)
    logs the results of every league-week it touched, from the rows of that week in batches up to
    its own. Its cost follows the weeks that still get rows, not the length of the season. A
    replayed batch rewrites the same rows and results. Rows of unscheduled games are left out.
    """
    rows = read_source(spark, source, schemas.TEAM_SCORE, max_files)
    weekly = rows.where(F.col("agg_type") == config.WEEKLY).select(
        "league_id", "matchup_id", "team_id", "agg_type", "points"
    )
    base = output.rstrip("/")
    store, results = f"{base}/weekly_rows", f"{base}/week_results"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(weeks.with_week(batch, matchup), store, batch_id, ["week_num"])
        stored = changelog.read_log(spark, store, WEEKLY_ROWS).where(F.col("batch_id") <= batch_id)
        touched = stored.where(F.col("batch_id") == batch_id).select("league_id", "week_num").distinct()
        touched_weeks = [r["week_num"] for r in touched.select("week_num").distinct().collect()]  # at most the calendar's
        scope = salted_join(
            stored.where(F.col("week_num").isin(touched_weeks)), touched, ["league_id", "week_num"], "left_semi", salt_by=["team_id"]
        )
        outcomes = standings.season_outcomes(scope.drop("week_num", "batch_id"), matchup, team)
        changelog.write_batch(standings.week_results(outcomes), results, batch_id)

    return start_query(weekly, handle, checkpoint, "append", available_now)


def luck_standings(spark: SparkSession, output: str) -> DataFrame:
    """The standings so far: each league-week's newest results, summed per team."""
    log = changelog.read_log(spark, f"{output.rstrip('/')}/week_results", WEEK_RESULTS)
    team = ["league_id", "team_id", "team_name"]
    newest = changelog.latest(log, [*team, "week_num"], standings.SUM_COLUMNS)
    return newest.groupBy(*team).agg(*[F.sum(c).alias(c) for c in standings.SUM_COLUMNS])
