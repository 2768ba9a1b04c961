"""Data-quality checks over the raw tables: score reconciliations, schedule health and
references without a matching row.

Each check aggregates before it joins, so the large score tables cross a shuffle once,
already reduced to one row per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant import config
from pennant.operators.filters import active_lineup, grain_filter
from pennant.operators.weeks import games, with_week

TOTAL = "decimal(22,2)"


def _differences(left: DataFrame, right: DataFrame, keys: list[str], left_col: str, right_col: str) -> DataFrame:
    """Keys present on either side whose values differ, NULL against a value counting as a
    difference. Keys are matched NULL-safely."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], right_col)
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    joined = left.join(r, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys], left_col, right_col
    ).where(~F.col(left_col).eqNullSafe(F.col(right_col)))


def team_daily_reconciliation(team_score: DataFrame, player_score: DataFrame) -> DataFrame:
    """Team-days whose daily team score differs from the sum of the active players' points.

    Both sides sum every daily row (repeats and corrections included); a side with no
    non-NULL value is NULL.
    """
    keys = ["league_id", "team_id", "scoring_period_id"]
    team_side = grain_filter(team_score, config.DAILY).groupBy(*keys).agg(
        F.sum("points").cast(TOTAL).alias("team_points")
    )
    player_side = (
        active_lineup(grain_filter(player_score, config.DAILY))
        .groupBy(*keys)
        .agg(F.sum("points").cast(TOTAL).alias("player_points"))
    )
    return _differences(team_side, player_side, keys, "team_points", "player_points")


def weekly_total_reconciliation(team_score: DataFrame, matchup: DataFrame) -> DataFrame:
    """Team-weeks whose weekly total row differs from the sum of the team's daily rows."""
    rows = with_week(
        team_score.where(F.col("agg_type").isin(config.DAILY, config.WEEKLY)).select(
            "league_id", "matchup_id", "team_id", "agg_type", "points"
        ),
        matchup,
    )
    sums = rows.groupBy("league_id", "team_id", "week_num").agg(
        F.sum(F.when(F.col("agg_type") == config.WEEKLY, F.col("points"))).cast(TOTAL).alias("weekly_points"),
        F.sum(F.when(F.col("agg_type") == config.DAILY, F.col("points"))).cast(TOTAL).alias("daily_points"),
    )
    return sums.where(~F.col("weekly_points").eqNullSafe(F.col("daily_points")))


def schedule_check(matchup: DataFrame) -> DataFrame:
    """Per league-week: games, byes, distinct teams scheduled and teams booked more than once
    (in two games, or on both sides of one)."""
    g = games(matchup)
    per_week = g.groupBy("league_id", "week_num").agg(
        F.count(F.lit(1)).alias("n_games"), F.count(F.when(F.col("away_team_id").isNull(), 1)).alias("n_byes")
    )
    sides = g.select(
        "league_id", "week_num", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    ).where(F.col("team_id").isNotNull())
    bookings = sides.groupBy("league_id", "week_num", "team_id").agg(F.count(F.lit(1)).alias("_n"))
    per_team = bookings.groupBy("league_id", "week_num").agg(
        F.count(F.lit(1)).alias("n_teams"), F.count(F.when(F.col("_n") > 1, 1)).alias("n_double_booked")
    )
    return per_week.join(per_team, ["league_id", "week_num"], "left").select(
        "league_id",
        "week_num",
        "n_games",
        "n_byes",
        F.coalesce("n_teams", F.lit(0)).alias("n_teams"),
        F.coalesce("n_double_booked", F.lit(0)).alias("n_double_booked"),
    )


def _cited(rows: DataFrame, source: str, references: dict[str, str]) -> DataFrame:
    """How many rows of each league cite each id, for all `references` (column -> kind of row it
    names) in one pass over the table. Ids of games count within their league."""
    refs = [
        F.struct(F.lit(column).alias("ref_column"), F.lit(kind).alias("kind"), F.col(column).alias("ref_id"))
        for column, kind in references.items()
    ]
    cited = rows.select("league_id", F.explode(F.array(*refs)).alias("_ref")).select("league_id", "_ref.*")
    return (
        cited.where(F.col("ref_id").isNotNull() | (F.col("kind") == "game"))
        .groupBy("ref_column", "kind", "league_id", "ref_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            F.lit(source).alias("source_table"),
            "*",
            F.when(F.col("kind") == "game", F.col("league_id")).otherwise(F.lit(0)).alias("scope"),
        )
    )


def unmatched_references(
    matchup: DataFrame, team: DataFrame, player: DataFrame, team_score: DataFrame, player_score: DataFrame
) -> DataFrame:
    """Ids cited by games and score rows with no team, player or game row, and how many rows
    cite each: (source_table, ref_column, league_id, ref_id, n_rows)."""
    cited = [
        _cited(matchup, "matchup", {"home_team_id": "team", "away_team_id": "team"}),
        _cited(team_score, "matchup_scoring_period_team", {"team_id": "team", "matchup_id": "game"}),
        _cited(
            player_score,
            "matchup_scoring_period_player",
            {"team_id": "team", "matchup_id": "game", "player_id": "player"},
        ),
    ]
    known = [
        team.select(F.lit("team").alias("kind"), F.lit(0).cast("bigint").alias("scope"), F.col("team_id").alias("ref_id")),
        player.select(F.lit("player"), F.lit(0).cast("bigint"), "player_id"),
        matchup.select(F.lit("game"), "league_id", "matchup_id"),
    ]
    return (
        reduce(DataFrame.unionByName, cited)
        .join(reduce(DataFrame.union, known), ["kind", "scope", "ref_id"], "left_anti")
        .select("source_table", "ref_column", "league_id", "ref_id", "n_rows")
    )
