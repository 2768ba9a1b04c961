"""Box scores: a team's points by day of the week, with total, offense and pitching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant import config
from pennant.operators.filters import grain_filter
from pennant.operators.weeks import games, games_in_weeks

TOTAL = "decimal(22,2)"


def day_ordinal(
    team_score: DataFrame, matchup: DataFrame, team: DataFrame, weeks: DataFrame | None = None
) -> DataFrame:
    """Daily team rows numbered within (league_id, week_num, team_id) from 1.

    Order: scoring_period_id ascending, NULL last, then points ascending, NULL last. A missing
    day shifts later days down. Rows are matched to their game and to a known team. Columns:
    league_id, week_num, team_id, team_name, scoring_period_id, day_of_week, points.
    """
    schedule = games(matchup) if weeks is None else games_in_weeks(matchup, weeks)
    rows = (
        grain_filter(team_score, config.DAILY)
        .select("league_id", "matchup_id", "team_id", "scoring_period_id", "points")
        .join(schedule.select("league_id", "matchup_id", "week_num"), ["league_id", "matchup_id"], "inner")
        .join(team.select("team_id", "team_name"), "team_id", "inner")
    )
    order = Window.partitionBy("league_id", "week_num", "team_id").orderBy(
        F.col("scoring_period_id").asc_nulls_last(), F.col("points").asc_nulls_last()
    )
    return rows.select(
        "league_id",
        "week_num",
        "team_id",
        "team_name",
        "scoring_period_id",
        F.row_number().over(order).alias("day_of_week"),
        "points",
    )


def team_daily(team_score: DataFrame, matchup: DataFrame, team: DataFrame, weeks: DataFrame) -> DataFrame:
    """A team's points by day of the chosen week: league_id, week_num, day_of_week, team_id,
    team_name, point_total."""
    return day_ordinal(team_score, matchup, team, weeks).select(
        "league_id", "week_num", "day_of_week", "team_id", "team_name", F.col("points").alias("point_total")
    )


def daily_pivot(daily: DataFrame, days: int = config.DAY_COLUMNS) -> DataFrame:
    """One row per team with day_1 .. day_<days> and n_days, the team's number of day rows,
    so rows beyond the last column are never lost silently."""
    cols = [
        F.max(F.when(F.col("day_of_week") == i, F.col("point_total"))).alias(f"day_{i}") for i in range(1, days + 1)
    ]
    return daily.groupBy("league_id", "week_num", "team_id", "team_name").agg(
        *cols, F.count(F.lit(1)).alias("n_days")
    )


def _player_split(weekly: DataFrame) -> DataFrame:
    is_hitter = F.col("position") == config.HITTER
    is_pitcher = F.col("position") == config.PITCHER
    return weekly.groupBy("league_id", "week_num", "team_id").agg(
        F.coalesce(F.sum("point_total"), F.lit(0)).cast(TOTAL).alias("total"),
        F.coalesce(F.sum(F.when(is_hitter, F.col("point_total"))), F.lit(0)).cast(TOTAL).alias("offense"),
        F.coalesce(F.sum(F.when(is_pitcher, F.col("point_total"))), F.lit(0)).cast(TOTAL).alias("pitching"),
        F.count(F.when(is_hitter, 1)).alias("_hitters"),
        F.count(F.when(is_pitcher, 1)).alias("_pitchers"),
    )


def scoring_merge(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """total, offense and pitching for teams with day rows and both hitter and pitcher rows.

    Presence is decided by row counts, not by non-NULL sums. Totals come from player rows and
    days from team rows, so the two may disagree.
    """
    split = _player_split(weekly).where((F.col("_hitters") > 0) & (F.col("_pitchers") > 0))
    teams = daily.select("league_id", "week_num", "team_id").distinct()
    return split.join(teams, ["league_id", "week_num", "team_id"], "left_semi").select(
        "league_id", "week_num", "team_id", "total", "offense", "pitching"
    )


def team_scoring(daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Box score per team: day_points (Day 1 first, NULLs kept), total, offense, pitching."""
    days = daily.groupBy("league_id", "week_num", "team_id", "team_name").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("day_of_week", "point_total"))), lambda x: x["point_total"]
        ).alias("day_points")
    )
    split = _player_split(weekly).where((F.col("_hitters") > 0) & (F.col("_pitchers") > 0))
    return days.join(split, ["league_id", "week_num", "team_id"], "inner").select(
        "league_id", "week_num", "team_id", "team_name", "day_points", "total", "offense", "pitching"
    )
