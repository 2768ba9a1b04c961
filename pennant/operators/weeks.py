"""Weeks: days recorded per league-week, the latest complete week and the weeks to report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant import config
from pennant.operators.skew import salted_join


def games(matchup: DataFrame) -> DataFrame:
    """The schedule keyed for joins: league_id, matchup_id, week_num, home and away ids."""
    return matchup.select(
        "league_id",
        "matchup_id",
        F.col("matchup_period_id").alias("week_num"),
        "home_team_id",
        "away_team_id",
    )


def with_week(scores: DataFrame, matchup: DataFrame) -> DataFrame:
    """Score rows matched to their game on (league_id, matchup_id), with week_num added.

    matchup_id is numbered within a league, so the league is always part of the key.
    Unmatched rows drop.
    """
    weeks = matchup.select("league_id", "matchup_id", F.col("matchup_period_id").alias("week_num"))
    return scores.join(weeks, ["league_id", "matchup_id"], "inner")


def restrict_leagues(df: DataFrame, league_ids: Sequence[int] | None) -> DataFrame:
    """Keep rows of the given leagues; None keeps all. The filter reaches the Parquet scan."""
    if league_ids is None:
        return df
    return df.where(F.col("league_id").isin([int(x) for x in league_ids]))


def week_day_counts(team_score: DataFrame, matchup: DataFrame) -> DataFrame:
    """Distinct non-NULL scoring days per (league_id, week_num), daily and weekly rows and all
    teams together; 0 for a league-week whose matched rows have no day."""
    rows = with_week(team_score.select("league_id", "matchup_id", "scoring_period_id"), matchup)
    return rows.groupBy("league_id", "week_num").agg(
        F.count_distinct("scoring_period_id").alias("num_days")
    )


def latest_complete_week(day_counts: DataFrame, min_days: int = config.MIN_DAYS) -> DataFrame:
    """Per league, the largest week with at least `min_days` days and that week's day count;
    both NULL when no week qualifies. A long week is complete as soon as it reaches `min_days`."""
    best = F.max(F.when(F.col("num_days") >= min_days, F.struct("week_num", "num_days")))
    return (
        day_counts.groupBy("league_id")
        .agg(best.alias("_best"))
        .select("league_id", F.col("_best.week_num").alias("week_num"), F.col("_best.num_days").alias("num_days"))
    )


def current_week(
    team_score: DataFrame,
    matchup: DataFrame,
    league_ids: Sequence[int] | None = None,
    min_days: int = config.MIN_DAYS,
) -> DataFrame:
    """Each league's latest complete week: league_id, week_num (NULL if none)."""
    counts = week_day_counts(restrict_leagues(team_score, league_ids), restrict_leagues(matchup, league_ids))
    return latest_complete_week(counts, min_days).select("league_id", "week_num")


def complete_weeks(
    team_score: DataFrame,
    matchup: DataFrame,
    league_ids: Sequence[int] | None = None,
    min_days: int = config.MIN_DAYS,
) -> DataFrame:
    """Every (league_id, week_num) with at least `min_days` days: the weeks a backfill reports."""
    counts = week_day_counts(restrict_leagues(team_score, league_ids), restrict_leagues(matchup, league_ids))
    return counts.where(F.col("num_days") >= min_days).select("league_id", "week_num")


def report_weeks(
    team_score: DataFrame,
    matchup: DataFrame,
    league_ids: Sequence[int] | None = None,
    week: int | None = None,
    min_days: int = config.MIN_DAYS,
) -> DataFrame:
    """The (league_id, week_num) pairs a weekly analysis covers, one per league.

    By default each league's current week, leagues without a complete week left out; with
    `week`, that week for the same leagues.
    """
    cw = current_week(team_score, matchup, league_ids, min_days).where(F.col("week_num").isNotNull())
    if week is not None:
        cw = cw.select("league_id", F.lit(int(week)).cast("int").alias("week_num"))
    return cw


def games_in_weeks(matchup: DataFrame, weeks: DataFrame) -> DataFrame:
    """Games of the chosen (league_id, week_num) pairs."""
    return salted_join(
        games(matchup), weeks.select("league_id", "week_num"), ["league_id", "week_num"], "inner", salt_by=["matchup_id"]
    )
