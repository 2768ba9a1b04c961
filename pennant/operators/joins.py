"""Joins of score rows with the schedule and the team and player tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.operators.skew import salted_join
from pennant.operators.weeks import games


def fact_matchup_join(scores: DataFrame, matchup: DataFrame) -> DataFrame:
    """Score rows with week_num, home_team_id and away_team_id of their game, matched on
    (league_id, matchup_id); unmatched rows drop, repeats stay."""
    return scores.join(games(matchup), ["league_id", "matchup_id"], "inner").select(
        *scores.columns, "week_num", "home_team_id", "away_team_id"
    )


def dimension_join(scores: DataFrame, team: DataFrame, player: DataFrame) -> DataFrame:
    """Player score rows with team_name, first_name and last_name; unknown ids drop out."""
    return (
        scores.join(team.select("team_id", "team_name"), "team_id", "inner")
        .join(player.select("player_id", "first_name", "last_name"), "player_id", "inner")
        .select(*scores.columns, "team_name", "first_name", "last_name")
    )


def home_away_join(matchup: DataFrame, team: DataFrame) -> DataFrame:
    """Games with both team names; byes and games with an unknown team drop."""
    home = team.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team_name"))
    away = team.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team_name"))
    return (
        matchup.join(home, "home_team_id", "inner")
        .join(away, "away_team_id", "inner")
        .select(
            "league_id",
            "matchup_period_id",
            "matchup_id",
            "home_team_id",
            "home_team_name",
            "away_team_id",
            "away_team_name",
        )
    )


def week_matchups(matchup: DataFrame, team: DataFrame, weeks: DataFrame) -> DataFrame:
    """The games of each league's chosen week with home and away names."""
    chosen = salted_join(
        matchup,
        weeks.select("league_id", F.col("week_num").alias("matchup_period_id")),
        ["league_id", "matchup_period_id"],
        "left_semi",
        salt_by=["matchup_id"],
    )
    return home_away_join(chosen, team)


def resolve_opponent(matchup: DataFrame) -> DataFrame:
    """Per team per game its opponent: a home row (opponent = away, NULL on a bye) and, when
    there is an away team, an away row (opponent = home)."""
    sides = F.array(
        F.struct(
            F.col("home_team_id").alias("team_id"),
            F.col("away_team_id").alias("opponent_team_id"),
            F.lit(True).alias("is_home"),
        ),
        F.struct(
            F.col("away_team_id").alias("team_id"),
            F.col("home_team_id").alias("opponent_team_id"),
            F.lit(False).alias("is_home"),
        ),
    )
    return (
        games(matchup)
        .select("league_id", "matchup_id", "week_num", F.explode(sides).alias("s"))
        .where(F.col("s.team_id").isNotNull())
        .select("league_id", "matchup_id", "week_num", "s.team_id", "s.opponent_team_id", "s.is_home")
    )
