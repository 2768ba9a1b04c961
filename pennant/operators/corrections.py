"""The clean player score table, and results that change when scores are taken from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant import config
from pennant.functions import columns as C
from pennant.operators.filters import grain_filter
from pennant.operators.skew import salted_join
from pennant.operators.weeks import games

SCORE_KEY = ("league_id", "matchup_id", "team_id", "player_id", "scoring_period_id")


def check_player_scores(player_score: DataFrame, matchup: DataFrame, team: DataFrame, player: DataFrame) -> DataFrame:
    """Daily player rows with week_num and `reason`: why the row is unusable, or NULL."""
    schedule = games(matchup).select("league_id", "matchup_id", "week_num").distinct()
    known_team = team.select("team_id").distinct().withColumn("_team", F.lit(True))
    known_player = player.select("player_id").distinct().withColumn("_player", F.lit(True))
    rows = grain_filter(player_score, config.DAILY).drop("agg_type")
    rows = rows.join(schedule, ["league_id", "matchup_id"], "left").join(known_team, "team_id", "left")
    rows = rows.join(known_player, "player_id", "left")
    reason = (
        F.when(F.col("scoring_period_id").isNull(), "day missing")
        .when(F.col("week_num").isNull(), "game unknown")
        .when(F.col("_team").isNull(), "team unknown")
        .when(F.col("_player").isNull(), "player unknown")
    )
    return rows.withColumn("reason", reason).drop("_team", "_player")


def latest_versions(checked: DataFrame) -> DataFrame:
    """Each usable player-day once, as its latest version has it.

    Of equally late versions the one with the most points counts (NULL lowest), then the lowest
    slot (NULL last). A later version with NULL points still replaces an earlier one.
    """
    newest = F.max(F.struct("loaded_at", "points", (-F.col("lineup_slot_id")).alias("_slot"))).alias("_v")
    usable = checked.where(F.col("reason").isNull())
    return usable.groupBy(*SCORE_KEY).agg(newest, F.max("week_num").alias("week_num")).select(
        "league_id",
        "week_num",
        "matchup_id",
        "team_id",
        "player_id",
        "scoring_period_id",
        (-F.col("_v._slot")).alias("lineup_slot_id"),
        F.col("_v.points").alias("points"),
        F.col("_v.loaded_at").alias("loaded_at"),
    )


def _result(home: F.Column, away: F.Column) -> F.Column:
    return F.when(home > away, "home").when(home < away, "away").when(home == away, "tie")


def official_scores(team_score: DataFrame) -> DataFrame:
    """The official weekly points of each team's game (league_id, matchup_id, team_id, official): of
    several rows the latest counts, then the highest points."""
    side = ["league_id", "matchup_id", "team_id"]
    official = grain_filter(team_score).groupBy(*side).agg(F.max(F.struct("loaded_at", "points")).alias("_v"))
    return official.select(*side, F.col("_v.points").alias("official"))


def restated_results(clean: DataFrame, team_score: DataFrame, matchup: DataFrame, current_week: DataFrame) -> DataFrame:
    """Games up to each league's current week whose winner differs between the official weekly
    scores and the sums of the clean player scores (`clean`, from `latest_versions`).

    Games with a bye, or without both scores of both teams, are left out.
    """
    side = ["league_id", "matchup_id", "team_id"]
    restated = clean.where(C.is_active_slot(F.col("lineup_slot_id"))).groupBy(*side).agg(
        F.sum("points").cast("decimal(22,2)").alias("restated")
    )
    sides = official_scores(team_score).join(restated, side).dropna()

    def of(which: str) -> DataFrame:
        return sides.select(
            "league_id",
            "matchup_id",
            F.col("team_id").alias(f"{which}_team_id"),
            F.col("official").alias(f"official_{which}_points"),
            F.col("restated").alias(f"restated_{which}_points"),
        )

    last = current_week.select("league_id", F.col("week_num").alias("_last"))
    played = salted_join(games(matchup).distinct(), last, ["league_id"], salt_by=["matchup_id"]).where("week_num <= _last")
    both = played.join(of("home"), ["league_id", "matchup_id", "home_team_id"]).join(
        of("away"), ["league_id", "matchup_id", "away_team_id"]
    )
    results = both.withColumns(
        {
            f"{kind}_result": _result(F.col(f"{kind}_home_points"), F.col(f"{kind}_away_points"))
            for kind in ("official", "restated")
        }
    )
    return results.where("official_result != restated_result").select(
        "league_id",
        "week_num",
        "matchup_id",
        "home_team_id",
        "away_team_id",
        "official_home_points",
        "official_away_points",
        "restated_home_points",
        "restated_away_points",
        "official_result",
        "restated_result",
    )
