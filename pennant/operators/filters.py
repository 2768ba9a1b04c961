"""Row filters and row-level labels on the score tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant import config
from pennant.functions import columns as C
from pennant.operators.weeks import games_in_weeks


def grain_filter(scores: DataFrame, grain: str = config.WEEKLY) -> DataFrame:
    """Rows whose agg_type equals `grain` exactly ('daily' or 'weekly'); NULL never matches."""
    return scores.where(F.col("agg_type") == F.lit(grain))


def active_lineup(player_score: DataFrame, inactive_slots=config.INACTIVE_SLOTS) -> DataFrame:
    """Player rows in a scoring slot: drops the bench, the injured list and NULL slots."""
    return player_score.where(C.is_active_slot(F.col("lineup_slot_id"), inactive_slots))


def classify_position(player_score: DataFrame, pitcher_slots=config.PITCHER_SLOTS) -> DataFrame:
    """Every player row plus position: 'pitcher', 'hitter', or NULL for a NULL slot."""
    return player_score.withColumn("position", C.position(F.col("lineup_slot_id"), pitcher_slots))


def active_daily(
    player_score: DataFrame,
    inactive_slots=config.INACTIVE_SLOTS,
    pitcher_slots=config.PITCHER_SLOTS,
) -> DataFrame:
    """Daily player rows that score, labelled with their position."""
    rows = active_lineup(grain_filter(player_score, config.DAILY), inactive_slots)
    return classify_position(rows, pitcher_slots)


def scope_filter(player_score: DataFrame, matchup: DataFrame, weeks: DataFrame) -> DataFrame:
    """Player rows of the games in each league's chosen week (`weeks`: league_id, week_num).

    Rows stay unchanged, repeats included; leagues absent from `weeks` keep nothing.
    """
    keys = games_in_weeks(matchup, weeks).select("league_id", "matchup_id")
    return player_score.join(keys, ["league_id", "matchup_id"], "left_semi")
