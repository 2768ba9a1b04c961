"""Player totals: weekly points per team, player and position, performers and team sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant import config
from pennant.functions import columns as C
from pennant.operators.filters import active_daily
from pennant.operators.weeks import games, games_in_weeks

TOTAL = "decimal(22,2)"


def _active_with_week(player_score: DataFrame, matchup: DataFrame, weeks: DataFrame | None) -> DataFrame:
    schedule = games(matchup) if weeks is None else games_in_weeks(matchup, weeks)
    return active_daily(player_score).join(
        schedule.select("league_id", "matchup_id", "week_num"), ["league_id", "matchup_id"], "inner"
    )


def player_point_sums(player_score: DataFrame, matchup: DataFrame, weeks: DataFrame | None = None) -> DataFrame:
    """Active daily points per (league_id, week_num, team_id, player_id, position).

    point_total sums the non-NULL points (NULL if all are NULL); every row counts, repeats and
    corrections included. A player in both slot kinds in a week gets two rows. With `weeks`
    (league_id, week_num), only those weeks. Names are not joined; unknown ids stay.
    """
    rows = _active_with_week(player_score, matchup, weeks)
    return rows.groupBy("league_id", "week_num", "team_id", "player_id", "position").agg(
        F.sum("points").cast(TOTAL).alias("point_total")
    )


def player_weekly(
    player_score: DataFrame, matchup: DataFrame, team: DataFrame, player: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Weekly points of active players in the chosen weeks, with team and player names.

    Columns: league_id, week_num, team_id, team_name, player_id, player_name, position,
    point_total. Rows whose team or player is unknown drop. Points are summed before the
    names are joined, so the joins see one row per player-week.
    """
    sums = player_point_sums(player_score, matchup, weeks)
    names = player.select("player_id", C.player_name(F.col("first_name"), F.col("last_name")).alias("player_name"))
    return (
        sums.join(team.select("team_id", "team_name"), "team_id", "inner")
        .join(names, "player_id", "inner")
        .select(
            "league_id",
            "week_num",
            "team_id",
            "team_name",
            "player_id",
            "player_name",
            "position",
            "point_total",
        )
    )


def top_performers(weekly: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The k best players per (league_id, week_num, team_id, position) with their rank.

    Ordered by point_total descending (NULL last), then player_id; ties never add rows. A
    team's roster is small, so each window holds one team's players.
    """
    order = Window.partitionBy("league_id", "week_num", "team_id", "position").orderBy(
        F.col("point_total").desc_nulls_last(), F.col("player_id").asc()
    )
    ranked = weekly.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "league_id",
        "week_num",
        "team_id",
        "team_name",
        "position",
        "rank",
        "player_id",
        "player_name",
        "point_total",
    )


def worst_performers(weekly: DataFrame) -> DataFrame:
    """The lowest-scoring player per (league_id, week_num, team_id) across both positions.

    NULL totals come last; ties go to the lower player_id, then 'hitter' before 'pitcher'.
    """
    order = Window.partitionBy("league_id", "week_num", "team_id").orderBy(
        F.col("point_total").asc_nulls_last(), F.col("player_id").asc(), F.col("position").asc()
    )
    return (
        weekly.withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") == 1)
        .select(
            "league_id",
            "week_num",
            "team_id",
            "team_name",
            "player_id",
            "player_name",
            "position",
            "point_total",
        )
    )


def team_totals(weekly: DataFrame) -> DataFrame:
    """Each team's points summed from its players; 0 when every total is NULL."""
    return weekly.groupBy("league_id", "week_num", "team_id").agg(
        F.coalesce(F.sum("point_total"), F.lit(0)).cast(TOTAL).alias("total")
    )


def position_totals(weekly: DataFrame) -> DataFrame:
    """Each team's points per position present; 0 when every total is NULL."""
    return weekly.groupBy("league_id", "week_num", "team_id", "position").agg(
        F.coalesce(F.sum("point_total"), F.lit(0)).cast(TOTAL).alias("point_total")
    )


def season_player_totals(player_score: DataFrame, matchup: DataFrame) -> DataFrame:
    """Season active points per (league_id, team_id, player_id, position) with num_days
    (distinct days) and num_weeks (distinct weeks).

    Days and weeks are gathered as sets, which a season's calendar bounds; two distinct counts
    would copy every row for each of them.
    """
    rows = _active_with_week(player_score, matchup, None)
    return rows.groupBy("league_id", "team_id", "player_id", "position").agg(
        F.sum("points").cast(TOTAL).alias("point_total"),
        F.size(F.collect_set("scoring_period_id")).cast("bigint").alias("num_days"),
        F.size(F.collect_set("week_num")).cast("bigint").alias("num_weeks"),
    )


def two_way_players(point_sums: DataFrame) -> DataFrame:
    """Player-weeks of a team with both a hitter and a pitcher row, with both totals."""
    is_hitter = F.col("position") == config.HITTER
    is_pitcher = F.col("position") == config.PITCHER
    return (
        point_sums.groupBy("league_id", "week_num", "team_id", "player_id")
        .agg(
            F.count(F.when(is_hitter, 1)).alias("_h"),
            F.count(F.when(is_pitcher, 1)).alias("_p"),
            F.max(F.when(is_hitter, F.col("point_total"))).alias("hitter_points"),
            F.max(F.when(is_pitcher, F.col("point_total"))).alias("pitcher_points"),
        )
        .where((F.col("_h") > 0) & (F.col("_p") > 0))
        .drop("_h", "_p")
    )


def bench_points(player_score: DataFrame, matchup: DataFrame) -> DataFrame:
    """Per (league_id, week_num, team_id): points scored in scoring slots, on the bench and on
    the injured list by daily player rows, for 'points left on the bench' notes. Each sum is
    NULL when the team-week has no non-NULL points there."""
    slot = F.col("lineup_slot_id")
    bench, injured = config.INACTIVE_SLOTS
    rows = (
        player_score.where(F.col("agg_type") == config.DAILY)
        .select("league_id", "matchup_id", "team_id", "lineup_slot_id", "points")
        .join(games(matchup).select("league_id", "matchup_id", "week_num"), ["league_id", "matchup_id"], "inner")
    )
    return rows.groupBy("league_id", "week_num", "team_id").agg(
        F.sum(F.when(C.is_active_slot(slot), F.col("points"))).cast(TOTAL).alias("active_points"),
        F.sum(F.when(slot == bench, F.col("points"))).cast(TOTAL).alias("bench_points"),
        F.sum(F.when(slot == injured, F.col("points"))).cast(TOTAL).alias("injured_points"),
    )
