"""The datasets of one recap week, built once and shared by the bundle and the report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant import config
from pennant.functions import columns as C
from pennant.operators import boxscore, joins, players, standings
from pennant.operators.skew import salted_join
from pennant.session import materialize
from pennant.sources.tables import Tables


@dataclass(frozen=True)
class WeeklyData:
    """Everything a recap of the chosen (league_id, week_num) pairs needs.

    weeks: the reported pairs; chart: the luck chart per pair; weekly: player totals;
    top/worst: performers; daily: team points by day; scoring: box scores; games: the
    week's pairings with names.
    """

    weeks: DataFrame
    chart: DataFrame | None
    weekly: DataFrame
    top: DataFrame
    worst: DataFrame
    daily: DataFrame
    scoring: DataFrame
    games: DataFrame

    def for_weeks(self, week_nums) -> "WeeklyData":
        """The same datasets limited to some week numbers."""
        wanted = [int(w) for w in week_nums]
        keep = F.col("week_num").isin(wanted)
        return WeeklyData(
            weeks=self.weeks.where(keep),
            chart=self.chart.where(keep),
            weekly=self.weekly.where(keep),
            top=self.top.where(keep),
            worst=self.worst.where(keep),
            daily=self.daily.where(keep),
            scoring=self.scoring.where(keep),
            games=self.games.where(F.col("matchup_period_id").isin(wanted)),
        )


def season_chart(t: Tables, weeks: DataFrame) -> DataFrame:
    """The luck chart over all weeks of the data, tagged with each league's reported week."""
    outcomes = standings.season_outcomes(t.team_score, t.matchup, t.team)
    chart = standings.luck_chart(standings.luck_standings(materialize(outcomes)))
    return materialize(salted_join(chart, weeks.select("league_id", "week_num"), ["league_id"], "inner", salt_by=["team_id"]))


def chart_through_weeks(t: Tables, weeks: DataFrame) -> DataFrame:
    """The luck chart of each (league_id, week_num) counting only weeks up to week_num.

    A week without results of its own has the standings of the league's last week before it.
    """
    outcomes = materialize(standings.season_outcomes(t.team_score, t.matchup, t.team))
    by_week = standings.luck_standings_by_week(outcomes)
    played = outcomes.select("league_id", F.col("week_num").alias("through_week")).distinct()
    latest = (
        weeks.select("league_id", "week_num").join(played, "league_id")
        .where(F.col("through_week") <= F.col("week_num"))
        .groupBy("league_id", "week_num").agg(F.max("through_week").alias("through_week"))
    )
    chosen = salted_join(by_week, latest, ["league_id", "through_week"], "inner", salt_by=["team_id"])
    named = chosen.join(t.team.select("team_id", "team_name"), "team_id", "inner")
    ordered = standings.ordinal_desc(named, ["league_id", "week_num"], "wins", "team_id", "standing")
    chart = ordered.select(
        "league_id",
        "standing",
        "team_id",
        "team_name",
        C.record(F.col("wins"), F.col("losses"), F.col("ties")).alias("actual_record"),
        C.record(F.col("luck_wins"), F.col("luck_losses"), F.col("luck_ties")).alias("adjusted_record"),
        F.col("luck_pts").alias("luck_points"),
        "week_num",
    )
    return materialize(chart)


def weekly_data(t: Tables, weeks: DataFrame, chart: DataFrame | None, k: int = config.TOP_K) -> WeeklyData:
    """Build the week's datasets over one shared week table (materialize it first).

    Player totals and day rows each feed several outputs, so each is computed once into the
    checkpoint folder.
    """
    weekly = materialize(players.player_weekly(t.player_score, t.matchup, t.team, t.player, weeks))
    daily = materialize(boxscore.team_daily(t.team_score, t.matchup, t.team, weeks))
    return WeeklyData(
        weeks=weeks,
        chart=chart,
        weekly=weekly,
        top=players.top_performers(weekly, k),
        worst=players.worst_performers(weekly),
        daily=daily,
        scoring=boxscore.team_scoring(daily, weekly),
        games=joins.week_matchups(t.matchup, t.team, weeks),
    )


def bundle_rows(data: WeeklyData) -> DataFrame:
    """One row per luck-chart team of each reported week with its box-score totals, top
    hitter and pitcher ids in rank order (empty when none) and worst player id."""
    keys = ["league_id", "week_num", "team_id"]
    tops = data.top.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.when(F.col("position") == config.HITTER, F.struct("rank", "player_id")))
        ).alias("_h"),
        F.sort_array(
            F.collect_list(F.when(F.col("position") == config.PITCHER, F.struct("rank", "player_id")))
        ).alias("_p"),
    )
    worst = data.worst.select(*keys, F.col("player_id").alias("worst_player_id"))
    totals = data.scoring.select(*keys, "total", "offense", "pitching")
    empty = F.array().cast("array<bigint>")
    return (
        data.chart.join(totals, keys, "left")
        .join(tops, keys, "left")
        .join(worst, keys, "left")
        .select(
            "league_id",
            "week_num",
            "team_id",
            "team_name",
            "standing",
            "actual_record",
            "adjusted_record",
            "luck_points",
            "total",
            "offense",
            "pitching",
            F.coalesce(F.transform("_h", lambda x: x["player_id"]), empty).alias("top_hitters"),
            F.coalesce(F.transform("_p", lambda x: x["player_id"]), empty).alias("top_pitchers"),
            "worst_player_id",
        )
    )
