"""Changes of the rosters over the season: players added, dropped and traded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant import config
from pennant.operators.filters import grain_filter

# Feeds skip players now and then: an absence of so many of a team's days in a row is none.
SKIPPED_DAYS = 2


def roster_changes(player_score: DataFrame, skipped_days: int = SKIPPED_DAYS) -> DataFrame:
    """league_id, scoring_period_id, team_id, player_id and move ('add' or 'drop') of every change between
    two consecutive days of a team, dated the later one.

    A team's days are those with daily rows; its roster on its first day is no change. All windows
    cover one team's season.
    """
    daily = grain_filter(player_score, config.DAILY).where(F.col("scoring_period_id").isNotNull())
    on_roster = daily.select("league_id", "team_id", "player_id", "scoring_period_id").distinct()
    team = Window.partitionBy("league_id", "team_id")
    days = on_roster.select("league_id", "team_id", "scoring_period_id").distinct().select(
        "*",
        F.row_number().over(team.orderBy("scoring_period_id")).alias("_n"),
        F.lead("scoring_period_id").over(team.orderBy("scoring_period_id")).alias("_next_day"),
        F.count(F.lit(1)).over(team).alias("_days"),
    )
    player = Window.partitionBy("league_id", "team_id", "player_id").orderBy("_n")
    stays = on_roster.join(days, ["league_id", "team_id", "scoring_period_id"]).select(
        "*",
        (F.col("_n") - F.lag("_n", 1, 0).over(player) - 1).alias("_absent_before"),
        (F.coalesce(F.lead("_n").over(player), F.col("_days") + 1) - F.col("_n") - 1).alias("_absent_after"),
    )
    added = F.when(F.col("_absent_before") > skipped_days, F.struct(F.col("scoring_period_id").alias("day"), F.lit("add").alias("move")))
    dropped = F.when(F.col("_absent_after") > skipped_days, F.struct(F.col("_next_day").alias("day"), F.lit("drop").alias("move")))
    changes = stays.select("league_id", "team_id", "player_id", F.explode(F.array_compact(F.array(added, dropped))).alias("c"))
    return changes.select("league_id", F.col("c.day").alias("scoring_period_id"), "team_id", "player_id", "c.move")


def roster_moves(changes: DataFrame) -> DataFrame:
    """`roster_changes` with traded_with_team_id: the team that the player came from or went to in a trade,
    the lowest one of several, else NULL.

    Two teams trade if each adds a player that the other drops that day. So a team that drops p and
    adds q trades with every team that drops q and adds p. Only the lowest team of each such pair of
    players is looked up: in a public league thousands of teams drop and add the same players.
    """
    day = ["league_id", "scoring_period_id"]

    def of(move: str, name: str) -> DataFrame:
        return changes.where(F.col("move") == move).select(*day, "team_id", F.col("player_id").alias(name))

    swaps = of("drop", "dropped").join(of("add", "added"), [*day, "team_id"])
    partners = swaps.groupBy(*day, F.col("dropped").alias("added"), F.col("added").alias("dropped")).agg(F.min("team_id").alias("partner"))
    traded = swaps.join(partners, [*day, "dropped", "added"])
    sides = F.explode(F.array(F.struct(F.lit("drop").alias("move"), F.col("dropped").alias("player_id")), F.struct(F.lit("add").alias("move"), F.col("added").alias("player_id")))).alias("s")
    found = traded.select(*day, "team_id", "partner", sides).groupBy(*day, "team_id", "s.player_id", "s.move").agg(F.min("partner").alias("traded_with_team_id"))
    return changes.join(found, [*day, "team_id", "player_id", "move"], "left").select(*day, "team_id", "player_id", "move", "traded_with_team_id")
