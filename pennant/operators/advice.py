"""Whom to start in the coming week, from forecasts of every player's scoring."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant import config
from pennant.operators.filters import grain_filter
from pennant.operators.forecast import FIRST_WEEK
from pennant.operators.lineups import best_seats, lineup_rules, one_by_one
from pennant.operators.skew import salted_join
from pennant.operators.weeks import with_week

# A forecast leans on the league's mean like on this many weeks of the player's own.
PRIOR_WEEKS = 3.0


def _advised_slots(players, places):
    seats = best_seats([(p["predicted"], p["slots"] or []) for p in players], {p["slot"]: p["num"] for p in places or []})
    slot_of = {i: slot for slot, seated in seats.items() for i in seated}
    return [slot_of.get(i) for i in range(len(players))]


def player_forecasts(scores: DataFrame, prior_weeks: float = PRIOR_WEEKS) -> DataFrame:
    """(league_id, player_id, week_num, predicted) for each week in which `scores` has the player.

    `scores` holds total and num_points per league, week, team and player. The forecast is the mean of the
    player's earlier weeks in the league, drawn toward the mean of all the league's earlier scores; 0 where
    the league has none. A player on many teams of a league counts once a week.
    """
    sums = [F.sum("total").alias("total"), F.sum("num_points").alias("num_points")]
    player_weeks = scores.groupBy("league_id", "player_id", "week_num").agg(*sums)
    earlier = (Window.unboundedPreceding, -1)
    own = Window.partitionBy("league_id", "player_id").orderBy("week_num").rowsBetween(*earlier)
    league = Window.partitionBy("league_id").orderBy("week_num").rowsBetween(*earlier)
    mean = F.try_divide("total", "num_points")
    past = player_weeks.select(
        "league_id", "player_id", "week_num", F.sum(mean).over(own).alias("_sum"), F.count(mean).over(own).alias("_weeks")
    )
    league_means = player_weeks.groupBy("league_id", "week_num").agg(*sums).select(
        "league_id", "week_num", F.coalesce(F.try_divide(F.sum("total").over(league), F.sum("num_points").over(league)), F.lit(0.0)).alias("_mean")
    )
    rows = salted_join(past, league_means, ["league_id", "week_num"], salt_by=["player_id"])
    predicted = (F.coalesce("_sum", F.lit(0.0)) + prior_weeks * F.col("_mean")) / (F.col("_weeks") + prior_weeks)
    return rows.select("league_id", "player_id", "week_num", predicted.alias("predicted"))


def lineup_advice(
    player_score: DataFrame,
    matchup: DataFrame,
    lineup_slot: DataFrame,
    eligibility: DataFrame,
    current_week: DataFrame,
    first_week: int = FIRST_WEEK,
    prior_weeks: float = PRIOR_WEEKS,
) -> DataFrame:
    """Each team's best legal lineup by forecast, from `first_week` to the week after its league's current one.

    The coming week's rosters are those of the current week. Players without a slot are to sit on the bench:
    there was no place for them, or nothing is expected of them. Past weeks also show what each player scored
    a day, to tell how good the advice was.
    """
    daily = grain_filter(player_score, config.DAILY).select("league_id", "matchup_id", "team_id", "player_id", "points")
    team_player = ["league_id", "week_num", "team_id", "player_id"]
    scores = with_week(daily, matchup).groupBy(*team_player).agg(
        F.sum("points").cast("double").alias("total"), F.count("points").alias("num_points")
    )
    last = current_week.select("league_id", F.col("week_num").alias("_last"))
    past = salted_join(scores, last, ["league_id"], salt_by=["team_id", "player_id"]).where("week_num <= _last")
    # The current week's rosters count twice: as they scored, and without scores as those of the coming week.
    week = F.explode(F.when(F.col("week_num") == F.col("_last"), F.array("week_num", F.col("week_num") + 1)).otherwise(F.array("week_num")))
    rows = past.withColumn("_week", week)
    played = F.col("_week") <= F.col("_last")
    rows = rows.select(
        "league_id",
        F.col("_week").alias("week_num"),
        "team_id",
        "player_id",
        F.when(played, F.col("total")).alias("total"),
        F.when(played, F.col("num_points")).otherwise(0).alias("num_points"),
    )
    wanted = rows.where(F.col("week_num") >= first_week).join(player_forecasts(rows, prior_weeks), ["league_id", "player_id", "week_num"])
    slots, places = lineup_rules(lineup_slot, eligibility)
    player = F.struct("player_id", "predicted", "slots", F.try_divide("total", "num_points").alias("actual"))
    rosters = wanted.join(slots, ["league_id", "player_id"], "left").groupBy("league_id", "week_num", "team_id").agg(
        F.sort_array(F.collect_list(player)).alias("players")
    )
    slots_of = F.arrow_udf(one_by_one(_advised_slots, pa.list_(pa.int32())), T.ArrayType(T.IntegerType()))
    advised = salted_join(rosters, places, ["league_id"], "left", salt_by=["team_id", "week_num"]).withColumn(
        "_slots", slots_of("players", "places")
    )
    each = advised.select("league_id", "week_num", "team_id", F.explode(F.arrays_zip("players", "_slots")).alias("_p"))
    return each.select(
        "league_id",
        "week_num",
        "team_id",
        "_p.players.player_id",
        F.col("_p._slots").alias("lineup_slot_id"),
        F.col("_p.players.predicted").alias("predicted_daily_points"),
        F.col("_p.players.actual").alias("actual_daily_points"),
    )
