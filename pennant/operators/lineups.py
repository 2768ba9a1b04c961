"""How many points an ideal lineup from the same roster would have scored."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant import config
from pennant.functions import columns as C
from pennant.operators.filters import grain_filter
from pennant.operators.skew import salted_join
from pennant.operators.weeks import with_week


def best_seats(players: list[tuple[int, list[int]]], places: dict[int, int]) -> dict[int, list[int]]:
    """Who plays where in a legal lineup with the highest total: positions in `players` by slot.

    `players` are (points, slots the player may fill); `places` is the number of places per slot.
    Players are seated from the best one down, moving seated ones to other slots where needed.
    A player who cannot be seated then never can be, so the total is the largest possible.
    """
    seated: dict[int, list[int]] = {slot: [] for slot, n in places.items() if n > 0}

    def seat(player: int, tried: set[int]) -> bool:
        for slot in players[player][1]:
            if slot not in seated or slot in tried:
                continue
            tried.add(slot)
            if len(seated[slot]) < places[slot]:
                seated[slot].append(player)
                return True
            for i, other in enumerate(seated[slot]):
                if seat(other, tried):
                    seated[slot][i] = player
                    return True
        return False

    for i in sorted((i for i, p in enumerate(players) if p[0] > 0), key=lambda i: -players[i][0]):
        seat(i, set())
    return seated


def best_lineup(players: list[tuple[int, list[int]]], places: dict[int, int]) -> int:
    """The highest total of any legal lineup."""
    return sum(players[i][0] for own in best_seats(players, places).values() for i in own)


def one_by_one(function: Callable[[list[dict], list[dict] | None], Any], result: pa.DataType) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """`function` of a team's players and its league's places, for whole columns of both. A batch may hold
    thousands of teams, so only one team at a time is turned into Python objects."""

    def run(players: pa.Array, places: pa.Array) -> pa.Array:
        return pa.array([function(own.as_py(), league.as_py()) for own, league in zip(players, places)], result)

    return run


def _best_cents(players, places):
    return best_lineup([(p["cents"], p["slots"]) for p in players], {p["slot"]: p["num"] for p in places or []})


def lineup_rules(lineup_slot: DataFrame, eligibility: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(league_id, player_id, slots) that each player may fill and (league_id, places) of each league."""
    usable = C.is_active_slot(F.col("lineup_slot_id"))
    slots = eligibility.where(usable).groupBy("league_id", "player_id").agg(F.sort_array(F.collect_set("lineup_slot_id")).alias("slots"))
    places = lineup_slot.where(usable).groupBy("league_id").agg(
        F.collect_set(F.struct(F.col("lineup_slot_id").alias("slot"), F.col("num_places").alias("num"))).alias("places")
    )
    return slots, places


def optimal_lineup_gap(player_score: DataFrame, matchup: DataFrame, lineup_slot: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Per (league_id, team_id, week_num): ideal, actual and missed points, summed over its days.

    A player's score of a day counts whatever slot the player was in. Bench and injured list are
    never part of a lineup. The gap is negative where the actual lineup broke the league's rules.
    """
    rows = with_week(grain_filter(player_score, config.DAILY).drop("agg_type", "loaded_at"), matchup)
    day = ["league_id", "team_id", "week_num", "scoring_period_id"]
    scores = rows.groupBy(*day, "player_id").agg(
        F.coalesce(F.sum("points"), F.lit(0)).alias("points"),
        F.coalesce(F.sum(F.when(C.is_active_slot(F.col("lineup_slot_id")), F.col("points"))), F.lit(0)).alias("actual"),
    )
    slots, places = lineup_rules(lineup_slot, eligibility)
    cents = (F.col("points") * 100).cast("bigint").alias("cents")
    candidate = F.when((F.col("points") > 0) & F.col("slots").isNotNull(), F.struct(cents, "slots"))
    days = scores.join(slots, ["league_id", "player_id"], "left").groupBy(*day).agg(
        F.collect_list(candidate).alias("players"), F.sum("actual").alias("actual")
    )
    ideal = salted_join(days, places, ["league_id"], "left", salt_by=["team_id", "scoring_period_id"]).withColumn(
        "ideal", F.arrow_udf(one_by_one(_best_cents, pa.int64()), T.LongType())("players", "places")
    )
    sums = ideal.groupBy("league_id", "team_id", "week_num").agg(
        (F.sum("ideal").cast("decimal(22,0)") / 100).cast("decimal(22,2)").alias("ideal_points"),
        F.sum("actual").cast("decimal(22,2)").alias("actual_points"),
    )
    return sums.withColumn("gap_points", (F.col("ideal_points") - F.col("actual_points")).cast("decimal(22,2)"))
