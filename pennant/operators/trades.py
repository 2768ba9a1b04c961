"""One-for-one trades that make the best lineups of both teams stronger.

Swapping one player needs no new lineup. Once a team has given a player, a newcomer to a slot pushes out the
weakest of those who can make room there by moving, or nobody if a place is free. So each team
gets a small table once: what each player's leaving costs, and what a newcomer to each slot then has to
beat. Two teams are compared by these tables alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pennant import config
from pennant.operators.filters import grain_filter
from pennant.operators.lineups import best_lineup, best_seats, lineup_rules, one_by_one
from pennant.operators.skew import salted_join
from pennant.operators.weeks import with_week

SLOTS = max(config.INACTIVE_SLOTS)  # scoring slots have smaller numbers
CLOSED = 1 << 60  # to beat where a league has no such place
PART_TEAMS = 128
TABLE = T.StructType([
    T.StructField("costs", T.ArrayType(T.LongType())),
    T.StructField("to_beat", T.ArrayType(T.ArrayType(T.LongType()))),
])
ARROW_TABLE = pa.struct({"costs": pa.list_(pa.int64()), "to_beat": pa.list_(pa.list_(pa.int64()))})
TRADES = "league_id long, team_id long, other_team_id long, gives_player_id long, gets_player_id long, gain long, other_gain long"


def player_values(scores: DataFrame) -> DataFrame:
    """(league_id, player_id, cents): each player's mean points in a league, to two decimals, halves away
    from zero; 0 without points."""
    sums = scores.groupBy("league_id", "player_id").agg(F.coalesce((F.sum("points") * 100).cast("long"), F.lit(0)).alias("s"), F.count("points").alias("n"))
    cents = F.signum("s").cast("long") * F.expr("(2 * abs(s) + n) div greatest(2 * n, 1)")
    return sums.select("league_id", "player_id", cents.alias("cents"))


def swap_table(players: list[tuple[int, list[int]]], places: dict[int, int]) -> tuple[list[int], list[list[int]]]:
    """For each player of a team: the change of the best lineup's total once they have left, and the points
    that a newcomer to each slot then has to beat."""
    places = {slot: n for slot, n in places.items() if n > 0}
    full = best_lineup(players, places)
    playing = {i for own in best_seats(players, places).values() for i in own}
    costs, to_beat, unchanged = [], [], None
    for gone in range(len(players)):
        if gone not in playing and unchanged:
            costs.append(0)
            to_beat.append(unchanged)
            continue
        left = [(0, []) if i == gone else p for i, p in enumerate(players)]
        seated = best_seats(left, places)
        row = [CLOSED] * SLOTS
        for slot in places:
            reached, weakest = [slot], CLOSED
            for s in reached:
                if len(seated[s]) < places[s]:
                    weakest = 0
                    break
                weakest = min([weakest, *[left[i][0] for i in seated[s]]])
                reached += [t for t in dict.fromkeys(t for i in seated[s] for t in left[i][1]) if t in places and t not in reached]
            row[slot] = weakest
        costs.append(sum(left[i][0] for own in seated.values() for i in own) - full)
        to_beat.append(row)
        if gone not in playing:
            unchanged = row
    return costs, to_beat


def _swap_table(players, places):
    costs, to_beat = swap_table([(p["cents"], p["slots"] or []) for p in players], {p["slot"]: p["num"] for p in places or []})
    return {"costs": costs, "to_beat": to_beat}


def _gains(costs: np.ndarray, to_beat: np.ndarray, cents: np.ndarray, fits: np.ndarray) -> np.ndarray:
    """Rise of a lineup for each player who leaves (row) and newcomer (column)."""
    least = np.full((len(costs), len(cents)), CLOSED)
    for slot in range(SLOTS):
        chosen = np.flatnonzero(fits[:, slot])
        least[:, chosen] = np.minimum(least[:, chosen], to_beat[:, slot, None])
    return costs[:, None] + np.maximum(0, cents - least)


def best_trades(teams: pd.DataFrame) -> pd.DataFrame:
    """The best trade of each two teams of a group, if the group is one part of a league, or of each two
    from different parts."""
    teams, out = teams.sort_values("team_id"), []
    sizes = teams["players"].map(len).to_numpy()
    ids, cents = (np.array([p[c] for own in teams["players"] for p in own], np.int64) for c in ("player_id", "cents"))
    fits = np.zeros((len(ids), SLOTS), bool)
    for i, p in enumerate(p for own in teams["players"] for p in own):
        fits[i, [] if p["slots"] is None else list(p["slots"])] = True
    costs = np.concatenate([np.array(c, np.int64) for c in teams["costs"]])
    to_beat = np.concatenate([np.array([list(r) for r in t], np.int64).reshape(-1, SLOTS) for t in teams["to_beat"]])
    owner, starts = np.repeat(np.arange(len(teams)), sizes), np.cumsum(sizes) - sizes
    team_ids, parts = teams["team_id"].to_numpy(), teams["part"].to_numpy()
    apart = teams["part_a"].iloc[0] != teams["part_b"].iloc[0]
    for a in range(len(teams) - 1):
        own = slice(starts[a], starts[a] + sizes[a])
        rows = np.arange(own.stop, len(ids))
        rows = rows[parts[owner[rows]] != parts[a]] if apart else rows
        if not len(rows):
            continue
        gain = _gains(costs[own], to_beat[own], cents[rows], fits[rows]).T  # row: a player of another team
        other = _gains(costs[rows], to_beat[rows], cents[own], fits[own])
        others, first = np.unique(owner[rows], return_index=True)
        place = np.repeat(np.arange(len(others)), np.diff([*first, len(rows)]))
        both = ids[rows][:, None] == ids[own]
        on_both = np.logical_or.reduceat(both, first)[place] | both.any(1)[:, None]
        total = np.where((gain > 0) & (other > 0) & ~on_both, gain + other, -1)
        # Players are in order of id, so the first best column, then row, has the lowest ids.
        best, column = total.max(1), total.argmax(1)
        most = np.maximum.reduceat(best, first)
        order = np.where(best == most[place], column * len(rows) + np.arange(len(rows)), np.iinfo(np.int64).max)
        for b, found in zip(others[most > 0], np.minimum.reduceat(order, first)[most > 0], strict=True):
            c, r = divmod(int(found), len(rows))
            out.append((teams["league_id"].iloc[0], team_ids[a], team_ids[b], ids[own][c], ids[rows][r], gain[r, c], other[r, c]))
    return pd.DataFrame(out, columns=[c.split()[0] for c in TRADES.split(", ")])


def trade_suggestions(player_score: DataFrame, matchup: DataFrame, lineup_slot: DataFrame, eligibility: DataFrame, current_week: DataFrame, part_teams: int = PART_TEAMS) -> DataFrame:
    """For each two teams of a league, the swap of one player each that raises the best lineups of both.

    Rosters are those of the league's current week; a player counts by their mean points so far. The swap with
    the largest sum of gains is given, then the one with the lowest ids. Players on both rosters are
    left out. The result has a row for each two teams that can help each other, so it grows with the square
    of a league; large leagues are cut into parts of `part_teams`, and each pair of parts is a task.
    """
    rows = with_week(grain_filter(player_score, config.DAILY).select("league_id", "matchup_id", "team_id", "player_id", "points"), matchup)
    last = current_week.select("league_id", F.col("week_num").alias("_last"))
    rows = salted_join(rows, last, ["league_id"], salt_by=["team_id", "player_id"]).where("week_num <= _last")
    roster = rows.where("week_num = _last").select("league_id", "team_id", "player_id").distinct()
    slots, places = lineup_rules(lineup_slot, eligibility)
    player = F.struct("player_id", "cents", "slots")
    teams = roster.join(player_values(rows), ["league_id", "player_id"]).join(slots, ["league_id", "player_id"], "left")
    teams = teams.groupBy("league_id", "team_id").agg(F.sort_array(F.collect_list(player)).alias("players"))
    sizes = teams.groupBy("league_id").agg(F.ceil(F.count(F.lit(1)) / part_teams).alias("_parts")).join(places, "league_id", "left")
    teams = salted_join(teams, sizes, ["league_id"], salt_by=["team_id"]).withColumn("_t", F.arrow_udf(one_by_one(_swap_table, ARROW_TABLE), TABLE)("players", "places"))
    teams = teams.withColumn("part", F.pmod(F.xxhash64("team_id"), F.col("_parts"))).withColumn("_other", F.explode(F.expr("sequence(0, _parts - 1)")))
    dealt = teams.select("league_id", "team_id", "players", "_t.*", "part", F.least("part", "_other").alias("part_a"), F.greatest("part", "_other").alias("part_b"))
    found = dealt.groupBy("league_id", "part_a", "part_b").applyInPandas(lambda x: best_trades(x), TRADES)
    points = [(F.col(c).cast("decimal(20,0)") / 100).cast("decimal(22,2)").alias(c) for c in ("gain", "other_gain")]
    return found.select("league_id", "team_id", "other_team_id", "gives_player_id", "gets_player_id", *points)
