"""Lineup advice: legal, the best by its own forecasts, blind to later weeks, and better than plain means."""

from __future__ import annotations

import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from pennant import jobs
from pennant.operators.lineups import best_lineup, one_by_one
from tests.builders import daily_player, daily_team, write_tables


def test_teams_of_a_batch_are_handled_one_by_one():
    """2,000 rosters of 26 players would take more than 20 MB as Python objects."""
    roster = [{"player_id": 10**6 + i, "predicted": i / 7, "slots": [0, 1, 12]} for i in range(26)]
    players, places = pa.array([roster] * 2000), pa.array([[{"slot": 0, "num": 1}]] * 2000)
    tracemalloc.start()
    found = one_by_one(lambda own, league: len(own) + len(league), pa.int64())(players, places)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [27] * 2000 and peak < 2e6


def test_advice_is_legal_and_the_best_by_its_forecasts(spark, odd_dir):
    rows = jobs.lineup_advice(spark, odd_dir).collect()
    last = {r.league_id: r.week_num for r in jobs.current_week(spark, odd_dir).collect()}
    slots, places, teams = defaultdict(set), defaultdict(dict), defaultdict(list)
    for r in spark.read.parquet(f"{odd_dir}/player_eligibility.parquet").collect():
        slots[r.league_id, r.player_id].add(r.lineup_slot_id)
    for r in spark.read.parquet(f"{odd_dir}/league_lineup_slot.parquet").collect():
        places[r.league_id][r.lineup_slot_id] = r.num_places
    for r in rows:
        assert 5 <= r.week_num <= last[r.league_id] + 1
        assert r.week_num <= last[r.league_id] or r.actual_daily_points is None
        teams[r.league_id, r.week_num, r.team_id].append(r)
    assert rows and {r.week_num - last[r.league_id] for r in rows} >= {0, 1}
    for (league, _, _), own in teams.items():
        assert len({r.player_id for r in own}) == len(own)
        started = [r for r in own if r.lineup_slot_id is not None]
        assert all(r.lineup_slot_id in slots[league, r.player_id] - {16, 17} for r in started)
        assert all(n <= places[league][slot] for slot, n in Counter(r.lineup_slot_id for r in started).items())
        best = best_lineup([(r.predicted_daily_points, sorted(slots[league, r.player_id])) for r in own], places[league])
        assert abs(sum(r.predicted_daily_points for r in started) - best) < 1e-9


def test_forecasts_beat_plain_means_and_ignore_later_weeks(spark, medium_dir, scratch):
    rows = {(r.league_id, r.week_num, r.team_id, r.player_id): r for r in jobs.lineup_advice(spark, medium_dir).collect()}
    matchup = spark.read.parquet(f"{medium_dir}/matchup.parquet")
    scores = spark.read.parquet(f"{medium_dir}/matchup_scoring_period_player.parquet")
    days = scores.where("agg_type = 'daily'").join(matchup, ["league_id", "matchup_id"])
    sums = days.dropna(subset=["points"]).groupBy("league_id", "player_id", "matchup_period_id").agg(F.count("points"), F.sum("points"))
    own, league = defaultdict(list), defaultdict(list)
    for lg, player, week, count, total in sums.collect():
        own[lg, player].append((week, count, float(total)))
        league[lg].append((week, count, float(total)))

    def plain(history, week):
        past = [(n, s) for w, n, s in history if w < week]
        return sum(s for _, s in past) / sum(n for n, _ in past) if past else None

    means = {(lg, week): plain(league[lg], week) for lg, week, _, _ in rows}
    error = plain_error = 0.0
    for (lg, week, _, player), r in rows.items():
        if r.actual_daily_points is not None:
            mean = plain(own[lg, player], week)
            error += (r.predicted_daily_points - r.actual_daily_points) ** 2
            plain_error += ((means[lg, week] if mean is None else mean) - r.actual_daily_points) ** 2
    assert 0 < error < plain_error

    early = matchup.where("matchup_period_id < 10").select("league_id", "matchup_id")
    for name in ("matchup", "matchup_scoring_period_team", "matchup_scoring_period_player", "league_lineup_slot", "player_eligibility"):
        table = spark.read.parquet(f"{medium_dir}/{name}.parquet")
        if name.startswith("matchup_"):
            table = table.join(early, ["league_id", "matchup_id"], "left_semi")
        table.write.parquet(f"{scratch}/{name}.parquet")
    earlier = jobs.lineup_advice(spark, scratch).collect()
    both = [(r, rows[key]) for r in earlier if (key := (r.league_id, r.week_num, r.team_id, r.player_id)) in rows]
    assert {r.week_num for r, _ in both} >= {5, 10}
    assert all(abs(a.predicted_daily_points - b.predicted_daily_points) < 1e-9 for a, b in both)


def test_the_bench_is_for_those_who_have_no_place(spark, scratch):
    # Week 5 is the first with advice: player 1 scored 4 a day in week 4, player 2 only 2, player 3 is listed nowhere.
    scores = [daily_player(1, w, 10, p, 7 * w + d, 16, points) for w in (4, 5) for d in range(7) for p, points in ((1, 4), (2, 2), (3, 9))]
    write_tables(
        spark,
        scratch,
        matchup=[(1, w, w, 10, 20) for w in (4, 5, 6)],
        team_score=[daily_team(1, w, 10, 7 * w + d, 1) for w in (4, 5) for d in range(7)],
        player_score=scores,
        lineup_slot=[(1, 0, 1), (1, 16, 9)],
        eligibility=[(1, 1, 0), (1, 2, 0), (1, 2, 16)],
    )
    rows = {(r.week_num, r.player_id): r for r in jobs.lineup_advice(spark, scratch).collect()}
    assert {key: r.lineup_slot_id for key, r in rows.items()} == {(w, p): 0 if p == 1 else None for w in (5, 6) for p in (1, 2, 3)}
    assert rows[5, 1].actual_daily_points == 4 and rows[6, 1].actual_daily_points is None
    # One own week of 4 and three weeks' weight on the league's mean of 5.
    assert abs(rows[5, 1].predicted_daily_points - (4 + 3 * 5) / 4) < 1e-9
