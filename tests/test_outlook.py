"""Lineups, playoff odds, forecasts and the clean score table."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from pennant import jobs
from pennant.operators import playoffs
from pennant.operators.lineups import best_lineup
from pennant.sources.versions import latest_version
from tests.builders import LOADED, daily_player, daily_team, pts, teams, weekly, write_tables


def brute_force(players, places) -> int:
    """The best total over every way to seat or leave out each player."""
    if not players:
        return 0
    (points, slots), rest = players[0], players[1:]
    best = brute_force(rest, places)
    for slot in slots:
        if places.get(slot, 0) > 0:
            best = max(best, points + brute_force(rest, {**places, slot: places[slot] - 1}))
    return best


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-5, 30), st.lists(st.integers(0, 3), unique=True)), max_size=6),
    st.dictionaries(st.integers(0, 3), st.integers(-1, 2)),
)
def test_best_lineup_equals_brute_force(players, places):
    assert best_lineup(players, places) == brute_force(players, places)


def test_lineup_gap_moves_players_and_ignores_the_bench_slots(spark, scratch):
    write_tables(
        spark,
        scratch,
        matchup=[(1, 1, 1, 10, 20)],
        player_score=[
            daily_player(1, 1, 10, 1, 1, 16, 9),  # benched, could have played in slot 0 or 1
            daily_player(1, 1, 10, 2, 1, 0, 5),
            daily_player(1, 1, 10, 3, 1, 1, 2),
            daily_player(1, 1, 10, 4, None, 0, 3),  # not listed as eligible anywhere
            daily_player(1, 1, 20, 5, 1, 16, None),
        ],
        lineup_slot=[(1, 0, 1), (1, 1, 1), (1, 16, 5)],
        eligibility=[(1, 1, 0), (1, 1, 1), (1, 2, 0), (1, 3, 1), (1, 3, 16)],
    )
    rows = {r.team_id: r for r in jobs.optimal_lineup_gap(spark, scratch).collect()}
    assert (rows[10].ideal_points, rows[10].actual_points, rows[10].gap_points) == (pts(14), pts(10), pts(4))
    assert (rows[20].ideal_points, rows[20].gap_points) == (pts(0), pts(0))


def test_playoff_odds_match_the_exact_chance(spark, scratch):
    days = [daily_team(1, 1, 10, d, 1) for d in range(1, 8)]
    write_tables(
        spark,
        scratch,
        team=teams("A", "B", "C", "D", start=10),
        # Week 1: A beats B, C beats D. Weeks 2 and 3: A meets C, B meets D.
        matchup=[(1, 1, 1, 10, 11), (1, 2, 1, 12, 13), *[(1, 2 * w + i, w, 10 + i - 1, 12 + i - 1) for w in (2, 3) for i in (1, 2)]],
        team_score=[*days, weekly(1, 1, 10, 9), weekly(1, 1, 11, 5), weekly(1, 2, 12, 9), weekly(1, 2, 13, 5)],
        league=[(1, 3, 3), (2, 2, None)],
    )
    odds = {r.team_id: (r.games_left, r.playoff_odds) for r in jobs.playoff_odds(spark, scratch).collect()}
    # Every draw is a tie, so the order stays A, C, B, D.
    assert odds == {10: (2, 1.0), 12: (2, 1.0), 11: (2, 1.0), 13: (2, 0.0)}


def test_playoff_odds_of_an_even_race(spark, scratch):
    """Two teams with the same two scores and one game left: the lower id gets in unless it loses,
    and each side wins a quarter of the draws."""
    days = [daily_team(1, w, 10, 10 * w + d, 1) for w in (1, 2) for d in range(7)]
    scores = [weekly(1, 1, 10, 9), weekly(1, 1, 11, 5), weekly(1, 2, 10, 5), weekly(1, 2, 11, 9)]
    write_tables(
        spark, scratch, team=teams("A", "B", start=10), matchup=[(1, w, w, 10, 11) for w in (1, 2, 3)],
        team_score=[*days, *scores], league=[(1, 1, 3)],
    )
    odds = {r.team_id: r.playoff_odds for r in jobs.playoff_odds(spark, scratch).collect()}
    assert abs(odds[10] - 0.75) < 0.03 and abs(sum(odds.values()) - 1) < 1e-9


def test_odds_add_up_to_the_playoff_places(spark, medium_dir):
    odds = jobs.playoff_odds(spark, medium_dir, runs=500).collect()
    places = {r.league_id: r.playoff_teams for r in spark.read.parquet(f"{medium_dir}/league.parquet").collect()}
    size = Counter(r.league_id for r in odds)
    total = defaultdict(float)
    for r in odds:
        total[r.league_id] += r.playoff_odds
    assert odds and all(abs(total[x] - min(max(places[x], 0), size[x])) < 1e-6 for x in size)


def test_odds_do_not_depend_on_how_many_teams_a_task_holds(spark, medium_dir, monkeypatch):
    together = jobs.playoff_odds(spark, medium_dir, runs=500).collect()
    monkeypatch.setattr(playoffs, "BUCKET", 3)
    assert sorted(jobs.playoff_odds(spark, medium_dir, runs=500).collect()) == sorted(together)


def test_forecast_beats_the_league_mean_and_ignores_later_weeks(spark, medium_dir, scratch):
    rows = {(r.league_id, r.team_id, r.week_num): r for r in jobs.score_forecast(spark, medium_dir).collect()}
    weeks = spark.read.parquet(f"{medium_dir}/matchup.parquet")
    days = spark.read.parquet(f"{medium_dir}/matchup_scoring_period_team.parquet").where("agg_type = 'daily'")
    means = days.join(weeks, ["league_id", "matchup_id"]).groupBy("league_id", "team_id", "matchup_period_id").avg("points").dropna().collect()
    by_league = defaultdict(list)
    for league, _, week, mean in means:
        by_league[league].append((week, float(mean)))
    error = plain = 0.0
    for (league, _, week), r in rows.items():
        if r.actual_daily_points is not None:
            past = [m for w, m in by_league[league] if w < week]
            error += abs(r.predicted_daily_points - r.actual_daily_points)
            plain += abs(sum(past) / len(past) - r.actual_daily_points)
    assert error < plain

    for name in ("matchup", "matchup_scoring_period_team"):
        table = spark.read.parquet(f"{medium_dir}/{name}.parquet")
        if name != "matchup":
            table = table.join(weeks.where("matchup_period_id < 12"), ["league_id", "matchup_id"], "left_semi")
        table.write.parquet(f"{scratch}/{name}.parquet")
    earlier = jobs.score_forecast(spark, scratch).where("week_num <= 12").collect()
    assert {r.week_num for r in earlier} >= {5, 12}
    assert all(abs(r.predicted_daily_points - rows[r.league_id, r.team_id, r.week_num].predicted_daily_points) < 1e-9 for r in earlier)


def test_clean_scores_set_unusable_rows_aside(spark, scratch):
    later = LOADED + datetime.timedelta(days=1)
    fixed = (*daily_player(1, 1, 10, 1, 1, 0, 3)[:-2], None, later)
    write_tables(
        spark,
        f"{scratch}/in",
        team=teams("A", start=10),
        player=[(1, "P", "Q")],
        matchup=[(1, 1, 4, 10, None)],
        player_score=[
            daily_player(1, 1, 10, 1, 1, 0, 5),
            fixed,
            daily_player(1, 1, 10, 1, None, 0, 5),
            daily_player(1, 2, 10, 1, 1, 0, 5),
            daily_player(1, 1, 11, 1, 1, 0, 5),
            daily_player(1, 1, 10, 2, 1, 0, 5),
        ],
    )
    for _ in range(2):
        rows = jobs.player_score_conform(spark, f"{scratch}/in", target=f"{scratch}/out").collect()
        assert [(r.week_num, r.points, r.loaded_at) for r in rows] == [(4, None, later)]
    folder = latest_version(spark, f"{scratch}/out", "player_score")
    reasons = sorted(r.reason for r in spark.read.parquet(f"{folder}/rejected.parquet").collect())
    assert reasons == ["day missing", "game unknown", "player unknown", "team unknown"]
