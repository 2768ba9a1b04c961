"""Worked examples of the recap rules on hand-built leagues: luck with a draw, a bye and a
NULL score; week detection; performers; box scores; subscribers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pennant import jobs
from tests.builders import LOADED, daily_player, daily_team, teams, weekly, write_tables

A, B, C, D, E = 1, 2, 3, 4, 5


def chart_of(spark, folder):
    rows = jobs.luck_chart(spark, folder).collect()
    return {r.team_id: (r.actual_record, r.adjusted_record, r.luck_points, r.standing) for r in rows}


def test_luck_with_a_draw(spark, scratch):
    matchup = [(1, 11, 1, A, B), (1, 12, 1, C, D), (1, 21, 2, A, C), (1, 22, 2, B, D)]
    scores = [
        weekly(1, 11, A, 100), weekly(1, 11, B, 90), weekly(1, 12, C, 60), weekly(1, 12, D, 50),
        weekly(1, 21, A, 70), weekly(1, 21, C, 70), weekly(1, 22, B, 80), weekly(1, 22, D, 40),
    ]
    folder = write_tables(spark, scratch, team=teams("A", "B", "C", "D"), matchup=matchup, team_score=scores)
    chart = chart_of(spark, folder)
    assert chart[A] == ("1-0-1", "1-0-1", 0, 1)
    assert chart[B] == ("1-1-0", "2-0-0", -1, 2)
    assert chart[C] == ("1-0-1", "0-1-1", 1, 3)
    assert chart[D] == ("0-2-0", "0-2-0", 0, 4)


def test_bye_moves_the_median_but_is_not_ranked(spark, scratch):
    matchup = [(1, 11, 1, A, B), (1, 12, 1, C, D), (1, 13, 1, E, None)]
    scores = [weekly(1, 11, A, 100), weekly(1, 11, B, 90), weekly(1, 12, C, 60), weekly(1, 12, D, 50), weekly(1, 13, E, 95)]
    folder = write_tables(spark, scratch, team=teams("A", "B", "C", "D", "E"), matchup=matchup, team_score=scores)
    chart = chart_of(spark, folder)
    assert E not in chart
    assert chart[A][:3] == ("1-0-0", "1-0-0", 0)
    assert chart[B][:3] == ("0-1-0", "0-0-1", -1)
    assert chart[C][:3] == ("1-0-0", "0-1-0", 1)
    assert chart[D][:3] == ("0-1-0", "0-1-0", 0)
    med = jobs.weekly_median(spark, folder).collect()
    assert [(r.num_scores, r.median_points) for r in med] == [(5, 90.0)]
    sizes = jobs.weekly_field_size(spark, folder).collect()
    assert [r.num_teams for r in sizes] == [4]


def test_null_score_ranks_last(spark, scratch):
    matchup = [(1, 11, 1, A, B), (1, 12, 1, C, D)]
    scores = [weekly(1, 11, A, None), weekly(1, 11, B, 90), weekly(1, 12, C, 60), weekly(1, 12, D, 50)]
    folder = write_tables(spark, scratch, team=teams("A", "B", "C", "D"), matchup=matchup, team_score=scores)
    chart = chart_of(spark, folder)
    assert chart[A][:3] == ("0-0-0", "0-0-0", 0)
    assert chart[B][:3] == ("0-0-0", "1-0-0", 0)
    assert chart[C][:3] == ("1-0-0", "0-0-1", 1)
    assert chart[D][:3] == ("0-1-0", "0-1-0", 0)
    ranks = {r.team_id: r.week_rank for r in jobs.weekly_rank(spark, folder).collect()}
    assert ranks == {D: 1, C: 2, B: 3, A: 4}


def test_exact_median_of_two_middle_values(spark, scratch):
    matchup = [(1, 11, 1, A, B), (1, 12, 1, C, D)]
    scores = [weekly(1, 11, A, 95.5), weekly(1, 11, B, 95.6), weekly(1, 12, C, 95.55), weekly(1, 12, D, 95.55)]
    folder = write_tables(spark, scratch, team=teams("A", "B", "C", "D"), matchup=matchup, team_score=scores)
    flags = {r.team_id: (r.luck_wins, r.luck_losses, r.luck_ties) for r in jobs.median_flags(spark, folder).collect()}
    # median of 95.50, 95.55, 95.55, 95.60 is exactly 95.55
    assert flags[C] == (0, 0, 1) and flags[D] == (0, 0, 1)
    assert flags[A] == (0, 1, 0) and flags[B] == (1, 0, 0)


def _days(league, week_matchup, team, days):
    return [daily_team(league, week_matchup, team, d, 1) for d in days]


@pytest.mark.parametrize(
    "week_days,expected",
    [
        ({1: range(1, 8), 2: range(8, 15), 3: range(15, 18)}, 2),
        ({1: range(1, 8), 2: range(8, 14), 3: range(15, 22)}, 3),
        ({1: range(1, 7)}, None),
    ],
)
def test_current_week(spark, scratch, week_days, expected):
    matchup = [(1, 10 * w, w, A, B) for w in week_days]
    scores = [row for w, days in week_days.items() for row in _days(1, 10 * w, A, days)]
    folder = write_tables(spark, scratch, team=teams("A", "B"), matchup=matchup, team_score=scores)
    assert [(r.league_id, r.week_num) for r in jobs.current_week(spark, folder).collect()] == [(1, expected)]


def test_weekly_row_with_a_day_counts(spark, scratch):
    matchup = [(1, 10, 1, A, B)]
    scores = _days(1, 10, A, range(1, 7)) + [(1, 10, A, 0, "weekly", Decimal("6.00"), LOADED)]
    folder = write_tables(spark, scratch, team=teams("A", "B"), matchup=matchup, team_score=scores)
    assert [r.week_num for r in jobs.current_week(spark, folder).collect()] == [1]


def _week_with_days(league, matchup_id, team_ids, days=range(1, 8)):
    return [daily_team(league, matchup_id, t, d, 1) for t in team_ids for d in days]


def test_performers_and_totals(spark, scratch):
    player = [(i, f"F{i}", f"L{i}") for i in range(1, 7)] + [(7, None, "Lee")]
    rows = [
        daily_player(1, 10, A, 1, 1, 0, 20), daily_player(1, 10, A, 2, 1, 1, 15),
        daily_player(1, 10, A, 3, 1, 2, 10), daily_player(1, 10, A, 4, 1, 3, 10),
        daily_player(1, 10, A, 5, 1, 13, 30), daily_player(1, 10, A, 6, 1, 14, -4),
        daily_player(1, 10, A, 7, 1, 16, 99), daily_player(1, 10, A, 7, 2, None, 99),
        daily_player(1, 10, A, 7, None, 0, 99, agg="weekly"),
    ]
    folder = write_tables(
        spark, scratch, team=teams("A", "B"), player=player, matchup=[(1, 10, 1, A, B)],
        team_score=_week_with_days(1, 10, [A, B]), player_score=rows,
    )
    top = jobs.top_performers(spark, folder).collect()
    assert [r.player_id for r in sorted(top, key=lambda r: (r.position, r.rank)) if r.position == "hitter"] == [1, 2, 3]
    assert [r.player_id for r in sorted(top, key=lambda r: r.rank) if r.position == "pitcher"] == [5, 6]
    assert [r.player_id for r in jobs.worst_performers(spark, folder).collect()] == [6]
    box = jobs.team_scoring(spark, folder).collect()
    assert [(r.total, r.offense, r.pitching) for r in box] == [(Decimal("81.00"), Decimal("55.00"), Decimal("26.00"))]
    names = {r.player_id: r.player_name for r in jobs.player_name(spark, folder).collect()}
    assert names[7] == " Lee"


def test_box_score_days(spark, scratch):
    scores = [daily_team(1, 10, A, d, p) for d, p in ((8, 5), (9, 6), (10, 7))]
    scores += [daily_team(1, 10, B, d, p) for d, p in ((8, 1), (10, 3))]
    scores += [daily_team(1, 10, C, d, 1) for d in range(4, 14)]
    players = []
    for team_id in (A, B):
        players += [daily_player(1, 10, team_id, 100 + team_id, 8, 0, 1), daily_player(1, 10, team_id, 200 + team_id, 8, 13, 1)]
    players.append(daily_player(1, 10, C, 300, 8, 0, 1))
    folder = write_tables(
        spark, scratch, team=teams("A", "B", "C"), player=[(i, "P", str(i)) for i in (101, 102, 201, 202, 300)],
        matchup=[(1, 10, 1, A, B), (1, 11, 1, C, None)], team_score=scores, player_score=players,
    )
    box = {r.team_id: [None if p is None else float(p) for p in r.day_points] for r in jobs.team_scoring(spark, folder).collect()}
    assert box == {A: [5.0, 6.0, 7.0], B: [1.0, 3.0]}
    wide = {r.team_id: r for r in jobs.daily_pivot(spark, folder).collect()}
    assert wide[B].day_3 is None and wide[C].day_10 is not None and wide[C].n_days == 10


def test_subscribers(spark, scratch):
    rows = [("b@example.com", 1, 0, None, None), ("a@example.com", 1, 1, None, None),
            ("c@example.com", 0, 1, None, None), ("d@example.com", None, 0, None, None)]
    folder = write_tables(spark, scratch, email_list=rows)
    assert jobs.recipient_list(spark, folder).collect()[0].recipients == "a@example.com;b@example.com"
    assert jobs.recipient_list(spark, folder, is_test=True).collect()[0].recipients == "a@example.com"


def test_no_subscribers_gives_empty_text(spark, scratch):
    folder = write_tables(spark, scratch)
    assert jobs.recipient_list(spark, folder).collect()[0].recipients == ""


def test_subscriber_conform_defaults_and_rejects(spark):
    from pennant.sources.subscribers import conform_subscribers

    raw = spark.createDataFrame(
        [("ok@example.com",), (None,), ("",), ("x" * 256,), (" Ok@Example.com ",)], "email string"
    )
    accepted, rejected = conform_subscribers(raw, F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    got = accepted.collect()
    assert [r.email for r in got] == ["ok@example.com", " Ok@Example.com "]
    assert all(r.is_active == 1 and r.is_test_email == 0 and r.added_at is not None for r in got)
    assert sorted(r.reason for r in rejected.collect()) == [
        "email empty", "email longer than 255 characters", "email missing"]
    explicit = spark.createDataFrame([("a@example.com", None, None)], "email string, is_active int, is_test_email int")
    kept = conform_subscribers(explicit)[0].collect()[0]
    assert kept.is_active is None and kept.is_test_email is None


def test_win_streaks(spark, scratch):
    # A's results by week: W W L T L L
    a_scores = [100, 100, 10, 50, 10, 10]
    matchup = [(1, w * 10, w, A, B) for w in range(1, 7)]
    scores = []
    for w, pa in enumerate(a_scores, start=1):
        scores += [weekly(1, w * 10, A, pa), weekly(1, w * 10, B, 50)]
    folder = write_tables(spark, scratch, team=teams("A", "B"), matchup=matchup, team_score=scores)
    rows = {r.team_id: r for r in jobs.win_streaks(spark, folder).collect()}
    a, b = rows[A], rows[B]
    assert (a.current_result, a.current_length, a.longest_win_streak, a.longest_loss_streak) == ("L", 2, 2, 2)
    assert (b.current_result, b.current_length, b.longest_win_streak, b.longest_loss_streak) == ("W", 2, 2, 2)
