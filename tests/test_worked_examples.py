"""One small league worked out by hand for the season, roster and data-quality analyses.

Week 1: team 1 beats team 2 by 10 to 6, team 3 has a bye and scores 8. Week 2: teams 1 and 2 draw at 5.
"""

from __future__ import annotations

import pytest

from pennant import jobs
from tests.builders import daily_player, daily_team, pts, teams, weekly, write_tables


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("league")),
        team=teams("A", "B", "C"),
        player=[(1, "Al", "One"), (2, "Bo", "Two"), (3, None, "Three")],
        matchup=[(7, 1, 1, 1, 2), (7, 2, 1, 3, None), (7, 3, 2, 1, 2), (8, 1, 1, 4, 4)],
        team_score=[
            weekly(7, 1, 1, 10), weekly(7, 1, 2, 6), weekly(7, 2, 3, 8), weekly(7, 3, 1, 5), weekly(7, 3, 2, 5),
            daily_team(7, 1, 1, 1, 4), daily_team(7, 1, 1, 2, 6), daily_team(7, 1, 2, 1, 5),
            *[daily_team(7, 2, 3, day, 1) for day in range(1, 9)],
        ],
        player_score=[
            daily_player(7, 1, 1, 1, 1, 0, 4),
            daily_player(7, 1, 1, 1, 2, 13, 5),  # the same player pitches on the second day
            daily_player(7, 1, 1, 2, 1, 16, 3),
            daily_player(7, 1, 1, 2, 2, 17, 2),
            daily_player(7, 1, 2, 9, 1, 5, 5),  # a player without a row of his own
            daily_player(8, 1, 4, 3, 1, 0, 7),
            daily_player(8, 1, 4, 1, 1, 16, 1),
        ],
    )


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_expected_wins(spark, league):
    # The bye is in no pairing, so each week has two scores to compare.
    columns = ["team_id", "all_play_wins", "all_play_losses", "all_play_ties", "expected_wins", "actual_wins"]
    assert rows(jobs.expected_wins(spark, league), *columns) == [(1, 1, 0, 1, 1.5, 1.5), (2, 0, 1, 1, 0.5, 0.5)]


def test_head_to_head_records(spark, league):
    columns = ["team_id", "opponent_team_id", "games", "wins", "losses", "ties", "points_for", "points_against"]
    assert rows(jobs.head_to_head_records(spark, league), *columns) == [
        (1, 2, 2, 1, 0, 1, pts(15), pts(11)), (2, 1, 2, 0, 1, 1, pts(11), pts(15)),
    ]


def test_weekly_high_low(spark, league):
    columns = ["week_num", "high_team_id", "high_points", "low_team_id", "low_points"]
    assert rows(jobs.weekly_high_low(spark, league), *columns) == [(1, 1, pts(10), 2, pts(6)), (2, 1, pts(5), 1, pts(5))]


def test_bench_points(spark, league):
    columns = ["league_id", "week_num", "team_id", "active_points", "bench_points", "injured_points"]
    assert rows(jobs.bench_points(spark, league), *columns) == [
        (7, 1, 1, pts(9), pts(3), pts(2)), (7, 1, 2, pts(5), None, None), (8, 1, 4, pts(7), pts(1), None),
    ]


def test_two_way_players(spark, league):
    columns = ["team_id", "player_id", "hitter_points", "pitcher_points"]
    assert rows(jobs.two_way_players(spark, league), *columns) == [(1, 1, pts(4), pts(5))]


def test_player_ownership(spark, league):
    columns = ["player_id", "week_num", "rostered_leagues", "started_leagues", "rostered_pct", "started_pct", "rostered_change"]
    assert rows(jobs.player_ownership(spark, league), *columns) == [
        (1, 1, 2, 1, 100.0, 50.0, 2), (2, 1, 1, 0, 50.0, 0.0, 1), (3, 1, 1, 1, 50.0, 50.0, 1), (9, 1, 1, 1, 50.0, 50.0, 1),
    ]


def test_free_agents(spark, league):
    # League 8 has no complete week; in league 7 only player 3 is on no roster.
    found = jobs.free_agents(spark, league).collect()
    assert [(r.league_id, r.place, r.player_id, r.avg_points, r.num_leagues) for r in found] == [(7, 1, 3, pts(7), 1)]


def test_schedule_check(spark, league):
    columns = ["league_id", "week_num", "n_games", "n_byes", "n_teams", "n_double_booked"]
    assert rows(jobs.schedule_check(spark, league), *columns) == [(7, 1, 2, 1, 3, 0), (7, 2, 1, 0, 2, 0), (8, 1, 1, 0, 1, 1)]


def test_team_daily_reconciliation(spark, league):
    found = {(r.league_id, r.team_id, r.scoring_period_id): (r.team_points, r.player_points) for r in jobs.team_daily_reconciliation(spark, league).collect()}
    assert found == {(7, 1, 2): (pts(6), pts(5)), (8, 4, 1): (None, pts(7)), **{(7, 3, day): (pts(1), None) for day in range(1, 9)}}


def test_weekly_total_reconciliation(spark, league):
    columns = ["team_id", "week_num", "weekly_points", "daily_points"]
    assert rows(jobs.weekly_total_reconciliation(spark, league), *columns) == [
        (1, 2, pts(5), None), (2, 1, pts(6), pts(5)), (2, 2, pts(5), None),
    ]


def test_unmatched_references(spark, league):
    columns = ["source_table", "ref_column", "league_id", "ref_id", "n_rows"]
    assert rows(jobs.unmatched_references(spark, league), *columns) == [
        ("matchup", "away_team_id", 8, 4, 1),
        ("matchup", "home_team_id", 8, 4, 1),
        ("matchup_scoring_period_player", "player_id", 7, 9, 1),
        ("matchup_scoring_period_player", "team_id", 8, 4, 2),
    ]
