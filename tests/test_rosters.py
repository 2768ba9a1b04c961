"""Roster changes of a small made-up league, worked out by hand."""

from pennant.operators.rosters import roster_changes, roster_moves
from tests.builders import LOADED


def test_moves_and_trades(spark):
    # Team: player: the days on which the player is listed. Days run from 1 to 9; day 5 has no rows.
    listed = {
        1: {10: [1, 2, 3, 4], 11: [6, 7, 8, 9], 12: [1, 4, 7, 9], 13: range(1, 10), 14: [1, 2, 3, 4, 6, 7]},
        2: {11: [1, 2, 3, 4], 10: [6, 7, 8, 9], 15: [3, 4, 6, 7, 8, 9], 16: range(1, 10)},
        3: {10: [6, 7, 8, 9], 17: range(1, 10), 18: [4, 6, 7]},
    }
    rows = [
        (7, 1, team, player, day, 16, "daily", None, LOADED)
        for team, players in listed.items() for player, days in players.items() for day in days if day != 5
    ]
    rows += [rows[0], (7, 1, 1, 99, None, 1, "daily", None, LOADED), (7, 1, 1, 98, 3, 1, "weekly", None, LOADED)]
    schema = "league_id long, matchup_id long, team_id long, player_id long, scoring_period_id int, lineup_slot_id int, agg_type string, points decimal(12,2), loaded_at timestamp_ntz"
    found = roster_moves(roster_changes(spark.createDataFrame(rows, schema)))
    assert sorted((r["team_id"], r["player_id"], r["scoring_period_id"], r["move"], r["traded_with_team_id"]) for r in found.collect()) == [
        (1, 10, 6, "drop", 2), (1, 11, 6, "add", 2),
        (2, 10, 6, "add", 1), (2, 11, 6, "drop", 1),
        (3, 10, 6, "add", None), (3, 18, 4, "add", None),
    ]
