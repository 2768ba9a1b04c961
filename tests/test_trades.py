"""Trades against trying every swap, and the table of a team against new lineups, on made-up rosters."""

import itertools
import random
from decimal import Decimal

import pytest

from pennant.operators.lineups import best_lineup
from pennant.operators.trades import player_values, swap_table, trade_suggestions
from tests.builders import daily_player, write_tables


def test_swap_table_matches_new_lineups():
    draw = random.Random(2)
    for _ in range(300):
        places = {slot: draw.choice([0, 1, 1, 2]) for slot in range(4)}
        players = [(draw.randrange(-2, 12), draw.sample(range(5), draw.randrange(4))) for _ in range(draw.randrange(1, 9))]
        costs, to_beat = swap_table(players, places)
        for gone in range(len(players)):
            for cents, slots in ((draw.randrange(-1, 14), draw.sample(range(4), draw.randrange(1, 4))) for _ in range(4)):
                new = best_lineup([*players[:gone], *players[gone + 1 :], (cents, slots)], places) - best_lineup(players, places)
                assert costs[gone] + max(0, cents - min(to_beat[gone][s] for s in slots)) == new


def test_values_round_halves_away_from_zero(spark):
    rows = [(1, p, Decimal(v)) for p, values in {1: ["0.01", "0.00"], 2: ["-0.01", "0.00"], 3: ["1.00", "1.01", "1.00"]}.items() for v in values]
    table = spark.createDataFrame([*rows, (1, 4, None)], "league_id long, player_id long, points decimal(12,2)")
    assert {r["player_id"]: r["cents"] for r in player_values(table).collect()} == {1: 1, 2: -1, 3: 100, 4: 0}


@pytest.mark.parametrize("part_teams", [128, 2])
def test_best_trade_of_every_two_teams(spark, scratch, part_teams):
    draw = random.Random(4)
    rosters = {(lg, 10 * lg + t): draw.sample(range(100), 10) for lg in (1, 2) for t in range(6)}
    value = {(lg, p): draw.randrange(0, 40) for lg in (1, 2) for p in range(100)}
    slots = {(lg, p): draw.sample([0, 1, 13], draw.choice([0, 1, 1, 1, 2])) for lg in (1, 2) for p in range(100)}
    places = {0: 2, 1: 2, 13: 2}
    folder = write_tables(
        spark, scratch, matchup=[(lg, 1, 1, 10 * lg, 10 * lg + 1) for lg in (1, 2)],
        player_score=[daily_player(lg, 1, team, p, 1, 16, value[lg, p]) for (lg, team), own in rosters.items() for p in own],
        lineup_slot=[(lg, s, n) for lg in (1, 2) for s, n in places.items()],
        eligibility=[(lg, p, s) for (lg, p), own in slots.items() for s in own],
    )

    def strength(league, players):
        return best_lineup([(value[league, p], slots[league, p]) for p in players], places)

    expected = set()
    for (league, a), (other, b) in itertools.combinations(sorted(rosters), 2):
        if league != other:
            continue
        x, y, options = rosters[league, a], rosters[league, b], []
        for gives, gets in itertools.product(set(x) - set(y), set(y) - set(x)):
            gain = strength(league, [p for p in x if p != gives] + [gets]) - strength(league, x)
            other_gain = strength(league, [p for p in y if p != gets] + [gives]) - strength(league, y)
            if gain > 0 and other_gain > 0:
                options.append((-gain - other_gain, gives, gets, gain, other_gain))
        if options:
            _, gives, gets, gain, other_gain = min(options)
            expected.add((league, a, b, gives, gets, gain, other_gain))
    t = [spark.read.parquet(f"{folder}/{n}.parquet") for n in ("matchup_scoring_period_player", "matchup", "league_lineup_slot", "player_eligibility")]
    weeks = spark.createDataFrame([(1, 1), (2, 1)], "league_id long, week_num int")
    found = trade_suggestions(*t, weeks, part_teams)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 3
