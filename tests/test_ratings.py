"""Team ratings against the conditions that define them, on small made-up leagues."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from pennant.operators.ratings import fit_block, team_ratings


@pytest.mark.parametrize("block_teams", [1000, 3])
def test_chances_add_up_to_wins(spark, block_teams):
    draw = random.Random(1)
    rows = []
    for league, teams in ((1, 12), (2, 2), (3, 5)):
        for _ in range(teams * 4):
            a, b = draw.sample(range(teams), 2)
            won = draw.choice([1.0, 0.5, 0.0]) if a else 1.0  # team 0 is unbeaten
            won = 0.0 if b == 0 else won
            rows += [(league, a, b, won), (league, b, a, 1 - won)]
    table = spark.createDataFrame(rows, "league_id long, team_id long, opponent_id long, won double")
    found = {(r["league_id"], r["team_id"]): r for r in team_ratings(table, block_teams).collect()}
    for (league, team), r in found.items():
        own = [x for x in rows if x[:2] == (league, team)]
        others = [found[league, x[2]]["strength"] for x in own]
        s = r["strength"]
        assert (r["games"], r["wins"]) == (len(own), sum(x[3] for x in own))
        assert sum(s / (s + o) for o in others) + 2 * s / (s + 1) == pytest.approx(r["wins"] + 1, abs=1e-7)
        assert r["opponent_strength"] == pytest.approx(sum(others) / len(own))


def test_memory_grows_with_the_games_of_a_league():
    """3,000 teams in 10 weeks: a table of all pairs of teams would take 72 MB."""
    draws, teams = np.random.default_rng(1), 3000
    a, b = np.concatenate([draws.permutation(teams).reshape(2, -1) for _ in range(10)], axis=1)
    won = draws.choice([0.0, 0.5, 1.0], len(a))
    sides = [pd.DataFrame({"team_id": x, "opponent_id": y, "won": w}) for x, y, w in ((a, b, won), (b, a, 1 - won))]
    rows = pd.concat(sides, ignore_index=True).assign(league_id=1, games=1, opponent_log=0.0)
    tracemalloc.start()
    logs = fit_block(rows)["log"].to_numpy()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30e6
    chances = np.bincount(rows["team_id"], 1 / (1 + np.exp(logs[rows["opponent_id"]] - logs[rows["team_id"]])))
    assert np.allclose(chances + 2 / (1 + np.exp(-logs)), np.bincount(rows["team_id"], rows["won"]) + 1, atol=1e-9)


def test_no_games(spark):
    assert team_ratings(spark.createDataFrame([], "league_id long, team_id long, opponent_id long, won double")).count() == 0
