"""Strength of each team by whom it beat and lost to."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.operators.corrections import official_scores
from pennant.operators.skew import salted_join
from pennant.operators.weeks import games
from pennant.session import materialize

BLOCK_TEAMS = 50_000  # about 100 MB of games in a season
CLOSE = 1e-10  # largest change of a logarithm of strength at which a league is settled
ROUNDS = 1000


def played_games(team_score: DataFrame, matchup: DataFrame, current_week: DataFrame) -> DataFrame:
    """league_id, team_id, opponent_id and won (1, 0.5 or 0) of both sides of every game with official
    scores of two different teams, up to each league's current week."""
    official = official_scores(team_score).dropna(subset=["official"])
    last = current_week.select("league_id", F.col("week_num").alias("_last"))
    rows = salted_join(games(matchup).distinct(), last, ["league_id"], salt_by=["matchup_id"]).where("week_num <= _last AND home_team_id != away_team_id")
    for side in ("home", "away"):
        own = official.select("league_id", "matchup_id", F.col("team_id").alias(f"{side}_team_id"), F.col("official").alias(side))
        rows = rows.join(own, ["league_id", "matchup_id", f"{side}_team_id"])
    won = F.when(F.col("home") > F.col("away"), 1.0).when(F.col("home") < F.col("away"), 0.0).otherwise(0.5)
    home = F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id"), won.alias("won"))
    away = F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id"), (1 - won).alias("won"))
    return rows.select("league_id", F.explode(F.array(home, away)).alias("g")).select("league_id", "g.*")


def _solve(diagonal: np.ndarray, a: np.ndarray, b: np.ndarray, slope: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """Solve, to four digits, the equations that have `diagonal` and, for each pair (a, b), -`slope`: by conjugate
    gradients, so that memory and time grow with the pairs and not with the square of the teams."""
    found, left = np.zeros(len(diagonal)), missing
    way = left / diagonal
    size = first = left @ way
    while size > first * 1e-8:
        change = diagonal * way - np.bincount(a, slope * way[b], len(way))
        length = size / (way @ change)
        found, left = found + length * way, left - length * change
        scaled = left / diagonal
        size, before = left @ scaled, size
        way = scaled + size / before * way
    return found


def fit_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Strengths of a block's teams, given those of all opponents outside it.

    `rows` has team_id, opponent_id, games, won and opponent_log (the logarithm of the opponent's strength so
    far). Newton's method finds where the chances of each team add up to its wins.
    """
    teams = np.unique(rows["team_id"])
    a, b = np.searchsorted(teams, rows["team_id"]), np.searchsorted(teams, rows["opponent_id"]).clip(0, len(teams) - 1)
    inside = teams[b] == rows["opponent_id"].to_numpy()
    count, outside = rows["games"].to_numpy(float), rows["opponent_log"].to_numpy(float)
    wins = np.bincount(a, rows["won"], len(teams)) + 1  # and one win and one loss against strength 1
    logs = np.zeros(len(teams))
    for _ in range(200):
        chance = 1 / (1 + np.exp(np.where(inside, logs[b], outside) - logs[a]))
        imagined = 1 / (1 + np.exp(-logs))
        missing = wins - np.bincount(a, count * chance, len(teams)) - 2 * imagined
        slope = count * chance * (1 - chance)
        diagonal = np.bincount(a, slope, len(teams)) + 2 * imagined * (1 - imagined)
        step = _solve(diagonal, a[inside], b[inside], slope[inside], missing)
        logs += step * min(1, 1 / np.abs(step).max()) if np.abs(step).max() else 0
        if np.abs(step).max() < CLOSE / 10:
            break
    return pd.DataFrame({"league_id": rows["league_id"].iloc[0], "team_id": teams, "log": logs})


def team_ratings(played: DataFrame, block_teams: int = BLOCK_TEAMS) -> DataFrame:
    """games, wins (a tie counts half), strength and opponent_strength of each team with games.

    A team of strength a beats one of strength b with chance a / (a + b). Strengths are those under which
    every team's chances add up to its wins, where each team also has a win and a loss against an imagined
    team of strength 1. opponent_strength is the mean over its games.

    Leagues of up to `block_teams` teams are fitted in one step. Larger ones are cut into blocks, which are
    fitted side by side against the others' latest strengths until none changes; there is one
    solution, and this always leads to it.
    """
    pairs = played.groupBy("league_id", "team_id", "opponent_id").agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("won"))
    sizes = played.groupBy("league_id").agg(F.ceil(F.approx_count_distinct("team_id") / block_teams).alias("_blocks"))
    pairs = salted_join(pairs, sizes, ["league_id"], salt_by=["team_id"])
    pairs = materialize(pairs.withColumn("_block", F.pmod(F.xxhash64("team_id"), F.col("_blocks"))))

    def fitted(rows: DataFrame) -> DataFrame:
        blocks = rows.groupBy("league_id", "_block").applyInPandas(lambda x: fit_block(x), "league_id long, team_id long, log double")
        return materialize(blocks)

    logs = fitted(pairs.withColumn("opponent_log", F.lit(0.0)))
    large = pairs.where("_blocks > 1")
    if not large.isEmpty():
        settled = logs.join(large.select("league_id").distinct(), "league_id", "left_anti")
        current = logs.join(large.select("league_id").distinct(), "league_id", "left_semi")
        for _ in range(ROUNDS):
            others = current.select("league_id", F.col("team_id").alias("opponent_id"), F.col("log").alias("opponent_log"))
            new = fitted(large.join(others, ["league_id", "opponent_id"]))
            change = new.join(current.withColumnRenamed("log", "_old"), ["league_id", "team_id"]).agg(F.max(F.abs(F.col("log") - F.col("_old")))).first()[0]
            current = new
            if change < CLOSE:
                break
        logs = settled.unionByName(current)
    strength = logs.select("league_id", "team_id", F.exp("log").alias("strength"))
    met = pairs.join(strength.select("league_id", F.col("team_id").alias("opponent_id"), F.col("strength").alias("_s")), ["league_id", "opponent_id"])
    sums = met.groupBy("league_id", "team_id").agg(
        F.sum("games").alias("games"), F.sum("won").alias("wins"), (F.sum(F.col("games") * F.col("_s")) / F.sum("games")).alias("opponent_strength")
    )
    return sums.join(strength, ["league_id", "team_id"]).select("league_id", "team_id", "games", "wins", "strength", "opponent_strength")
