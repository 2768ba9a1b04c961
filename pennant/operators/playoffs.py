"""The playoff race: where every team stands, and its chance of getting in."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.operators.ranking import ordinal_desc
from pennant.operators.skew import salted_join
from pennant.operators.standings import standings_order
from pennant.operators.weeks import games
from pennant.session import materialize

RUNS = 8192  # a simulated chance is then off by more than 0.03 once in many millions of teams
BLOCK = 2048  # runs in one array
BUCKET = 512  # teams simulated together
PART = ["league_id", "bucket", "block"]


def race_settings(league: DataFrame, current_week: DataFrame) -> DataFrame:
    """Leagues with a complete week that have chosen their playoffs: league_id, current_week,
    playoff_teams, regular_season_weeks."""
    weeks = current_week.select("league_id", F.col("week_num").alias("current_week"))
    return league.join(weeks, "league_id").dropna()


def playoff_picture(outcomes: DataFrame, settings: DataFrame) -> DataFrame:
    """Standing, games back of the last playoff place and weeks left of each team.

    Only complete weeks of the regular season count. games_back is NULL where a league has fewer
    teams than playoff places.
    """
    rows = salted_join(outcomes, settings, ["league_id"], salt_by=["team_id"])
    rows = rows.where((F.col("week_num") <= F.col("current_week")) & (F.col("week_num") <= F.col("regular_season_weeks")))
    records = rows.groupBy("league_id", "team_id").agg(
        F.max("team_name").alias("team_name"), *[F.sum(c).cast("bigint").alias(c) for c in ("wins", "losses", "ties")]
    )
    placed = materialize(standings_order(materialize(records)))
    last_in = placed.join(settings, (placed["league_id"] == settings["league_id"]) & (F.col("standing") == F.col("playoff_teams")))
    last_in = last_in.select(placed["league_id"], F.col("wins").alias("_w"), F.col("losses").alias("_l"))
    lines = settings.join(last_in, "league_id", "left")
    return salted_join(placed, lines, ["league_id"], salt_by=["team_id"]).select(
        "league_id",
        "standing",
        "team_id",
        "team_name",
        "wins",
        "losses",
        "ties",
        (((F.col("_w") - F.col("wins")) + (F.col("losses") - F.col("_l"))) / 2).cast("double").alias("games_back"),
        F.greatest(F.col("regular_season_weeks") - F.col("current_week"), F.lit(0)).cast("int").alias("weeks_left"),
    )


def playoff_odds(picture: DataFrame, scores: DataFrame, matchup: DataFrame, settings: DataFrame, runs: int = RUNS) -> DataFrame:
    """Chance of each team to reach the playoffs, from `runs` simulations of its remaining games.

    In each game both sides draw one of their own weekly scores so far (`scores`: league_id,
    team_id, week_num, points); the higher one wins. Draws are hashes of the game and the run, so
    they can be repeated: a bucket of up to `BUCKET` teams plays once to count its totals and once more
    to see who gets in, and only counts pass between buckets. A task holds one bucket and `BLOCK` runs at a
    time, whatever the number of teams.
    """
    picture = materialize(picture.select("league_id", "team_id", "wins"))
    by_id = ordinal_desc(picture.withColumn("_all", F.lit(0)), ["league_id"], "_all", "team_id", "_place")
    bucket = F.floor((F.col("_place") - 1) / BUCKET).alias("bucket")
    limits = settings.select("league_id", "current_week", "playoff_teams", "regular_season_weeks")
    past = salted_join(scores.dropna(subset=["points"]), limits, ["league_id"], salt_by=["team_id"]).where("week_num <= current_week")
    drawn_from = past.groupBy("league_id", "team_id").agg(F.sort_array(F.collect_list((F.col("points") * 100).cast("long"))).alias("points"))

    left = salted_join(games(matchup).distinct(), limits, ["league_id"], salt_by=["matchup_id"]).where(
        "week_num > current_week AND week_num <= regular_season_weeks AND home_team_id != away_team_id"
    )
    for side in ("home", "away"):
        own = drawn_from.select("league_id", F.col("team_id").alias(f"{side}_team_id"), F.col("points").alias(side))
        left = left.join(own, ["league_id", f"{side}_team_id"], "left")
    left = materialize(left.select("league_id", "matchup_id", "home_team_id", "away_team_id", "home", "away"))

    def seen_by(team: str, own: str, other: str) -> F.Column:
        draws = [F.struct(F.xxhash64("league_id", "matchup_id", F.lit(side)).alias("seed"), F.col(side).alias("points")) for side in (own, other)]
        return F.struct(F.col(team).alias("team_id"), F.struct(draws[0].alias("own"), draws[1].alias("other")).alias("game"))

    both = F.explode(F.array(seen_by("home_team_id", "home", "away"), seen_by("away_team_id", "away", "home"))).alias("_side")
    games_left = left.select("league_id", both).groupBy("league_id", "_side.team_id").agg(F.collect_list("_side.game").alias("games"))
    teams = by_id.select("league_id", "team_id", "wins", bucket).join(games_left, ["league_id", "team_id"], "left")
    teams = materialize(teams.withColumn("games", F.coalesce("games", F.array())))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_count_totals(ends) for ends in _play(rows, runs)])

    def odds(rows: pd.DataFrame, cuts: pd.DataFrame) -> pd.DataFrame:
        rows, of_block = rows.sort_values("team_id"), dict(iter(cuts.groupby("block")))
        reached = sum(_count_reached(ends, of_block[ends.loc[0, "block"]].reset_index(drop=True))["reached"].to_numpy() for ends in _play(rows, runs))
        return rows[["league_id", "team_id", "wins"]].assign(games_left=rows["games"].map(len), playoff_odds=reached / runs)

    counts = teams.groupBy("league_id", "bucket").applyInPandas(count, "league_id long, bucket long, block int, total int, teams array<int>")
    counts = salted_join(counts, limits.select("league_id", "playoff_teams"), ["league_id"], salt_by=["bucket", "block"])
    cuts = counts.groupBy("league_id", "block").applyInPandas(_cut, "league_id long, bucket long, block int, cut array<int>, room array<long>")
    return teams.groupBy("league_id", "bucket").cogroup(cuts.groupBy("league_id", "bucket")).applyInPandas(
        odds, "league_id long, team_id long, wins long, games_left long, playoff_odds double"
    )


def _draw(side: dict, run: np.ndarray) -> np.ndarray:
    """One of a side's scores for each run, picked by a hash (splitmix64) of the side's seed and the run."""
    x = np.uint64(side["seed"] % 2**64) + run * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    points = np.asarray(side["points"])
    return points[(x ^ (x >> np.uint64(31))) % np.uint64(len(points))]


def _play(teams: pd.DataFrame, runs: int) -> Iterator[pd.DataFrame]:
    """The wins of a bucket's teams at the end of every run, block by block."""
    for block in range(0, runs, BLOCK):
        run = np.arange(block + 1, min(block + BLOCK, runs) + 1, dtype=np.uint64)
        totals = []
        for wins, games_left in zip(teams["wins"], teams["games"]):
            total = np.full(len(run), wins, np.int32)
            for game in games_left:
                if game["own"]["points"] is not None and game["other"]["points"] is not None:
                    total += _draw(game["own"], run) > _draw(game["other"], run)
            totals.append(total)
        yield teams[["league_id", "bucket", "team_id"]].assign(block=block, totals=totals).reset_index(drop=True)


def _count_totals(ends: pd.DataFrame) -> pd.DataFrame:
    """How many teams of a bucket end each run with each total."""
    totals = np.stack(ends["totals"])
    rows = [(*ends.loc[0, PART], total, (totals == total).sum(axis=0)) for total in np.unique(totals)]
    return pd.DataFrame(rows, columns=[*PART, "total", "teams"])


def _cut(counts: pd.DataFrame) -> pd.DataFrame:
    """For each run the total of the last team to get in, and how many teams with that total each
    bucket may still place once all higher totals and lower buckets have theirs."""
    totals, level = np.unique(-counts["total"], return_inverse=True)  # most wins first
    buckets, bucket = np.unique(counts["bucket"], return_inverse=True)
    teams = np.stack(counts["teams"])
    here = np.zeros((len(totals), len(buckets), teams.shape[1]), np.int64)
    here[level, bucket] = teams
    places = max(counts.loc[0, "playoff_teams"], 0)
    ahead = here.sum(axis=1).cumsum(axis=0) - here.sum(axis=1)
    last = np.maximum((ahead < places).sum(axis=0) - 1, 0)
    run = np.arange(len(last))
    tied = here[last, :, run].T
    room = places - ahead[last, run] - (tied.cumsum(axis=0) - tied)
    league, block = counts.loc[0, ["league_id", "block"]]
    return pd.DataFrame({"league_id": league, "bucket": buckets, "block": block, "cut": [-totals[last]] * len(buckets), "room": list(room)})


def _count_reached(ends: pd.DataFrame, cuts: pd.DataFrame) -> pd.DataFrame:
    """In how many runs each team of a bucket gets in; of equal totals the lower ids come first."""
    ends = ends.sort_values("team_id")
    totals, cut = np.stack(ends["totals"]), cuts.loc[0, "cut"]
    tied = totals == cut
    reached = (totals > cut) | (tied & (tied.cumsum(axis=0) <= cuts.loc[0, "room"]))
    return pd.DataFrame({"league_id": ends["league_id"], "team_id": ends["team_id"], "reached": reached.sum(axis=1)})
