"""The live scoreboard: score, leader and lead changes of every game while player scores arrive.

A correction replaces an earlier score, so the latest version of each player-day is kept in streaming
state, grouped by game. A game's state is bounded by the rosters of two teams over its days, and a batch
works on the games it touches only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pennant import config, schemas
from pennant.operators.corrections import check_player_scores
from pennant.operators.weeks import games
from pennant.streaming import changelog
from pennant.streaming.source import read_source, start_query

NO_POINTS = np.iinfo(np.int64).min  # the lowest of equally late versions
NO_SLOT = np.iinfo(np.int32).max  # the last of them
VERSION = np.dtype(
    [("team_id", "i8"), ("player_id", "i8"), ("day", "i4"), ("loaded_at", "M8[us]"), ("cents", "i8"), ("slot", "i4")]
)
GAME = ["league_id", "matchup_id", "week_num", "home_team_id", "away_team_id"]
STATE = "versions binary"
LEADS = "league_id long, matchup_id long, week_num int, home_team_id long, away_team_id long, scored boolean, home_cents long, away_cents long, lead_changes long"


def latest_of(versions: np.ndarray) -> np.ndarray:
    """The version of each player-day that counts: the latest, then the most points, then the lowest slot."""
    order = np.lexsort((-versions["slot"].astype("i8"), versions["cents"], versions["loaded_at"], versions["day"], versions["player_id"], versions["team_id"]))
    ordered = versions[order]
    key = ordered[["team_id", "player_id", "day"]]
    last = np.ones(len(ordered), bool)
    last[:-1] = key[1:] != key[:-1]
    return ordered[last]


def game_lead(versions: np.ndarray, home: int, away: int) -> tuple[bool, int, int, int]:
    """Whether either side has an active score, both totals in cents, and how often the lead changed.

    The leader is taken after each day with scores; days that end level are passed over.
    """
    active = versions[~np.isin(versions["slot"], [*config.INACTIVE_SLOTS, NO_SLOT])]
    active = active[np.isin(active["team_id"], [home, away])]
    cents = np.where(active["cents"] == NO_POINTS, 0, active["cents"])
    days, place = np.unique(active["day"], return_inverse=True)
    sides = np.zeros((2, len(days)), np.int64)
    np.add.at(sides, ((active["team_id"] != home).astype(int), place), cents)
    totals = sides.cumsum(axis=1)
    leaders = np.sign(totals[0] - totals[1])
    leaders = leaders[leaders != 0]
    home_cents, away_cents = sides.sum(axis=1)
    return len(active) > 0, int(home_cents), int(away_cents), int(np.count_nonzero(leaders[1:] != leaders[:-1]))


def _update_game(key: tuple, arrived: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    versions = np.frombuffer(state.get[0], VERSION) if state.exists else np.empty(0, VERSION)
    for rows in arrived:
        new = np.empty(len(rows), VERSION)
        for column in VERSION.names:
            new[column] = rows[column].to_numpy()
        versions = latest_of(np.concatenate([versions, new]))
    state.update((versions.tobytes(),))
    yield pd.DataFrame([(*key, *game_lead(versions, key[3], key[4]))], columns=[c.split()[0] for c in LEADS.split(", ")])


def start_live_game_lead(
    spark: SparkSession,
    source: str,
    matchup: DataFrame,
    team: DataFrame,
    player: DataFrame,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every game's score and lead current while player scores and corrections arrive.

    Rows that the clean player score table rejects don't count. Each micro-batch logs the games it touched;
    a replayed batch starts from the state before it and logs the same.
    """
    checked = check_player_scores(read_source(spark, source, schemas.PLAYER_SCORE, max_files), matchup, team, player)
    usable = checked.where(F.col("reason").isNull()).drop("week_num")
    paired = games(matchup).where(F.col("away_team_id").isNotNull()).distinct()
    versions = usable.join(paired, ["league_id", "matchup_id"]).select(
        *GAME,
        "team_id",
        "player_id",
        F.col("scoring_period_id").alias("day"),
        "loaded_at",
        F.coalesce((F.col("points") * 100).cast("long"), F.lit(int(NO_POINTS))).alias("cents"),
        F.coalesce("lineup_slot_id", F.lit(int(NO_SLOT))).alias("slot"),
    )
    leads = versions.groupBy(*GAME).applyInPandasWithState(_update_game, LEADS, STATE, "update", GroupStateTimeout.NoTimeout)
    log = f"{output.rstrip('/')}/lead_log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, log, batch_id)

    return start_query(leads, handle, checkpoint, "update", available_now)


def live_game_lead(spark: SparkSession, output: str) -> DataFrame:
    """The scoreboard so far: one row per game with an active score of either side."""
    log = changelog.read_log(spark, f"{output.rstrip('/')}/lead_log", f"{LEADS}, batch_id long")
    newest = changelog.latest(log, GAME, ["scored", "home_cents", "away_cents", "lead_changes"]).where("scored")
    ahead = F.when(F.col("home_cents") > F.col("away_cents"), F.col("home_team_id")).when(
        F.col("home_cents") < F.col("away_cents"), F.col("away_team_id")
    )
    points = [(F.col(f"{s}_cents").cast("decimal(20,0)") / 100).cast("decimal(22,2)").alias(f"{s}_points") for s in ("home", "away")]
    return newest.select("league_id", "week_num", "matchup_id", "home_team_id", "away_team_id", *points, ahead.alias("leader_team_id"), "lead_changes")
