"""Small hand-built tables for tests, written as Parquet with the declared schemas."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from pennant import schemas

LOADED = datetime.datetime(2026, 4, 1, 6, 0, 0)

ATTR_TABLE = {
    "team": "team",
    "player": "player",
    "matchup": "matchup",
    "team_score": "matchup_scoring_period_team",
    "player_score": "matchup_scoring_period_player",
    "email_list": "email_list",
    "league": "league",
    "lineup_slot": "league_lineup_slot",
    "eligibility": "player_eligibility",
}


def pts(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def weekly(league, matchup_id, team_id, points):
    return (league, matchup_id, team_id, None, "weekly", pts(points), LOADED)


def daily_team(league, matchup_id, team_id, day, points):
    return (league, matchup_id, team_id, day, "daily", pts(points), LOADED)


def daily_player(league, matchup_id, team_id, player_id, day, slot, points, agg="daily"):
    return (league, matchup_id, team_id, player_id, day, slot, agg, pts(points), LOADED)


def write_tables(spark: SparkSession, folder: str, **rows) -> str:
    """Write each table named by a keyword (team, player, matchup, team_score, player_score,
    email_list, league, lineup_slot, eligibility) to `<folder>/<table>.parquet`; tables not given are written empty."""
    for attr, table in ATTR_TABLE.items():
        schema = (schemas.TABLES | schemas.SETTINGS)[table]
        df = spark.createDataFrame(rows.get(attr, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    return folder


def teams(*names, start=1):
    return [(start + i, n) for i, n in enumerate(names)]
