"""Declared schemas of the input tables and a check that a loaded table conforms."""

from __future__ import annotations

from pyspark.sql import types as T

POINTS = T.DecimalType(12, 2)

TEAM = T.StructType(
    [
        T.StructField("team_id", T.LongType(), False),
        T.StructField("team_name", T.StringType()),
    ]
)

PLAYER = T.StructType(
    [
        T.StructField("player_id", T.LongType(), False),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]
)

MATCHUP = T.StructType(
    [
        T.StructField("league_id", T.LongType(), False),
        T.StructField("matchup_id", T.LongType(), False),
        T.StructField("matchup_period_id", T.IntegerType(), False),
        T.StructField("home_team_id", T.LongType(), False),
        T.StructField("away_team_id", T.LongType()),
    ]
)

TEAM_SCORE = T.StructType(
    [
        T.StructField("league_id", T.LongType(), False),
        T.StructField("matchup_id", T.LongType(), False),
        T.StructField("team_id", T.LongType(), False),
        T.StructField("scoring_period_id", T.IntegerType()),
        T.StructField("agg_type", T.StringType(), False),
        T.StructField("points", POINTS),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)

PLAYER_SCORE = T.StructType(
    [
        T.StructField("league_id", T.LongType(), False),
        T.StructField("matchup_id", T.LongType(), False),
        T.StructField("team_id", T.LongType(), False),
        T.StructField("player_id", T.LongType(), False),
        T.StructField("scoring_period_id", T.IntegerType()),
        T.StructField("lineup_slot_id", T.IntegerType()),
        T.StructField("agg_type", T.StringType(), False),
        T.StructField("points", POINTS),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
)

EMAIL_LIST = T.StructType(
    [
        T.StructField("email", T.StringType(), False),
        T.StructField("is_active", T.IntegerType()),
        T.StructField("is_test_email", T.IntegerType()),
        T.StructField("added_at", T.TimestampNTZType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

LEAGUE = T.StructType(
    [
        T.StructField("league_id", T.LongType(), False),
        T.StructField("playoff_teams", T.IntegerType()),
        T.StructField("regular_season_weeks", T.IntegerType()),
    ]
)

LINEUP_SLOT = T.StructType(
    [
        T.StructField("league_id", T.LongType(), False),
        T.StructField("lineup_slot_id", T.IntegerType(), False),
        T.StructField("num_places", T.IntegerType(), False),
    ]
)

ELIGIBILITY = T.StructType(
    [
        T.StructField("league_id", T.LongType(), False),
        T.StructField("player_id", T.LongType(), False),
        T.StructField("lineup_slot_id", T.IntegerType(), False),
    ]
)

# The recap's own tables: table name -> declared schema, in the order the tables are documented.
TABLES = {
    "team": TEAM,
    "player": PLAYER,
    "matchup": MATCHUP,
    "matchup_scoring_period_team": TEAM_SCORE,
    "matchup_scoring_period_player": PLAYER_SCORE,
    "email_list": EMAIL_LIST,
}

# League settings, needed only by the playoff and lineup analyses.
SETTINGS = {"league": LEAGUE, "league_lineup_slot": LINEUP_SLOT, "player_eligibility": ELIGIBILITY}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds one of an incompatible type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    widening = {
        T.LongType(): (T.IntegerType(), T.ShortType(), T.ByteType()),
        T.IntegerType(): (T.ShortType(), T.ByteType()),
    }
    if declared in widening and stored in widening[declared]:
        return True
    if isinstance(declared, T.DecimalType) and isinstance(stored, T.DecimalType):
        # Same scale and no more integer digits than declared: the cast is exact.
        return stored.scale == declared.scale and stored.precision <= declared.precision
    return False


def check_schema(stored: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise SchemaMismatch unless every declared column is present, in any case, with a compatible type."""
    by_name = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _compatible(by_name[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
