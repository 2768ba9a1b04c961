"""Scalar column expressions of the recap."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennant import config


def position(slot: Column, pitcher_slots=config.PITCHER_SLOTS) -> Column:
    """'pitcher' for a pitching slot, NULL for a NULL slot, else 'hitter' (bench included)."""
    return F.when(slot.isin(*pitcher_slots), F.lit(config.PITCHER)).when(
        slot.isNotNull(), F.lit(config.HITTER)
    )


def is_active_slot(slot: Column, inactive_slots=config.INACTIVE_SLOTS) -> Column:
    """True for a slot that scores: not NULL and not the bench or injured list."""
    return slot.isNotNull() & ~slot.isin(*inactive_slots)


def player_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; a NULL part counts as empty text, nothing is trimmed."""
    return F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))


def record(wins: Column, losses: Column, ties: Column) -> Column:
    """A W-L-T record such as '12-6-1'."""
    return F.concat_ws("-", wins.cast("string"), losses.cast("string"), ties.cast("string"))


def opponent(team_id: Column, home_team_id: Column, away_team_id: Column) -> Column:
    """The away team for the home team and the home team otherwise; NULL for a bye."""
    return F.when(team_id == home_team_id, away_team_id).otherwise(home_team_id)


def compare_flags(value: Column, other: Column) -> tuple[Column, Column, Column]:
    """0/1 flags for value > other, value < other and value = other; all 0 if either is NULL."""
    return (
        F.when(value > other, 1).otherwise(0),
        F.when(value < other, 1).otherwise(0),
        F.when(value == other, 1).otherwise(0),
    )


def half_field(num_teams: Column) -> Column:
    """Size of the lower half of a ranked field, floor(n / 2), as a bigint."""
    return F.floor(num_teams / F.lit(2))


def luck_points(week_rank: Column, num_teams: Column, wins: Column, losses: Column) -> Column:
    """Luck of one game: positive for a win with a bottom-half score, negative for a loss with a
    top-half score, 0 otherwise (draws and NULL scores).

    With h = floor(n / 2): a win at rank r <= h scores h + 1 - r, a loss at rank r > h scores
    h - r. Rank 1 is the lowest score of the week.
    """
    h = half_field(num_teams)
    rank = week_rank.cast("bigint")
    return (
        F.when((rank <= h) & (wins == 1), h + 1 - rank)
        .when((rank > h) & (losses == 1), h - rank)
        .otherwise(F.lit(0).cast("bigint"))
    )


def plain_number(value: Column) -> Column:
    """A number in plain notation with at most two decimals and no trailing zeros.

    12.50 gives '12.5', -3.00 gives '-3', 0 gives '0', NULL gives ''.
    """
    text = value.cast("decimal(38,2)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")
    return F.coalesce(F.when(text.contains("."), trimmed).otherwise(text), F.lit(""))


def player_line(name: Column, points: Column) -> Column:
    """'Name (12.5 pts)': a performer as the recap lists one."""
    return F.concat(F.coalesce(name, F.lit("")), F.lit(" ("), plain_number(points), F.lit(" pts)"))
