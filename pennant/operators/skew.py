"""Joins of a large table with a small per-league (or per-league-week) table, salted.

One league can hold a large share of all teams. Joining team-level rows with a table of one
row per league on the league key sends every row of that league to one task. Salting splits
the key: each large-side row gets a salt from a hash of its own columns, and the small side is
repeated once per salt value, so a hot key spreads over `buckets` tasks while every large-side
row still meets exactly one copy of its match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 32


def salted_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """`large.join(small, keys, how)` with the keys salted over `buckets` values.

    `small` must be small per key (one or a few rows), as it is repeated `buckets` times.
    `salt_by` names the large-side columns hashed for the salt (default: all of them); the
    hash is deterministic, so a retried task sees the same split. `how` is 'inner', 'left'
    or 'left_semi'.
    """
    if how not in ("inner", "left", "left_semi"):
        raise ValueError(f"salted join does not support {how!r}")
    cols = list(salt_by or large.columns)
    salted_large = large.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int"))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_large.join(copies, [*keys, "_salt"], how).drop("_salt")
