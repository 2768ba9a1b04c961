"""Ranks and ordinals within groups that may be very large.

A plain window sorts a whole group in one task. One league can hold a tenth of all teams, so
these helpers count rows per distinct sort value (or per id bucket) with partial aggregation
and only window over those counts, whose size is bounded by the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant import config

RANK_COPIES = 8


def rank_ascending(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add SQL RANK() by `value_col` ascending within `group_cols`, NULLs after all others.

    rank = 1 + number of rows of the group with a smaller value; equal values share a rank
    and leave gaps; NULL values share the rank after all non-NULL rows. With `size_col`, also
    add the number of rows of the group.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    by_value = Window.partitionBy(*group_cols).orderBy(F.col(value_col).asc_nulls_last())
    before = F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, -1))
    extra = [F.sum("_n").over(Window.partitionBy(*group_cols)).alias("_size")] if size_col else []
    ranks = counts.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        F.col(value_col).alias("_v"),
        (F.coalesce(before, F.lit(0)) + 1).cast("int").alias(rank_col),
        *extra,
    )
    # Rows of one value (all NULL, say) may be many: spread them over copies of its rank.
    ranks = ranks.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(RANK_COPIES - 1))))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(RANK_COPIES)).cast("int"))
    cond = [F.col(c) == F.col(f"_g_{c}") for c in group_cols] + [F.col(value_col).eqNullSafe(F.col("_v"))]
    out = salted.join(ranks, [*cond, F.col("_salt") == F.col("_copy")], "inner")
    out = out.drop(*[f"_g_{c}" for c in group_cols], "_v", "_copy", "_salt")
    if size_col:
        out = out.withColumnRenamed("_size", size_col)
    return out


def ordinal_desc(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
    out_col: str,
    bucket_width: int = config.ORDINAL_BUCKET,
) -> DataFrame:
    """Add ROW_NUMBER() by `value_col` descending then `id_col` ascending within `group_cols`.

    `id_col` must be unique within a group and `value_col` not NULL. The position is
    1 + rows with a larger value + rows with the same value in a lower id bucket + the place
    within the bucket; every window covers either distinct values, buckets, or one bucket of
    at most `bucket_width` ids.
    """
    keyed = df.withColumn("_b", F.floor(F.col(id_col) / F.lit(bucket_width)))
    per_bucket = keyed.groupBy(*group_cols, value_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # Rows before each value: sum over the (small) per-bucket counts of larger values.
    per_value = per_bucket.groupBy(*group_cols, value_col).agg(F.sum("_n").alias("_nv"))
    w_value = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    per_value = per_value.select(
        *group_cols,
        value_col,
        F.coalesce(F.sum("_nv").over(w_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_before_value"
        ),
    )
    w_bucket = Window.partitionBy(*group_cols, value_col).orderBy("_b")
    offsets = per_bucket.select(
        *group_cols,
        value_col,
        "_b",
        F.coalesce(F.sum("_n").over(w_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_before_bucket"
        ),
    ).join(per_value, [*group_cols, value_col], "inner")
    offsets = offsets.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        F.col(value_col).alias("_v"),
        F.col("_b").alias("_bb"),
        (F.col("_before_value") + F.col("_before_bucket")).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy(*group_cols, value_col, "_b").orderBy(F.col(id_col).asc()))
    cond = [F.col(c) == F.col(f"_g_{c}") for c in group_cols] + [
        F.col(value_col) == F.col("_v"),
        F.col("_b") == F.col("_bb"),
    ]
    joined = keyed.join(offsets, cond, "inner")
    return joined.withColumn(out_col, (F.col("_before") + within).cast("int")).select(*df.columns, out_col)
