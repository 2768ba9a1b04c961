"""Mixing sources to target weights by temperature."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Up to this many sources (a few dozen bytes each) their weights are broadcast; beyond, joined.
BROADCAST_SOURCES = 200_000
# Blocks for the rows of a source without any tokens.
EMPTY_BLOCKS = 4096


def _powers(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float, float]]:
    """For each exponent a: sum(share^a), sum(share^a ln share) and the least share."""
    share = F.col("share")
    cells = [c for a in exponents for c in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share)))]
    *sums, least = sources.agg(*cells, F.min(share)).first()
    return [(sums[2 * i], sums[2 * i + 1], least) for i in range(len(exponents))]


def solve_exponent(sources: DataFrame, largest: float, target_entropy: float | None, max_repeats: float | None, rounds: int = 6, points: int = 15) -> float:
    """The largest exponent in [0, 1] whose weights reach the target entropy (in nats), and the
    least one, at most 1, that repeats no source more than `max_repeats` times.

    Weights are share^a / sum(share^a): a = 1 keeps the mix, a = 0 makes it even. Entropy and the
    repeats of the smallest source both fall as a grows, so the interval that holds the answer is
    cut into `points` + 1 parts each round, in one pass over the sources.
    """
    low, high = 0.0, 1.0
    for _ in range(rounds):
        grid = [low + (high - low) * i / (points + 1) for i in range(points + 2)]
        good = []
        for a, (total, logs, least) in zip(grid, _powers(sources, grid), strict=True):
            entropy = math.log(total) - a * logs / total
            repeats = (least / largest) ** (a - 1)
            good.append(repeats <= max_repeats if max_repeats is not None else entropy <= target_entropy)
        first = next((i for i, ok in enumerate(good) if ok), len(grid) - 1)
        low, high = grid[max(0, first - 1)], grid[first]
    return high


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None, size: Column | None = None, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id", block_size: int = 250_000, seed: int = 0, mix_col: str = "mix") -> DataFrame:
    """Repeat documents so that sources reach their temperature weights; none is left out.

    A source's weight is its share of all tokens to the power a, normalised. Give either
    `max_repeats`, the most times that a source may be repeated, or `target_entropy` of the weights
    in nats. The budget is the least one in which the largest source is used once in full.
    `size` is the token measure, by default the number of words.

    Documents are dealt to blocks of about `block_size` tokens within their source, so a source of
    any size is many groups. In each pass, a block's documents come in a new random order; in the
    last pass the block stops at its part of the source's budget (to the nearest document).

    Returns the columns of `docs` and `mix_col`: a struct of `pass` (from 0), `block` and `place`.
    Reading in order of `mix_col` gives the mixture: blocks of all sources alternate at random. An
    existing column of that name is replaced. A NULL source is a source of
    its own. Documents without tokens come once.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    if max_repeats is not None and max_repeats < 1:
        raise ValueError("max_repeats must be at least 1")
    names = [c for c in docs.columns if c != mix_col]
    row = [docs[c].alias(f"_row_{i}") for i, c in enumerate(names)]
    source, text = F.col(source_col).cast("string"), F.col(text_col)
    measured = docs.select(*row, source.alias("source"), F.col(id_col).cast("string").alias("id"), F.coalesce(size if size is not None else F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    totals = materialize(measured.groupBy("source").agg(F.sum("size").alias("total"), F.count("*").alias("rows")).where("total > 0"))
    everything, largest, number = totals.agg(F.sum("total"), F.max("total"), F.count("*")).first()
    if not everything:
        return docs.withColumn(mix_col, F.struct(F.lit(0).alias("pass"), F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("place")))
    exponent = solve_exponent(totals.select((F.col("total") / everything).alias("share")), largest / everything, target_entropy, max_repeats)
    goals = totals.select(F.col("source").alias("goal_source"), F.pow(F.col("total") / largest, F.lit(exponent - 1)).alias("repeats"), F.ceil((F.col("total") + F.col("rows")) / block_size).alias("blocks"))
    if number <= BROADCAST_SOURCES:
        goals = F.broadcast(goals)

    rows = measured.join(goals, F.col("source").eqNullSafe(F.col("goal_source")), "left")
    rows = rows.withColumn("block", F.xxhash64("source", F.pmod(F.xxhash64("id", F.lit(seed)), F.coalesce("blocks", F.lit(EMPTY_BLOCKS)))))
    block = Window.partitionBy("block")
    before = F.sum("size").over(block.orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    share = F.col("repeats") - F.floor("repeats")
    rows = rows.withColumn("draw", F.xxhash64("id", F.lit(seed + 1))).withColumn("before", before).withColumn("block_total", F.sum("size").over(block))
    copies = F.when(F.col("size") > 0, F.floor("repeats") + (F.col("before") < share * F.col("block_total")).cast("long")).otherwise(1)
    rows = rows.withColumn("copies", copies.cast("int")).withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    order = F.struct("pass", F.xxhash64("block", "pass", F.lit(seed)).alias("block"), F.xxhash64("id", "pass", F.lit(seed + 2)).alias("place"))
    return rows.select(*[F.col(f"_row_{i}").alias(c) for i, c in enumerate(names)], order.alias(mix_col))
