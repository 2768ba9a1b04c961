"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.session import materialize


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def _to_least(pairs: DataFrame) -> DataFrame:
    """For each node, tie all its neighbours to the least of them."""
    least = pairs.groupBy("node").agg(F.min("root").alias("least"))
    return pairs.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links`; root is the least node of its component.

    `links` has two columns of one orderable type. Alternates two steps until nothing changes:
    each node ties its larger neighbours to its least neighbour, then its smaller ones. The number
    of rounds grows with the logarithm of the size of a component. A node with very many links is
    one key of an ordinary join, which adaptive execution splits; minima are partly aggregated
    before they move. Each round is stored in the shared checkpoint folder. Self links give a
    component of one node; links with a null end are ignored.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = materialize(links.distinct())
    alone = edges.where("node = root")
    edges, before = edges.where("node != root"), None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("root", "node")).union(edges.select("node", "node")).union(edges.select("root", "root")).distinct()
        large = _to_least(both).where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        small = _to_least(large)
        tied = small.select("node", F.col("least").alias("root")).union(small.select(F.col("root").alias("node"), F.col("least").alias("root")))
        edges = materialize(tied.where("node != root").distinct())
    roots = edges.select(F.col("root").alias("node"), "root").union(alone.select("node", "root")).distinct()
    covered = edges.select("node")
    return edges.union(roots.join(covered, "node", "left_anti"))
