"""Groups of vectors that point nearly the same way, found by comparing tiles of vectors.

1. Equal vectors of a label form a class, so any number of copies goes on as one row.
2. Vectors are turned so that the directions in which they differ most come first (principal
   components), sorted by the first of these and stored as tiles, one row each.
3. Each pair of tiles of one label is a row of its own. Pairs whose boxes lie too far apart are left out.
   In the others, products of the leading dimensions are summed first. What the remaining dimensions can
   add is at most the product of the norms of the two remainders, so most pairs of vectors are ruled
   out early. The others are compared in full.
4. A tile pair returns one row per linked vector: its number of links and the least vector that it
   reaches there. Links between single vectors are never written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.arrow import map_rows
from pennant.llm.graph import components
from pennant.session import materialize

KEY = 16  # bytes of a class's key
LEADING = (16, 32)  # dimensions after which the rest is bounded
SLACK = 1e-4  # more than what leading products in single precision can be off
STRIP = 256  # rows of a tile compared at a time
GATHERED = 4_000_000  # numbers to copy for comparing single pairs; beyond, whole strips are multiplied
PACKED = "label string, size int, tile binary, keys binary, vectors binary, copies binary, low array<double>, high array<double>"


def _prepared(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """vec_id, label, size, key and vector (as bytes) of each row; all but the id NULL if it can't be linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, lists = batch.columns
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            out = []
            for i, (label, given) in enumerate(zip(labels.to_pylist(), lists.is_valid().to_pylist(), strict=True)):
                vector = values[ends[i] : ends[i + 1]].astype(np.float64) + 0.0  # turns -0.0 into 0.0
                if label is None or not given or not vector.any() or not np.isfinite(vector).all():
                    out.append((None, None, None, None))
                    continue
                raw = vector.astype(values.dtype).tobytes()
                out.append((label, len(vector), xxhash.xxh3_128_digest(label.encode() + b"\0" + raw), raw))
            label, size, key, raw = zip(*out, strict=True) if out else ((), (), (), ())
            types = (pa.string(), pa.int32(), pa.binary(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip((label, size, key, raw), types, strict=True)]
            yield pa.record_batch([ids, *columns], names=["vec_id", "label", "size", "key", "vector"])

    kind = "array<float>" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long"), F.col(label_col).cast("string"), F.col(vector_col).cast(kind))
    return rows.mapInArrow(run, "vec_id long, label string, size int, key binary, vector binary")


def unit_vectors(raw: bytes, size: int, kind: type) -> np.ndarray:
    """The stored vectors at length 1, in double precision."""
    table = np.frombuffer(raw, kind).reshape(-1, size).astype(np.float64)
    table /= np.abs(table).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def leading_directions(classes: DataFrame, kind: type, sample: int) -> dict[int, np.ndarray]:
    """For each number of dimensions the leading principal directions as columns, from the `sample`
    vectors with the least keys. Any directions at right angles give right results; these give fast ones."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for size, raw in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                vector = unit_vectors(raw, size, kind)
                sums[size] = sums.get(size, 0) + vector.T @ vector
        found = [np.linalg.eigh(s)[1][:, ::-1][:, : LEADING[-1]].tobytes() for s in sums.values()]
        yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array(found, pa.binary())], names=["size", "directions"])

    chosen = classes.orderBy("key").limit(sample).select("size", "vector").repartition(1)
    rows = chosen.mapInArrow(fit, "size int, directions binary").collect()
    return {r["size"]: np.frombuffer(r["directions"]).reshape(r["size"], -1) for r in rows}


def _turned(units: np.ndarray, directions: dict[int, np.ndarray]) -> np.ndarray:
    """Leading coordinates; sizes that no sampled vector has keep their own first ones."""
    size = units.shape[1]
    return units @ directions[size] if size in directions else units[:, : LEADING[-1]]


def _tiles(classes: DataFrame, directions: dict[int, np.ndarray], kind: type, most: int) -> DataFrame:
    """Tiles of up to `most` classes of one label, in order of the first leading coordinate."""

    def first(sizes: list, vectors: list) -> list[float]:
        return [float(_turned(unit_vectors(v, s, kind), directions)[0, 0]) for s, v in zip(sizes, vectors, strict=True)]

    def place(labels: list, sizes: list, keys: list, vectors: list, copies: list) -> list[list]:
        return [labels, sizes, first(sizes, vectors), keys, vectors, copies]

    def packed(label: str, size: int, rows: list[tuple]) -> dict:
        keys, vectors, copies = (list(c) for c in zip(*rows, strict=True))
        at = _turned(unit_vectors(b"".join(vectors), size, kind), directions)
        return {
            "label": label, "size": size, "tile": keys[0], "keys": b"".join(keys), "vectors": b"".join(vectors),
            "copies": np.array(copies, np.int64).tobytes(), "low": at.min(0).tolist(), "high": at.max(0).tolist(),
        }

    types = [pa.string(), pa.int32(), *[pa.binary()] * 4, *[pa.list_(pa.float64())] * 2]
    schema = pa.schema([(c.split()[0], t) for c, t in zip(PACKED.split(", "), types, strict=True)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []
        for batch in batches:
            for label, size, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if rows and (group != (label, size) or len(rows) == most):
                    yield pa.RecordBatch.from_pylist([packed(*group, rows)], schema)
                    rows = []
                group = (label, size)
                rows.append(row)
        if rows:
            yield pa.RecordBatch.from_pylist([packed(*group, rows)], schema)

    rows = classes.select("label", "size", "key", "vector", "copies")
    placed = map_rows(rows, "label string, size int, first double, key binary, vector binary, copies long", place)
    order = ["label", "size", "first", "key"]
    dealt = placed.repartitionByRange(max(1, math.ceil(classes.count() / most)), *order).sortWithinPartitions(*order)
    return dealt.select("label", "size", "key", "vector", "copies").mapInArrow(pack, PACKED)


def near_pairs(a: np.ndarray, b: np.ndarray, lead_a: np.ndarray, lead_b: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (i, j) of two tables of unit vectors whose product is `least` or more, strip by strip."""
    steps = [s for s in LEADING if s < a.shape[1]]
    single_a, single_b = lead_a.astype(np.float32), lead_b.astype(np.float32)
    rest_a, rest_b = ([np.sqrt(np.maximum(0, 1 - (t[:, :s] ** 2).sum(1))).astype(np.float32) for s in steps] for t in (lead_a, lead_b))
    for start in range(0, len(a), STRIP):
        rows = slice(start, start + STRIP)
        i = j = None
        for k, end in enumerate(steps):
            if k == 0:
                products = single_a[rows, :end] @ single_b[:, :end].T
                i, j = np.nonzero(products + np.outer(rest_a[0][rows], rest_b[0]) >= least - SLACK)
                products = products[i, j]
            else:
                products = products + np.einsum("ij,ij->i", single_a[rows, steps[k - 1] : end][i], single_b[j, steps[k - 1] : end])
                open_pairs = products + rest_a[k][rows][i] * rest_b[k][j] >= least - SLACK
                i, j, products = i[open_pairs], j[open_pairs], products[open_pairs]
            if len(i) * a.shape[1] > GATHERED:
                i = None
                break
        if i is None:
            i, j = np.nonzero(a[rows] @ b.T >= least)
        else:
            near = np.einsum("ij,ij->i", a[rows][i], b[j]) >= least
            i, j = i[near], j[near]
        yield i + start, j


def _join_rows(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give all linked members the least group number among them; `i` is sorted."""
    starts = np.flatnonzero(np.diff(i, prepend=-1))
    for x, others in zip(i[starts], np.split(j, starts[1:]), strict=True):
        found = np.unique(np.append(group[others], group[x]))
        for other in found[1:]:
            group[group == other] = found[0]


def _compare(pairs: DataFrame, directions: dict[int, np.ndarray], kind: type, least: float) -> DataFrame:
    """(key, root, links) of each class with links to others in a tile pair; `links` counts copies."""

    def compare(sizes: list, *columns: list) -> list[list]:
        out = []
        for size, keys_a, raw_a, copies_a, keys_b, raw_b, copies_b in zip(sizes, *columns, strict=True):
            own = keys_a == keys_b
            a, b = unit_vectors(raw_a, size, kind), unit_vectors(raw_b, size, kind)
            keys, shift = (keys_a, 0) if own else (keys_a + keys_b, len(a))
            weights_a, weights_b = np.frombuffer(copies_a, np.int64), np.frombuffer(copies_b, np.int64)
            group, links = np.arange(len(keys) // KEY), np.zeros(len(keys) // KEY)
            for i, j in near_pairs(a, b, _turned(a, directions), _turned(b, directions), least):
                if own:
                    i, j = i[i != j], j[i != j]
                else:
                    links[shift:] += np.bincount(j, weights_a[i], len(b))
                links[: len(a)] += np.bincount(i, weights_b[j], len(a))
                if len(i):
                    _join_rows(group, i, j + shift)
            named = [keys[k : k + KEY] for k in range(0, len(keys), KEY)]
            out += [(named[k], named[group[k]], int(links[k])) for k in np.flatnonzero(links)]
        return [list(c) for c in zip(*out, strict=True)] if out else [[], [], []]

    return map_rows(pairs, "key binary, root binary, links long", compare, size=1)


def _too_far(least: float) -> Column:
    """Whether the boxes of two tiles are further apart than vectors with that product can be."""
    gaps = [F.zip_with(F.col(x), F.col(y), lambda low, high: F.greatest(low - high, F.lit(0.0))) for x, y in (("low_a", "high_b"), ("low_b", "high_a"))]
    return sum(F.aggregate(g, F.lit(0.0), lambda total, gap: total + gap * gap) for g in gaps) > 2 - 2 * least + SLACK


def near_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", most: int = 4096, sample: int = 10_000) -> DataFrame:
    """Link vectors of equal labels whose cosine is `least` (above 0) or more, and group what is linked.

    Returns one row per input row: `vec_id`, `n_links` (other rows linked with it directly),
    `component_id` (the least id that can be reached over links, its own included) and `kept` (whether that
    is its own). Rows are linked with nothing if their label is NULL or their vector is NULL, empty, zero or
    holds a NULL or a value that is not finite. Vectors of different lengths are never linked. Repeated rows
    are rows of their own, linked with each other. A NULL id takes part, but names no component.

    `most` is the number of vectors in a tile. The directions by which vectors are sorted and compared
    first come from `sample` vectors; they change the time needed, not the result.
    """
    kind = np.float32 if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else np.float64
    rows = materialize(_prepared(vectors, id_col, vector_col, label_col))
    classes = materialize(
        rows.where("key IS NOT NULL").groupBy("key").agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("label", "size", "vector")]
        )
    )
    directions = leading_directions(classes, kind, sample)
    tiles = materialize(_tiles(classes, directions, kind, most))
    boxes = tiles.select("label", "size", "tile", "low", "high")
    sides = [boxes.select("label", "size", *[F.col(c).alias(f"{c}_{s}") for c in ("tile", "low", "high")]) for s in "ab"]
    pairs = sides[0].join(sides[1], ["label", "size"]).where((F.col("tile_a") <= F.col("tile_b")) & ~_too_far(least)).select("size", "tile_a", "tile_b")
    for s in "ab":
        pairs = pairs.join(tiles.select(F.col("tile").alias(f"tile_{s}"), *[F.col(c).alias(f"{c}_{s}") for c in ("keys", "vectors", "copies")]), f"tile_{s}")
    pairs = pairs.select("size", *[f"{c}_{s}" for s in "ab" for c in ("keys", "vectors", "copies")])
    links = materialize(_compare(pairs, directions, kind, least))

    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    groups = components(links.select("key", "root")).select(F.col("node").alias("key"), "root")
    known = classes.select("key", "first_id", "copies").join(counts, "key", "left").join(groups, "key", "left")
    known = materialize(known.select("key", "first_id", F.coalesce("root", "key").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    # Stored, so that the join below deals out both sides and a very large group can be split.
    least_ids = materialize(known.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = materialize(known.join(least_ids, "root").select("key", "n_links", "component_id"))
    return rows.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
