"""Groups of near-duplicate documents: SuperMinHash, banding, exact verification and components.

1. Every text gets the set of its word shingles and a SuperMinHash signature. Texts with equal sets
   form a class, so any number of copies goes on as one row.
2. Signatures are cut into bands. Classes that share a band are compared by signature, and those
   that may reach the threshold are tied together. The components of these ties hold every pair
   that can be linked, and each class belongs to one of them.
3. The texts of each such cluster are read again and compared on their full shingle sets.
4. The components of the exact links are the groups.

No step writes all pairs of a group: tasks return the links of spanning trees. A bucket or cluster
too large for one task is cut into parts, and each pair of parts is a task.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.arrow import map_groups, map_rows, small, unused
from pennant.llm.graph import components
from pennant.llm.text import GOLDEN, mix, shingle_set
from pennant.session import materialize

REGISTERS = 331  # a prime
RANK = np.uint64(54)
STEPS = np.arange(REGISTERS, dtype=np.uint64) * GOLDEN
# The most pairs at the threshold that may agree in no band, as a share.
MISSED = 3e-6
# A signature's estimate has a standard deviation of 0.02 at similarities of 0.8 and more, and 0.028
# at most, so one below the threshold by LEEWAY is no link.
LEEWAY = 0.13


def banding(percent: int) -> tuple[int, int]:
    """Registers in a band and number of bands: the longest bands in which no more than `MISSED` of
    the pairs with a similarity of `percent` are lost."""
    for rows in range(REGISTERS, 1, -1):
        bands = REGISTERS // rows
        if (1 - (percent / 100) ** rows) ** bands <= MISSED:
            return rows, bands
    return 1, REGISTERS


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash of each set as one byte per register (Ertl, 2017).

    An element visits the registers in an order of its own; its value in the register of rank j is
    j plus a fraction, and each register keeps the least value. Once all registers of a set have
    been visited, later ranks cannot win and the set is finished. The order is an affine map
    modulo the prime number of registers: pairs of ranks are distributed as under a random
    permutation, so the estimate has the same mean and variance.
    """
    best = np.full(len(sets) * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = mix(np.concatenate([*sets, np.zeros(0, np.uint64)]))
    step = (element >> np.uint64(40)).astype(np.int64) % (REGISTERS - 1) + 1
    place = (element & np.uint64(0xFFFFFFFF)).astype(np.int64) % REGISTERS
    for rank in range(REGISTERS):
        if not len(owner):
            break
        drawn = (mix(element + STEPS[rank]) >> np.uint64(10)) | (np.uint64(rank) << RANK)
        np.minimum.at(best, owner * REGISTERS + place, drawn)
        open_sets = best.reshape(-1, REGISTERS).max(1) >= np.uint64(rank + 1) << RANK
        more = open_sets[owner]
        owner, element, step = owner[more], element[more], step[more]
        place = (place[more] + step) % REGISTERS
    return (mix(best) & np.uint64(255)).astype(np.uint8).reshape(-1, REGISTERS)


def _set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key and signature (both NULL without words) of each row."""

    def sign(ids: list, texts: list) -> list[list]:
        sets = [shingle_set(t) for t in texts]
        marks = signatures(sets)
        return [ids, [len(s) for s in sets], [_set_key(s) if len(s) else None for s in sets], [m.tobytes() if len(s) else None for s, m in zip(sets, marks, strict=True)]]

    return map_rows(docs, "doc_id long, n_shingles long, set_key binary, signature binary", sign, size=128)


def _spanning(near: np.ndarray) -> list[tuple[int, int]]:
    """Links of a spanning forest of the graph whose adjacency matrix is `near`."""
    left, links = np.ones(len(near), bool), []
    for root in range(len(near)):
        queue = [root] if left[root] else []
        left[root] = False
        while queue:
            x = queue.pop()
            for y in np.flatnonzero(near[x] & left):
                left[y] = False
                queue.append(y)
                links.append((root, int(y)))
    return links


def _tie_alike(keys: list[bytes], marks: list[bytes], least: float) -> list[tuple[bytes, bytes]]:
    """Spanning links among the members of a bucket whose signatures agree on a share of `least`.

    Each member is compared with those not yet reached only, so a bucket of near copies costs
    little more than one comparison each.
    """
    table = np.frombuffer(b"".join(marks), np.uint8).reshape(len(marks), -1)
    left, links = np.arange(len(keys)), []
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            near = (table[left] == table[queue.pop()]).mean(1) >= least
            links += [(keys[root], keys[i]) for i in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return links


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether 100 * intersection >= percent * union for each pair, from counts of shared shingles."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # a shingle of one set is in no intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(1, 16_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        table = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        common += table @ table.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def _parts(df: DataFrame, member: str, parts: Column) -> DataFrame:
    """Deal the members of a group to `parts` parts and give each row to every pair with its part."""
    part = F.pmod(F.xxhash64(member), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return df.withColumn("part", part).withColumn("other", other).select(
        *df.columns, F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b")
    )


def _clusters(classes: DataFrame, percent: int, most: int) -> DataFrame:
    """(node, root) of the classes that may be linked with another one."""
    (size, number), least = banding(percent), percent / 100 - LEEWAY
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + i * size, size)) for i in range(number)])
    buckets = classes.select("set_key", F.explode(bands).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = buckets.join(shared, "bucket").join(classes.select("set_key", "signature"), "set_key")
    dealt = _parts(members.select("bucket", "set_key", "signature", "members"), "set_key", F.ceil(F.col("members") / most))

    def tie(_: tuple, rows: list[tuple]) -> list[tuple]:
        return _tie_alike([r[0] for r in rows], [r[1] for r in rows], least)

    ties = map_groups(dealt.drop("members"), ["bucket", "part_a", "part_b"], ["set_key"], "a binary, b binary", tie)
    return components(ties)


def _links(docs: DataFrame, classes: DataFrame, clusters: DataFrame, percent: int, most: int) -> DataFrame:
    """Spanning links of the classes whose full shingle sets reach the threshold."""
    found = materialize(clusters.join(classes.select(F.col("set_key").alias("node"), "first_id", "n_shingles"), "node"))
    sizes = found.groupBy("root").agg(F.greatest(F.ceil(F.sum("n_shingles") / (1000 * most)), F.ceil(F.count("*") / most)).alias("parts"))
    wanted = found.join(sizes, "root").select("root", F.col("node").alias("set_key"), "first_id", "parts")
    texts = docs.join(small(wanted, found.count()), docs["doc_id"].eqNullSafe(F.col("first_id"))).select("root", "set_key", "text", "parts")

    def verify(_: tuple, rows: list[tuple]) -> list[tuple]:
        sets = {}
        for key, text in rows:
            shingles = shingle_set(text)
            if key not in sets and _set_key(shingles) == key:
                sets[key] = shingles
        keys = list(sets)
        return [(keys[a], keys[b]) for a, b in _spanning(_linked(list(sets.values()), percent))] if len(keys) > 1 else []

    dealt = _parts(texts, "set_key", F.col("parts")).drop("parts")
    return map_groups(dealt, ["root", "part_a", "part_b"], ["set_key"], "a binary, b binary", verify)


def keep_one(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps, with all their columns; exact repeats of a
    row's id and text are left out."""
    kept_id, text_hash = unused(docs, "kept_id"), unused(docs, "text_hash")
    kept = materialize(groups.where("kept").select(F.col("doc_id").alias(kept_id)).distinct())
    rows = docs.join(small(kept, kept.count()), F.col(id_col).eqNullSafe(F.col(kept_id)), "left_semi")
    return rows.withColumn(text_hash, F.xxhash64(text_col)).dropDuplicates([id_col, text_hash]).drop(text_hash)


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text", most: int = 2000) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of `percent` or more.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the least id that can be
    reached over links) and `kept` (whether that is the row's own id). Texts without words, empty
    and NULL texts are linked with nothing. Rows with a NULL id take part and are kept only if no
    row of their group has an id. Rows that repeat an id share its component if their texts do.
    `most` is the number of members of a bucket or cluster that one task compares.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = materialize(_signed(docs))
    classes = materialize(
        signed.where("set_key IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    )
    clusters = _clusters(classes, percent, most)
    groups = components(_links(docs, classes, clusters, percent, most))
    members = groups.join(classes.select(F.col("set_key").alias("node"), "first_id"), "node")
    least = members.groupBy("root").agg(F.min("first_id").alias("least_id"))
    merged = members.join(least, "root").select(F.col("node").alias("set_key"), "least_id")
    named = classes.select("set_key", "first_id").join(merged, "set_key", "left")
    # Stored, so that both sides of the join below are dealt out for it alone and a set that very
    # many rows share can be split.
    named = materialize(named.select("set_key", F.coalesce("least_id", "first_id").alias("group_id")))
    return signed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
