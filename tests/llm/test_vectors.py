"""Near vectors against the plain product of all pairs, on small made-up vectors."""

import math

import numpy as np
import pytest

from pennant.llm import vectors

SCHEMA = "vec_id long, embedding array<{}>, label int, key int, root int, size string"


def plain(rows, least):
    def unit(row):
        v = row[1]
        if row[2] is None or not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, float) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units, group, links = [unit(r) for r in rows], list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            if units[a] is None or units[b] is None or rows[a][2] != rows[b][2] or len(units[a]) != len(units[b]):
                continue
            if units[a] @ units[b] >= least:
                links[a], links[b] = links[a] + 1, links[b] + 1
                group = [group[b] if g == group[a] else g for g in group]
    low = {g: min((r[0] for r, h in zip(rows, group, strict=True) if g == h and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], n, low[g]) for r, n, g in zip(rows, links, group, strict=True)), key=str)


def made_up(size, count, seed):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(8, size))
    spread = draw.choice([0.01, 0.2, 0.4, 2.0], count)
    return (centres[draw.integers(0, 8, count)] + spread[:, None] * draw.normal(size=(count, size))).astype(np.float32).tolist()


@pytest.mark.parametrize("kind,most", [("float", 4096), ("double", 7)])
def test_links_match_all_pairs(spark, kind, most):
    values = [*made_up(64, 150, 1), *made_up(40, 60, 2), *made_up(3, 60, 3)]
    rows = [(i + 1, v, i % 3) for i, v in enumerate(values)]
    rows += [(1000 + i, values[0], 0) for i in range(20)] + [rows[5], rows[5], (None, values[7], 1), (None, values[150], None)]
    odd = [None, [], [0.0, 0.0], [0.0, -0.0, 1.0], [0.0, 0.0, 1.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0], [1.0], [-1.0], [1e-30, 1e-30, 0.0], [1e30, 1e30, 0.0]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(*r, 1, 2, "s") for r in rows], SCHEMA.format(kind)).repartition(3)
    found = vectors.near_vectors(table, most=most).collect()
    assert sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in found), key=str) == plain(rows, 0.93)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_dense_strips_give_the_same_pairs(monkeypatch):
    table = vectors.unit_vectors(np.array(made_up(64, 300, 4), np.float32).tobytes(), 64, np.float32)
    lead = table @ np.linalg.eigh(table.T @ table)[1][:, ::-1][:, :32]
    expected = {tuple(p) for p in np.argwhere(table @ table.T >= 0.93).tolist()}
    for gathered in (0, 10**9):
        monkeypatch.setattr(vectors, "GATHERED", gathered)
        assert {(int(a), int(b)) for i, j in vectors.near_pairs(table, table, lead, lead, 0.93) for a, b in zip(i, j, strict=True)} == expected


def test_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], SCHEMA.format("float"))).count() == 0
