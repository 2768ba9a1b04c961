"""Playoff places of simulated runs, counted bucket by bucket, against plain sorting."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pennant.operators.playoffs import PART, _count_reached, _count_totals, _cut


@pytest.mark.parametrize("places", [-1, 0, 1, 5, 12, 40])
def test_places_by_bucket_equal_a_plain_sort(places):
    draws = np.random.default_rng(places + 1)
    ids = draws.permutation(12)
    totals = draws.integers(0, 4, (12, 50))
    ends = pd.DataFrame({"league_id": 1, "bucket": ids // 5, "block": 0, "team_id": ids, "totals": list(totals)})
    groups = {bucket: rows.reset_index(drop=True) for bucket, rows in ends.groupby("bucket")}
    counts = pd.concat([_count_totals(rows) for rows in groups.values()], ignore_index=True).assign(playoff_teams=places)
    cuts = _cut(counts)
    assert list(cuts.columns[:3]) == PART
    got = pd.concat([_count_reached(rows, cuts[cuts["bucket"] == b].reset_index(drop=True)) for b, rows in groups.items()])
    expected = dict.fromkeys(ids.tolist(), 0)
    for run in range(50):
        order = sorted(range(12), key=lambda i: (-totals[i, run], ids[i]))
        for i in order[: max(places, 0)]:
            expected[int(ids[i])] += 1
    assert dict(zip(got["team_id"], got["reached"])) == expected
