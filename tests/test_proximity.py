"""Closest rows by shared leaves against counting every pair."""

import numpy as np

from orchard.plans import bank_models


def test_closest_rows_equal_counting_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = {int(i): [int(v) for v in rng.integers(0, 6, 7)] for i in rng.permutation(60)[:40]}
    lonely = 1000
    rows[lonely] = [99] * 7
    probes = [*sorted(rows)[:5], lonely]
    leaves = spark.createDataFrame(list(rows.items()), "id long, leaves array<int>")
    got = bank_models.closest_by_leaves(leaves, spark.createDataFrame([(p,) for p in probes], "id long"), "id", 10).collect()
    for probe in probes:
        shares = {i: np.mean([a == b for a, b in zip(own, rows[probe])]) for i, own in rows.items() if i != probe}
        want = sorted(shares, key=lambda i: (-shares[i], i))[:10]
        found = sorted((r["rank"], r["neighbour"], r["proximity"]) for r in got if r["probe"] == probe)
        assert [f[1] for f in found] == want
        np.testing.assert_allclose([f[2] for f in found], [shares[i] for i in want])
