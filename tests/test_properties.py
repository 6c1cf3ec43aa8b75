"""Properties that hold for any input: monotone error, bounded prototypes, kept values,
independence from partitioning."""

from __future__ import annotations

import numpy as np
from blockweave.operators.reorder import order_rows
from blockweave.plans.training import fit


def planted(spark, n=300, width=12):
    """A matrix with known blocks: row i in block i % 3, channel j in block j % 4, small noise."""
    rows = []
    rng = np.random.default_rng(11)
    for i in range(n):
        rows.append((i, [float(10 * ((i % 3) * 4 + j % 4) + rng.uniform(-0.5, 0.5)) for j in range(width)]))
    return spark.createDataFrame(rows, "row_id bigint, features array<double>")


def test_custom_kernel_and_convenience_fits(spark):
    from blockweave.operators.update import topological_update
    from blockweave.plans.training import fit_double_kmeans, fit_topological
    data = planted(spark, n=90)
    counts = np.array([[3.0, 0.0], [3.0, 0.0]])
    totals = np.array([[3.0, 0.0], [9.0, 0.0]])
    same = topological_update(counts, totals, 2.0, lambda d, t: -d / t)
    np.testing.assert_allclose(same, topological_update(counts, totals, 2.0, "decay"))
    flat = topological_update(counts, totals, 2.0, lambda d, t: np.zeros_like(d))
    np.testing.assert_allclose(flat, 2.0)
    r1 = fit_topological(data, 3, 4, rounds=2, seed=1, kernel=lambda d, t: -2 * d / t)
    r2 = fit_double_kmeans(data, 3, rounds=2, seed=1, n_col_clusters=4)
    assert r1.model.prototypes.shape == (3, 4) and r2.model.prototypes.shape == (3, 4)
