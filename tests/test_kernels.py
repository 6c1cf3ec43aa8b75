"""Neighbourhood kernels on large maps, kernels of one's own, and constant channels."""

from __future__ import annotations

import numpy as np
import pytest

from blockweave.operators.update import topological_update


@pytest.mark.parametrize("kernel", ["decay", "inverse"])
def test_a_large_map_with_one_occupied_cluster_has_no_false_zeros(kernel):
    counts = np.zeros((1200, 2))
    counts[7] = 5
    assert np.allclose(topological_update(counts, 3 * counts, 0.9, kernel), 3)


def test_a_gaussian_kernel_weighs_the_total_distance():
    rng = np.random.default_rng(3)
    counts, means = rng.integers(0, 4, (4, 5)).astype(float), rng.normal(size=(4, 5))
    got = topological_update(counts, counts * means, 2.0, lambda d, t: -(d**2) / t)
    for a in range(4):
        for b in range(5):
            h = np.exp(-((np.abs(np.arange(4) - a)[:, None] + np.abs(np.arange(5) - b)[None, :]) ** 2) / 2.0)
            assert got[a, b] == pytest.approx((h * counts * means).sum() / (h * counts).sum())


def test_a_target_that_the_kernel_does_not_reach_is_zero():
    counts = np.zeros((5, 2))
    counts[0, 0] = 4
    near = lambda d, t: np.where(d <= t, 0.0, -np.inf)  # weight 1 up to distance t, else 0
    got = topological_update(counts, 3 * counts, 2.0, near)
    assert got.tolist() == [[3, 3], [3, 3], [3, 0], [0, 0], [0, 0]]
