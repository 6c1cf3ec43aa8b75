"""Randomised properties of the model-sized arithmetic (no Spark needed)."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from blockweave.operators.assign import RowMoments, best_columns, block_stats, column_costs
from blockweave.operators.update import grid_update, hard_update, topological_update


@st.composite
def moments(draw):
    kr = draw(st.integers(1, 6))
    d = draw(st.integers(1, 8))
    n = np.array(draw(st.lists(st.integers(0, 50), min_size=kr, max_size=kr)), dtype=float)
    if n.sum() == 0:
        n[0] = 1
    x = np.array(draw(st.lists(st.floats(-100, 100), min_size=kr * d, max_size=kr * d))).reshape(kr, d)
    s = n[:, None] * x
    q = n[:, None] * x * x + n[:, None]
    return RowMoments(n, s, q)


@settings(max_examples=60, deadline=None)
@given(moments(), st.integers(1, 6), st.floats(0.5, 10), st.sampled_from(["decay", "inverse"]))
def test_kernel_updates_are_finite_weighted_means(m, kc, temperature, kernel):
    w = np.arange(m.s.shape[1]) % kc
    counts, totals = block_stats(m, w, kc)
    g = topological_update(counts, totals, temperature, kernel)
    assert np.isfinite(g).all()
    occupied = counts > 0
    means = totals[occupied] / counts[occupied]
    assert g.min() >= means.min() - 1e-7 * (1 + abs(means.min()))
    assert g.max() <= means.max() + 1e-7 * (1 + abs(means.max()))
    grid = grid_update(counts, totals, temperature, grid_width=max(1, kc // 2), kernel=kernel)
    assert np.isfinite(grid).all()


@settings(max_examples=60, deadline=None)
@given(moments(), st.integers(1, 6))
def test_hard_update_means_and_global_mean(m, kc):
    w = np.arange(m.s.shape[1]) % kc
    counts, totals = block_stats(m, w, kc)
    g = hard_update(counts, totals)
    occupied = counts > 0
    np.testing.assert_allclose(g[occupied], totals[occupied] / counts[occupied])
    np.testing.assert_allclose(g[~occupied], totals.sum() / counts.sum())


@settings(max_examples=60, deadline=None)
@given(moments(), st.integers(2, 5))
def test_duplicate_column_clusters_tie_to_the_lowest(m, kc):
    g = np.tile(np.linspace(-3, 3, m.n.shape[0])[:, None], (1, kc))
    cost = column_costs(m, g)
    assert (cost == cost[:, :1]).all()
    assert (best_columns(cost) == 0).all()
