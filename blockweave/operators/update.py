"""Prototype updates from block statistics.

Every update is a weighted mean over all cells,
``G[a, b] = sum_rl h * total[r, l] / sum_rl h * n[r, l]``; only the weight ``h``
differs.  The block statistics come from one Spark aggregate (see
``blockweave.operators.assign``); what is left is model-sized arithmetic over
``Kr x Kc`` blocks, done on the driver.

The named kernels are exponentials of a row distance plus a column distance, so
``h = H_row[a, r] * H_col[b, l]`` and the update is two small matrix products.
Rows of cells either hold cells in every column cluster that has a channel or
in none, so the occupied blocks are a product of occupied rows and occupied
columns, and shifting each axis by its largest exponent keeps the result exact
and finite.
"""

from __future__ import annotations

import numpy as np

from blockweave.functions.kernels import chain_distance, grid_distance, kernel_weights


def hard_update(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Block means; a block without cells gets the mean of all cells."""
    n_all = counts.sum()
    if n_all <= 0:
        raise ValueError("no cells to average")
    global_mean = totals.sum() / n_all
    with np.errstate(invalid="ignore", divide="ignore"):
        means = np.where(counts > 0, totals / np.where(counts > 0, counts, 1.0), global_mean)
    return means


def kernel_update(counts: np.ndarray, totals: np.ndarray, row_distance: np.ndarray,
                  col_distance: np.ndarray, temperature: float, kernel: str = "decay",
                  empty_value: float = 0.0) -> np.ndarray:
    """Neighbourhood-weighted means with a weight that factors into a row and a column part.

    ``row_distance[a, r]`` and ``col_distance[b, l]`` are map distances between
    target and source clusters on each axis.  A target whose weights sum to
    zero (no cell within the kernel's reach) gets ``empty_value``.
    """
    if callable(kernel):
        return _total_distance_update(counts, totals, row_distance, col_distance, temperature, kernel, empty_value)
    occupied_rows = counts.sum(axis=1) > 0
    occupied_cols = counts.sum(axis=0) > 0
    hr = kernel_weights(row_distance, occupied_rows, temperature, kernel)
    hc = kernel_weights(col_distance, occupied_cols, temperature, kernel)
    # einsum's own loops (no BLAS blocking) give identical rows identical sums.
    num = np.einsum("al,bl->ab", np.einsum("ar,rl->al", hr, totals), hc)
    den = np.einsum("al,bl->ab", np.einsum("ar,rl->al", hr, counts), hc)
    with np.errstate(invalid="ignore", divide="ignore"):
        out = np.where(den > 0, num / np.where(den > 0, den, 1.0), empty_value)
    return out


def _total_distance_update(counts: np.ndarray, totals: np.ndarray, row_distance: np.ndarray,
                           col_distance: np.ndarray, temperature: float, kernel, empty_value: float) -> np.ndarray:
    """The update for a kernel of one's own, which weighs the sum of both distances and need not factor."""
    r, l = np.nonzero(counts > 0)
    if not len(r):
        return np.full(counts.shape, empty_value)
    out = np.empty(counts.shape)
    for a in range(counts.shape[0]):
        h = kernel_weights(row_distance[a, r][None, :] + col_distance[:, l], np.ones(len(r), bool), temperature, kernel)
        total, count = h @ totals[r, l], h @ counts[r, l]
        out[a] = np.where(count > 0, total / np.where(count > 0, count, 1.0), empty_value)
    return out


def topological_update(counts: np.ndarray, totals: np.ndarray, temperature: float,
                       kernel: str = "decay") -> np.ndarray:
    """Chain map on both axes: distance ``|r - a| + |l - b|``."""
    kr, kc = counts.shape
    return kernel_update(counts, totals, chain_distance(kr), chain_distance(kc), temperature, kernel)


def grid_update(counts: np.ndarray, totals: np.ndarray, temperature: float,
                grid_width: int = 10, kernel: str = "decay") -> np.ndarray:
    """Rows on a chain, column clusters on a map ``grid_width`` cells wide.

    Column cluster l sits at map cell (l div grid_width, l mod grid_width); the
    distance is ``|r - a| + |row(l) - row(b)| + |col(l) - col(b)|``.
    """
    kr, kc = counts.shape
    return kernel_update(counts, totals, chain_distance(kr), grid_distance(kc, grid_width),
                         temperature, kernel)


def prototype_shift(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Squared shift of every row of the prototype matrix."""
    return ((new - old) ** 2).sum(axis=1)
