"""The growing-kernel fit, where channels choose between prototypes that doubles cannot tell apart."""

from __future__ import annotations

from decimal import Decimal, localcontext

import numpy as np
import pytest

from blockweave.operators.model import CoclusterModel, read_coclust_model
from blockweave.plans import fit_queries as fq
from blockweave.plans.training import fit
from blockweave.sources.observations import read_matrix
from conftest import data_dir
from test_fits_bruteforce import FOLDER, assign_rows, clean_matrix, stored_model


def updated(n, sums, W, kc, T):
    """Every block's kernel-weighted mean, summed block by block with the plain weights exp(distance / T)."""
    kr = len(n)
    weight = [(Decimal(d) / T).exp() for d in range(kr + kc)]
    blocks = [(r, l, n[r] * int((W == l).sum()), sum(sums[r][j] for j in np.flatnonzero(W == l)))
              for r in range(kr) if n[r] for l in sorted(set(W.tolist()))]
    G = np.zeros((kr, kc), dtype=object)
    for a in range(kr):
        for b in range(kc):
            h = [weight[abs(r - a) + abs(l - b)] for r, l, _, _ in blocks]
            G[a, b] = sum(w * t for w, (_, _, _, t) in zip(h, blocks)) / sum(w * c for w, (_, _, c, _) in zip(h, blocks))
    return G


def chosen(n, sums, G):
    """The cheapest column cluster of each channel; costs that agree to 150 digits are ties."""
    W = []
    for j in range(len(sums[0])):
        cost = [sum(n[r] * G[r, l] * G[r, l] - 2 * G[r, l] * sums[r][j] for r in range(len(n))) for l in range(G.shape[1])]
        W.append(next(l for l, c in enumerate(cost) if c <= min(cost) + Decimal(10) ** -150))
    return np.array(W)


def test_stored_start_matches_an_exact_calculation(spark):
    X = clean_matrix()
    exact = [[Decimal(v) for v in row] for row in X.tolist()]

    def summed(z, kr):
        return ([int((z == r).sum()) for r in range(kr)],
                [[sum((exact[i][j] for i in np.flatnonzero(z == r)), Decimal(0)) for j in range(X.shape[1])] for r in range(kr)])

    start, W = stored_model("map_10x10")
    with localcontext() as context:
        context.prec = 300
        G = np.array([[Decimal(float(g)) for g in row] for row in start], dtype=object)
        for t in range(10):
            W = chosen(*summed(assign_rows(X, G.astype(float), W), 10), G)
            n, sums = summed(assign_rows(X, G.astype(float), W), 10)
            G = updated(n, sums, W, 100, Decimal(0.9 ** (t / 10)))
    G = G.astype(float)
    n = np.bincount(assign_rows(X, G, W), minlength=10)
    got = {(r.row_cluster, r.col_cluster): r for r in fq.fit_topological_as_coded_from_start(spark, data_dir(FOLDER)).collect()}
    assert len(got) == 1000
    for (r, l), row in got.items():
        assert row.n == n[r] * (W == l).sum()
        np.testing.assert_allclose(row.prototype, G[r, l], rtol=1e-12, atol=1e-15)  # the grid's step is 2**-61 of the largest value


def test_partitioning_does_not_change_the_fit(spark):
    start, data = read_coclust_model(spark, data_dir(FOLDER), "map_10x10"), read_matrix(spark, data_dir(FOLDER))
    fits = [fit(data.repartition(parts), start, 10, "as_coded", final_assignment=True) for parts in (1, 3, 7, 64)]
    for other in fits[1:]:
        assert other.model.col_clusters.tolist() == fits[0].model.col_clusters.tolist()
        assert other.counts.tolist() == fits[0].counts.tolist()
        assert other.model.prototypes.tolist() == fits[0].model.prototypes.tolist()


def test_matrix_without_rows(spark):
    start = CoclusterModel(np.array([[1.0, 2.0], [3.0, 4.0]]), np.array([1, 0, 1]))
    found = fit(spark.createDataFrame([], "features array<double>"), start, 2, "as_coded")
    assert found.counts.sum() == 0 and not found.model.prototypes.any()


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_a_stopped_fit_goes_on_as_if_it_had_not_stopped(spark, scratch, partitions):
    folder = data_dir(FOLDER)
    data, start = read_matrix(spark, folder).repartition(partitions), read_coclust_model(spark, folder, "map_10x10")
    whole = fit(data, start, 4, "as_coded")
    assert fq.fit_resumable(spark, data, start, 4, scratch, "as_coded", stop_after=1) is None
    for _ in range(2):  # once going on, once finding every round saved
        resumed = fq.fit_resumable(spark, data.repartition(3), start, 4, scratch, "as_coded")
        assert resumed.model.prototypes.tolist() == whole.model.prototypes.tolist()
        assert resumed.model.col_clusters.tolist() == whole.model.col_clusters.tolist()
        assert resumed.counts.tolist() == whole.counts.tolist()
