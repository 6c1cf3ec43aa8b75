"""Training jobs compared with a direct NumPy computation of the same rounds, cell by cell.

The small data set's clean matrix is loaded through DuckDB, so this side shares
no code with the Spark jobs.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockweave.plans import backtest
from blockweave.plans import codebook_queries as cb
from blockweave.plans import fit_queries as fq
from blockweave.plans import segments
from blockweave.sources.reference_sql import CLEAN_OBSERVATIONS_SQL, WAVE_GOOD_LINES_SQL
from comparing import duckdb_frame
from conftest import data_dir

FOLDER = "sf0.001"


def clean_matrix():
    frame = duckdb_frame(data_dir(FOLDER), CLEAN_OBSERVATIONS_SQL + " ORDER BY row_id")
    return np.array([list(v) for v in frame["features"]], dtype=float)


def stored_model(model_id):
    g = duckdb_frame(data_dir(FOLDER), f"SELECT row_cluster, col_cluster, prototype FROM coclust_models "
                                        f"WHERE model_id = '{model_id}'")
    w = duckdb_frame(data_dir(FOLDER), f"SELECT channel_id, col_cluster FROM column_clusters "
                                        f"WHERE model_id = '{model_id}'")
    kr, kc = int(g.row_cluster.max()) + 1, int(max(g.col_cluster.max(), w.col_cluster.max())) + 1
    G = np.zeros((kr, kc))
    G[g.row_cluster, g.col_cluster] = g.prototype
    W = np.zeros(40, dtype=int)
    W[w.channel_id] = w.col_cluster
    return G, W


def assign_rows(X, G, W):
    d = ((G[:, W][None, :, :] - X[:, None, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1)


def assign_cols(X, G, z):
    cost = np.array([[((G[z, l] - X[:, j]) ** 2).sum() for l in range(G.shape[1])] for j in range(X.shape[1])])
    return cost.argmin(axis=1)


def blocks(X, z, W, kr, kc):
    n = np.zeros((kr, kc))
    t = np.zeros((kr, kc))
    for r in range(kr):
        for l in range(kc):
            cells = X[np.ix_(z == r, W == l)]
            n[r, l], t[r, l] = cells.size, cells.sum()
    return n, t


def hard(X, z, W, kr, kc):
    n, t = blocks(X, z, W, kr, kc)
    return np.where(n > 0, t / np.where(n > 0, n, 1), X.mean()), n


def kernel(X, z, W, kr, kc, T, sign):
    n, t = blocks(X, z, W, kr, kc)
    G = np.zeros((kr, kc))
    for a in range(kr):
        for b in range(kc):
            num = den = 0.0
            for r in range(kr):
                for l in range(kc):
                    if n[r, l] > 0:
                        h = np.exp(sign * (abs(r - a) + abs(l - b)) / T)
                        num += h * t[r, l]
                        den += h * n[r, l]
            G[a, b] = num / den if den > 0 else 0.0
    return G, n


def four_step(X, G, W, rounds, update):
    kr, kc = G.shape
    trace = []
    for t in range(rounds):
        z = assign_rows(X, G, W)
        G, _ = update(X, z, W, kr, kc, t)
        W = assign_cols(X, G, z)
        G, n = update(X, z, W, kr, kc, t)
        trace.append(((G[z][:, W] - X) ** 2).sum())
    return G, W, n, trace


def frame_blocks(df):
    out = {}
    for r in df.collect():
        out[(r.row_cluster, r.col_cluster)] = (r.prototype, r.n)
    return out


def check(df, G, n):
    got = frame_blocks(df)
    assert len(got) == G.size
    for (r, l), (p, cnt) in got.items():
        assert p == pytest.approx(G[r, l], rel=1e-7, abs=1e-7)
        assert cnt == n[r, l]


def test_double_kmeans_from_start(spark):
    X = clean_matrix()
    G, W = stored_model("cc_small")
    G, W, n, _ = four_step(X, G, W, 10, lambda X, z, W, kr, kc, t: hard(X, z, W, kr, kc))
    check(fq.fit_double_kmeans_from_start(spark, data_dir(FOLDER)), G, n)


def test_double_kmeans_error_trace(spark):
    X = clean_matrix()
    G, W = stored_model("cc_small")
    _, _, _, trace = four_step(X, G, W, 10, lambda X, z, W, kr, kc, t: hard(X, z, W, kr, kc))
    got = sorted(fq.double_kmeans_error_trace(spark, data_dir(FOLDER)).collect())
    assert [r.round for r in got] == list(range(10))
    for r, want in zip(got, trace):
        assert r.error == pytest.approx(want, rel=1e-7)
    assert all(b <= a * (1 + 1e-12) for a, b in zip(trace, trace[1:]))


def test_topological_from_start(spark):
    X = clean_matrix()
    G, W = stored_model("cc_mid")
    T = lambda t: 8 * (0.9 / 8) ** (t / 10)
    G, W, n, _ = four_step(X, G, W, 10, lambda X, z, W, kr, kc, t: kernel(X, z, W, kr, kc, T(t), -1))
    check(fq.fit_topological_from_start(spark, data_dir(FOLDER)), G, n)


def exact_ties(G):
    """Round to 11 significant digits: prototypes equal in exact arithmetic then tie exactly."""
    return np.array([[float(f"{v:.11g}") for v in row] for row in G])


def test_topological_as_coded_two_step_rounds(spark):
    """The coded two-step rounds with the growing kernel, on a matrix whose costs are well apart.

    On the stored 10 x 100 start the coded kernel makes many costs agree to
    about 1e-12, so which of them wins depends on rounding; planted blocks
    keep every decision clear.
    """
    from blockweave.operators.model import CoclusterModel
    from blockweave.plans.training import fit
    from test_properties import planted

    data = planted(spark, n=120)
    X = np.array([r.features for r in data.orderBy("row_id").collect()])
    G0 = np.array([[5.0, 12.0, 30.0, 41.0], [55.0, 60.0, 71.0, 78.0], [85.0, 95.0, 99.0, 110.0]])
    W0 = np.arange(12) % 4
    G, W = G0.copy(), W0.copy()
    kr, kc = G.shape
    for t in range(3):
        z = assign_rows(X, G, W)
        W = assign_cols(X, G, z)
        z = assign_rows(X, G, W)
        G, _ = kernel(X, z, W, kr, kc, 0.9 ** (t / 3), +1)
        G = exact_ties(G)
    n, _ = blocks(X, assign_rows(X, G, W), W, kr, kc)
    result = fit(data, CoclusterModel(G0, W0), 3, "as_coded", final_assignment=True)
    np.testing.assert_allclose(result.model.prototypes, G, rtol=1e-9)
    assert result.model.col_clusters.tolist() == W.tolist()
    np.testing.assert_array_equal(result.counts, n)


@pytest.mark.parametrize("folder", [FOLDER, "odd"])
def test_map_training_on_wave_files(spark, folder):
    X = np.array([list(v) for v in duckdb_frame(data_dir(folder), WAVE_GOOD_LINES_SQL)["features"]], dtype=float)
    book = duckdb_frame(data_dir(folder), "SELECT * FROM codebook WHERE model_id = 'som_a' ORDER BY cluster")
    C = np.array([list(c) for c in book["center"]])
    place = book[["grid_row", "grid_col"]].to_numpy()
    steps = np.abs(place[:, None, :] - place[None, :, :]).sum(axis=2)
    nearest = lambda C: ((C[None, :, :] - X[:, None, :]) ** 2).sum(axis=2).argmin(axis=1)
    for t in range(10):
        h = np.exp(-steps[:, nearest(C)] / (8 * (0.9 / 8) ** (t / 10)))
        C = np.round(h @ X / h.sum(axis=1)[:, None], 6)
    got = sorted(cb.wave_codebook_map_fit(spark, data_dir(folder)).collect())
    np.testing.assert_allclose([r.center for r in got], C, atol=2e-6)
    assert [(r.cluster, r.grid_row, r.grid_col) for r in got] == list(book[["cluster", "grid_row", "grid_col"]].itertuples(index=False, name=None))
    assert [r.n for r in got] == np.bincount(nearest(C), minlength=36).tolist()


def test_neighbourhoods_on_wave_files(spark):
    X = np.array([list(v) for v in duckdb_frame(data_dir(FOLDER), WAVE_GOOD_LINES_SQL)["features"]], dtype=float)
    weights = {"exponential": lambda D, T: np.exp(-D / T), "gaussian": lambda D, T: np.exp(-(D**2) / (2 * T**2)), "bubble": lambda D, T: (D <= T) * 1.0}
    got = {r.neighbourhood: r[1:] for r in fq.neighbourhood_comparison(spark, data_dir(FOLDER)).collect()}
    assert set(got) == set(weights)
    for name, weight in weights.items():
        def update(X, z, W, kr, kc, t):
            n, total = blocks(X, z, W, kr, kc)
            G, r, l = np.zeros((kr, kc)), *np.indices((kr, kc))
            for a, b in np.ndindex(kr, kc):
                h = weight(abs(r - a) + abs(l - b), 8 * (0.9 / 8) ** (t / 10))
                G[a, b] = round((h * total).sum() / (h * n).sum(), 6) if (h * n).sum() > 0 else 0.0
            return G, n
        G, W, _, _ = four_step(X, *stored_model("cc_mid"), 10, update)
        z = assign_rows(X, G, W)
        assert got[name] == pytest.approx((((G[z][:, W] - X) ** 2).mean(), len(set(z)), len(set(W))), rel=1e-6), name


@pytest.mark.parametrize("folder", [FOLDER, "odd"])
def test_weekly_retraining_uses_only_what_was_known(spark, folder):
    versions = duckdb_frame(data_dir(folder), "SELECT obs_id, recorded_at::TIMESTAMP AS recorded_at, ingested_at::TIMESTAMP AS ingested_at, features FROM observations")
    G0, W0 = G, W = stored_model("cc_mid")
    usable = lambda f: f is not None and len(f) == 40 and all(x is not None and np.isfinite(x) for x in f)

    def matrix(rows):
        rows = rows.sort_values("ingested_at", kind="stable").drop_duplicates("obs_id", keep="last")
        return rows[rows["features"].map(usable)]

    now = matrix(versions)
    weeks = now["recorded_at"].dt.to_period("W-SUN").dt.start_time
    distance = lambda X, G, W: np.median(((G[:, W][None, :, :] - X[:, None, :]) ** 2).sum(axis=2).min(axis=1))
    expected = []
    for week in sorted(weeks.unique()):
        known = matrix(versions[versions["ingested_at"] < week])
        if len(known):
            G, W, _, _ = four_step(np.array(known["features"].tolist()), G, W, 10, lambda X, z, W, kr, kc, t: hard(X, z, W, kr, kc))
            X = np.array(now["features"][weeks == week].tolist())
            expected.append((week, len(known), len(X), distance(X, G, W), distance(X, G0, W0)))
    got = backtest.weekly_retraining_backtest(spark, data_dir(folder)).orderBy("week_start")
    got = got.withColumn("week_start", F.date_format("week_start", "yyyy-MM-dd HH:mm")).collect()
    assert [r[:3] for r in got] == [(f"{w:%Y-%m-%d %H:%M}", *n) for w, *n, _, _ in expected] and len(got) > 1
    np.testing.assert_allclose([r[3:] for r in got], [e[3:] for e in expected], rtol=1e-9)


@pytest.mark.parametrize("folder", [FOLDER, "odd"])
def test_customers_and_brands(spark, folder):
    spend = duckdb_frame(data_dir(folder), f"""
        SELECT o_custkey AS c, p_brand AS b, l_extendedprice * (1 - l_discount) AS x FROM lineitem
        JOIN '{data_dir(folder)}/orders.parquet' ON o_orderkey = l_orderkey JOIN '{data_dir(folder)}/part.parquet' ON p_partkey = l_partkey
        WHERE isfinite(x) AND c IS NOT NULL AND b IS NOT NULL""").pivot_table(index="c", columns="b", values="x", aggfunc="sum", fill_value=0.0)
    spend = spend[sorted(spend.columns, key=str.encode)]
    M = spend.to_numpy(float)
    M = M[M.sum(axis=1) > 0]
    X = M / M.sum(axis=1)[:, None] * M.shape[1]
    update = lambda X, z, W, kr, kc, t: hard(X, z, W, kr, kc)
    start = np.ones((4, 4)) + np.eye(4), np.arange(X.shape[1]) % 4
    z = assign_rows(X, *four_step(X, *start, 9, update)[:2])
    G, W, _, _ = four_step(X, *start, 10, update)
    got = {(r.customer_cluster, r.brand_cluster): r[2:] for r in segments.customer_brand_coclusters(spark, data_dir(folder)).collect()}
    assert len(got) == 16
    for (r, l), values in got.items():
        assert values == pytest.approx((G[r, l], (z == r).sum(), (W == l).sum(), M[np.ix_(z == r, W == l)].sum()), rel=1e-7)


def test_codebook_refinement_history(spark):
    X = clean_matrix()
    book = duckdb_frame(data_dir(FOLDER), "SELECT cluster, center FROM codebook WHERE model_id = 'som_a' ORDER BY cluster")
    C = np.array([list(c) for c in book["center"]])
    history = []
    conv = 1.0
    while conv > 0.001 and len(history) < 100:
        z = ((C[None, :, :] - X[:, None, :]) ** 2).sum(axis=2).argmin(axis=1)
        new = C.copy()
        for k in range(C.shape[0]):
            if (z == k).any():
                new[k] = X[z == k].mean(axis=0)
        conv = ((new - C) ** 2).sum() / X.shape[0]
        C = new
        history.append(conv)
    got = sorted(cb.fit_until_converged(spark, data_dir(FOLDER)).collect())
    assert [r.iteration for r in got] == list(range(1, len(history) + 1))
    for r, want in zip(got, history):
        assert r.convergence == pytest.approx(want, rel=1e-6, abs=1e-12)
