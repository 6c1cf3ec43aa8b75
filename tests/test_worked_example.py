"""One round on a 4 x 4 table, checked against values worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest

from blockweave.functions.kernels import coded_temperature, documented_temperature
from blockweave.operators.assign import (
    best_columns,
    block_stats,
    collect_moments,
    column_costs,
    row_distances,
    with_row_cluster,
)
from blockweave.operators.model import CoclusterModel
from blockweave.operators.reorder import order_rows, reorganize_features
from blockweave.operators.update import hard_update, topological_update

ROWS = [
    (0, [1.5, 9.0, 2.0, 8.0]),
    (1, [7.0, -1.5, 6.0, 0.0]),
    (2, [2.0, 8.0, 0.5, 9.0]),
    (3, [6.0, 0.0, 7.0, -0.5]),
]
START = CoclusterModel(np.array([[2.0, 8.0], [6.0, 1.0]]), np.array([0, 1, 1, 1]))


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, "row_id bigint, features array<double>")


def test_row_distances_under_old_and_new_columns(table):
    old = {(r.row_id, r.row_cluster): r.dist for r in row_distances(table, START).collect()}
    assert old[(0, 0)] == pytest.approx(37.25) and old[(0, 1)] == pytest.approx(134.25)
    assert old[(1, 0)] == pytest.approx(183.25) and old[(1, 1)] == pytest.approx(33.25)
    assert old[(2, 0)] == pytest.approx(57.25) and old[(3, 1)] == pytest.approx(39.25)
    new = START.with_col_clusters(np.array([0, 1, 0, 1]))
    d = {(r.row_id, r.row_cluster): r.dist for r in row_distances(table, new).collect()}
    assert d[(0, 0)] == pytest.approx(1.25) and d[(1, 1)] == pytest.approx(8.25)
    assert d[(2, 0)] == pytest.approx(3.25) and d[(3, 1)] == pytest.approx(4.25)
    z = {r.row_id: r.row_cluster for r in with_row_cluster(table, START).collect()}
    assert z == {0: 0, 1: 1, 2: 0, 3: 1}


def test_column_costs_and_new_columns(table):
    moments = collect_moments(table, START)
    cost = column_costs(moments, START.prototypes)
    np.testing.assert_allclose(cost, [[1.25, 139.25], [177.25, 8.25], [3.25, 153.25], [163.25, 4.25]])
    assert best_columns(cost).tolist() == [0, 1, 0, 1]


def test_updates_in_the_coded_two_step_order(table):
    w2 = best_columns(column_costs(collect_moments(table, START), START.prototypes))
    moments = collect_moments(table, START.with_col_clusters(w2))
    counts, totals = block_stats(moments, w2, 2)
    np.testing.assert_allclose(counts, [[4, 4], [4, 4]])
    np.testing.assert_allclose(totals, [[6, 34], [26, -2]])
    hard = hard_update(counts, totals)
    np.testing.assert_allclose(hard, [[1.5, 8.5], [6.5, -0.5]])
    np.testing.assert_allclose(((hard - START.prototypes) ** 2).sum(axis=1), [0.5, 2.5])
    np.testing.assert_allclose(topological_update(counts, totals, 8.0, "decay"),
                               [[4.048782, 4.076055], [3.951218, 3.923945]], atol=1e-6)
    np.testing.assert_allclose(topological_update(counts, totals, 1.0, "inverse"),
                               [[2.790450, 4.285316], [5.209550, 3.714684]], atol=1e-6)


def test_reordered_and_truncated_output(table):
    model = CoclusterModel(np.array([[1.5, 8.5], [6.5, -0.5]]), np.array([0, 1, 0, 1]))
    assigned = with_row_cluster(table, model).drop("dist")
    ordered = order_rows(assigned, ["row_id"])
    out = reorganize_features(ordered, model, truncate=True).orderBy("position").collect()
    assert [r.row_id for r in out] == [0, 2, 1, 3]
    assert [r.position for r in out] == [0, 1, 2, 3]
    assert model.column_order() == [0, 2, 1, 3]
    assert [list(r.features) for r in out] == [[1, 2, 9, 8], [2, 0, 8, 9], [7, 6, -1, 0], [6, 7, 0, 0]]


@pytest.mark.parametrize("t,documented,coded", [
    (0, 8.000000, 1.000000), (1, 6.429915, 0.989519), (5, 2.683282, 0.948683), (9, 1.119766, 0.909533)])
def test_temperatures(t, documented, coded):
    assert documented_temperature(t, 10) == pytest.approx(documented, abs=1e-6)
    assert coded_temperature(t, 10) == pytest.approx(coded, abs=1e-6)
