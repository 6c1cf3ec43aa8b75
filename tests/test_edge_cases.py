"""Ties, empty blocks, truncation limits, bad input and degenerate settings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blockweave.functions.vectors import truncate_to_int
from blockweave.operators.assign import best_columns, block_stats, collect_moments, column_costs, with_row_cluster
from blockweave.operators.model import CoclusterModel
from blockweave.operators.update import hard_update, topological_update
from blockweave.plans.codebook_queries import Codebook, refine_codebook
from blockweave.sources.wave_csv import parse_wave_lines, read_text_lines

ROWS = [(0, [1.5, 9.0, 2.0, 8.0]), (1, [7.0, -1.5, 6.0, 0.0]), (2, [2.0, 8.0, 0.5, 9.0]),
        (3, [6.0, 0.0, 7.0, -0.5])]


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, "row_id bigint, features array<double>")


def test_identical_prototype_rows_go_to_the_lowest_id(table):
    model = CoclusterModel(np.array([[6.0, 1.0], [2.0, 8.0], [2.0, 8.0]]), np.array([0, 1, 1, 1]))
    z = {r.row_id: r.row_cluster for r in with_row_cluster(table, model).collect()}
    assert z[0] == 1 and z[2] == 1


def test_equal_column_costs_go_to_the_lowest_id(table):
    g = np.array([[2.0, 8.0, 2.0], [6.0, 1.0, 6.0]])
    model = CoclusterModel(g, np.array([0, 1, 1, 1]))
    cost = column_costs(collect_moments(table, model), g)
    assert (cost[:, 0] == cost[:, 2]).all()
    assert 2 not in best_columns(cost).tolist()


def test_empty_blocks_take_the_global_mean(table):
    g = np.array([[2.0, 8.0, 100.0], [6.0, 1.0, 100.0], [100.0, 100.0, 100.0]])
    w = np.array([0, 1, 0, 1])
    moments = collect_moments(table, CoclusterModel(g, w))
    counts, totals = block_stats(moments, w, 3)
    out = hard_update(counts, totals)
    empty = counts == 0
    assert empty.sum() == 5
    np.testing.assert_allclose(out[empty], 4.0)


def test_truncation_goes_toward_zero(spark):
    df = spark.createDataFrame([(1.9,), (-1.9,), (-0.5,), (2147483647.5,)], "x double")
    assert [r.t for r in df.select(truncate_to_int(F.col("x")).alias("t")).collect()] == [1, -1, 0, 2147483647]


def test_truncation_outside_the_int_range_is_an_error(spark):
    df = spark.createDataFrame([(3e9,)], "x double")
    with pytest.raises(PySparkException, match="int range"):
        df.select(truncate_to_int(F.col("x"))).collect()


def test_ragged_rows_are_refused(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0, 3.0, 4.0]), (1, [1.0, 2.0, 3.0])], "row_id bigint, features array<double>")
    model = CoclusterModel(np.array([[0.0, 1.0]]), np.array([0, 1, 0, 1]))
    with pytest.raises(PySparkException, match="exactly 4 values"):
        with_row_cluster(df, model).collect()


def test_more_column_clusters_than_channels_is_valid(table):
    g = np.arange(12, dtype=float).reshape(2, 6)
    model = CoclusterModel(g, np.array([0, 1, 2, 3]))
    w2 = best_columns(column_costs(collect_moments(table, model), g))
    assert len(w2) == 4 and w2.max() < 6


def test_inverse_kernel_stays_finite_on_large_maps():
    rng = np.random.default_rng(3)
    counts = np.zeros((400, 400))
    counts[::7, ::5] = rng.integers(1, 50, size=counts[::7, ::5].shape)
    counts[0::7, :] = np.where(counts[0::7, :] > 0, counts[0::7, :], 0)
    rows = counts.sum(axis=1) > 0
    cols = counts.sum(axis=0) > 0
    counts = np.outer(rows, cols) * 3.0
    totals = counts * rng.normal(size=counts.shape)
    out = topological_update(counts, totals, 0.9, "inverse")
    assert np.isfinite(out).all()
    assert out.min() >= totals[counts > 0].min() / 3 - 1e-9


def test_tolerance_of_one_runs_no_round(table):
    book = Codebook(np.array([0, 1]), np.array([0, 0]), np.array([0, 1]), np.array([[0.0] * 4, [1.0] * 4]))
    final, history = refine_codebook(table, book, tol=1.0)
    assert history == []
    np.testing.assert_array_equal(final.centers, book.centers)


def test_every_file_header_is_skipped(spark, scratch):
    header = ",".join([f"x{i}" for i in range(1, 41)] + ["class"])
    line = ",".join(["1.0"] * 40 + ["2"])
    for k in range(3):
        with open(f"{scratch}/part{k}.csv", "w", newline="") as fh:
            fh.write(header + "\r\n" + line + "\r\n" + line + "\r\n")
    rows = parse_wave_lines(read_text_lines(spark, scratch)).collect()
    assert len(rows) == 6
    assert {r.line_no for r in rows} == {2, 3}
    assert all(r["class"] == 2 for r in rows)
