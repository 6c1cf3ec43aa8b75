"""A stream stopped after part of its input and restarted from its checkpoint gives the
same tables as one uninterrupted run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blockweave.streaming import cells, scoring
from conftest import data_dir


def _split_input(spark, scratch):
    """Copy the small cell table into a stream folder as two deliveries, in arrival order."""
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "cell_readings.parquet"))
    cut = src.agg(F.expr("percentile_approx(arrived_at, 0.5)")).collect()[0][0]
    stream_dir = os.path.join(scratch, "input")
    table = os.path.join(stream_dir, "cell_readings.parquet")
    return src, cut, stream_dir, table


def _rows(df, key="sample_id"):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_assembly_restart_gives_the_same_rows(spark, scratch):
    src, cut, stream_dir, table = _split_input(spark, scratch)
    src.filter(F.col("arrived_at") <= cut).coalesce(1).write.parquet(table)
    run = os.path.join(scratch, "run")
    stream = cells.read_table_stream(spark, stream_dir, "cell_readings")
    cells.run_cell_stream(spark, stream, run)
    src.filter(F.col("arrived_at") > cut).coalesce(1).write.mode("append").parquet(table)
    stream = cells.read_table_stream(spark, stream_dir, "cell_readings")
    changelog = cells.run_cell_stream(spark, stream, run)
    restarted = cells.complete_rows(cells.current_samples(spark, changelog))
    once = cells.cell_stream_assemble_rows(spark, data_dir("sf0.001"), os.path.join(scratch, "once"))
    assert _rows(restarted) == _rows(once)
    batches = spark.read.parquet(changelog).select("batch_id").distinct().count()
    assert batches >= 2


def test_deliveries_with_a_fast_clock_give_the_rows_of_one_run(spark, scratch):
    """Made-up cells: a sample whose clock runs two days ahead comes first, punctual ones and a correction follow."""
    schema = "sample_id bigint, instrument_id bigint, channel_id int, value double, read_at timestamp, arrived_at timestamp"

    def sample(sample_id, day, arrived, value, channels=range(40)):
        at = lambda d, hour: f"2026-03-{d:02} {hour:02}:00:00"
        return (spark.createDataFrame([(sample_id, 1, c, value, at(day, 1), at(arrived, 2)) for c in channels],
                                      schema.replace("timestamp", "string"))
                .withColumns({t: F.to_timestamp(t) for t in ("read_at", "arrived_at")}))

    deliveries = [sample(1, 9, 7, 1.0).union(sample(2, 7, 7, 2.0, range(20))),
                  sample(2, 7, 7, 2.0, range(20, 40)).union(sample(3, 7, 7, 3.0)),
                  sample(3, 7, 8, 4.0, [5]), sample(2, 7, 7, 9.0, [0]).withColumn("arrived_at", F.to_timestamp(F.lit("2026-03-07 03:00:00")))]
    table = os.path.join(scratch, "input", "cell_readings.parquet")
    for cell_rows in deliveries:
        cell_rows.coalesce(1).write.mode("append").parquet(table)
        several = cells.cell_stream_with_lateness(spark, os.path.join(scratch, "input"), run_dir=os.path.join(scratch, "run"))
        found = {r.sample_id: r.features for r in several.collect()}
    once = cells.cell_stream_with_lateness(spark, os.path.join(scratch, "input"), run_dir=os.path.join(scratch, "once"))
    assert found == {r.sample_id: r.features for r in once.collect()}
    assert found == {1: [1.0] * 40, 2: [9.0] + [2.0] * 39, 3: [3.0] * 40}  # the late correction of sample 3 is ignored


def test_block_totals_restart_gives_the_same_totals(spark, scratch):
    from blockweave.operators.model import read_coclust_model
    src, cut, stream_dir, table = _split_input(spark, scratch)
    model = read_coclust_model(spark, data_dir("sf0.001"), "cc_small")
    src.filter(F.col("arrived_at") <= cut).coalesce(1).write.parquet(table)
    run = os.path.join(scratch, "run")
    scoring.run_block_totals(spark, stream_dir, model, run)
    src.filter(F.col("arrived_at") > cut).coalesce(1).write.mode("append").parquet(table)
    restarted = scoring.run_block_totals(spark, stream_dir, model, run).filter("n > 0")
    once = scoring.cell_stream_block_stats(spark, data_dir("sf0.001"), run_dir=os.path.join(scratch, "once"))
    got = {(r.row_cluster, r.col_cluster): (r.n, r.total) for r in restarted.collect()}
    want = {(r.row_cluster, r.col_cluster): (r.n, r.total) for r in once.collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1], rel=1e-9)


def test_observation_scores_restart_gives_the_same_table(spark, scratch):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "observations.parquet"))
    cut = src.agg(F.expr("percentile_approx(ingested_at, 0.5)")).collect()[0][0]
    stream_dir = os.path.join(scratch, "input")
    table = os.path.join(stream_dir, "observations.parquet")
    for name in ("coclust_models", "column_clusters"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).write.parquet(
            os.path.join(stream_dir, f"{name}.parquet"))
    src.filter(F.col("ingested_at") <= cut).coalesce(1).write.parquet(table)
    run = os.path.join(scratch, "run")
    scoring.observation_stream_assign(spark, stream_dir, run_dir=run)
    src.filter(F.col("ingested_at") > cut).coalesce(1).write.mode("append").parquet(table)
    restarted = scoring.observation_stream_assign(spark, stream_dir, run_dir=run)
    once = scoring.observation_stream_assign(spark, data_dir("sf0.001"), run_dir=os.path.join(scratch, "once"))
    assert _rows(restarted) == _rows(once)


def test_a_batch_reads_only_the_id_ranges_that_it_touches(spark, scratch):
    log = os.path.join(scratch, "cells")
    ids = lambda *found: spark.createDataFrame([(i,) for i in found], "sample_id bigint")
    cells.write_batch(ids(*(k * cells.SAMPLE_BUCKET_WIDTH for k in range(20)), 3, None), log, 0, by_bucket=True)
    cells.write_batch(ids(3, None), log, 1, by_bucket=True)
    found = cells.cells_of_touched_samples(spark.read.parquet(log), 1)
    assert sorted(r.sample_id or 0 for r in found.collect()) == [0, 0, 3, 3]
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString()
