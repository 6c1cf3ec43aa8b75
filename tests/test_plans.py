"""Plan checks: pruned scans, no row-at-a-time Python, no shuffle added by assignment."""

from __future__ import annotations

from blockweave.operators.assign import with_row_cluster
from blockweave.operators.model import read_coclust_model
from blockweave.sources.observations import read_matrix
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assignment_adds_no_shuffle_and_no_row_udf(spark):
    folder = data_dir("sf0.001")
    model = read_coclust_model(spark, folder, "cc_mid")
    base = _plan(read_matrix(spark, folder))
    assigned = _plan(with_row_cluster(read_matrix(spark, folder), model))
    assert assigned.count("Exchange") == base.count("Exchange")
    assert "BatchEvalPython" not in assigned
    assert "MapInArrow" in assigned or "PythonMapInArrow" in assigned


def test_features_do_not_come_back_from_assignment(spark):
    from blockweave.plans.codebook_queries import assign_nearest
    from blockweave.plans.model_queries import assign_rows
    for job in (assign_rows, assign_nearest):
        step = next(line for line in _plan(job(spark, data_dir("sf0.001"))).splitlines() if "MapInArrow" in line)
        taken, returned = step.split("), [") if "), [" in step else step.split("[", 1)
        assert "row_id" in returned and "dist" in returned and "features" not in returned, step


def test_observation_scan_reads_only_needed_columns(spark):
    folder = data_dir("sf0.001")
    plan = _plan(read_matrix(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line or "Scan parquet" in line]
    assert scan, plan
    assert "note" not in scan[0] and "label" not in scan[0] and "features" in scan[0]


def test_exemplars_limit_rows_before_the_shuffle(spark):
    from blockweave.plans.model_queries import cluster_exemplars
    plan = _plan(cluster_exemplars(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_a_text_line_is_parsed_once(spark, scratch):
    from blockweave.sources.files import read_keyed_text
    spark.createDataFrame([("k;a;b;c;label",), ("1;0.5;1;2;3",)], "value string").coalesce(1).write.mode("overwrite").text(scratch)
    rows = read_keyed_text(spark, scratch, 3)
    # the pattern of a whole line of three values and a label
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("{3}$") == 1
    assert [(r.key, r.features, r.label) for r in rows.collect()] == [(1, [0.5, 1.0, 2.0], 3)]
