"""Jobs whose result SQL cannot state: checked against brute force, round trips or accuracy bounds."""

from __future__ import annotations

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockweave.plans import fit_queries as fq
from blockweave.plans import jobs
from blockweave.plans import model_queries as mq
from blockweave.sources import labelled
from blockweave.sources.reference_sql import CLEAN_OBSERVATIONS_SQL, LABELLED_GOOD_LINES_SQL, WAVE_GOOD_LINES_SQL
from blockweave.streaming import scoring
from blockweave.streaming.reference_sql import ASSEMBLED_ROWS_SQL
from comparing import duckdb_frame
from conftest import data_dir
from test_fits_bruteforce import blocks, kernel, stored_model, assign_rows

SMALL = "sf0.001"


def clean():
    frame = duckdb_frame(data_dir(SMALL), CLEAN_OBSERVATIONS_SQL)
    return np.array([list(v) for v in frame["features"]], dtype=float)


def test_seeded_draws_are_fixed_and_consistent(spark):
    a = sorted(fq.init_column_clusters(spark, data_dir(SMALL), seed=7).collect())
    b = sorted(fq.init_column_clusters(spark, data_dir(SMALL), seed=7).collect())
    assert a == b and len(a) == 40 and all(0 <= r.col_cluster < 8 for r in a)
    protos = fq.init_prototypes(spark, data_dir(SMALL), seed=3).collect()
    assert len(protos) == 48 and len({r.source_row_id for r in protos}) == 6
    frame = duckdb_frame(data_dir(SMALL), CLEAN_OBSERVATIONS_SQL)
    feats = dict(zip(frame.row_id, frame.features))
    for r in protos:
        assert r.prototype == feats[r.source_row_id][r.source_channel]


@pytest.mark.parametrize("job,model_id,dist", [
    (mq.update_topological_as_coded, "map_10x10", "chain"),
    (mq.update_on_grid, "map_10x10", "grid"),
])
def test_kernel_updates_match_the_full_sum(spark, job, model_id, dist):
    X = clean()
    G, W = stored_model(model_id)
    kr, kc = G.shape
    z = assign_rows(X, G, W)
    n, t = blocks(X, z, W, kr, kc)
    if dist == "chain":
        want, _ = kernel(X, z, W, kr, kc, 1.0, +1)
    else:
        want = np.zeros((kr, kc))
        rows, cols = np.arange(kc) // 10, np.arange(kc) % 10
        occ = [(r, l) for r in range(kr) for l in range(kc) if n[r, l] > 0]
        for a in range(kr):
            for b in range(kc):
                h = np.array([np.exp(-(abs(r - a) + abs(rows[l] - rows[b]) + abs(cols[l] - cols[b])) / 8.0)
                              for r, l in occ])
                want[a, b] = (h * np.array([t[o] for o in occ])).sum() / (h * np.array([n[o] for o in occ])).sum()
    got = {(r.row_cluster, r.col_cluster): (r.prototype, r.n) for r in job(spark, data_dir(SMALL)).collect()}
    for (r, l), (p, cnt) in got.items():
        assert p == pytest.approx(want[r, l], rel=1e-9)
        assert cnt == n[r, l]


def test_json_export_round_trip(spark):
    out = labelled.labelled_json_export(spark, data_dir(SMALL)).collect()
    good = duckdb_frame(data_dir(SMALL), LABELLED_GOOD_LINES_SQL)
    want = {(f, int(n)): (list(v), int(lab)) for f, n, v, lab in
            zip(good.file_name, good.line_no, good.features, good.label)}
    assert len(out) == len(want)
    for r in out:
        rec = json.loads(r.json)
        feats, lab = want[(r.file_name, r.line_no)]
        assert [rec[f"attr{j}"] for j in range(16)] == pytest.approx(feats)
        assert rec["cls"] == str(lab) and rec["clusterId"] == r.cluster_id


def test_reordered_csv_keeps_every_truncated_value(spark):
    out = jobs.wave_csv_double_kmeans_job(spark, data_dir(SMALL), rounds=3).collect()
    good = duckdb_frame(data_dir(SMALL), WAVE_GOOD_LINES_SQL)
    want = {(f, int(n)): sorted(int(np.trunc(x)) for x in v)
            for f, n, v in zip(good.file_name, good.line_no, good.features)}
    assert sorted(r.position for r in out) == list(range(len(want)))
    for r in out:
        assert sorted(int(x) for x in r.line.split(",")) == want[(r.file_name, r.line_no)]


def test_online_prototypes_are_block_means_of_streamed_samples(spark):
    G, W = stored_model("cc_small")
    rows = duckdb_frame(data_dir(SMALL), ASSEMBLED_ROWS_SQL)
    X = np.array([list(v) for v in rows["features"]], dtype=float)
    z = assign_rows(X, G, W)
    n, t = blocks(X, z, W, *G.shape)
    got = {(r.row_cluster, r.col_cluster): r for r in scoring.online_prototype_update(spark, data_dir(SMALL)).collect()}
    for (r, l), row in got.items():
        assert row.n == n[r, l]
        want = t[r, l] / n[r, l] if n[r, l] > 0 else G[r, l]
        assert row.prototype == pytest.approx(want, rel=1e-9)


def test_cluster_sizes_cover_every_cluster(spark):
    got = mq.row_cluster_sizes_by_model(spark, data_dir(SMALL)).collect()
    total = len(clean())
    per_model = {}
    for r in got:
        per_model.setdefault(r.model_id, []).append(r.n)
    assert {m: len(v) for m, v in per_model.items()} == {"cc_mid": 6, "cc_small": 3, "map_10x10": 10}
    assert all(sum(v) == total for v in per_model.values())
