"""Training loops of co-clustering: double k-means and topological maps.

One round needs at most two passes over the data.  Each pass assigns every row
to its nearest row cluster with the current model inlined as literals and
aggregates the per-cluster moments (``Kr * D`` numbers); everything else in
the round is model-sized arithmetic on the driver, after which the new model
is inlined into the next pass.  The plan therefore never grows with the
rounds, the input is persisted once, and no data-sized result reaches the
driver.

Schedules
---------
``four_step`` (the documented method): assign rows; update prototypes; assign
columns; update prototypes again with the new columns.  Rows do not move
between the two updates, so one data pass serves the whole round.

``two_step`` (the ``as_coded`` variant): assign rows and columns from
the old model, assign rows again under the old prototypes and the new
columns, then update once.  Two data passes per round.

Updates
-------
``hard``: block means, an empty block taking the mean of all cells (double
k-means).  ``topological``: decaying kernel ``exp(-d/T)`` with the documented
cooling.  ``as_coded``: the growing kernel ``exp(+d/T)`` with the coded
cooling ``0.9 ** (t/M)``.  ``grid``: decaying kernel with column clusters on
a two-dimensional map.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from typing import Callable

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blockweave.functions.kernels import coded_temperature, documented_temperature
from blockweave.operators.assign import (
    RowMoments,
    best_columns,
    block_stats,
    collect_moments_many,
    column_costs,
    squared_error,
)
from blockweave.operators.model import CoclusterModel
from blockweave.operators.update import grid_update, hard_update, topological_update
from blockweave.plans.growing_kernel import fit_growing_kernel

Update = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def hard(rounds: int) -> Update:
    return lambda counts, totals, t: hard_update(counts, totals)


def topological(rounds: int, t_max: float = 8.0, t_min: float = 0.9) -> Update:
    return lambda counts, totals, t: topological_update(
        counts, totals, documented_temperature(t, rounds, t_max, t_min), "decay")


def as_coded(rounds: int, t_max: float = 8.0, t_min: float = 0.9) -> Update:
    return lambda counts, totals, t: topological_update(
        counts, totals, coded_temperature(t, rounds, t_max, t_min), "inverse")


def on_grid(rounds: int, grid_width: int = 10, t_max: float = 8.0, t_min: float = 0.9) -> Update:
    return lambda counts, totals, t: grid_update(
        counts, totals, documented_temperature(t, rounds, t_max, t_min), grid_width, "decay")


UPDATES = {"hard": hard, "topological": topological, "as_coded": as_coded, "grid": on_grid}


@dataclass
class RoundRecord:
    round: int
    error: float
    n_changed_rows: int


@dataclass
class FitResult:
    model: CoclusterModel
    counts: np.ndarray
    history: list = field(default_factory=list)


def assignment_pass(data: DataFrame, models: list[CoclusterModel], features: str = "features",
                    previous: list[CoclusterModel | None] | None = None) -> list[tuple[RowMoments, int]]:
    """One pass over the data for several models at once: moments and moved rows per model."""
    return collect_moments_many(data, models, features, previous)


def _four_step(model: CoclusterModel, moments: RowMoments, update: Update, t: int) -> CoclusterModel:
    kc = model.n_col_clusters
    counts, totals = block_stats(moments, model.col_clusters, kc)
    g1 = update(counts, totals, t)
    w2 = best_columns(column_costs(moments, g1))
    counts2, totals2 = block_stats(moments, w2, kc)
    return CoclusterModel(update(counts2, totals2, t), w2)


def fit_many(data: DataFrame, starts: list[CoclusterModel], rounds: int, update: Update,
             schedule: str = "four_step", features: str = "features",
             on_round: Callable[[int, list[CoclusterModel]], None] | None = None,
             first_round: int = 0, track: bool = False,
             final_assignment: bool = False) -> list[FitResult]:
    """Fit several models in lockstep; each round costs one or two data passes in total.

    ``first_round`` lets a resumed run continue the cooling where it stopped.
    ``track`` records, per round, the squared error and the rows that changed
    cluster.  ``final_assignment`` recounts the blocks under the final model's
    own row assignment (one more pass); otherwise counts are those of the last
    round's rows and columns.
    """
    if schedule not in ("four_step", "two_step"):
        raise ValueError("schedule must be 'four_step' or 'two_step'")
    widths = {m.width for m in starts}
    if len(widths) != 1:
        raise ValueError("all models must have the same number of channels")
    data = data.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        data.count()
        # Partition count of the materialised cache (metadata only, no job).
        models = list(starts)
        results = [FitResult(m, np.zeros((m.n_row_clusters, m.n_col_clusters))) for m in models]
        previous: list[CoclusterModel | None] = [None] * len(models)
        last_moments: list[RowMoments] = []
        for t in range(first_round, rounds):
            passes = assignment_pass(data, models, features, previous if track else None)
            new_models = []
            last_moments = []
            for s, (model, (moments, moved)) in enumerate(zip(models, passes)):
                if schedule == "four_step":
                    new = _four_step(model, moments, update, t)
                    final_moments = moments
                else:
                    w2 = best_columns(column_costs(moments, model.prototypes))
                    new = CoclusterModel(model.prototypes, w2)
                    final_moments = None
                new_models.append(new)
                last_moments.append(final_moments)
                if track:
                    results[s].history.append((t, moments, moved))
            if schedule == "two_step":
                second = assignment_pass(data, new_models, features)
                updated = []
                for s, (half, (moments, _)) in enumerate(zip(new_models, second)):
                    counts, totals = block_stats(moments, half.col_clusters, half.n_col_clusters)
                    updated.append(half.with_prototypes(update(counts, totals, t)))
                    last_moments[s] = moments
                new_models = updated
            previous = models
            models = new_models
            if track:
                for s in range(len(models)):
                    t_, moments, moved = results[s].history[-1]
                    results[s].history[-1] = RoundRecord(
                        t_, squared_error(last_moments[s], models[s]), moved)
            if on_round is not None:
                on_round(t, models)
        if final_assignment or not last_moments:
            final = assignment_pass(data, models, features)
            last_moments = [m for m, _ in final]
        for s, model in enumerate(models):
            counts, _ = block_stats(last_moments[s], model.col_clusters, model.n_col_clusters)
            results[s].model = model
            results[s].counts = counts
        return results
    finally:
        data.unpersist()


def fit(data: DataFrame, start: CoclusterModel, rounds: int, method: str = "hard",
        schedule: str | None = None, features: str = "features", **kwargs) -> FitResult:
    """Fit one model from ``start``.

    ``method``: 'hard' (double k-means), 'topological', 'as_coded' or 'grid'.
    The schedule defaults to 'two_step' for 'as_coded' and 'four_step' otherwise.
    That default for 'as_coded' runs in exact arithmetic (see ``growing_kernel``),
    unless ``track`` asks for each round's error.
    """
    if schedule is None:
        schedule = "two_step" if method == "as_coded" else "four_step"
    if method == "as_coded" and schedule == "two_step" and not kwargs.get("track"):
        kwargs.pop("track", None)
        return FitResult(*fit_growing_kernel(data, start, rounds, features, **kwargs))
    update = UPDATES[method](rounds)
    return fit_many(data, [start], rounds, update, schedule, features, **kwargs)[0]


FINAL_BLOCKS_SCHEMA = T.StructType([
    T.StructField("row_cluster", T.IntegerType(), False),
    T.StructField("col_cluster", T.IntegerType(), False),
    T.StructField("prototype", T.DoubleType(), False),
    T.StructField("n", T.LongType(), False),
])


def final_blocks_frame(spark: SparkSession, result: FitResult) -> DataFrame:
    g = result.model.prototypes
    rows = [(r, l, float(g[r, l]), int(round(result.counts[r, l])))
            for r in range(g.shape[0]) for l in range(g.shape[1])]
    return spark.createDataFrame(rows, FINAL_BLOCKS_SCHEMA)


def write_fit(spark: SparkSession, result: FitResult, out_dir: str) -> DataFrame:
    """Write final blocks (with counts) and the column partition; return the blocks table."""
    blocks_path = os.path.join(out_dir, "blocks")
    final_blocks_frame(spark, result).coalesce(1).write.mode("overwrite").parquet(blocks_path)
    result.model.columns_frame(spark).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out_dir, "col_clusters"))
    return spark.read.parquet(blocks_path)


def fit_topological(matrix: DataFrame, n_row_clusters: int, n_col_clusters: int, rounds: int = 10,
                    seed: int = 42, init: CoclusterModel | None = None, kernel="decay",
                    schedule: str = "four_step", t_max: float = 8.0, t_min: float = 0.9,
                    key: str = "row_id", features: str = "features", **kwargs) -> FitResult:
    """Topological co-clustering from ``init`` or a seeded random start.

    ``kernel`` is ``"decay"`` (documented), ``"inverse"`` (as coded) or a
    callable ``(distance, T) -> log-weights``; cooling follows
    ``t_max * (t_min / t_max) ** (t / rounds)`` (the documented form).
    """
    from blockweave.operators.init import seeded_start
    width = init.width if init is not None else len(matrix.select(features).first()[0])
    start = init or seeded_start(matrix, n_row_clusters, n_col_clusters, seed, width, key, features)
    update = lambda counts, totals, t: topological_update(
        counts, totals, documented_temperature(t, rounds, t_max, t_min), kernel)
    return fit_many(matrix.select(features), [start], rounds, update, schedule, features, **kwargs)[0]


def fit_double_kmeans(matrix: DataFrame, n_clusters: int, rounds: int = 10, seed: int = 42,
                      init: CoclusterModel | None = None, n_col_clusters: int | None = None,
                      key: str = "row_id", features: str = "features", **kwargs) -> FitResult:
    """Double k-means (hard block means) from ``init`` or a seeded random start."""
    from blockweave.operators.init import seeded_start
    width = init.width if init is not None else len(matrix.select(features).first()[0])
    kc = n_col_clusters or n_clusters
    start = init or seeded_start(matrix, n_clusters, kc, seed, width, key, features)
    return fit_many(matrix.select(features), [start], rounds, hard(rounds), "four_step", features, **kwargs)[0]
