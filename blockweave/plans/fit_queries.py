"""Training jobs: fitting co-clustering models on the clean matrix.

Starts come either from a stored model or from a seeded random draw.  Every
fit writes its final blocks and column partition under the run folder and
returns the final blocks with their cell counts.
"""

from __future__ import annotations

import os
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockweave.functions.kernels import NEIGHBOURHOODS, documented_temperature
from blockweave.operators.assign import squared_error
from blockweave.operators.init import init_column_clusters as draw_columns
from blockweave.operators.init import init_prototypes as draw_prototypes
from blockweave.operators.init import seeded_start, seeded_starts
from blockweave.operators.model import CoclusterModel, model_from_frames, read_coclust_model
from blockweave.operators.update import topological_update
from blockweave.plans.growing_kernel import fit_growing_kernel
from blockweave.plans.training import (
    FitResult,
    UPDATES,
    assignment_pass,
    fit,
    fit_many,
    final_blocks_frame,
    write_fit,
)
from blockweave.sources.observations import WIDTH, read_matrix
from blockweave.sources.tables import new_run_dir, path_exists, read_table
from blockweave.sources.wave_csv import wave_csv_parse

DEFAULT_SEED = 42


def fit_double_kmeans_from_start(spark: SparkSession, data_dir: str, model_id: str = "cc_small",
                                 rounds: int = 10) -> DataFrame:
    """Double k-means (hard block means) for ``rounds`` four-step rounds from a stored start."""
    start = read_coclust_model(spark, data_dir, model_id)
    result = fit(read_matrix(spark, data_dir), start, rounds, "hard")
    return write_fit(spark, result, new_run_dir(spark, "fit_double_kmeans_from_start"))


def fit_topological_from_start(spark: SparkSession, data_dir: str, model_id: str = "cc_mid",
                               rounds: int = 10) -> DataFrame:
    """Topological co-clustering, documented four-step rounds, decaying kernel and cooling."""
    start = read_coclust_model(spark, data_dir, model_id)
    result = fit(read_matrix(spark, data_dir), start, rounds, "topological")
    return write_fit(spark, result, new_run_dir(spark, "fit_topological_from_start"))


def fit_topological_as_coded_from_start(spark: SparkSession, data_dir: str,
                                        model_id: str = "map_10x10", rounds: int = 10) -> DataFrame:
    """Topological co-clustering in the ``as_coded`` variant (two-step rounds, growing kernel).

    Block counts are those of the final model's own row assignment.
    """
    start = read_coclust_model(spark, data_dir, model_id)
    result = fit(read_matrix(spark, data_dir), start, rounds, "as_coded", final_assignment=True)
    return write_fit(spark, result, new_run_dir(spark, "fit_topological_as_coded_from_start"))


TRACE_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType(), False),
    T.StructField("error", T.DoubleType(), False),
    T.StructField("n_changed_rows", T.LongType(), False),
])


def double_kmeans_error_trace(spark: SparkSession, data_dir: str, model_id: str = "cc_small",
                              rounds: int = 10) -> DataFrame:
    """Total squared error and rows that changed cluster after every round of double k-means."""
    start = read_coclust_model(spark, data_dir, model_id)
    result = fit(read_matrix(spark, data_dir), start, rounds, "hard", track=True)
    rows = [(h.round, h.error, h.n_changed_rows) for h in result.history]
    return spark.createDataFrame(rows, TRACE_SCHEMA)


# ------------------------------------------------------------ resumable fit


STATE_SCHEMA = ("round int, kind string, row_cluster int, col_cluster int, prototype double, "
                "channel_id int, exact string")


def _saved_rounds(spark: SparkSession, state_dir: str) -> list[int]:
    if not path_exists(spark, state_dir):
        return []
    rows = spark.read.schema(STATE_SCHEMA).parquet(state_dir).select("round").distinct().collect()
    return sorted(r["round"] for r in rows)


def save_round(spark: SparkSession, state_dir: str, t: int, model: CoclusterModel, exact: np.ndarray | None = None) -> None:
    """Save the model after round ``t`` as one small table partition (one commit per round).

    ``exact`` holds the prototypes as decimals, where the fit works with them.
    """
    g = model.prototypes
    digits = lambda r, l: None if exact is None else str(exact[r, l])
    rows = [(t, "block", r, l, float(g[r, l]), None, digits(r, l)) for r in range(g.shape[0]) for l in range(g.shape[1])]
    rows += [(t, "column", None, int(model.col_clusters[j]), None, j, None) for j in range(model.width)]
    (spark.createDataFrame(rows, STATE_SCHEMA).drop("round").coalesce(1)
     .write.mode("overwrite").parquet(os.path.join(state_dir, f"round={t}")))


def load_round(spark: SparkSession, state_dir: str, t: int) -> CoclusterModel:
    saved = spark.read.parquet(os.path.join(state_dir, f"round={t}"))
    blocks = saved.filter(F.col("kind") == "block")
    columns = saved.filter(F.col("kind") == "column")
    return model_from_frames(blocks, columns)


def load_exact(spark: SparkSession, state_dir: str, t: int, shape: tuple[int, int]) -> np.ndarray:
    """The prototypes after round ``t`` with all their digits."""
    found = np.empty(shape, dtype=object)
    for r in spark.read.parquet(os.path.join(state_dir, f"round={t}")).where("kind = 'block'").collect():
        found[r.row_cluster, r.col_cluster] = Decimal(r.exact)
    return found


def fit_resumable(spark: SparkSession, data: DataFrame, start: CoclusterModel, rounds: int,
                  state_dir: str, method: str = "topological",
                  stop_after: int | None = None) -> FitResult | None:
    """Fit while saving the model after every round under ``state_dir``.

    A run that finds saved rounds continues after the last one, with the
    cooling schedule where it stopped, so its final model equals that of an
    uninterrupted run; with ``as_coded`` to the last bit, however ``data`` is
    partitioned.  ``stop_after`` ends the run after that round (it
    returns None), which is how a stop is exercised.
    """
    saved = _saved_rounds(spark, state_dir)
    first = 0
    model = start
    if saved:
        last = saved[-1]
        model = load_round(spark, state_dir, last)
        first = last + 1
        if first >= rounds:
            # Every round is saved: count the blocks under the last round's
            # rows (assigned by the model it started from) and final columns.
            from blockweave.operators.assign import block_stats, collect_moments
            before = load_round(spark, state_dir, rounds - 2) if rounds >= 2 else start
            if method == "as_coded":  # its rows are assigned once the columns have moved
                before = before.with_col_clusters(model.col_clusters)
            moments = collect_moments(data, before)
            counts, _ = block_stats(moments, model.col_clusters, model.n_col_clusters)
            return FitResult(model, counts)

    class _Stop(Exception):
        pass

    def on_round(t, models, exact=None):
        save_round(spark, state_dir, t, models[0], exact)
        if stop_after is not None and t >= stop_after:
            raise _Stop()

    try:
        if method == "as_coded":
            exact = load_exact(spark, state_dir, saved[-1], model.prototypes.shape) if saved else None
            return FitResult(*fit_growing_kernel(data, model, rounds, first_round=first, exact=exact,
                                                 on_exact=lambda t, found, digits: on_round(t, [found], digits)))
        return fit_many(data, [model], rounds, UPDATES[method](rounds), on_round=on_round, first_round=first)[0]
    except _Stop:
        return None


def training_resume_after_stop(spark: SparkSession, data_dir: str, model_id: str = "cc_mid",
                               rounds: int = 10, state_dir: str | None = None) -> DataFrame:
    """Resumable topological fit: the model is saved after every round and a rerun resumes."""
    start = read_coclust_model(spark, data_dir, model_id)
    run_dir = state_dir or new_run_dir(spark, "training_resume_after_stop")
    result = fit_resumable(spark, read_matrix(spark, data_dir), start, rounds,
                           os.path.join(run_dir, "state"))
    return write_fit(spark, result, os.path.join(run_dir, "final"))


# ------------------------------------------------------------ seeded starts


def init_column_clusters(spark: SparkSession, data_dir: str, n_col_clusters: int = 8,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded random column partition over the channels table."""
    return draw_columns(read_table(spark, data_dir, "channels"), n_col_clusters, seed)


def init_prototypes(spark: SparkSession, data_dir: str, n_row_clusters: int = 6,
                    n_col_clusters: int = 8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded random block prototypes drawn from sampled clean rows."""
    return draw_prototypes(read_matrix(spark, data_dir), n_row_clusters, n_col_clusters, seed, WIDTH)


def fit_double_kmeans_seeded(spark: SparkSession, data_dir: str, n_row_clusters: int = 6,
                             n_col_clusters: int = 8, seed: int = DEFAULT_SEED,
                             rounds: int = 10) -> DataFrame:
    """Double k-means from a seeded random start."""
    matrix = read_matrix(spark, data_dir)
    start = seeded_start(matrix, n_row_clusters, n_col_clusters, seed, WIDTH)
    result = fit(matrix, start, rounds, "hard")
    return write_fit(spark, result, new_run_dir(spark, "fit_double_kmeans_seeded"))


def fit_topological_seeded(spark: SparkSession, data_dir: str, n_row_clusters: int = 10,
                           n_col_clusters: int = 100, seed: int = DEFAULT_SEED,
                           rounds: int = 10, method: str = "as_coded") -> DataFrame:
    """The 10 x 10 map from a seeded random start (10 row, 100 column clusters).

    ``method='as_coded'`` uses the growing kernel and two-step rounds;
    ``'topological'`` uses the documented kernel and cooling.
    """
    matrix = read_matrix(spark, data_dir)
    start = seeded_start(matrix, n_row_clusters, n_col_clusters, seed, WIDTH)
    result = fit(matrix, start, rounds, method, final_assignment=True)
    return write_fit(spark, result, new_run_dir(spark, "fit_topological_seeded"))


def _errors(spark, data, results):
    from blockweave.operators.assign import collect_moments_many, squared_error
    passes = collect_moments_many(data, [r.model for r in results])
    return [squared_error(m, r.model) for (m, _), r in zip(passes, results)]


def multi_start_best_fit(spark: SparkSession, data_dir: str, seeds=(1, 2, 3, 4, 5, 6, 7, 8),
                         n_row_clusters: int = 6, n_col_clusters: int = 8,
                         rounds: int = 10) -> DataFrame:
    """Double k-means from several seeded starts in lockstep; keep the least squared error.

    All starts share each data pass (every row is assigned under every
    model in the same task), so S starts cost one pass per round, not S.
    Returns the kept model's blocks with its seed and error.
    """
    matrix = read_matrix(spark, data_dir).persist()
    try:
        starts = seeded_starts(matrix, [(n_row_clusters, n_col_clusters, s) for s in seeds], WIDTH)
        results = fit_many(matrix, starts, rounds, UPDATES["hard"](rounds))
        errors = _errors(spark, matrix, results)
    finally:
        matrix.unpersist()
    best = int(np.argmin(errors))
    out_dir = new_run_dir(spark, "multi_start_best_fit")
    write_fit(spark, results[best], out_dir)
    return (final_blocks_frame(spark, results[best])
            .select(F.lit(int(seeds[best])).alias("seed"), F.lit(float(errors[best])).alias("error"),
                    "row_cluster", "col_cluster", "prototype", "n"))


GRID_SCHEMA = T.StructType([
    T.StructField("n_row_clusters", T.IntegerType(), False),
    T.StructField("n_col_clusters", T.IntegerType(), False),
    T.StructField("error", T.DoubleType(), False),
    T.StructField("mean_cell_error", T.DoubleType(), False),
])


def cluster_count_grid_search(spark: SparkSession, data_dir: str, row_counts=(2, 3, 4, 6, 8),
                              col_counts=(2, 4, 8, 12), seed: int = DEFAULT_SEED,
                              rounds: int = 10) -> DataFrame:
    """Final squared error of double k-means for every (Kr, Kc) pair, fitted in lockstep."""
    pairs = [(kr, kc) for kr in row_counts for kc in col_counts]
    matrix = read_matrix(spark, data_dir).persist()
    try:
        starts = seeded_starts(matrix, [(kr, kc, seed) for kr, kc in pairs], WIDTH)
        results = fit_many(matrix, starts, rounds, UPDATES["hard"](rounds))
        errors = _errors(spark, matrix, results)
    finally:
        matrix.unpersist()
    cells = float(results[0].counts.sum()) or 1.0
    rows = [(kr, kc, float(e), float(e) / cells) for (kr, kc), e in zip(pairs, errors)]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def fit_topological_on_grid_from_start(spark: SparkSession, data_dir: str, model_id: str = "map_10x10",
                                       rounds: int = 10, grid_width: int = 10) -> DataFrame:
    """Documented four-step topological fit with column clusters laid on a map ``grid_width`` wide."""
    from blockweave.plans.training import on_grid
    start = read_coclust_model(spark, data_dir, model_id)
    result = fit_many(read_matrix(spark, data_dir), [start], rounds, on_grid(rounds, grid_width))[0]
    return write_fit(spark, result, new_run_dir(spark, "fit_topological_on_grid_from_start"))


def _keyed(rows: DataFrame, *keys: str) -> DataFrame:
    """A row key for seeded draws, fixed by the given columns (repeated rows share it)."""
    return rows.withColumn("row_id", F.xxhash64(*[F.col(k) for k in keys]))


def lineitem_double_kmeans(spark: SparkSession, data_dir: str, n_row_clusters: int = 4,
                           n_col_clusters: int = 2, seed: int = DEFAULT_SEED, rounds: int = 10) -> DataFrame:
    """Double k-means on the standardised line-item matrix from a seeded start."""
    from blockweave.plans.profile_queries import LINEITEM_COLUMNS, lineitem_scaled_matrix
    rows = _keyed(lineitem_scaled_matrix(spark, data_dir), "l_orderkey", "l_linenumber")
    start = seeded_start(rows, n_row_clusters, n_col_clusters, seed, len(LINEITEM_COLUMNS))
    result = fit(rows.select("features"), start, rounds, "hard")
    return write_fit(spark, result, new_run_dir(spark, "lineitem_double_kmeans"))


def events_double_kmeans(spark: SparkSession, data_dir: str, n_row_clusters: int = 4,
                         n_col_clusters: int = 2, seed: int = DEFAULT_SEED, rounds: int = 10) -> DataFrame:
    """Double k-means on the users by event types count matrix from a seeded start."""
    from blockweave.plans.profile_queries import EVENT_TYPES, events_count_matrix
    rows = events_count_matrix(spark, data_dir).withColumnRenamed("user_id", "row_id")
    start = seeded_start(rows, n_row_clusters, n_col_clusters, seed, len(EVENT_TYPES))
    result = fit(rows.select("features"), start, rounds, "hard")
    return write_fit(spark, result, new_run_dir(spark, "events_double_kmeans"))


# ------------------------------------------------------------ neighbourhoods


def compare_neighbourhoods(spark: SparkSession, data: DataFrame, start: CoclusterModel, neighbourhoods: dict,
                           rounds: int = 10, decimals: int = 6) -> DataFrame:
    """Fit ``data`` from ``start`` under each neighbourhood: mean squared error, and clusters in use.

    ``neighbourhoods`` maps names to functions of (block distance, temperature) that give
    log-weights, minus infinity for none.  Prototypes are rounded to ``decimals`` after
    every update, so that equal ones tie exactly.
    """
    def update(kernel):
        return lambda counts, totals, t: np.round(topological_update(counts, totals, documented_temperature(t, rounds), kernel), decimals) + 0.0

    models = [fit_many(data, [start], rounds, update(kernel))[0].model for kernel in neighbourhoods.values()]
    rows = []
    for name, model, (moments, _) in zip(neighbourhoods, models, assignment_pass(data, models), strict=True):
        rows.append((name, squared_error(moments, model) / moments.n_cells, int((moments.n > 0).sum()), len(np.unique(model.col_clusters))))
    return spark.createDataFrame(rows, "neighbourhood string, mean_error double, row_clusters int, col_clusters int")


def neighbourhood_comparison(spark: SparkSession, data_dir: str, model_id: str = "cc_mid") -> DataFrame:
    """How well the wave files are fitted under an exponential, a gaussian and a bubble neighbourhood."""
    rows = wave_csv_parse(spark, data_dir).select("features")
    return compare_neighbourhoods(spark, rows, read_coclust_model(spark, data_dir, model_id), NEIGHBOURHOODS)
