"""Vector-prototype clustering with stored self-organising-map codebooks.

A codebook (model_id, cluster, grid_row, grid_col, center) holds one full
vector prototype per map cell.  Rows are assigned to the nearest center
(squared Euclidean, lowest cluster on equal distances).  Codebooks are
model-sized; they are collected with a size check and shipped with the tasks.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockweave.functions.kernels import DEFAULT_T_MAX, DEFAULT_T_MIN, documented_temperature, kernel_weights
from blockweave.operators.vectorized import with_distances, with_nearest, with_nearest_many
from blockweave.plans.growing_kernel import GRID_BITS, channel_exponents, exact_sums
from blockweave.sources.observations import read_matrix
from blockweave.sources.tables import new_run_dir, read_table
from blockweave.sources.wave_csv import wave_csv_parse

MAX_CODEBOOK = 100_000


@dataclass(frozen=True)
class Codebook:
    clusters: np.ndarray   # ids, ascending
    grid_rows: np.ndarray
    grid_cols: np.ndarray
    centers: np.ndarray    # K x D

    @property
    def size(self) -> int:
        return int(self.clusters.shape[0])

    def frame(self, spark: SparkSession, model_id: str) -> DataFrame:
        rows = [(model_id, int(c), int(r), int(g), [float(v) for v in ctr])
                for c, r, g, ctr in zip(self.clusters, self.grid_rows, self.grid_cols, self.centers)]
        return spark.createDataFrame(
            rows, "model_id string, cluster int, grid_row int, grid_col int, center array<double>")


def load_codebook(codebook: DataFrame, model_id: str) -> Codebook:
    """Collect one stored codebook, ordered by cluster id, after checking its size."""
    rows = (codebook.filter(F.col("model_id") == model_id)
            .select("cluster", "grid_row", "grid_col", "center")
            .limit(MAX_CODEBOOK + 1).collect())
    if len(rows) > MAX_CODEBOOK:
        raise ValueError(f"codebook {model_id!r} has more than {MAX_CODEBOOK} prototypes")
    if not rows:
        raise ValueError(f"codebook {model_id!r} is empty")
    rows.sort(key=lambda r: r["cluster"])
    widths = {len(r["center"]) for r in rows}
    if len(widths) != 1:
        raise ValueError(f"codebook {model_id!r} mixes prototype widths {sorted(widths)}")
    return Codebook(np.array([r["cluster"] for r in rows]), np.array([r["grid_row"] for r in rows]),
                    np.array([r["grid_col"] for r in rows]),
                    np.array([r["center"] for r in rows], dtype=float))


def read_codebook(spark: SparkSession, data_dir: str, model_id: str) -> Codebook:
    return load_codebook(read_table(spark, data_dir, "codebook"), model_id)


def assign_to_codebook(df: DataFrame, book: Codebook, features: str = "features",
                       cluster: str = "cluster", dist: str = "dist", keep=None) -> DataFrame:
    """Nearest prototype of every row; equal distances go to the lowest cluster id. ``keep`` names the columns kept (default: all)."""
    return with_nearest(df, book.centers, features, cluster, dist, ids=book.clusters.tolist(), keep=keep)


def _grid_frame(spark: SparkSession, book: Codebook) -> DataFrame:
    rows = [(int(c), int(r), int(g)) for c, r, g in zip(book.clusters, book.grid_rows, book.grid_cols)]
    return spark.createDataFrame(rows, "cluster int, grid_row int, grid_col int")


def assign_nearest(spark: SparkSession, data_dir: str, model_id: str = "som_a") -> DataFrame:
    """Nearest map cell of every clean row, with its distance and map coordinates."""
    book = read_codebook(spark, data_dir, model_id)
    assigned = assign_to_codebook(read_matrix(spark, data_dir), book, keep=["row_id"])
    # The grid has one row per prototype, bounded by MAX_CODEBOOK when loaded.
    return (assigned.join(F.broadcast(_grid_frame(spark, book)), "cluster")
            .select("row_id", "cluster", "dist", "grid_row", "grid_col"))


def codebook_hit_map(spark: SparkSession, data_dir: str, model_id: str = "som_a") -> DataFrame:
    """Rows and mean distance per map cell, empty cells included."""
    book = read_codebook(spark, data_dir, model_id)
    hits = (assign_to_codebook(read_matrix(spark, data_dir), book, keep=[])
            .groupBy("cluster").agg(F.count(F.lit(1)).alias("hits"), F.avg("dist").alias("mean_dist")))
    return (_grid_frame(spark, book).join(hits, "cluster", "left")
            .select("cluster", "grid_row", "grid_col",
                    F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"), "mean_dist"))


def codebook_version_reassignment(spark: SparkSession, data_dir: str, old_model: str = "som_a",
                                  new_model: str = "som_b") -> DataFrame:
    """Rows per (cell under the old codebook, cell under the new one), from one pass."""
    a = read_codebook(spark, data_dir, old_model)
    b = read_codebook(spark, data_dir, new_model)
    both = with_nearest_many(read_matrix(spark, data_dir).select("features"),
                             [(a.centers, "_pa", "_da"), (b.centers, "_pb", "_db")])
    ids_a = F.array(*[F.lit(int(c)) for c in a.clusters])
    ids_b = F.array(*[F.lit(int(c)) for c in b.clusters])
    return (both.select(F.element_at(ids_a, F.col("_pa") + 1).alias("cluster_a"),
                        F.element_at(ids_b, F.col("_pb") + 1).alias("cluster_b"))
            .groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("n")))


def nearest_prototype_classifier(spark: SparkSession, data_dir: str, model_id: str = "som_a") -> DataFrame:
    """Each map cell takes the majority class of its labelled rows; every row gets its cell's class.

    The cell-to-class table has at most one row per cell, so it is broadcast.
    """
    book = read_codebook(spark, data_dir, model_id)
    rows = assign_to_codebook(read_matrix(spark, data_dir, ("row_id", "features", "label")), book, keep=["row_id", "label"])
    rows = rows.select("row_id", "cluster", "label")
    votes = (rows.filter(F.col("label").isNotNull())
             .groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n")))
    classes = (votes.groupBy("cluster")
               .agg(F.max(F.struct(F.col("n"), (-F.col("label")).alias("neg"))).alias("best"))
               .select("cluster", (-F.col("best.neg")).alias("predicted_label")))
    return (rows.join(F.broadcast(classes), "cluster", "left")
            .select("row_id", "cluster", "label", "predicted_label",
                    (F.col("predicted_label") == F.col("label")).alias("correct")))


def prototype_shift(spark: SparkSession, data_dir: str, old_model: str = "som_a",
                    new_model: str = "som_b") -> DataFrame:
    """Squared distance each prototype moved between two codebook versions."""
    cb = read_table(spark, data_dir, "codebook")
    old = cb.filter(F.col("model_id") == old_model).select("cluster", F.col("center").alias("a"))
    new = cb.filter(F.col("model_id") == new_model).select("cluster", F.col("center").alias("b"))
    diff = F.aggregate(F.zip_with("a", "b", lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, v: acc + v)
    return old.join(new, "cluster").select("cluster", diff.alias("shift"))


def prototype_distances(spark: SparkSession, data_dir: str, model_id: str = "som_a") -> DataFrame:
    """Squared distance between every pair of prototypes a < b of one codebook.

    The codebook is model-sized: each prototype row is compared with all
    centers by the same batch kernel that assigns data rows.
    """
    book = read_codebook(spark, data_dir, model_id)
    table = (read_table(spark, data_dir, "codebook").filter(F.col("model_id") == model_id)
             .select(F.col("cluster").alias("a"), F.col("center").alias("features")))
    ids = F.array(*[F.lit(int(c)) for c in book.clusters])
    d = with_distances(table, book.centers, "features", "_d")
    return (d.select("a", F.posexplode("_d").alias("_pos", "dist"))
            .select("a", F.element_at(ids, F.col("_pos") + 1).alias("b"), "dist")
            .filter(F.col("a") < F.col("b")))


def som_neighbour_distances(spark: SparkSession, data_dir: str, model_id: str = "som_a") -> DataFrame:
    """U-matrix: mean squared distance from each cell's prototype to its direct map neighbours.

    Neighbours are found by an equi-join on generated neighbour coordinates
    (four per cell), not by comparing all pairs.
    """
    cb = (read_table(spark, data_dir, "codebook").filter(F.col("model_id") == model_id)
          .select("cluster", "grid_row", "grid_col", "center"))
    steps = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                      for dr, dc in ((1, 0), (-1, 0), (0, 1), (0, -1))])
    wanted = (cb.select("cluster", "grid_row", "grid_col", "center", F.explode(steps).alias("st"))
              .select("cluster", F.col("center").alias("a"),
                      (F.col("grid_row") + F.col("st.dr")).alias("grid_row"),
                      (F.col("grid_col") + F.col("st.dc")).alias("grid_col")))
    other = cb.select("grid_row", "grid_col", F.col("center").alias("b"))
    diff = F.aggregate(F.zip_with("a", "b", lambda x, y: (x - y) * (x - y)), F.lit(0.0),
                       lambda acc, v: acc + v)
    pairs = wanted.join(other, ["grid_row", "grid_col"]).select("cluster", diff.alias("d"))
    per = pairs.groupBy("cluster").agg(F.count(F.lit(1)).cast("int").alias("neighbours"),
                                       F.avg("d").alias("mean_neighbour_dist"))
    return (cb.select("cluster").join(per, "cluster", "left")
            .select("cluster", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
                    "mean_neighbour_dist"))


# ------------------------------------------------------------ refinement


HISTORY_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType(), False),
    T.StructField("convergence", T.DoubleType(), False),
    T.StructField("seconds", T.DoubleType(), False),
])


def mean_step(data: DataFrame, centers: np.ndarray, features: str = "features",
              t: int = 0, rounds: int = 1) -> np.ndarray:
    """One nearest-prototype round: every center becomes the mean of its rows (kept when it has none)."""
    from blockweave.operators.assign import collect_moments_many
    from blockweave.operators.model import CoclusterModel
    # A codebook is a co-clustering whose every channel is its own column cluster.
    as_model = CoclusterModel(centers, np.arange(centers.shape[1]))
    ((moments, _),) = collect_moments_many(data, [as_model], features)
    sums, counts = moments.s, moments.n
    new = centers.copy()
    has = counts > 0
    new[has] = sums[has] / counts[has, None]
    return new


def map_step(grid_rows: np.ndarray, grid_cols: np.ndarray, t_max: float = DEFAULT_T_MAX,
             t_min: float = DEFAULT_T_MIN, decimals: int = 6):
    """A round of batch map training, as ``step`` for ``refine_codebook``.

    Each center becomes the mean of all rows, weighed by ``exp(-d / T)`` with the map
    distance d (steps along rows and columns) from the row's nearest center.  T falls
    from ``t_max`` towards ``t_min`` over the rounds.  Rows are summed exactly and the
    centers rounded to ``decimals``, so partitioning never changes the result.
    """
    distance = np.abs(np.subtract.outer(grid_rows, grid_rows)) + np.abs(np.subtract.outer(grid_cols, grid_cols))
    exponents = None

    def step(data, centers, features, t, rounds):
        nonlocal exponents
        if exponents is None:
            exponents = channel_exponents(data, centers.shape[1], features)
        n, sums = exact_sums(data, centers, exponents, features)
        counts = np.array(n, dtype=float)
        totals = np.ldexp(np.array(sums, dtype=float), exponents - GRID_BITS)
        h = kernel_weights(distance.astype(float), counts > 0, documented_temperature(t, rounds, t_max, t_min), "decay")
        means = np.einsum("ab,bj->aj", h, totals) / np.einsum("ab,b->a", h, counts)[:, None]
        return np.round(means, decimals) + 0.0  # no negative zeros

    return step


def refine_codebook(data: DataFrame, book: Codebook, max_iter: int = 100, tol: float | None = 0.001,
                    features: str = "features", step=mean_step):
    """Nearest-prototype rounds until the mean squared prototype shift falls to ``tol``.

    Each round is one pass: rows are assigned and per-cluster sums are
    reduced inside the tasks; the new centers are the means (a center
    without rows keeps its value); ``step(data, centers, features, t, max_iter)``
    can replace that round, where ``t`` counts the rounds from 0.  ``convergence`` is the summed squared
    shift divided by the number of rows.  Rounds run while the previous
    convergence (1.0 before the first) exceeds ``tol`` and fewer than
    ``max_iter`` have run; without ``tol`` all of them run.
    """
    import time
    data = data.select(features).persist()
    try:
        n_rows = data.count()
        # Partition count of the materialised cache (metadata only, no job).
        if n_rows == 0:
            raise ValueError("no rows to refine the codebook with")
        centers = book.centers.copy()
        history = []
        convergence = 1.0
        it = 0
        while (tol is None or convergence > tol) and it < max_iter:
            started = time.time()
            new = step(data, centers, features, it, max_iter)
            convergence = float(((new - centers) ** 2).sum()) / n_rows
            centers = new
            it += 1
            history.append((it, convergence, time.time() - started))
        return Codebook(book.clusters, book.grid_rows, book.grid_cols, centers), history
    finally:
        data.unpersist()


def fit_until_converged(spark: SparkSession, data_dir: str, model_id: str = "som_a",
                        max_iter: int = 100, tol: float = 0.001) -> DataFrame:
    """Refine a stored codebook to convergence; writes the final codebook and the history."""
    book = read_codebook(spark, data_dir, model_id)
    final, history = refine_codebook(read_matrix(spark, data_dir), book, max_iter, tol)
    out = new_run_dir(spark, "fit_until_converged")
    final.frame(spark, model_id).coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "codebook"))
    path = os.path.join(out, "history")
    spark.createDataFrame(history, HISTORY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("iteration", "convergence")


def wave_codebook_map_fit(spark: SparkSession, data_dir: str, start: str = "som_a", rounds: int = 10) -> DataFrame:
    """Train a self-organising map on the wave files from a stored codebook; rows per final map cell.

    Writes the parsed lines with their quarantine, and the trained codebook as model ``wave_map``.
    """
    out = new_run_dir(spark, "wave_codebook_map_fit")
    rows = wave_csv_parse(spark, data_dir, os.path.join(out, "parsed")).select("features")
    book = read_codebook(spark, data_dir, start)
    trained, _ = refine_codebook(rows, book, rounds, None, step=map_step(book.grid_rows, book.grid_cols))
    path = os.path.join(out, "codebook")
    trained.frame(spark, "wave_map").coalesce(1).write.parquet(path)
    hits = assign_to_codebook(rows, trained, keep=[]).groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return (spark.read.parquet(path).join(hits, "cluster", "left")
            .select("cluster", "grid_row", "grid_col", "center", F.coalesce("n", F.lit(0)).alias("n")))


def codebook_drift_by_day(spark: SparkSession, data_dir: str, model_id: str = "som_a") -> DataFrame:
    """Per UTC day of reading: rows, mean and largest distance to the nearest map cell.

    A rising mean distance says the readings drift away from what the stored
    map learned; the aggregate is partial in every task.
    """
    from blockweave.functions.time import utc_date
    book = read_codebook(spark, data_dir, model_id)
    rows = assign_to_codebook(read_matrix(spark, data_dir, ("row_id", "recorded_at", "features")), book, keep=["row_id", "recorded_at"])
    return (rows.withColumn("day", utc_date("recorded_at"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.avg("dist").alias("mean_dist"),
                                F.max("dist").alias("max_dist")))
