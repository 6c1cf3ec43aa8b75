"""Jobs that apply a stored co-clustering model to the clean matrix.

Each function takes the Spark session and the folder holding the input
tables, and returns a DataFrame.  Stored models live in two tables:
``coclust_models`` (model_id, row_cluster, col_cluster, prototype) and
``column_clusters`` (model_id, channel_id, col_cluster).
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockweave.functions.kernels import coded_temperature, documented_temperature
from blockweave.functions.time import utc_date
from blockweave.functions.vectors import element
from blockweave.operators.vectorized import with_nearest_many
from blockweave.operators.assign import (
    COSTS_SCHEMA,
    best_columns,
    block_stats as block_stats_from_moments,
    collect_moments,
    column_costs as column_costs_from_moments,
    row_cluster_moments as moments_long,
    row_distances as distances_long,
    with_row_cluster,
)
from blockweave.operators.model import CoclusterModel, list_model_ids, load_coclust_model, read_coclust_model
from blockweave.operators.reorder import (
    column_order_frame,
    order_rows as order_rows_by_cluster,
    reorganize_features,
)
from blockweave.operators.update import grid_update, hard_update, topological_update
from blockweave.sources.observations import read_matrix
from blockweave.sources.tables import new_run_dir, read_table

DEFAULT_MODEL = "cc_mid"

BLOCK_SCHEMA = T.StructType([
    T.StructField("row_cluster", T.IntegerType(), False),
    T.StructField("col_cluster", T.IntegerType(), False),
    T.StructField("prototype", T.DoubleType(), False),
    T.StructField("n", T.LongType(), False),
])


def _assigned(spark: SparkSession, data_dir: str, model: CoclusterModel,
              columns=("row_id", "features")) -> DataFrame:
    """``columns`` other than features, with the nearest row cluster and its distance."""
    return with_row_cluster(read_matrix(spark, data_dir, columns), model, keep=[c for c in columns if c != "features"])


def grid_frame(spark: SparkSession, prototypes: np.ndarray, counts: np.ndarray) -> DataFrame:
    """One row per block of a Kr x Kc grid: prototype and cell count."""
    rows = [(r, l, float(prototypes[r, l]), int(round(counts[r, l])))
            for r in range(prototypes.shape[0]) for l in range(prototypes.shape[1])]
    return spark.createDataFrame(rows, BLOCK_SCHEMA)


def row_distances(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Squared distance of every clean row to every row cluster of the model."""
    model = read_coclust_model(spark, data_dir, model_id)
    return distances_long(read_matrix(spark, data_dir), model)


def assign_rows(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Nearest row cluster of every clean row (lowest id on ties) and its distance."""
    model = read_coclust_model(spark, data_dir, model_id)
    return _assigned(spark, data_dir, model).select("row_id", "row_cluster", "dist")


def row_cluster_moments(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Count, sum and sum of squares per (row cluster, channel) under the model's row assignment."""
    model = read_coclust_model(spark, data_dir, model_id)
    return moments_long(read_matrix(spark, data_dir), model)


def block_stats(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Cell count and total of every occupied block under the model's row and column assignment.

    The per-(cluster, channel) moments are summed over the channels of each
    column cluster; the column partition is a broadcast of D rows.
    """
    model = read_coclust_model(spark, data_dir, model_id)
    moments = moments_long(read_matrix(spark, data_dir), model)
    # One row per channel, bounded by MAX_CHANNELS when the model is loaded.
    columns = F.broadcast(model.columns_frame(spark))
    return (moments.join(columns, "channel_id")
            .groupBy("row_cluster", "col_cluster")
            .agg(F.sum("n").alias("n"), F.sum("s").alias("total"))
            .filter(F.col("n") > 0))


def column_costs(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Cost of every (channel, column cluster) pair given the rows' current clusters."""
    model = read_coclust_model(spark, data_dir, model_id)
    moments = collect_moments(read_matrix(spark, data_dir), model)
    cost = column_costs_from_moments(moments, model.prototypes)
    rows = [(j, l, float(cost[j, l])) for j in range(cost.shape[0]) for l in range(cost.shape[1])]
    return spark.createDataFrame(rows, COSTS_SCHEMA)


def assign_columns(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Column cluster of least cost for every channel (lowest id on ties)."""
    model = read_coclust_model(spark, data_dir, model_id)
    moments = collect_moments(read_matrix(spark, data_dir), model)
    cost = column_costs_from_moments(moments, model.prototypes)
    best = best_columns(cost)
    rows = [(j, int(best[j]), float(cost[j, best[j]])) for j in range(cost.shape[0])]
    return spark.createDataFrame(rows, COSTS_SCHEMA)


def _stats(spark, data_dir, model):
    moments = collect_moments(read_matrix(spark, data_dir), model)
    return block_stats_from_moments(moments, model.col_clusters, model.n_col_clusters)


def update_hard(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Block means under the model's assignment; empty blocks take the mean of all cells."""
    model = read_coclust_model(spark, data_dir, model_id)
    counts, totals = _stats(spark, data_dir, model)
    return grid_frame(spark, hard_update(counts, totals), counts)


def update_topological(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                       t: int = 0, rounds: int = 10, t_max: float = 8.0,
                       t_min: float = 0.9) -> DataFrame:
    """Neighbourhood-weighted block means, decaying kernel, documented temperature."""
    model = read_coclust_model(spark, data_dir, model_id)
    counts, totals = _stats(spark, data_dir, model)
    g = topological_update(counts, totals, documented_temperature(t, rounds, t_max, t_min), "decay")
    return grid_frame(spark, g, counts)


def update_topological_as_coded(spark: SparkSession, data_dir: str, model_id: str = "map_10x10",
                                t: int = 0, rounds: int = 10) -> DataFrame:
    """Weighted block means with the growing kernel ``exp(+d/T)`` and ``T = 0.9 ** (t/M)``."""
    model = read_coclust_model(spark, data_dir, model_id)
    counts, totals = _stats(spark, data_dir, model)
    g = topological_update(counts, totals, coded_temperature(t, rounds), "inverse")
    return grid_frame(spark, g, counts)


def update_on_grid(spark: SparkSession, data_dir: str, model_id: str = "map_10x10",
                   temperature: float = 8.0, grid_width: int = 10) -> DataFrame:
    """Weighted block means with column clusters laid on a map ``grid_width`` cells wide."""
    model = read_coclust_model(spark, data_dir, model_id)
    counts, totals = _stats(spark, data_dir, model)
    return grid_frame(spark, grid_update(counts, totals, temperature, grid_width, "decay"), counts)


def one_round_blocks(spark: SparkSession, matrix: DataFrame, model: CoclusterModel) -> DataFrame:
    """Half a double k-means round: rows to clusters, channels to clusters, block means.

    Rows are assigned under the start; channels move to the column cluster of
    least cost; blocks under those rows and the new columns get their mean,
    or the mean of all cells when empty.
    """
    moments = collect_moments(matrix, model)
    w2 = best_columns(column_costs_from_moments(moments, model.prototypes))
    counts, totals = block_stats_from_moments(moments, w2, model.n_col_clusters)
    g = hard_update(counts, totals)
    return (grid_frame(spark, g, counts).select("row_cluster", "col_cluster", "n", "prototype"))


def minimum_slice_one_round(spark: SparkSession, data_dir: str, model_id: str = "cc_small") -> DataFrame:
    """One double k-means round from a stored start: block counts and means."""
    model = read_coclust_model(spark, data_dir, model_id)
    return one_round_blocks(spark, read_matrix(spark, data_dir), model)


def order_rows(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Rows with their cluster and 0-based position in (row_cluster, row_id) order."""
    model = read_coclust_model(spark, data_dir, model_id)
    assigned = _assigned(spark, data_dir, model).select("row_id", "row_cluster")
    return order_rows_by_cluster(assigned, ["row_id"])


def _reorganized(spark, data_dir, model_id, truncate):
    model = read_coclust_model(spark, data_dir, model_id)
    assigned = with_row_cluster(read_matrix(spark, data_dir), model).drop("dist")
    ordered = order_rows_by_cluster(assigned, ["row_id"])
    return model, reorganize_features(ordered, model, truncate=truncate)


def reorganize(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """The clean matrix with rows in block order and columns permuted by cluster (doubles)."""
    model, out = _reorganized(spark, data_dir, model_id, truncate=False)
    order = F.array(*[F.lit(j) for j in model.column_order()])
    return out.select("row_id", "row_cluster", "position", order.alias("col_order"), "features")


def reorganize_truncated(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """As ``reorganize``, with every value truncated toward zero to an int."""
    _, out = _reorganized(spark, data_dir, model_id, truncate=True)
    return out.select("row_id", "row_cluster", "position", "features")


def apply_saved_model_reorganize(spark: SparkSession, data_dir: str,
                                 model_id: str = DEFAULT_MODEL, out_dir: str | None = None) -> DataFrame:
    """Score the clean matrix with a stored model and write it reordered.

    Writes the reordered rows partitioned by row cluster and the column order
    table; returns the rows as written.
    """
    model = read_coclust_model(spark, data_dir, model_id)
    assigned = with_row_cluster(read_matrix(spark, data_dir), model)
    ordered = reorganize_features(order_rows_by_cluster(assigned, ["row_id"]), model)
    out_dir = out_dir or new_run_dir(spark, "apply_saved_model_reorganize")
    rows_path = os.path.join(out_dir, "rows")
    (ordered.select("row_id", "row_cluster", "dist", "position", "features")
     .write.mode("overwrite").partitionBy("row_cluster").parquet(rows_path))
    column_order_frame(spark, model).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(out_dir, "column_order"))
    return (spark.read.parquet(rows_path)
            .select("row_id", F.col("row_cluster").cast("int"), "dist", "position", "features"))


# ---------------------------------------------------------------- reports


def cluster_label_contingency(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Rows per (row cluster, known class); a null class is its own group."""
    model = read_coclust_model(spark, data_dir, model_id)
    return (_assigned(spark, data_dir, model, ("row_id", "features", "label"))
            .groupBy("row_cluster", "label").agg(F.count(F.lit(1)).alias("n")))


def cluster_purity_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purity of every stored model's row clusters against the known classes.

    All models are scored in one pass over the matrix: each row is assigned
    under every model and the (model, cluster, label) counts are aggregated.
    """
    models_df = read_table(spark, data_dir, "coclust_models")
    columns_df = read_table(spark, data_dir, "column_clusters")
    ids = list_model_ids(models_df)
    rows = read_matrix(spark, data_dir, ("row_id", "features", "label")).filter(F.col("label").isNotNull())
    specs = [(load_coclust_model(models_df, columns_df, m).centers(), f"_z{i}", f"_d{i}")
             for i, m in enumerate(ids)]
    scored = with_nearest_many(rows.select("features", "label"), specs, keep=["label"])
    picks = [F.struct(F.lit(m).alias("model_id"), F.col(f"_z{i}").alias("row_cluster"))
             for i, m in enumerate(ids)]
    counts = (scored.select("label", F.explode(F.array(*picks)).alias("_p"))
              .groupBy("_p.model_id", "_p.row_cluster", "label").agg(F.count(F.lit(1)).alias("n")))
    per_cluster = counts.groupBy("model_id", "row_cluster").agg(F.max("n").alias("top"),
                                                                 F.sum("n").alias("n"))
    return (per_cluster.groupBy("model_id")
            .agg(F.sum("n").alias("n_rows"), F.sum("top").alias("_top"),
                 F.count(F.lit(1)).cast("int").alias("n_used_clusters"))
            .select("model_id", "n_rows", (F.col("_top") / F.col("n_rows")).alias("purity"),
                    "n_used_clusters"))


def quantization_error_by_instrument(spark: SparkSession, data_dir: str,
                                     model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Rows, mean and largest distance to the assigned cluster, per instrument.

    Partial aggregation per task keeps a hot instrument from landing in one
    task; the instruments table is joined after aggregation.
    """
    model = read_coclust_model(spark, data_dir, model_id)
    per = (_assigned(spark, data_dir, model, ("row_id", "instrument_id", "features"))
           .groupBy("instrument_id")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("dist").alias("mean_dist"),
                F.max("dist").alias("max_dist")))
    inst = read_table(spark, data_dir, "instruments").select(
        "instrument_id", "site", F.lit(True).alias("known"))
    return (per.join(inst, "instrument_id", "left")
            .select("instrument_id", "n_rows", "mean_dist", "max_dist",
                    F.coalesce("known", F.lit(False)).alias("known"), "site"))


def row_cluster_share_by_day(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Daily share of rows in each row cluster (UTC date of recorded_at)."""
    model = read_coclust_model(spark, data_dir, model_id)
    counts = (_assigned(spark, data_dir, model, ("row_id", "recorded_at", "features"))
              .withColumn("day", utc_date("recorded_at"))
              .groupBy("day", "row_cluster").agg(F.count(F.lit(1)).alias("n")))
    per_day = counts.groupBy("day").agg(F.sum("n").alias("_day_n"))
    return (counts.join(per_day, "day")
            .select("day", "row_cluster", "n", (F.col("n") / F.col("_day_n")).alias("share")))


def top_outlier_rows(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                     k: int = 20) -> DataFrame:
    """The ``k`` rows farthest from their cluster (a top-k: each task keeps k candidates)."""
    model = read_coclust_model(spark, data_dir, model_id)
    top = (_assigned(spark, data_dir, model, ("row_id", "instrument_id", "features"))
           .select("row_id", "instrument_id", "row_cluster", "dist")
           .orderBy(F.col("dist").desc(), F.col("row_id").asc())
           .limit(k))
    w = Window.orderBy(F.col("dist").desc(), F.col("row_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "row_id", "instrument_id",
                      "row_cluster", "dist")


def cluster_exemplars(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL,
                      k: int = 3) -> DataFrame:
    """The ``k`` rows closest to each row cluster.

    A rank filter over a per-cluster window; Spark applies the limit inside
    each task before the shuffle, so a large cluster ships only k rows per task.
    """
    model = read_coclust_model(spark, data_dir, model_id)
    w = Window.partitionBy("row_cluster").orderBy(F.col("dist").asc(), F.col("row_id").asc())
    return (_assigned(spark, data_dir, model)
            .select("row_id", "row_cluster", "dist")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("row_cluster", "rank", "row_id", "dist"))


def column_cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel names of every column cluster of every stored model."""
    cc = read_table(spark, data_dir, "column_clusters")
    ch = read_table(spark, data_dir, "channels").select("channel_id", "channel_name")
    joined = cc.join(ch, "channel_id")
    return (joined.groupBy("model_id", "col_cluster")
            .agg(F.count(F.lit(1)).cast("int").alias("n_channels"),
                 F.array_sort(F.collect_list(F.struct("channel_id", "channel_name"))).alias("_m"))
            .select("model_id", "col_cluster", "n_channels",
                    F.col("_m.channel_name").alias("channel_names")))


def row_cluster_centroids(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per-channel mean vector of each occupied row cluster.

    From the per-(cluster, channel) moments of one pass; each cluster gathers
    its D channel means, a bounded list.
    """
    model = read_coclust_model(spark, data_dir, model_id)
    moments = moments_long(read_matrix(spark, data_dir), model)
    means = F.array_sort(F.collect_list(F.struct("channel_id", (F.col("s") / F.col("n")).alias("m"))))
    return (moments.groupBy("row_cluster")
            .agg(F.max("n").alias("n"), means.alias("_m"))
            .select("row_cluster", "n", F.col("_m.m").alias("centroid")))


def model_agreement(spark: SparkSession, data_dir: str, model_a: str = "cc_small",
                    model_b: str = "cc_mid") -> DataFrame:
    """Rows per (cluster under model a, cluster under model b), from one pass."""
    a = read_coclust_model(spark, data_dir, model_a)
    b = read_coclust_model(spark, data_dir, model_b)
    rows = with_nearest_many(read_matrix(spark, data_dir).select("features"),
                             [(a.centers(), "cluster_a", "_da"), (b.centers(), "cluster_b", "_db")])
    return rows.groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("n"))


def row_cluster_sizes_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per row cluster under every stored model, empty clusters included, from one pass."""
    models_df = read_table(spark, data_dir, "coclust_models")
    columns_df = read_table(spark, data_dir, "column_clusters")
    ids = list_model_ids(models_df)
    models = [load_coclust_model(models_df, columns_df, m) for m in ids]
    specs = [(m.centers(), f"_z{i}", f"_d{i}") for i, m in enumerate(models)]
    scored = with_nearest_many(read_matrix(spark, data_dir).select("features"), specs)
    picks = [F.struct(F.lit(m).alias("model_id"), F.col(f"_z{i}").alias("row_cluster"))
             for i, m in enumerate(ids)]
    counts = (scored.select(F.explode(F.array(*picks)).alias("_p"))
              .groupBy("_p.model_id", "_p.row_cluster").agg(F.count(F.lit(1)).alias("n")))
    grid = spark.createDataFrame([(m, r) for m, model in zip(ids, models) for r in range(model.n_row_clusters)],
                                 "model_id string, row_cluster int")
    return (grid.join(counts, ["model_id", "row_cluster"], "left")
            .select("model_id", "row_cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def band_block_means(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Mean value per (row cluster, channel band) under the model's row assignment.

    From the per-(cluster, channel) moments (one pass) and the channels table;
    both sides are small, so Spark picks the join itself.
    """
    model = read_coclust_model(spark, data_dir, model_id)
    moments = moments_long(read_matrix(spark, data_dir), model)
    bands = read_table(spark, data_dir, "channels").select("channel_id", "band")
    return (moments.join(bands, "channel_id")
            .groupBy("row_cluster", "band")
            .agg(F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("mean")))


def instrument_cluster_mix(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Share of each instrument's clean rows in every row cluster (partial aggregation per task)."""
    model = read_coclust_model(spark, data_dir, model_id)
    counts = (_assigned(spark, data_dir, model, ("row_id", "instrument_id", "features"))
              .groupBy("instrument_id", "row_cluster").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("instrument_id").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "instrument_id")
            .select("instrument_id", "row_cluster", "n", (F.col("n") / F.col("_total")).alias("share")))
