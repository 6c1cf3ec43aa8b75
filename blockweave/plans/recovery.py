"""Scoring how well a fitted co-clustering recovers known row and column blocks.

Agreement between a known and a found partition is the adjusted Rand index,
computed from their contingency table (an aggregate over the rows, so it
scales with the data; the table itself has at most ``K_true * K_found``
cells).  Labels are compared up to renaming: 1 means the same partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.operators.assign import collect_moments_many, squared_error, with_row_cluster
from blockweave.operators.init import seeded_starts
from blockweave.plans.training import UPDATES, fit_many


def _pairs(c):
    return c * (c - F.lit(1)) / F.lit(2.0)


def adjusted_rand_index(df: DataFrame, truth: str, found: str) -> DataFrame:
    """One row: adjusted Rand index of two label columns of ``df``, and the partition sizes."""
    cells = df.groupBy(truth, found).agg(F.count(F.lit(1)).cast("double").alias("c"))
    a = cells.groupBy(truth).agg(F.sum("c").alias("c")).select(F.lit("a").alias("k"), "c")
    b = cells.groupBy(found).agg(F.sum("c").alias("c")).select(F.lit("b").alias("k"), "c")
    parts = cells.select(F.lit("i").alias("k"), "c").unionByName(a).unionByName(b)
    k = F.col("k")
    joined = parts.agg(
        F.sum(F.when(k == "i", _pairs(F.col("c")))).alias("index"),
        F.sum(F.when(k == "i", F.col("c"))).alias("n"),
        F.sum(F.when(k == "a", _pairs(F.col("c")))).alias("sa"),
        F.count(F.when(k == "a", 1)).alias("n_true"),
        F.sum(F.when(k == "b", _pairs(F.col("c")))).alias("sb"),
        F.count(F.when(k == "b", 1)).alias("n_found"))
    expected = F.col("sa") * F.col("sb") / _pairs(F.col("n"))
    top = (F.col("sa") + F.col("sb")) / F.lit(2.0)
    ari = F.when(top == expected, F.lit(1.0)).otherwise((F.col("index") - expected) / (top - expected))
    return joined.select(F.col("n_true").cast("int"), F.col("n_found").cast("int"),
                         ari.alias("adjusted_rand_index"))


RESULT_SCHEMA = "axis string, n_true int, n_found int, adjusted_rand_index double"


def block_recovery(spark: SparkSession, matrix: DataFrame, true_col_clusters, n_row_clusters: int,
                   n_col_clusters: int, seeds=(1, 2, 3, 4), rounds: int = 10,
                   truth: str = "true_row_cluster") -> DataFrame:
    """Fit double k-means from several seeded starts, keep the least error, score both axes.

    ``matrix`` has ``row_id``, ``features`` and the known row cluster;
    ``true_col_clusters[j]`` is the known cluster of channel j.
    """
    width = len(true_col_clusters)
    matrix = matrix.persist()
    try:
        starts = seeded_starts(matrix, [(n_row_clusters, n_col_clusters, s) for s in seeds], width)
        results = fit_many(matrix.select("features"), starts, rounds, UPDATES["hard"](rounds))
        passes = collect_moments_many(matrix, [r.model for r in results])
        errors = [squared_error(m, r.model) for (m, _), r in zip(passes, results)]
    finally:
        matrix.unpersist()
    best = results[int(np.argmin(errors))].model
    rows = adjusted_rand_index(with_row_cluster(matrix.select("features", truth), best),
                               truth, "row_cluster").select(F.lit("rows").alias("axis"), "*")
    cols = spark.createDataFrame([(int(t), int(f)) for t, f in zip(true_col_clusters, best.col_clusters)],
                                 "true_col int, found_col int")
    cols = adjusted_rand_index(cols, "true_col", "found_col").select(F.lit("columns").alias("axis"), "*")
    return (rows.unionByName(cols)
            .withColumn("error", F.lit(float(min(errors)))))
