"""The observations table: wide readings, one per row, with repeats and corrections.

Every co-clustering query works on the *clean matrix*: for each ``obs_id`` the
version with the greatest ``ingested_at`` (a correction replaces the reading it
corrects; exact repeats are identical), kept only when its ``features`` hold
exactly the expected number of non-null finite values.  Bad latest versions are
quarantined with a reason; an older good version is never used instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockweave.functions.vectors import INF, all_finite
from blockweave.sources.tables import new_run_dir, read_table

WIDTH = 40  # channels per reading, positions 0-39


def latest_versions(observations: DataFrame, key: str = "obs_id",
                    version: str = "ingested_at") -> DataFrame:
    """The row with the greatest ``version`` per ``key``.

    A window over ``key`` ordered by ``version``: one hash shuffle on the key
    (keys are near-unique, so no key is hot) and a sort inside each task.
    Versions that share the greatest ``version`` are identical, so which of
    them survives does not matter.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (observations
            .withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def version_history(observations: DataFrame, key: str = "obs_id", version: str = "ingested_at") -> DataFrame:
    """All versions with ``until``, the time from which a later one replaces them (null: never).

    From this one table ``as_of`` gives the versions that counted at any moment, so going
    through many moments costs one shuffle.
    """
    following = F.lead(version).over(Window.partitionBy(key).orderBy(version))
    return observations.withColumn("until", following)


def as_of(history: DataFrame, moment, version: str = "ingested_at") -> DataFrame:
    """Of each reading delivered before ``moment``, the version that was current just before it.

    Copies of a version replace each other at once, so only one of them ever counts.
    """
    return history.where((F.col(version) < moment) & (F.col("until").isNull() | (F.col("until") >= moment)))


def quarantine_reason(features: str = "features", width: int = WIDTH):
    """Why a features list cannot enter the matrix, or null when it can."""
    f = F.col(features)
    has_null = F.exists(f, lambda x: x.isNull())
    has_nan = F.exists(f, lambda x: F.isnan(x))
    has_inf = F.exists(f, lambda x: F.abs(x) == F.lit(INF))
    return (F.when(f.isNull(), F.lit("null list"))
            .when(F.size(f) != width, F.lit("wrong length"))
            .when(has_null, F.lit("null element"))
            .when(has_nan | has_inf, F.lit("NaN or infinite value")))


def clean_matrix(observations: DataFrame, width: int = WIDTH) -> DataFrame:
    """The clean matrix: ``row_id`` = obs_id, plus the reading's other columns."""
    latest = latest_versions(observations.drop("note"))
    return (latest
            .filter(all_finite("features", width))
            .select(F.col("obs_id").alias("row_id"), "instrument_id", "recorded_at",
                    "ingested_at", "features", "label"))


def matrix_rows(observations: DataFrame, width: int = WIDTH) -> DataFrame:
    """Only ``row_id`` and ``features`` of the clean matrix (what training needs)."""
    latest = latest_versions(observations.select("obs_id", "ingested_at", "features"))
    return (latest.filter(all_finite("features", width))
            .select(F.col("obs_id").alias("row_id"), "features"))


def read_matrix(spark: SparkSession, data_dir: str, with_columns=("row_id", "features")) -> DataFrame:
    """The clean matrix of ``<data_dir>/observations``, with the requested columns."""
    obs = read_table(spark, data_dir, "observations")
    if tuple(with_columns) == ("row_id", "features"):
        return matrix_rows(obs)
    return clean_matrix(obs).select(*with_columns)


def quarantined_latest(observations: DataFrame, width: int = WIDTH) -> DataFrame:
    """Latest versions that fail the matrix check, with the reason."""
    latest = latest_versions(observations)
    return (latest.withColumn("reason", quarantine_reason("features", width))
            .filter(F.col("reason").isNotNull()))


def load_clean_observations(spark: SparkSession, observations: DataFrame,
                            out_dir: str, width: int = WIDTH) -> DataFrame:
    """Write the clean matrix and the quarantine table under ``out_dir``; return the matrix.

    The latest versions are computed once and persisted, then split into the
    two tables, so the dedupe shuffle runs a single time.
    """
    latest = (latest_versions(observations)
              .withColumn("reason", quarantine_reason("features", width))
              .persist())
    try:
        good = latest.filter(F.col("reason").isNull()).select(
            F.col("obs_id").alias("row_id"), "instrument_id", "recorded_at",
            "ingested_at", "features", "label")
        bad = latest.filter(F.col("reason").isNotNull())
        matrix_path = os.path.join(out_dir, "clean_matrix")
        good.write.mode("overwrite").parquet(matrix_path)
        bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    finally:
        latest.unpersist()
    return spark.read.parquet(matrix_path)


def observations_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated current matrix of the observations, written with its quarantine."""
    obs = read_table(spark, data_dir, "observations")
    return load_clean_observations(spark, obs, new_run_dir(spark, "observations_clean_load"))
