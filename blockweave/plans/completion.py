"""Completing readings that have gaps, so that they can be used like whole ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.functions.vectors import INF
from blockweave.operators.model import CoclusterModel, read_coclust_model
from blockweave.operators.vectorized import with_gaps_filled
from blockweave.sources.observations import latest_versions
from blockweave.sources.tables import new_run_dir, read_table


def completed_readings(observations: DataFrame, model: CoclusterModel) -> DataFrame:
    """obs_id, row_cluster, features and n_filled for every current reading with a usable value.

    A reading joins the row cluster nearest to it by its usable values, and each gap takes
    the prototype of its block.  Readings of another width or without any usable value are
    left out.
    """
    latest = latest_versions(observations.select("obs_id", "ingested_at", "features"))
    usable = F.exists("features", lambda x: x.isNotNull() & (F.abs(x) < F.lit(INF)))
    rows = latest.where((F.size("features") == model.width) & usable)
    return with_gaps_filled(rows, model.centers(), keep=["obs_id"])


def complete_missing_values(spark: SparkSession, data_dir: str, model_id: str = "cc_mid") -> DataFrame:
    """Fill the gaps of all current observations from a stored model; writes and returns the matrix table."""
    path = os.path.join(new_run_dir(spark, "complete_missing_values"), "matrix")
    model = read_coclust_model(spark, data_dir, model_id)
    completed_readings(read_table(spark, data_dir, "observations"), model).write.parquet(path)
    return spark.read.parquet(path)
