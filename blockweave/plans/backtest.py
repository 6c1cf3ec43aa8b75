"""Retraining a model week by week on past data only, to see whether retraining pays.

Each week's model learns from the readings as they stood when the week began, without
later deliveries and corrections, and is tested on the readings taken in that week.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.functions.time import utc_week_start
from blockweave.functions.vectors import all_finite
from blockweave.operators.model import CoclusterModel, read_coclust_model
from blockweave.operators.reorder import exact_medians
from blockweave.operators.vectorized import with_nearest_many
from blockweave.plans.training import fit
from blockweave.sources.observations import as_of, version_history
from blockweave.sources.tables import new_run_dir, read_table


def weekly_backtest(observations: DataFrame, stored: CoclusterModel, rounds: int, out_dir: str) -> DataFrame:
    """week_start, n_trained, n_scored, median_dist and median_dist_stored for every week that can be tested.

    A week can be tested if clean readings were taken in it and others had been delivered
    before it.  Training goes on from the model of the week before.  ``out_dir`` is a new
    folder; it gets the readings' history, each week's model and the distances.
    """
    spark = observations.sparkSession
    path = lambda *names: os.path.join(out_dir, *names)
    history = version_history(observations.select("obs_id", "recorded_at", "ingested_at", "features"))
    # a bad version still replaces the one before it, so bad ones go only now
    history.where(all_finite("features", stored.width)).write.parquet(path("history"))
    history = spark.read.parquet(path("history"))
    current = history.where("until IS NULL").withColumn("week", F.unix_micros(utc_week_start("recorded_at")))

    model, tested = stored, []
    # one row per week of the data
    for week, in current.select("week").where("week IS NOT NULL").distinct().orderBy("week").collect():
        known = as_of(history, F.timestamp_micros(F.lit(week)))
        n_trained = known.count()
        if not n_trained:
            continue
        model = fit(known, model, rounds, "hard").model
        name = f"{datetime.fromtimestamp(week / 1e6, UTC):%Y-%m-%d}"
        model.save(spark, path("models", name))
        scored = with_nearest_many(current.where(F.col("week") == week).select("obs_id", "week", "features"),
                                   [(model.centers(), "_new", "median_dist"), (stored.centers(), "_old", "median_dist_stored")], keep=["obs_id", "week"])
        scored.drop("_new", "_old").write.parquet(path("distances", name))
        tested.append((week, n_trained))
    if not tested:
        return spark.createDataFrame([], "week_start timestamp, n_trained bigint, n_scored bigint, median_dist double, median_dist_stored double")
    distances = spark.read.parquet(path("distances", "*"))
    medians = exact_medians(distances, ["week"], ["median_dist", "median_dist_stored"], "obs_id")
    counts = distances.groupBy("week").agg(F.count("*").alias("n_scored"))
    weeks = spark.createDataFrame(tested, "week bigint, n_trained bigint").join(counts, "week").join(medians, "week")
    return weeks.select(F.timestamp_micros("week").alias("week_start"), "n_trained", "n_scored", "median_dist", "median_dist_stored")


def weekly_retraining_backtest(spark: SparkSession, data_dir: str, model_id: str = "cc_mid", rounds: int = 10) -> DataFrame:
    """Test weekly retraining of a stored model by double k-means on all observations."""
    stored = read_coclust_model(spark, data_dir, model_id)
    return weekly_backtest(read_table(spark, data_dir, "observations"), stored, rounds, new_run_dir(spark, "weekly_retraining_backtest"))
