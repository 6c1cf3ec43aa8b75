"""Streams scored against a stored co-clustering model.

Scores and running block totals are kept per micro-batch in tables
partitioned by batch id: replaying a batch after a failure overwrites its own
partition, and the current state is the latest partition (for totals) or the
latest entry per key (for scores).  Nothing is ever updated in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockweave.functions.vectors import all_finite, element
from blockweave.operators.assign import with_row_cluster
from blockweave.operators.model import CoclusterModel, read_coclust_model
from blockweave.sources.observations import latest_versions
from blockweave.sources.tables import new_run_dir, path_exists
from blockweave.streaming.cells import (
    latest_entries,
    read_table_stream,
    run_cell_stream,
    write_batch,
)

WIDTH = 40


def _score(df: DataFrame, model: CoclusterModel) -> DataFrame:
    return with_row_cluster(df, model)


def cell_stream_assign_model(spark: SparkSession, data_dir: str, model_id: str = "cc_mid",
                             run_dir: str | None = None) -> DataFrame:
    """Score every complete sample of the cell stream; a correction rescores its sample."""
    model = read_coclust_model(spark, data_dir, model_id)
    run_dir = run_dir or new_run_dir(spark, "cell_stream_assign_model")
    scores = os.path.join(run_dir, "scores")

    def on_batch(batch: DataFrame, batch_id: int):
        batch = batch.drop("bucket")
        done = batch.filter(F.col("complete")).select("sample_id", "instrument_id", "features")
        scored = _score(done, model).select("sample_id", "instrument_id", "row_cluster", "dist",
                                            F.lit(True).alias("complete"))
        dropped = (batch.filter(~F.col("complete"))
                   .select("sample_id", "instrument_id", F.lit(None).cast("int").alias("row_cluster"),
                           F.lit(None).cast("double").alias("dist"), F.lit(False).alias("complete")))
        write_batch(scored.unionByName(dropped), scores, batch_id)

    run_cell_stream(spark, read_table_stream(spark, data_dir, "cell_readings"), run_dir, on_batch)
    return (latest_entries(spark.read.parquet(scores)).filter(F.col("complete"))
            .select("sample_id", "instrument_id", "row_cluster", "dist"))


def block_contributions(samples: DataFrame, model: CoclusterModel, sign: int = 1) -> DataFrame:
    """(row_cluster, col_cluster, n, total) that complete samples add to the blocks."""
    members = {}
    for j, l in enumerate(model.col_clusters):
        members.setdefault(int(l), []).append(j)
    parts = []
    for l, js in sorted(members.items()):
        total = element("features", js[0])
        for j in js[1:]:
            total = total + element("features", j)
        parts.append(F.struct(F.lit(l).alias("col_cluster"), F.lit(len(js)).cast("bigint").alias("n"),
                              total.alias("total")))
    scored = with_row_cluster(samples.select("features"), model)
    return (scored.select("row_cluster", F.explode(F.array(*parts)).alias("b"))
            .select("row_cluster", "b.col_cluster", (F.col("b.n") * sign).alias("n"),
                    (F.col("b.total") * sign).alias("total")))


TOTALS_SCHEMA = T.StructType([
    T.StructField("row_cluster", T.IntegerType(), False),
    T.StructField("col_cluster", T.IntegerType(), False),
    T.StructField("n", T.LongType(), False),
    T.StructField("total", T.DoubleType(), False),
])


def run_block_totals(spark: SparkSession, data_dir: str, model: CoclusterModel, run_dir: str) -> DataFrame:
    """Running block counts and sums over the complete samples of the cell stream.

    For every batch: the contributions of the batch's new sample versions are
    added and those of their previous versions subtracted, on top of the
    previous batch's totals.  Previous versions come from the changelog of
    earlier batches, read only in the sample-id ranges the batch touches, so
    a batch's work follows its own size rather than the stream's history.
    Returns the totals after the last batch.
    """
    totals_path = os.path.join(run_dir, "totals")
    changelog = os.path.join(run_dir, "samples")

    def on_batch(batch: DataFrame, batch_id: int):
        changed = batch.select("sample_id").distinct()
        parts = [block_contributions(batch.filter(F.col("complete")), model, +1)]
        if batch_id > 0 and path_exists(spark, changelog):
            touched = [r["bucket"] for r in batch.select("bucket").distinct().collect()]
            earlier = (spark.read.parquet(changelog)
                       .filter(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id)))
            before = latest_entries(earlier.join(changed, "sample_id", "left_semi"))
            parts.append(block_contributions(before.filter(F.col("complete")), model, -1))
        if path_exists(spark, totals_path):
            old = spark.read.parquet(totals_path).filter(F.col("batch_id") < batch_id)
            last = old.agg(F.max("batch_id")).collect()[0][0]
            if last is not None:
                parts.append(old.filter(F.col("batch_id") == last).drop("batch_id"))
        combined = parts[0]
        for p in parts[1:]:
            combined = combined.unionByName(p)
        totals = (combined.groupBy("row_cluster", "col_cluster")
                  .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
        write_batch(totals, totals_path, batch_id)

    run_cell_stream(spark, read_table_stream(spark, data_dir, "cell_readings"), run_dir, on_batch)
    if not path_exists(spark, totals_path):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    allt = spark.read.parquet(totals_path)
    last = allt.agg(F.max("batch_id")).collect()[0][0]
    return allt.filter(F.col("batch_id") == last).drop("batch_id")


def cell_stream_block_stats(spark: SparkSession, data_dir: str, model_id: str = "cc_small",
                            run_dir: str | None = None) -> DataFrame:
    """Running block counts and sums of a stored model over the complete samples."""
    model = read_coclust_model(spark, data_dir, model_id)
    run_dir = run_dir or new_run_dir(spark, "cell_stream_block_stats")
    totals = run_block_totals(spark, data_dir, model, run_dir)
    return (totals.filter(F.col("n") > 0)
            .select(F.col("row_cluster").cast("int"), F.col("col_cluster").cast("int"), "n", "total"))


def online_prototype_update(spark: SparkSession, data_dir: str, model_id: str = "cc_small",
                            run_dir: str | None = None) -> DataFrame:
    """Block prototypes updated as complete samples stream in, without refitting.

    Every block's prototype becomes the mean of the streamed cells that fall
    in it (rows assigned under the stored model); a block that received no
    cell keeps its stored prototype.
    """
    model = read_coclust_model(spark, data_dir, model_id)
    run_dir = run_dir or new_run_dir(spark, "online_prototype_update")
    totals = run_block_totals(spark, data_dir, model, run_dir)
    stored = model.blocks_frame(spark).withColumnRenamed("prototype", "stored_prototype")
    return (stored.join(totals, ["row_cluster", "col_cluster"], "left")
            .select("row_cluster", "col_cluster",
                    F.when(F.col("n") > 0, F.col("total") / F.col("n"))
                    .otherwise(F.col("stored_prototype")).alias("prototype"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "stored_prototype"))


OBS_BUCKET_WIDTH = 1 << 20  # obs_ids per score-log range


def observation_stream_assign(spark: SparkSession, data_dir: str, model_id: str = "cc_mid",
                              run_dir: str | None = None) -> DataFrame:
    """Observations read as a stream; one current score per obs_id as corrections arrive.

    No streaming state holds the readings: every micro-batch keeps its latest
    version per obs_id, looks up the versions already scored (only in the
    obs_id ranges the batch touches, from earlier batches of the score log)
    and validates, scores and logs only the newer ones.  The current score of
    a reading is its latest log entry.  A replayed batch reads the same earlier
    batches and overwrites its own partition.
    """
    model = read_coclust_model(spark, data_dir, model_id)
    run_dir = run_dir or new_run_dir(spark, "observation_stream_assign")
    obs = read_table_stream(spark, data_dir, "observations").select("obs_id", "ingested_at", "features")
    scores = os.path.join(run_dir, "scores")
    bucket = F.floor(F.col("obs_id") / F.lit(OBS_BUCKET_WIDTH)).cast("bigint")

    def each(batch: DataFrame, batch_id: int):
        latest = latest_versions(batch).withColumn("bucket", bucket).persist()
        try:
            if batch_id > 0 and path_exists(spark, scores):
                touched = [r["bucket"] for r in latest.select("bucket").distinct().collect()]
                earlier = (spark.read.parquet(scores)
                           .filter(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
                           .groupBy("obs_id").agg(F.max("ingested_at").alias("_seen")))
                latest_new = (latest.join(earlier, "obs_id", "left")
                              .filter(F.col("_seen").isNull() | (F.col("ingested_at") > F.col("_seen")))
                              .drop("_seen"))
            else:
                latest_new = latest
            flagged = latest_new.withColumn("valid", all_finite("features", model.width))
            good = _score(flagged.filter(F.col("valid")).select("obs_id", "ingested_at", "features"), model)
            good = good.select("obs_id", "ingested_at", F.lit(True).alias("valid"), "row_cluster", "dist")
            bad = flagged.filter(~F.col("valid")).select(
                "obs_id", "ingested_at", F.lit(False).alias("valid"),
                F.lit(None).cast("int").alias("row_cluster"), F.lit(None).cast("double").alias("dist"))
            (good.unionByName(bad).withColumn("bucket", bucket)
             .write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(scores, f"batch_id={batch_id}")))
        finally:
            latest.unpersist()

    query = (obs.writeStream.outputMode("append")
             .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
             .foreachBatch(each).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_entries(spark.read.parquet(scores), "obs_id").select("obs_id", "valid", "row_cluster", "dist")
