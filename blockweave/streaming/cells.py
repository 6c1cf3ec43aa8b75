"""Structured Streaming over the cell stream: single cells become matrix rows.

Each cell (sample_id, channel_id, value, read_at, arrived_at) carries one
value of one would-be row.  Every micro-batch appends its cells to a log
partitioned by batch and range of sample ids, and works out anew just the samples
that it touches, from all of their cells so far: for every channel the value of
the cell with the greatest ``arrived_at`` counts, so a correction replaces the
value it corrects and a re-sent copy changes nothing.  The stream itself keeps
no state, so its memory does not grow with the samples seen.

The samples that a batch changed go to a changelog partitioned by batch id.  A
batch replayed after a failure rewrites exactly its own partitions.  The current
row of a sample is its entry from the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockweave.functions.vectors import INF
from blockweave.sources.tables import is_directory, new_run_dir

WIDTH = 40


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet table of ``data_dir`` read as a stream (new files become new micro-batches).

    The table is either a folder of parquet files (new deliveries are new
    files in it) or a single file, which is then one micro-batch.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _channel_arrays(width: int):
    values = F.array(*[F.col(f"_v{c}") for c in range(width)])
    times = F.array(*[F.col(f"_t{c}") for c in range(width)])
    return values, times


def sample_state(cells: DataFrame, width: int = WIDTH, keys=("sample_id", "instrument_id", "read_at")) -> DataFrame:
    """The current value and arrival of every channel per sample."""
    ch = F.col("channel_id")
    aggs = []
    for c in range(width):
        at = F.when(ch == c, F.col("arrived_at"))
        aggs += [F.max_by(F.col("value"), at).alias(f"_v{c}"), F.max(at).alias(f"_t{c}")]
    unknown = (ch < 0) | (ch >= width)
    aggs.append(F.sum(F.when(unknown, 1).otherwise(0)).cast("bigint").alias("n_unknown_channel_cells"))
    return cells.groupBy(*keys).agg(*aggs)


def describe_samples(state: DataFrame, width: int = WIDTH) -> DataFrame:
    """Completeness, features and channel diagnostics from the per-sample state.

    The per-channel columns are packed into two arrays first; the tests run
    as array functions over them, which keeps the generated code small.
    """
    values, times = _channel_arrays(width)
    packed = state.select("sample_id", "instrument_id", "read_at", "n_unknown_channel_cells",
                          values.alias("features"), times.alias("_times"))
    idx = F.sequence(F.lit(0), F.lit(width - 1))
    t_at = lambda i: F.element_at(F.col("_times"), i + 1)
    v_at = lambda i: F.element_at(F.col("features"), i + 1)
    usable = lambda i: v_at(i).isNotNull() & (F.abs(v_at(i)) < F.lit(INF))
    complete = F.forall(idx, lambda i: t_at(i).isNotNull() & usable(i))
    missing = F.filter(idx, lambda i: t_at(i).isNull())
    unusable = F.filter(idx, lambda i: t_at(i).isNotNull() & ~usable(i))
    return packed.select(
        "sample_id", "instrument_id", "read_at",
        F.coalesce(complete, F.lit(False)).alias("complete"),
        "features",
        F.array_max("_times").alias("last_arrived_at"),
        missing.cast("array<int>").alias("missing"),
        unusable.cast("array<int>").alias("unusable"),
        "n_unknown_channel_cells")


def latest_entries(changelog: DataFrame, key: str = "sample_id") -> DataFrame:
    """The entry of every key from its latest micro-batch."""
    w = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return (changelog.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .drop("_r", "batch_id"))


SAMPLE_BUCKET_WIDTH = 1 << 20  # sample ids per changelog range


def sample_bucket(col: str = "sample_id"):
    """The range that a sample id lies in; null ids share one with others, so ranges can be joined by plain equality."""
    return F.coalesce(F.floor(F.col(col) / F.lit(SAMPLE_BUCKET_WIDTH)).cast("bigint"), F.lit(-1).cast("bigint"))


def cells_of_touched_samples(logged: DataFrame, batch_id: int) -> DataFrame:
    """All cells so far of the samples that batch ``batch_id`` has cells of, read from these samples' id ranges only."""
    touched = (logged.filter(F.col("batch_id") == batch_id)
               .select(F.col("bucket").alias("_bucket"), F.col("sample_id").alias("_sample")).distinct())
    same = (F.col("bucket") == F.col("_bucket")) & F.col("sample_id").eqNullSafe(F.col("_sample"))
    return logged.filter(F.col("batch_id") <= batch_id).join(touched, same, "left_semi")


def write_batch(df: DataFrame, path: str, batch_id: int, by_bucket: bool = False) -> None:
    """Write one micro-batch to its own partition; a replay overwrites the same partition.

    With ``by_bucket`` the batch is also partitioned by sample-id range, so a
    later lookup of some samples' earlier versions reads only their ranges.
    """
    out = os.path.join(path, f"batch_id={batch_id}")
    if by_bucket:
        df.withColumn("bucket", sample_bucket()).write.mode("overwrite").partitionBy("bucket").parquet(out)
    else:
        df.write.mode("overwrite").parquet(out)


def run_cell_stream(spark: SparkSession, cells: DataFrame, run_dir: str, on_batch=None,
                    lateness_seconds: int | None = None, width: int = WIDTH) -> str:
    """Run the sample assembly stream to the end of its input; returns the changelog path.

    With ``lateness_seconds`` cells arriving later than that after their
    sample was read are ignored.  There is no watermark on ``read_at``: a device
    whose clock runs ahead would advance it, and punctual samples of others
    would be lost.
    ``on_batch(described_batch, batch_id)`` runs after each batch is logged.
    """
    if lateness_seconds is not None:
        bound = F.col("read_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_seconds))
        cells = cells.filter(F.col("arrived_at") <= bound)
    log, changelog = os.path.join(run_dir, "cells"), os.path.join(run_dir, "samples")

    def each(batch: DataFrame, batch_id: int):
        write_batch(batch, log, batch_id, by_bucket=True)
        schema = batch.withColumns({"bucket": sample_bucket(), "batch_id": F.lit(0).cast("bigint")}).schema
        logged = spark.read.schema(schema).parquet(log)
        state = sample_state(cells_of_touched_samples(logged, batch_id), width)
        write_batch(describe_samples(state, width), changelog, batch_id, by_bucket=True)
        if on_batch is not None:
            on_batch(spark.read.parquet(os.path.join(changelog, f"batch_id={batch_id}")), batch_id)

    query = (cells.writeStream
             .option("checkpointLocation", os.path.join(run_dir, "checkpoint"))
             .foreachBatch(each)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return changelog


def current_samples(spark: SparkSession, changelog: str) -> DataFrame:
    return latest_entries(spark.read.parquet(changelog)).drop("bucket")


def complete_rows(current: DataFrame) -> DataFrame:
    return (current.filter(F.col("complete"))
            .select("sample_id", "instrument_id", "read_at", "features", "last_arrived_at"))


def write_matrix(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cell_stream_assemble_rows(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Complete 40-channel rows of the cell stream, written to a matrix table."""
    run_dir = run_dir or new_run_dir(spark, "cell_stream_assemble_rows")
    changelog = run_cell_stream(spark, read_table_stream(spark, data_dir, "cell_readings"), run_dir)
    return write_matrix(spark, complete_rows(current_samples(spark, changelog)),
                        os.path.join(run_dir, "matrix"))


def cell_stream_with_lateness(spark: SparkSession, data_dir: str, lateness_seconds: int = 86400,
                              run_dir: str | None = None) -> DataFrame:
    """Complete rows from the cells that arrived within ``lateness`` of their sample's reading."""
    run_dir = run_dir or new_run_dir(spark, "cell_stream_with_lateness")
    changelog = run_cell_stream(spark, read_table_stream(spark, data_dir, "cell_readings"), run_dir,
                                lateness_seconds=lateness_seconds)
    return write_matrix(spark, complete_rows(current_samples(spark, changelog)),
                        os.path.join(run_dir, "matrix"))


def cell_stream_incomplete_samples(spark: SparkSession, data_dir: str,
                                   run_dir: str | None = None) -> DataFrame:
    """Samples that never became complete, with missing and unusable channels."""
    run_dir = run_dir or new_run_dir(spark, "cell_stream_incomplete_samples")
    changelog = run_cell_stream(spark, read_table_stream(spark, data_dir, "cell_readings"), run_dir)
    return (current_samples(spark, changelog).filter(~F.col("complete"))
            .select("sample_id", "instrument_id", "missing", "unusable", "n_unknown_channel_cells"))
