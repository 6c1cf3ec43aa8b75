"""End-to-end jobs over wave CSV exports: parse, fit, reorder, write CSV.

This is the classic co-clustering run: comma-separated readings in (headers
skipped in every file, bad lines quarantined), a 10 x 10 topological map or
double k-means fitted for a fixed number of rounds, and the readings written
back as CSV lines with rows grouped by row cluster and columns grouped by
column cluster, each value truncated toward zero to an integer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.functions.vectors import truncate_array_to_int, permute
from blockweave.operators.assign import with_row_cluster
from blockweave.operators.init import seeded_start
from blockweave.operators.model import CoclusterModel, read_coclust_model
from blockweave.operators.reorder import order_rows
from blockweave.plans.training import FitResult, fit, write_fit
from blockweave.sources.tables import new_run_dir, read_table
from blockweave.sources.wave_csv import WIDTH, classify_wave_lines, write_parsed


def reordered_csv_lines(rows: DataFrame, model: CoclusterModel) -> DataFrame:
    """(file_name, line_no, position, line): block order, truncated values joined by ','."""
    assigned = with_row_cluster(rows.select("file_name", "line_no", "features"), model).drop("dist")
    ordered = order_rows(assigned, ["file_name", "line_no"])
    ints = truncate_array_to_int(permute("features", model.column_order()))
    return ordered.select("file_name", "line_no", "position",
                          F.array_join(ints.cast("array<string>"), ",").alias("line"))


def write_csv_lines(lines: DataFrame, path: str) -> None:
    """Write lines that ``reordered_csv_lines`` put in order as a headerless text folder (part files in order).

    Each sorted partition becomes a file, so nothing is sorted again.
    """
    lines.select("line").write.text(path)


def run_wave_job(spark: SparkSession, lines: DataFrame, start: CoclusterModel | None, rounds: int,
                 method: str, out_dir: str, n_row_clusters: int = 10, n_col_clusters: int = 100,
                 seed: int = 42) -> DataFrame:
    """Parse, fit and write; returns (file_name, line_no, position, line) of the output."""
    rows = write_parsed(spark, classify_wave_lines(lines), os.path.join(out_dir, "parsed"),
                        ["file_name", "line_no", "features", F.col("label").alias("class")],
                        ["file_name", "line_no", "line", "reason"])
    rows = rows.select("file_name", "line_no", "features")
    if start is None:
        keyed = rows.withColumn("row_id", F.xxhash64("file_name", "line_no"))
        start = seeded_start(keyed, n_row_clusters, n_col_clusters, seed, WIDTH)
    result: FitResult = fit(rows, start, rounds, method, final_assignment=True)
    write_fit(spark, result, os.path.join(out_dir, "model"))
    out = reordered_csv_lines(rows, result.model)
    table = os.path.join(out_dir, "reordered")
    out.write.mode("overwrite").parquet(table)
    write_csv_lines(out, os.path.join(out_dir, "csv"))
    return spark.read.parquet(table)


def wave_csv_reorganize_from_start(spark: SparkSession, data_dir: str, model_id: str = "map_10x10",
                                   rounds: int = 10) -> DataFrame:
    """Wave lines in, the 10 x 10 map fitted as coded from a stored start, reordered CSV out."""
    start = read_coclust_model(spark, data_dir, model_id)
    return run_wave_job(spark, read_table(spark, data_dir, "wave_csv_lines"), start, rounds,
                        "as_coded", new_run_dir(spark, "wave_csv_reorganize_from_start"))


def wave_csv_coclust_job(spark: SparkSession, data_dir: str, seed: int = 42, rounds: int = 10) -> DataFrame:
    """Wave lines in, a 10 x 10 map (10 row, 100 column clusters) from a seeded random start, CSV out."""
    return run_wave_job(spark, read_table(spark, data_dir, "wave_csv_lines"), None, rounds,
                        "as_coded", new_run_dir(spark, "wave_csv_coclust_job"), 10, 100, seed)


def wave_csv_double_kmeans_job(spark: SparkSession, data_dir: str, seed: int = 42, rounds: int = 10,
                               n_clusters: int = 10) -> DataFrame:
    """Wave lines in, double k-means with hard block means from a seeded start, CSV out."""
    return run_wave_job(spark, read_table(spark, data_dir, "wave_csv_lines"), None, rounds,
                        "hard", new_run_dir(spark, "wave_csv_double_kmeans_job"),
                        n_clusters, n_clusters, seed)
