"""Labelled exports: ``;``-separated lines of numbers with the class last, no header.

Lines are trimmed (tabs included); empty lines and ``#`` comments are
skipped.  A good line holds exactly ``width + 1`` plain decimal numbers, the
last whole-valued; a trailing ``;`` leaves an empty last field and makes the
line bad.  Good rows can be classified against a stored codebook and written
as JSON Lines with one ``attr<i>`` key per value, the class as a string and
the nearest cluster id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.functions.vectors import element
from blockweave.plans.codebook_queries import assign_to_codebook, read_codebook
from blockweave.sources.tables import new_run_dir, read_table
from blockweave.sources.wave_csv import classify_delimited, write_parsed

WIDTH = 16
CODEBOOK = "lab_k5"


def classify_labelled_lines(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    return classify_delimited(lines, ";", width, lambda text: (text == F.lit("")) | text.startswith("#"))


def parse_labelled_lines(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Good rows: (file_name, line_no, features, label)."""
    return (classify_labelled_lines(lines, width).filter(F.col("status") == "good")
            .select("file_name", "line_no", "features", "label"))


def labelled_lines_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled matrix and the quarantine of bad lines; return the matrix."""
    lines = read_table(spark, data_dir, "labelled_lines")
    out_dir = out_dir or new_run_dir(spark, "labelled_lines_parse")
    return write_parsed(spark, classify_labelled_lines(lines), out_dir,
                        ["file_name", "line_no", "features", "label"],
                        ["file_name", "line_no", "line", "reason"])


def labelled_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good rows per (file, class) and their share of the file's good rows."""
    rows = parse_labelled_lines(read_table(spark, data_dir, "labelled_lines"))
    counts = rows.groupBy("file_name", "label").agg(F.count(F.lit(1)).alias("n"))
    per_file = counts.groupBy("file_name").agg(F.sum("n").alias("_file_n"))
    return (counts.join(per_file, "file_name")
            .select("file_name", "label", "n", (F.col("n") / F.col("_file_n")).alias("share")))


def json_record(features: str, label: str, cluster: str, width: int = WIDTH):
    """One JSON object: attr0..attr{width-1}, cls (as a string), clusterId; in that key order."""
    fields = [element(features, j).alias(f"attr{j}") for j in range(width)]
    fields += [F.col(label).cast("string").alias("cls"), F.col(cluster).alias("clusterId")]
    return F.to_json(F.struct(*fields))


def classify_labelled(spark: SparkSession, data_dir: str, model_id: str = CODEBOOK) -> DataFrame:
    """Good labelled rows with the id of their nearest stored prototype."""
    book = read_codebook(spark, data_dir, model_id)
    rows = parse_labelled_lines(read_table(spark, data_dir, "labelled_lines"))
    return assign_to_codebook(rows, book, cluster="cluster_id", dist="_dist")


def labelled_json_export(spark: SparkSession, data_dir: str, model_id: str = CODEBOOK,
                         out_dir: str | None = None) -> DataFrame:
    """Classify good labelled rows and write them as a JSON Lines text folder.

    Bad lines are quarantined as by ``labelled_lines_parse``.
    """
    out_dir = out_dir or new_run_dir(spark, "labelled_json_export")
    lines = read_table(spark, data_dir, "labelled_lines")
    (classify_labelled_lines(lines).filter(F.col("status") == "bad")
     .select("file_name", "line_no", "line", "reason")
     .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine")))
    out = (classify_labelled(spark, data_dir, model_id)
           .select("file_name", "line_no", "cluster_id",
                   json_record("features", "label", "cluster_id").alias("json")))
    table = os.path.join(out_dir, "records")
    out.write.mode("overwrite").parquet(table)
    written = spark.read.parquet(table)
    written.select("json").write.mode("overwrite").text(os.path.join(out_dir, "json"))
    return written


def labelled_cluster_accuracy(spark: SparkSession, data_dir: str, model_id: str = CODEBOOK) -> DataFrame:
    """Majority class of every stored prototype and how often it matches its rows' classes."""
    book = read_codebook(spark, data_dir, model_id)
    votes = (classify_labelled(spark, data_dir, model_id)
             .groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("n")))
    per = (votes.groupBy("cluster_id")
           .agg(F.sum("n").alias("n"),
                F.max(F.struct(F.col("n").alias("c"), (-F.col("label")).alias("neg"))).alias("best")))
    clusters = spark.createDataFrame([(int(c),) for c in book.clusters], "cluster int")
    return (clusters.join(per, clusters.cluster == per.cluster_id, "left")
            .select("cluster", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    (-F.col("best.neg")).cast("int").alias("majority_label"),
                    (F.col("best.c") / F.col("n")).alias("accuracy")))


def labelled_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad labelled lines with file_name, line_no, the raw line and the reason."""
    return (classify_labelled_lines(read_table(spark, data_dir, "labelled_lines"))
            .filter(F.col("status") == "bad").select("file_name", "line_no", "line", "reason"))
