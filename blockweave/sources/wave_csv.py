"""Comma-separated wave files: one reading per line, a header per file, the class last.

Input is a table of raw lines (file_name, line_no, line), either stored as
such or read from text files with ``read_text_lines``.  Every line is
classified with built-in string functions:

* header: the first comma field, trimmed and lower-cased, is ``x1``
  (wherever it occurs, so files that repeat their header are handled);
* empty: nothing but white space;
* good: exactly ``width + 1`` plain decimal numbers, the last whole-valued
  (the class, ``2`` and ``2.0`` alike);
* bad: anything else, with a reason, kept in a quarantine table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockweave.functions.vectors import all_finite
from blockweave.sources.tables import new_run_dir, read_table, work_root

WIDTH = 40
# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.  No quotes, NaN or infinity.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# The header every wave file starts with, written out in full.
HEADER = ",".join([f"x{i}" for i in range(1, WIDTH + 1)] + ["class"])
INT_LIMIT = 2147483648.0
#: Up to this many splits, their line offsets go to every task and the lines stay where they are.
BROADCAST_SPLITS = 10_000


def strip_line(line: Column) -> Column:
    """Remove surrounding white space, a trailing carriage return included."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def classify_delimited(lines: DataFrame, sep: str, n_values: int, skip,
                       line_col: str = "line", has_label: bool = True) -> DataFrame:
    """Parse ``n_values`` numbers and, with ``has_label``, a whole-valued class per line, or give a reason.

    ``sep`` is a regular expression; white space around a separator is ignored.
    ``skip(text)`` is a condition on the stripped line (kept as column
    ``_text``, computed once); skipped lines get ``status = 'skipped'``.  Adds
    ``status`` (good, skipped, bad), ``reason``, ``features`` and ``label``.
    """
    sep_re = r"\s*(?:" + sep + r")\s*"
    wanted = n_values + has_label
    good_re = "^" + NUMBER + "(?:" + sep_re + NUMBER + "){" + str(wanted - 1) + "}$"

    def fields_of(text):
        return F.struct(text.alias("text"), skip(text).alias("skip"), text.rlike(good_re).alias("shaped"), F.split(text, sep_re, -1).alias("fields"))

    def values_of(line):
        read = ~line["skip"] & line["shaped"]
        last = F.element_at(line["fields"], -1).try_cast("double") if has_label else F.lit(0.0)
        return F.struct(line.alias("line"), F.when(read, F.slice(line["fields"], 1, n_values).try_cast("array<double>")).alias("values"), F.when(read, last).alias("last"))

    def outcome(parsed):
        line, last = parsed["line"], parsed["last"]
        text, fields = line["text"], line["fields"]
        whole = (last == F.floor(last)) & (F.abs(last) < F.lit(INT_LIMIT))
        finite = all_finite(parsed["values"], n_values) & (F.abs(last) < F.lit(float("inf")))
        reason = (F.when(line["skip"], F.lit(None))
                  .when(~text.rlike("[0-9]"), F.lit("junk"))
                  .when(F.size(fields) != wanted, F.lit("wrong field count"))
                  .when(F.exists(fields, lambda f: f == F.lit("")), F.lit("empty field"))
                  .when(text.contains('"') | text.contains("'"), F.lit("quoted number"))
                  .when(~line["shaped"], F.lit("non-numeric field"))
                  .when(~finite, F.lit("non-finite value"))
                  .when(~whole, F.lit("class not whole-valued")))
        return F.struct(text.alias("_text"), line["skip"].alias("_skip"), reason.alias("reason"), parsed["values"].alias("_values"), last.alias("_last"))

    # Each step reads the one before it as a lambda's argument, and the result is a generated
    # row: a line is parsed once, however many columns and filters use what was found.
    steps = F.array(strip_line(F.col(line_col)))
    for step in (fields_of, values_of, outcome):
        steps = F.transform(steps, step)
    df = lines.select("*", F.inline(steps))
    status = (F.when(F.col("_skip"), F.lit("skipped"))
              .when(F.col("reason").isNull(), F.lit("good"))
              .otherwise(F.lit("bad")))
    return (df.withColumn("status", status)
            .withColumn("features", F.when(F.col("status") == "good", F.col("_values")))
            .withColumn("label", F.when(F.col("status") == "good", F.col("_last").cast("int")))
            .drop("_values", "_last", "_skip"))


def classify_wave_lines(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Classify wave CSV lines; adds _text, status, reason, features, label."""
    def skip(text):
        first = F.lower(F.trim(F.substring_index(text, ",", 1)))
        return (text == F.lit("")) | (first == F.lit("x1"))
    return classify_delimited(lines, ",", width, skip)


def parse_wave_lines(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Good rows: (file_name, line_no, features, class)."""
    return (classify_wave_lines(lines, width).filter(F.col("status") == "good")
            .select("file_name", "line_no", "features", F.col("label").alias("class")))


def quarantine_wave_lines(lines: DataFrame, width: int = WIDTH) -> DataFrame:
    """Bad lines with file_name, line_no, line and a reason."""
    return (classify_wave_lines(lines, width).filter(F.col("status") == "bad")
            .select("file_name", "line_no", "line", "reason"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) from text files; line numbers start at 1 in every file.

    Files are read with Spark's ordinary splits, so a large file is spread
    over many tasks.  Inside a task the lines of a split arrive in order, so a
    line's index in its split is its row id minus the smallest row id of the
    split; the per-split line counts, ordered by the split's byte offset, give
    every split its first line number.  Only one row per split is aggregated.
    """
    work_root(spark)
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    fixed = raw.checkpoint(eager=True)
    splits = (fixed.groupBy("file_name", "_block")
              .agg(F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")))
    before = F.sum("_lines").over(Window.partitionBy("file_name").orderBy("_block")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.withColumn("_offset", F.coalesce(before, F.lit(0))).checkpoint(eager=True)
    few = offsets.count() <= BROADCAST_SPLITS
    return (fixed.join(F.broadcast(offsets) if few else offsets, ["file_name", "_block"])
            .select("file_name",
                    (F.col("_offset") + F.col("_id") - F.col("_first_id") + 1).cast("bigint").alias("line_no"),
                    "line"))


def write_parsed(spark: SparkSession, classified: DataFrame, out_dir: str, good_cols, bad_cols) -> DataFrame:
    """Write good rows and quarantined lines from one classification; return the good table."""
    classified = classified.persist()
    try:
        good_path = os.path.join(out_dir, "matrix")
        classified.filter(F.col("status") == "good").select(*good_cols).write.mode("overwrite").parquet(good_path)
        classified.filter(F.col("status") == "bad").select(*bad_cols).write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine"))
    finally:
        classified.unpersist()
    return spark.read.parquet(good_path)


def wave_csv_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the wave lines into a matrix table and a quarantine table; return the matrix."""
    lines = read_table(spark, data_dir, "wave_csv_lines")
    out_dir = out_dir or new_run_dir(spark, "wave_csv_parse")
    return write_parsed(spark, classify_wave_lines(lines), out_dir,
                        ["file_name", "line_no", "features", F.col("label").alias("class")],
                        ["file_name", "line_no", "line", "reason"])


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, good, skipped, bad, repeated good lines, CRLF endings, header check."""
    lines = read_table(spark, data_dir, "wave_csv_lines")
    c = classify_wave_lines(lines)
    header_text = F.lower(F.regexp_replace(F.col("line"), r"\s", ""))
    per_file = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("status") == "good", 1).otherwise(0)).cast("bigint").alias("n_good"),
        F.sum(F.when(F.col("status") == "skipped", 1).otherwise(0)).cast("bigint").alias("n_skipped"),
        F.sum(F.when(F.col("status") == "bad", 1).otherwise(0)).cast("bigint").alias("n_bad"),
        F.bool_and(F.col("line").endswith("\r")).alias("crlf"),
        F.max(F.when(F.col("line_no") == 1, header_text)).alias("_header"))
    distinct_good = (c.filter(F.col("status") == "good").select("file_name", "line").distinct()
                     .groupBy("file_name").agg(F.count(F.lit(1)).alias("_distinct")))
    return (per_file.join(distinct_good, "file_name", "left")
            .select("file_name", "n_lines", "n_good", "n_skipped", "n_bad",
                    (F.col("n_good") - F.coalesce("_distinct", F.lit(0))).alias("n_repeated"),
                    "crlf", F.coalesce(F.col("_header") == F.lit(HEADER.lower()), F.lit(False))
                    .alias("header_ok")))


def wave_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad wave lines with file_name, line_no, the raw line and the reason."""
    return quarantine_wave_lines(read_table(spark, data_dir, "wave_csv_lines"))
