"""Reading and writing matrices as text files.

* ``read_matrix_csv``: comma-separated files, with or without a header line and a
  last column that is no feature.
* ``read_labeled_matrix``: delimited files without header, the class last.
* ``write_keyed_text`` and ``read_keyed_text``: a whole-number key, the values and a
  label per line, behind a header of any column names; doubles come back to the last bit.
* ``write_matrix_csv``: one comma-joined line per row, no header, in the order
  of a position column.
* ``export_clustered_json``: JSON Lines with ``attr<i>``, ``cls`` and ``clusterId``.

Every file is split, parsed and validated by Spark. A line that cannot be read stops
the job with its file, number and reason, unless the caller names a folder for such lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockweave.sources.labelled import json_record
from blockweave.sources.observations import WIDTH, read_matrix
from blockweave.sources.tables import new_run_dir, read_table
from blockweave.sources.wave_csv import classify_delimited, read_text_lines


#: A table with one short row per file is sent to every task up to this many files.
BROADCAST_FILES = 10_000


def _with_file_facts(lines: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """Join one row per file to its lines; the lines are only shuffled if there are very many files."""
    few = len(facts.select("file_name").limit(BROADCAST_FILES + 1).collect()) <= BROADCAST_FILES
    return lines.join(F.broadcast(facts) if few else facts, "file_name", how)


def _good_lines(classified: DataFrame, quarantine: str | None) -> DataFrame:
    """The good lines; bad ones are written to ``quarantine``, or raise an error without it."""
    bad = F.col("status") == "bad"
    if quarantine is not None:
        classified.where(bad).select("file_name", "line_no", "line", "reason").write.parquet(quarantine)
        return classified.where(F.col("status") == "good")
    problem = F.format_string("line %d of %s: %s", "line_no", "file_name", "reason")
    return classified.where(F.when(bad, F.raise_error(problem).cast("boolean")).otherwise(F.col("status") == "good"))


def read_matrix_csv(spark: SparkSession, path: str, width: int | None = None, header: bool = True,
                    drop_last: bool = True, quarantine: str | None = None) -> DataFrame:
    """(file_name, line_no, features, class) of every CSV file under ``path``.

    With ``header`` the first line of each file is skipped, and so are its repeats
    further down. With ``drop_last`` the last field, whatever it holds, becomes the
    text column ``class``; otherwise it is a feature and there is no such column.
    ``width`` is the number of features, by default that of the first line found.
    ``quarantine`` is a new folder for bad lines; without it they raise an error.
    """
    lines = read_text_lines(spark, path)
    firsts = lines.where("line_no = 1").select("file_name", F.col("line").alias("_first"))
    if width is None:
        first = firsts.first()
        width = len(first["_first"].split(",")) - drop_last if first else 1
    plain = lambda line: F.lower(F.regexp_replace(line, r"\s", ""))
    skip = lambda text: text == ""
    if header:
        lines = _with_file_facts(lines, firsts, "inner")
        skip = lambda text: (text == "") | (plain("line") == plain("_first"))
    last = r",([^,]*)$"
    lines = lines.withColumn("_values_text", F.regexp_replace("line", last, "") if drop_last else F.col("line"))
    good = _good_lines(classify_delimited(lines, ",", width, skip, "_values_text", has_label=False), quarantine)
    return good.select("file_name", "line_no", "features", *[F.trim(F.regexp_extract("line", last, 1)).alias("class")] * drop_last)


def _with_header_mark(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_header``: whether each belongs to its file's header, which may run over several lines inside quotes."""
    n_quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    so_far = F.sum("_quotes").over(Window.partitionBy("file_name").orderBy("line_no"))
    quoted = lines.select("file_name", "line_no", n_quotes.alias("_quotes")).where("_quotes > 0").withColumn("_so_far", so_far)
    # a header whose first line leaves a quote open ends where the number of quotes is even again
    opened = F.max((F.col("line_no") == 1) & (F.col("_quotes") % 2 == 1))
    ends = quoted.groupBy("file_name").agg(opened.alias("_open"), F.min(F.when(F.col("_so_far") % 2 == 0, F.col("line_no"))).alias("_end")).where("_open").drop("_open")
    return _with_file_facts(lines, ends, "left").withColumn("_header", F.col("line_no") <= F.coalesce("_end", F.lit(1))).drop("_end")


def read_keyed_text(spark: SparkSession, path: str, width: int, sep: str = ";", header: bool = True,
                    drop_last: bool = False, quarantine: str | None = None) -> DataFrame:
    """(file_name, line_no, key, features, label) of files with a key, ``width`` values and a label per line.

    ``sep`` is a regular expression.  With ``header`` every file starts with one, whatever
    it says; names in quotes may hold separators and line breaks.  With ``drop_last`` the
    last field is ignored and there is no ``label``.  Empty lines are skipped.
    ``quarantine`` is a new folder for bad lines; without it they raise an error.
    """
    lines = read_text_lines(spark, path)
    lines = _with_header_mark(lines) if header else lines.withColumn("_header", F.lit(False))
    parts = rf"^\s*(.*?)\s*(?:{sep})(.*)$"
    rest = F.regexp_extract("line", parts, 2)
    if drop_last:
        rest = F.regexp_extract(rest, rf"^(.*)(?:{sep}).*?$", 1)
    lines = lines.withColumns({"key": F.regexp_extract("line", parts, 1).try_cast("bigint"), "_rest": rest})
    found = classify_delimited(lines, sep, width, lambda text: F.col("_header") | (F.trim("line") == ""), "_rest", has_label=not drop_last)
    no_key = (F.col("status") == "good") & F.col("key").isNull()
    found = found.withColumns({"reason": F.when(no_key, "key is no whole number").otherwise(F.col("reason")), "status": F.when(no_key, "bad").otherwise(F.col("status"))})
    return _good_lines(found, quarantine).select("file_name", "line_no", "key", "features", *["label"] * (not drop_last))


def write_keyed_text(df: DataFrame, path: str, names: list[str], key: str = "row_id", features: str = "features",
                     label: str = "label", sep: str = ";") -> None:
    """One line per row with key, values and label, in files that all start with the header ``names``.

    The names may hold anything; quotes go around those that need them.  No value may be null.
    """
    quoted = [f'"{n.replace(chr(34), chr(34) * 2)}"' if n != n.strip() or any(c in n for c in (sep, '"', "\n", "\r")) else n for n in names]
    line = F.concat(F.col(key).cast("string"), F.lit(sep), F.array_join(F.col(features).cast("array<string>"), sep), F.lit(sep), F.col(label).cast("string"))
    # each task writes one file, and its first row brings the header along
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    text = F.when(first, F.concat(F.lit(sep.join(quoted) + "\n"), "_line")).otherwise(F.col("_line"))
    df.select(line.alias("_line")).select(text.alias("value")).write.option("maxRecordsPerFile", 0).text(path)


def read_labeled_matrix(spark: SparkSession, path: str, sep: str = ";", width: int = 16,
                        quarantine: str | None = None) -> DataFrame:
    """(file_name, line_no, features, label) of delimited files without header.

    ``sep`` is a regular expression. Empty lines and ``#`` comments are skipped.
    ``quarantine`` is a new folder for bad lines; without it they raise an error.
    """
    skip = lambda text: (text == "") | text.startswith("#")
    good = _good_lines(classify_delimited(read_text_lines(spark, path), sep, width, skip), quarantine)
    return good.select("file_name", "line_no", "features", "label")


def write_matrix_csv(df: DataFrame, path: str, features: str = "features", order: str | None = "position") -> None:
    """One comma-joined line per row, no header, written in ``order`` (a global sort) to a new folder.

    With ``order=None`` rows are written as they lie, which is right for what ``order_rows`` returns.
    """
    line = F.array_join(F.col(features).cast("array<string>"), ",")
    rows = df if order is None else df.orderBy(order)
    rows.select(line.alias("value")).write.text(path)


def export_clustered_json(df: DataFrame, path: str, features: str = "features", label: str = "label",
                          cluster: str = "cluster_id", width: int = 16) -> None:
    """Write JSON Lines to a new folder: one object per row with attr0.., cls (string) and clusterId."""
    df.select(json_record(features, label, cluster, width).alias("value")).write.text(path)


def training_set_text_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled clean readings as text with named columns for other tools, and load those files."""
    rows = read_matrix(spark, data_dir, ("row_id", "features", "label")).where("label IS NOT NULL")
    channels = [r.channel_name for r in read_table(spark, data_dir, "channels").where(F.col("channel_id") < WIDTH).orderBy("channel_id").collect()]
    path = os.path.join(new_run_dir(spark, "training_set_text_exchange"), "text")
    write_keyed_text(rows, path, ["obs_id", *channels, "label"])
    return read_keyed_text(spark, path, WIDTH).select(F.col("key").alias("obs_id"), "features", "label")
