"""Resumable training, and round trips through the text formats."""

from __future__ import annotations

import csv
import io
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from blockweave.plans.fit_queries import fit_resumable
from blockweave.sources.files import read_keyed_text, write_keyed_text
from blockweave.plans.training import fit
from blockweave.sources.labelled import json_record, parse_labelled_lines
from blockweave.sources.wave_csv import parse_wave_lines, read_text_lines


def test_wave_lines_from_files_with_dirt(spark, scratch):
    header = ",".join([f"x{i}" for i in range(1, 41)] + ["class"])
    good = ",".join(["1.5"] * 40 + ["2.0"])
    # Made-up malformed lines for the test: a quoted number, a short row, a junk line.
    bad = [",".join(['"1.5"'] + ["1.5"] * 39 + ["1"]), ",".join(["1"] * 39 + ["1"]), "#" * 50]
    with open(os.path.join(scratch, "a.csv"), "w") as fh:
        fh.write("\n".join([header, good, "", "   ", header.upper(), *bad, good]) + "\n")
    rows = parse_wave_lines(read_text_lines(spark, scratch)).collect()
    assert sorted(r.line_no for r in rows) == [2, 9]
    assert rows[0]["class"] == 2 and rows[0].features == [1.5] * 40


def test_json_lines_export_round_trip(spark, scratch):
    # Made-up export lines for the test; the third ends in ';' and is malformed on purpose.
    lines = [("f", 1, ";".join(["1.5"] * 16 + ["3.0"])), ("f", 2, " 2 ; " * 16 + "1"), ("f", 3, "1;" * 16)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = parse_labelled_lines(df).withColumn("cluster_id", F.lit(4))
    assert sorted(r.line_no for r in parsed.collect()) == [1, 2]
    path = os.path.join(scratch, "json")
    parsed.select(json_record("features", "label", "cluster_id").alias("json")).write.text(path)
    records = [json.loads(r.value) for r in spark.read.text(path).collect()]
    first = [r for r in records if r["cls"] == "3"][0]
    assert list(first) == [f"attr{j}" for j in range(16)] + ["cls", "clusterId"]
    assert first["attr0"] == 1.5 and first["clusterId"] == 4


def test_path_readers_writers_and_estimator(spark, scratch):
    from blockweave.plans.estimators import Coclustering
    from blockweave.sources.files import export_clustered_json, read_labeled_matrix, read_matrix_csv, write_matrix_csv
    header = ",".join([f"x{i}" for i in range(1, 41)] + ["class"])
    os.makedirs(os.path.join(scratch, "csv"))
    for k in range(2):
        with open(os.path.join(scratch, "csv", f"w{k}.csv"), "w") as fh:
            fh.write(header + "\n" + "\n".join(",".join([str(i + j + k) for j in range(40)] + ["1"])
                                               for i in range(6)) + "\n")
    rows = read_matrix_csv(spark, os.path.join(scratch, "csv"))
    assert rows.count() == 12
    model = Coclustering(rowClusters=2, colClusters=2, maxIter=3, method="hard",
                         keyCol="line_no").fit(rows)
    scored = model.transform(rows).withColumn("position", F.col("line_no"))
    write_matrix_csv(scored, os.path.join(scratch, "out"))
    assert len(spark.read.text(os.path.join(scratch, "out")).collect()) == 12
    os.makedirs(os.path.join(scratch, "lab"))
    # Made-up labelled file for the test: a comment, one good line, a blank line, a malformed line.
    with open(os.path.join(scratch, "lab", "a.txt"), "w") as fh:
        fh.write("# a comment line\n" + ";".join(["1.5"] * 16 + ["2"]) + "\n\t\n" + ";".join(["1"] * 16) + ";\n")
    with pytest.raises(Exception, match="line 4 of .*empty field|line 4 of .*a.txt"):
        read_labeled_matrix(spark, os.path.join(scratch, "lab")).count()
    lab = read_labeled_matrix(spark, os.path.join(scratch, "lab"), quarantine=os.path.join(scratch, "bad"))
    assert [r.line_no for r in lab.collect()] == [2]
    assert [r.line_no for r in spark.read.parquet(os.path.join(scratch, "bad")).collect()] == [4]
    export_clustered_json(lab.withColumn("cluster_id", F.lit(0)), os.path.join(scratch, "json"))
    assert json.loads(spark.read.text(os.path.join(scratch, "json")).first().value)["cls"] == "2"


def test_csv_with_any_header_last_column_and_separator(spark, scratch):
    from blockweave.sources.files import read_labeled_matrix, read_matrix_csv
    # made-up files: a text class, a header of its own repeated further down, and fields parted by white space
    for name, text in (("named", "height,width,kind\n1,2.5,red\n\nHeight, width, kind\n3,4,blue\n"), ("bare", "1,2\n3,4\n"), ("spaced", "1  2\t0\n3 4 1\n")):
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "a.txt"), "w") as fh:
            fh.write(text)
    named = read_matrix_csv(spark, os.path.join(scratch, "named")).orderBy("line_no").collect()
    assert [(r.line_no, r.features, r["class"]) for r in named] == [(2, [1.0, 2.5], "red"), (5, [3.0, 4.0], "blue")]
    bare = read_matrix_csv(spark, os.path.join(scratch, "bare"), header=False, drop_last=False)
    assert bare.columns == ["file_name", "line_no", "features"] and sorted(r.features for r in bare.collect()) == [[1.0, 2.0], [3.0, 4.0]]
    spaced = read_labeled_matrix(spark, os.path.join(scratch, "spaced"), r"\s+", 2).collect()
    assert sorted((r.features, r.label) for r in spaced) == [([1.0, 2.0], 0), ([3.0, 4.0], 1)]


def test_line_numbers_survive_file_splits(spark, scratch):
    with open(os.path.join(scratch, "big.txt"), "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(1, 3001)))
    with open(os.path.join(scratch, "small.txt"), "w") as fh:
        fh.write("a\nb\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_text_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = {r.line_no: r.line for r in rows if r.file_name.endswith("big.txt")}
    assert big == {i: f"line {i}" for i in range(1, 3001)}
    small = sorted((r.line_no, r.line) for r in rows if r.file_name.endswith("small.txt"))
    assert small == [(1, "a"), (2, "b")]


def test_deliveries_merge_idempotently_in_any_order(spark, scratch):
    from blockweave.sources.upsert import apply_delivery, current_table
    rows = [(1, 5, "2026-03-02 00:00:00", "2026-03-02 01:00:00", [1.0], 0, None),
            (1, 5, "2026-03-02 00:00:00", "2026-03-03 01:00:00", [2.0], 0, "fixed"),
            (2, 6, "2026-03-02 00:00:00", "2026-03-02 02:00:00", [3.0], 1, None),
            (3 << 21, 6, "2026-03-02 00:00:00", "2026-03-03 02:00:00", [4.0], None, None)]
    df = (spark.createDataFrame(rows, "obs_id bigint, instrument_id bigint, recorded_at string, ingested_at string, "
                                      "features array<double>, label int, note string")
          .withColumn("recorded_at", F.to_timestamp("recorded_at"))
          .withColumn("ingested_at", F.to_timestamp("ingested_at")))
    day1 = df.filter(F.dayofmonth("ingested_at") == 2)
    day2 = df.filter(F.dayofmonth("ingested_at") == 3)
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for target, order in ((a, [day1, day2, day1]), (b, [day2, day1, day2])):
        for delivery in order:
            apply_delivery(spark, target, delivery)
    got_a = sorted(tuple(r) for r in current_table(spark, a).collect())
    got_b = sorted(tuple(r) for r in current_table(spark, b).collect())
    assert got_a == got_b
    by_id = {r[0]: r for r in got_a}
    assert by_id[1][4] == [2.0] and by_id[1][7] == 2 and by_id[2][7] == 1 and by_id[3 << 21][7] == 1


def test_rows_are_written_again_only_a_few_times(spark, scratch, monkeypatch):
    from blockweave.sources import upsert
    monkeypatch.setattr(upsert, "RUNS_MERGED", 2)
    schema = ("obs_id bigint, instrument_id bigint, recorded_at timestamp, ingested_at timestamp, "
              "features array<double>, label int, note string")
    for day in range(1, 10):  # each brings an id of its own and corrects that of the day before
        ids = spark.createDataFrame([(i, 5, None, None, [float(day)], 0, None) for i in (day, day - 1)], schema)
        upsert.apply_delivery(spark, scratch, ids.withColumn("ingested_at", F.lit(f"2026-03-0{day} 01:00:00").cast("timestamp")))
    got = {r.obs_id: (r.features, r.versions) for r in upsert.current_table(spark, scratch).collect()}
    assert got == {i: ([min(i + 1.0, 9.0)], 1 if i in (0, 9) else 2) for i in range(10)}
    # writing the whole table at each merge takes 2 + 3 + ... + 10 = 54 rows
    assert spark.read.parquet(os.path.join(scratch, "rows")).where("part = 'current'").count() == 30


def test_command_line_runner_writes_a_table(spark, scratch):
    from blockweave.cli import main
    from conftest import data_dir
    out = os.path.join(scratch, "assign")
    main(["assign_rows", data_dir("sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns == ["row_id", "row_cluster", "dist"] and written.count() > 0


def test_every_line_is_good_skipped_or_quarantined(spark):
    from blockweave.sources.labelled import labelled_lines_parse, labelled_lines_quarantine
    from blockweave.sources.wave_csv import wave_csv_parse, wave_csv_quarantine
    from blockweave.sources.tables import read_table
    from conftest import data_dir
    folder = data_dir("odd")
    for parse, quarantine, table in ((wave_csv_parse, wave_csv_quarantine, "wave_csv_lines"),
                                     (labelled_lines_parse, labelled_lines_quarantine, "labelled_lines")):
        lines = read_table(spark, folder, table)
        good = {(r.file_name, r.line_no) for r in parse(spark, folder).collect()}
        bad = quarantine(spark, folder).collect()
        assert all(r.reason for r in bad)
        bad_keys = {(r.file_name, r.line_no) for r in bad}
        assert not good & bad_keys
        text_of = {(r.file_name, r.line_no): r.line for r in lines.collect()}
        for key in set(text_of) - good - bad_keys:
            text = text_of[key].strip()
            assert text == "" or text.startswith("#") or text.split(",")[0].strip().lower() == "x1"


def test_a_merge_that_stops_before_its_commit_leaves_the_old_table(spark, scratch, monkeypatch):
    from blockweave.sources import upsert
    schema = ("obs_id bigint, instrument_id bigint, recorded_at timestamp, ingested_at timestamp, "
              "features array<double>, label int, note string")
    day = lambda d, value: spark.createDataFrame([(1, 5, None, None, [value], 0, None)], schema).withColumn(
        "ingested_at", F.lit(f"2026-03-0{d} 01:00:00").cast("timestamp"))
    upsert.apply_delivery(spark, scratch, day(2, 1.0))
    before = upsert.current_table(spark, scratch).collect()
    writer = type(spark.range(1).write)
    write = writer.parquet

    def stops_at_commit(self, path, *args, **kwargs):
        if "commits" in path:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", stops_at_commit)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert.apply_delivery(spark, scratch, day(3, 2.0))
    monkeypatch.undo()
    assert upsert.current_table(spark, scratch).collect() == before
    upsert.apply_delivery(spark, scratch, day(3, 2.0))
    (row,) = upsert.current_table(spark, scratch).collect()
    assert row.features == [2.0] and row.versions == 2


def test_a_job_started_again_with_its_state_folder_continues(spark, scratch):
    from blockweave.cli import main
    from conftest import data_dir
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "out")
    main(["training_resume_after_stop", data_dir("sf0.001"), out, "--state", state])
    first = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    main(["training_resume_after_stop", data_dir("sf0.001"), out, "--state", state])
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=str) == first
    main(["cell_stream_assemble_rows", data_dir("sf0.001"), out + "2", "--state", state + "2"])
    once = spark.read.parquet(out + "2").count()
    main(["cell_stream_assemble_rows", data_dir("sf0.001"), out + "2", "--state", state + "2"])
    assert first and spark.read.parquet(out + "2").count() == once > 0
    with pytest.raises(SystemExit):
        main(["assign_rows", data_dir("sf0.001"), out, "--state", state])


@pytest.mark.parametrize("sep", [";", ","])
def test_keyed_text_comes_back_to_the_last_bit(spark, scratch, sep):
    rng = np.random.default_rng(5)
    odd = [5e-324, 1.7976931348623157e308, -0.0, 0.1 + 0.2, 1e22, -1e-7, 123456789.123456789]
    rows = [(int(k), [float(v) for v in rng.choice(odd + list(rng.standard_normal(9) * 10.0 ** rng.integers(-300, 300, 9)), 3)], int(k) % 4)
            for k in [*range(200), -(2**63), 2**63 - 1, 2**53 + 1]]
    df = spark.createDataFrame(rows, "row_id bigint, features array<double>, label int").repartition(7)
    # made-up column names that try to break the header
    names = ["row;id", 'say "a,b"\n1;2;3;4;5\n', "\r\n;;\r", "  é", "\n\n7;1;1;1;0"]
    path = os.path.join(scratch, "text")
    write_keyed_text(df, path, names, sep=sep)
    got = {r.key: (np.array(r.features).tobytes(), r.label) for r in read_keyed_text(spark, path, 3, sep).collect()}
    assert got == {k: (np.array(v).tobytes(), label) for k, v, label in rows} and read_keyed_text(spark, path, 3, sep).count() == len(rows)
    parts = [open(os.path.join(path, f), newline="").read() for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) > 1 and all(next(csv.reader(io.StringIO(p, newline=""), delimiter=sep)) == names for p in parts)


def test_keyed_text_reports_lines_it_cannot_read(spark, scratch):
    # made-up lines, some malformed on purpose
    path = os.path.join(scratch, "a.txt")
    with open(path, "w") as fh:
        fh.write("1 | 2.5 | 3 | x\n\n9.5|1|2|x\n2|1|oops|x\n-3||4|5|x\n4|6|7|x")
    with pytest.raises(Exception, match="line 3 of .*a.txt|line 4 of .*a.txt|line 5 of .*a.txt"):
        read_keyed_text(spark, path, 2, r"\|", header=False, drop_last=True).collect()
    bad = os.path.join(scratch, "bad")
    rows = read_keyed_text(spark, path, 2, r"\|", header=False, drop_last=True, quarantine=bad).collect()
    assert sorted((r.key, r.features) for r in rows) == [(1, [2.5, 3.0]), (4, [6.0, 7.0])]
    assert sorted((r.line_no, r.reason) for r in spark.read.parquet(bad).collect()) == [(3, "key is no whole number"), (4, "non-numeric field"), (5, "wrong field count")]
    assert [r.key for r in read_keyed_text(spark, path, 2, r"\|", drop_last=True, quarantine=bad + "2").collect()] == [4]
