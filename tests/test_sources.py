"""Readers and writers on files the test writes, and the reshaping helpers."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from tessera.operators.reshape import flag_group_max, pivot_tags, segment
from tessera.plans import task_logs
from tessera.sources import (
    month_range, read_csv, read_lines, read_months, read_records, read_tree, register, write_csv,
)
from tessera.sources.files import replace_partitions


def test_month_range():
    assert month_range("2015-11", "2016-02") == ["2015-11", "2015-12", "2016-01", "2016-02"]
    assert month_range("2016-02", "2016-01") == []


def test_read_lines_and_tree(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "one.log").write_text("x\n[t] ERROR - Failed to execute job 1 for task t\n")
    with gzip.open(tmp_path / "a" / "b" / "two.log.gz", "wt") as f:
        f.write("y\n")
    (tmp_path / "a" / "b" / "three.log").write_text("z\n")
    (tmp_path / "a" / "b" / "notes.txt").write_text("ignored\n")
    tree = read_tree(spark, str(tmp_path / "a"), "*.log")
    assert sorted(r.line for r in tree.collect()) == ["[t] ERROR - Failed to execute job 1 for task t", "x", "z"]
    lines = read_lines(spark, str(tmp_path / "a" / "b" / "*.gz"))
    assert [r.line for r in lines.collect()] == ["y"]


def test_read_records_and_months(spark, tmp_path):
    body = '[Event "Rated Blitz game"]\n[EventDate "2020.01.01"]\n\n1. e4 1-0\n\n'
    (tmp_path / "games_2020-01.pgn").write_text(body * 3)
    (tmp_path / "games_2020-03.pgn").write_text(body)
    recs = read_records(spark, str(tmp_path / "games_2020-01.pgn"))
    assert recs.count() == 3 and all(r.record.startswith('[Event "Rated') for r in recs.collect())
    months = read_months(spark, str(tmp_path / "games_{month}.pgn"), "2019-12", "2020-04")
    assert sorted((r.month, r["count"]) for r in months.groupBy("month").count().collect()) == [
        ("2020-01", 3), ("2020-03", 1)]


def test_csv_by_position_and_capped_files(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a, b ,c\n1,x,2.5\n2,,3.0\n")
    df = read_csv(spark, str(tmp_path / "in.csv"), "id int, name string, v double")
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, "x", 2.5), (2, None, 3.0)]
    big = spark.range(0, 1000).withColumn("g", F.col("id") % 2)
    write_csv(big, str(tmp_path / "out"), rows_per_file=100)
    back = spark.read.option("header", "true").csv(str(tmp_path / "out"))
    assert back.count() == 1000
    assert back.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 100


def test_replace_partitions_leaves_others(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "v int, day string"), path, "day")
    replace_partitions(spark.createDataFrame([(3, "b")], "v int, day string"), path, "day")
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (3, "b")]


def test_register_names_and_drops_views(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with register({"tmp_numbers": df}) as session:
        assert session.sql("select sum(x) from tmp_numbers").first()[0] == 1
    assert not spark.catalog.tableExists("tmp_numbers")


def test_reshape_helpers(spark):
    kv = spark.createDataFrame([(1, "White", "ana"), (1, "Black", "bo"), (2, "White", "cy")], "g int, k string, v string")
    wide = {r.g: (r.White, r.Black) for r in pivot_tags(kv, ["g"], "k", "v", ["White", "Black"]).collect()}
    assert wide == {1: ("ana", "bo"), 2: ("cy", None)}
    lines = spark.createDataFrame([("f", 1, "[Event"), ("f", 2, "x"), ("f", 3, "[Event"), ("f", 4, "y")],
                                  "f string, n int, line string")
    ids = [r.record_id for r in segment(lines, ["f"], ["n"], F.col("line").startswith("[Event")).orderBy("n").collect()]
    assert ids == [1, 1, 2, 2]
    flags = flag_group_max(spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("b", None)], "k string, v int"), ["k"], "v")
    assert sorted((r.k, r.v or 0, r.is_max) for r in flags.collect()) == [
        ("a", 1, False), ("a", 3, True), ("a", 3, True), ("b", 0, False)]


def test_failures_by_folder_reads_rotated_logs(spark, tmp_path):
    failed = f"[2024-01-01] {task_logs.FAILURE} 7\n"  # made-up log lines
    for folder, name, text in (("a/load", "1.log", failed + "fine\n"), ("a/load", "1.log.gz", failed), ("b/load", "1.log", "fine\n"),
                               ("b/load", "notes.txt", failed), ("b/empty", "1.log", "")):
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / name).write_bytes(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())
    got = {tuple(r) for r in task_logs.failures_by_folder(spark, str(tmp_path)).collect()}
    assert got == {("a/load", 3, 2), ("b/load", 1, 0)}
    assert {tuple(r) for r in task_logs.failures_by_folder(spark, str(tmp_path), levels=1).collect()} == {("load", 4, 2)}
