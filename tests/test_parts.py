"""Record numbers over parts of a file, exact medians, prices of other feeds and redelivered files. All input is made up."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tessera.operators.medians import group_median
from tessera.operators.reshape import segment
from tessera.plans import market, stocks, task_logs
from tessera.sources.files import read_csv


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_parts_of_a_file_are_numbered_alike(spark, size):
    rng = random.Random(1)
    rows = [(f, n, rng.random() < 0.3) for f in ("a", "b", None) for n in range(100)]
    lines = spark.createDataFrame(rows, "file string, n int, start boolean")
    whole = segment(lines, ["file"], ["n"], F.col("start"))
    parted = segment(lines, ["file"], ["n"], F.col("start"), part=F.floor(F.col("n") / size))
    assert parted.columns == ["file", "n", "start", "record_id"]
    assert sorted(parted.collect(), key=str) == sorted(whole.collect(), key=str)
    plan = parted._jdf.queryExecution().optimizedPlan().toString()
    ordered = [line for line in plan.splitlines() if "Window [" in line and "n#" in line.split("], [")[-1]]
    assert ordered and all("__part" in line for line in ordered)  # no task orders the lines of a whole file


@pytest.mark.parametrize("width", [0.5, 10, 10_000])
def test_group_medians(spark, width):
    rng = random.Random(2)
    rows = [(k, rng.choice([rng.uniform(-50, 50), 7.25])) for k in ("a", "a", "a", "b", None) for _ in range(rng.randint(1, 60))] + [("c", None), ("d", 1.0)]
    got = {r.k: r.median for r in group_median(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", width).collect()}
    groups = {k: [v for j, v in rows if j == k and v is not None] for k, _ in rows}
    assert got == pytest.approx({k: statistics.median(v) for k, v in groups.items() if v})


def test_prices_of_another_layout(spark):
    line = "2024-03-05,2024-03-05 10:00:00.1,T,ABC,2024-03-05 10:00:00.1,1,NYSE,{},{}"
    rows = [("feeds/csv/d/NYSE/a.txt", line.format(*x)) for x in (("12.50", "x"), ("12.49", "x"), ("x", "3"), ("99999999999", "3"))]
    lines = spark.createDataFrame(rows, "source_file string, line string")
    found = market.parse_feed_lines(lines, trade_price_index=7, price_type=DecimalType(10, 0)).collect()
    assert [(r.partition, r.trade_pr and int(r.trade_pr)) for r in found] == [("T", 13), ("T", 12), ("B", None), ("B", None)]


def test_redelivered_minute_files_change_nothing(spark, tmp_path):
    def file(folder, day, *bars):
        return [(f"{folder}/{day}/ABC_{day}.csv", n, f"{day} 09:{30 + m}:00-05:00,{o},{h},{low},{c},{c},{v}" if m is not None else "junk")
                for n, (m, o, h, low, c, v) in enumerate(bars, 1)]

    land = lambda *rows: [tuple(r) for r in stocks.land_daily_bars(spark.createDataFrame(sum(rows, []), "file_name string, line_no int, line string"),
                                                                   str(tmp_path / "out")).orderBy("date").collect()]
    monday, tuesday = "2024-01-08", "2024-01-09"
    first = file("in", monday, (1, 5.0, 9.0, 4.0, 6.0, 10), (0, 3.0, 4.0, 2.0, 4.0, 5), (None, 0, 0, 0, 0, 0))
    once = land(first, file("in", tuesday, (0, 1.0, 1.0, 1.0, 1.0, 1)))
    assert [r[:1] + r[2:] for r in once] == [("ABC", 3.0, 9.0, 2.0, 6.0, 15, 6.0, 2), ("ABC", 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1)]
    assert land(first, file("retry", monday, *[(1, 5.0, 9.0, 4.0, 6.0, 10), (0, 3.0, 4.0, 2.0, 4.0, 5)])) == once[:1]
    assert spark.read.parquet(str(tmp_path / "out/daily_bars")).count() == 2  # Tuesday is as it was
    assert land(file("in", monday, (None, 0, 0, 0, 0, 0))) == []  # a date without valid lines is emptied


def test_tries_make_up_runs(spark):
    failed, fine = "ERROR - Failed to execute job 1", "INFO - done"
    tree = {"logs/d/t/r1/1.log": failed, "logs/d/t/r1/2.log": fine, "logs/d/t/r2/2.log": fine, "logs/d/t/r2/10.log": failed, "x/d/t/r2/010.log": failed,
            "logs/d/t/r3/1.log": fine, "logs/d/t/r4/1.txt": failed, "d/T/r1/1.log": failed, "logs/only/1.log": failed}
    lines = spark.createDataFrame([(p, n, x) for p, x in tree.items() for n in (1, 2)], "log_path string, line_no int, line string")
    found = {(r.dag, r.task): tuple(r)[2:] for r in task_logs.retry_summary(task_logs.tries(lines)).collect()}
    # Runs, tries, failed tries, recovered runs, failed runs.
    assert found == {("d", "t"): (3, 5, 2, 1, 1), ("d", "T"): (1, 1, 1, 0, 1)}


def test_types_of_a_csv_are_inferred_on_request(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,price,day,name\n1,2.5,2024-01-08,x\n2,,2024-01-09,3\n")
    assert read_csv(spark, str(tmp_path / "a.csv")).dtypes == [("n", "int"), ("price", "double"), ("day", "date"), ("name", "string")]
