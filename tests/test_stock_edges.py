"""Daily-bar statistics and minute-bar landing on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import stocks

BARS = [
    ("AAA", "2015-01-02", 50.0, 80.0, 40.0, 60.0, 100, 60.0),
    ("AAA", "2015-01-05", 55.0, 90.0, 50.0, 59.0, 0, 59.0),
    ("AAA", "2015-01-06", 55.0, 90.0, 50.0, None, 300, 58.0),
    ("AAA", "2015-01-06", 55.0, 90.0, 50.0, None, 300, 58.0),
    ("BBB", "2016-02-01", 10.0, 20.0, 5.0, 15.0, 10, 15.0),
    ("BBB", "2016-03-01", 10.0, 20.0, 5.0, 16.0, 20, 16.0),
]


@pytest.fixture(scope="module")
def bars(spark):
    return spark.createDataFrame(BARS, "symbol string, date string, open double, high double, low double, "
                                       "close double, volume long, adj_close double").withColumn("date", F.to_date("date"))


def test_per_symbol_statistics(bars):
    agg = stocks.per_symbol(
        bars, F.count_if(F.col("close") < 60).alias("below"),
        (F.count_if(F.col("high") > 80) / F.count(F.lit(1))).alias("share"),
        stocks.pearson(F.col("high"), F.col("volume")).alias("corr"),
    )
    got = {r.symbol: (r.below, r.share, r.corr) for r in agg.collect()}
    assert got["AAA"][0] == 1 and got["AAA"][1] == pytest.approx(0.75)
    assert got["BBB"] == (2, 0.0, None)  # constant high: no correlation, no error


def test_first_days_and_peaks(bars):
    first = [(r.symbol, str(r.date), r.hv_ratio) for r in stocks.first_days(bars, 3).orderBy("symbol", "date").collect()]
    assert first == [("AAA", "2015-01-02", 0.8), ("AAA", "2015-01-05", None), ("AAA", "2015-01-06", 0.3),
                     ("BBB", "2016-02-01", 2.0), ("BBB", "2016-03-01", 1.0)]
    peaks = {r.symbol: (str(r.date), r.high) for r in stocks.peak_days(bars).collect()}
    assert peaks == {"AAA": ("2015-01-05", 90.0), "BBB": ("2016-02-01", 20.0)}


def test_profile(bars):
    rows = {(r.symbol, r.column_name): r for r in stocks.profile(bars).collect()}
    assert rows[("AAA", "close")].non_null == 2 and rows[("AAA", "close")].mean == pytest.approx(59.5)
    assert rows[("BBB", "high")].stddev == 0.0 and rows[("AAA", "volume")].min == 0.0


LINES = [
    ("marketdata/2024-01-08/AAA_2024-01-08.csv", 1, "date,open,high,low,close,adj_close,volume"),
    ("marketdata/2024-01-08/AAA_2024-01-08.csv", 2, "2024-01-08 09:30:00-05:00,1.0,2.0,0.5,1.5,1.5,100"),
    ("marketdata/2024-01-08/AAA_2024-01-08.csv", 3, "2024-01-08 09:31:00-05:00,1.5,2.5,1.0,2.0,2.0,200"),
    ("marketdata/2024-01-08/AAA_2024-01-08.csv", 4, "2024-01-08 09:32:00-05:00,2.0,2.1"),
    ("marketdata/2024-01-08/AAA_2024-01-08.csv", 5, ""),
    ("marketdata/retry/AAA_2024-01-08.csv", 1, "2024-01-08 09:30:00-05:00,1.0,2.0,0.5,1.5,1.5,100"),
    ("marketdata/retry/AAA_2024-01-08.csv", 2, "2024-01-08 09:32:00-05:00,2.0,2.1,1.9,2.05,2.05,50"),
    ("marketdata/2024-01-09/BRK.B_2024-01-09.csv", 1, "2024-01-09 09:30:00-05:00,1,2,0.5,1.5,1.5,7"),
]


def test_minute_bars(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    bars = stocks.parse_minute_lines(lines)
    got = sorted((r.symbol, str(r.date), r.ts.astimezone(dt.timezone.utc).strftime("%H:%M") if r.ts.tzinfo else
                  r.ts.strftime("%H:%M"), r.volume) for r in bars.collect())
    assert got == [("AAA", "2024-01-08", "14:30", 100), ("AAA", "2024-01-08", "14:31", 200),
                   ("AAA", "2024-01-08", "14:32", 50), ("BRK.B", "2024-01-09", "14:30", 7)]
    first = stocks.preview(bars, 2).where("symbol = 'AAA'").count()
    assert first == 2
    out = str(tmp_path / "bars")
    landed = stocks.land_minute_bars(lines, out)
    assert landed.count() == 4
    assert sorted(p.name for p in (tmp_path / "bars").iterdir() if p.name.startswith("date=")) == [
        "date=2024-01-08", "date=2024-01-09"]
