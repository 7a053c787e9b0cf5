"""Reruns, late and malformed lines, and tables stored as folders. All input is made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.dedup import keep_first
from tessera.operators.windows import trailing_mean
from tessera.plans import market
from tessera.streaming import transfers

CSV = "feeds/csv/day/NYSE/a.txt"


def trade(day, clock, seq, price, arrival=None):
    return CSV, f"{day},{arrival or day} {clock}.000,T,ABC,{day} {clock}.000,{seq},NYSE,10,{price}"


def quote(day, clock, seq, bid, size=1):
    return CSV, f"{day},{day} {clock}.000,Q,ABC,{day} {clock}.000,{seq},NYSE,{bid},{size},{bid},1"


@pytest.fixture
def feed(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "source_file string, line string")


def test_trailing_mean_is_the_same_in_every_plan(spark):
    rows = spark.createDataFrame([("a", f"2024-03-05 10:0{i}:00", p) for i, p in enumerate(("100", "33.5", "33.5"))],
                                 "k string, t string, p string")
    rows = rows.select("k", F.col("t").cast("timestamp_ntz").alias("t"), F.col("p").cast("decimal(18,6)").alias("p"))
    plain, bucketed = ({r.t: r.mov_avg for r in trailing_mean(rows, ["k"], "t", "p", bucket_minutes=b).collect()} for b in (None, 1))
    assert plain == bucketed
    assert plain[max(plain)] == 55.666666666666664


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_late_trade_leaves_other_days_alone(spark, feed, tmp_path, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        out = str(tmp_path / "market")
        market.end_of_day(feed(trade("2024-03-04", "10:00:00", 1, 10), trade("2024-03-04", "11:00:00", 9, 20),
                               quote("2024-03-04", "12:00:00", 10, 21)), out)
        late = trade("2024-03-04", "09:00:00", 0, 5, "2024-03-05")
        run = lambda *rows: market.end_of_day(feed(*rows), out, ["2024-03-05"]).collect()
        found = run(late, trade("2024-03-05", "10:00:00", 1, 30), quote("2024-03-05", "11:00:00", 2, 21.5, -2147483648))
        assert [float(r.bid_pr_mv) for r in found] == [1.5]
        stored = spark.read.parquet(f"{out}/trades").where("trade_dt = '2024-03-04'")
        assert sorted(float(r.trade_pr) for r in stored.collect()) == [10, 20]
        assert run(trade("2024-03-05", "10:00:00", 1, 30)) == []
        assert spark.read.parquet(f"{out}/quote_movement").select("trade_dt").distinct().count() == 1
        assert spark.read.parquet(f"{out}/events").where("partition = 'Q'").count() == 0
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_only_whole_json_objects_are_events(feed):
    good = ('{"trade_dt": "2024-03-05", "file_tm": "2024-03-05 10:00:00.1", "event_type": "T", "symbol": "ABC", '
            '"event_tm": "2024-03-05 10:00:00.1", "event_seq_nb": 1, "exchange": "X", "price": 2.5}')
    bad = [good + " junk", good + good, good + "," + good, good.replace('"', "'"), "[" + good + "]",
           good.replace('"ABC"', "true"), good.replace('"ABC"', '{"a": 1}'), good.replace('"ABC"', "[1]"), good[:-1] + ",}"]
    lines = feed(*(("feeds/json/day/X/a.txt", line) for line in (good, " " + good, *bad)))
    kinds = [r.partition for r in market.parse_feed_lines(lines).collect()]
    assert sorted(kinds) == ["B"] * len(bad) + ["T"] * 2


def test_routes_of_odd_messages(spark):
    cases = {'{"amount": 900}': "fraud", '{"amount": 899.99999999999999999}': "legit", '\n\t{"amount": 950}': "fraud",
             '{"amount": 950} junk': "invalid", "{'amount': 950}": "invalid", '{"amount": "950"}': "invalid",
             '{"amount": null}': "invalid", "[1]": "invalid", '{"amount": 1e300}': "fraud", "": "invalid", '{"a": 1},{"amount": 1}': "invalid"}
    got = spark.createDataFrame([(k,) for k in cases], "value string").select("value", transfers.route_of(F.col("value")).alias("r"))
    assert {r.value: r.r for r in got.collect()} == cases


@pytest.mark.parametrize("parts", [1, 4])
def test_routing_reads_folders(spark, tmp_path, parts):
    rows = spark.range(100).selectExpr("0 as kafka_partition", "id as kafka_offset", "timestamp_ntz'2024-05-01 00:00:00' as published_at",
                                       "'{\"amount\": 5}' as value")
    rows.repartition(parts).write.parquet(str(tmp_path / "transfer_messages.parquet"))
    assert transfers.transfer_routing(spark, str(tmp_path)).count() == 100


def test_dedup_keeps_ties_in_one_scan(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (1, 5, "b"), (1, 6, "c"), (None, 1, "d"), (None, 2, "e")], "k int, t int, v string")
    kept = keep_first(rows, ["k"], ["t"])
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.v for r in kept.collect()) == ["a", "a", "b", "d"]
    assert plan.count("Exchange ") <= 2 and plan.count("Scan ") == 1
