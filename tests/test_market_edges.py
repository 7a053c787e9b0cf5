"""Hand-made feed lines with hand-computed answers, and brute-force checks of the as-of
join and the trailing mean under every bucketing."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators.asof import asof_join
from tessera.operators.windows import trailing_mean
from tessera.plans import market

CSV = "feeds/csv/{day}/NYSE/p0.txt"
JSON = "feeds/json/{day}/NASDAQ/p0.txt"


def trade(day, arrival, t, seq, price, size=100, sym="ABC"):
    return (CSV.format(day=day), f"{day},{day} {arrival},T,{sym},{day} {t},{seq},NYSE,{size},{price}")


def quote(day, arrival, t, seq, bid, ask, sym="ABC"):
    return (CSV.format(day=day), f"{day},{day} {arrival},Q,{sym},{day} {t},{seq},NYSE,{bid},100,{ask},200")


D1, D2 = "2024-03-04", "2024-03-05"
WORKED = [
    trade(D1, "15:58:00.5", "15:58:00.0", 98, "9.40"),
    trade(D1, "15:59:00.5", "15:59:00.0", 99, "9.50"),
    trade(D2, "10:00:00.5", "10:00:00.0", 10, "10.00"),
    trade(D2, "10:30:00.5", "10:30:00.0", 20, "20.00"),
    trade(D2, "10:31:00.5", "10:31:00.0", 21, "40.00"),
    # Re-delivered two hours later: must not count twice.
    trade(D2, "12:31:00.5", "10:31:00.0", 21, "40.00"),
    quote(D2, "09:59:00.5", "09:59:00.0", 5, "11.00", "12.00"),
    quote(D2, "10:30:00.5", "10:30:00.0", 19, "11.00", "12.00"),
    quote(D2, "10:31:00.5", "10:31:00.0", 22, "11.00", "12.00"),
    quote(D2, "12:00:00.5", "12:00:00.0", 30, "11.00", "12.00"),
]
EXPECTED = {  # quote time: (last_trade_pr, last_mov_avg_pr)
    "09:59": (None, None),
    "10:30": (Decimal("10.000000"), 10.0),
    "10:31": (Decimal("20.000000"), 15.0),
    "12:00": (Decimal("40.000000"), 30.0),
}


@pytest.mark.parametrize("bucket", [None, 1, 30, 45, 60])
def test_worked_case(spark, tmp_path, bucket):
    lines = spark.createDataFrame(WORKED, "source_file string, line string")
    out = market.end_of_day(lines, str(tmp_path / "eod"), bucket_minutes=bucket)
    rows = {r["event_tm"].strftime("%H:%M"): r for r in out.collect()}
    assert set(rows) == set(EXPECTED)
    for t, (price, avg) in EXPECTED.items():
        r = rows[t]
        assert r["last_trade_pr"] == price
        assert r["last_mov_avg_pr"] == (pytest.approx(avg) if avg is not None else None)
        assert r["bid_pr_mv"] == Decimal("1.500000")
        assert r["ask_pr_mv"] == Decimal("2.500000")
    # The job landed every intermediate table.
    for name in ("events", "trades", "quotes", "quote_movement"):
        assert (tmp_path / "eod" / name).is_dir()


def test_rerun_of_one_day_replaces_only_that_day(spark, tmp_path):
    lines = spark.createDataFrame(WORKED, "source_file string, line string")
    root = str(tmp_path / "eod")
    first = market.end_of_day(lines, root).count()
    again = market.end_of_day(lines, root, dates=[D2])
    assert again.count() == first == 4
    stored = spark.read.parquet(f"{root}/quote_movement")
    assert stored.count() == 4


BAD = [
    (CSV.format(day=D2), "2024-03-05,2024-03-05 10:00:00.1,X,ABC,2024-03-05 10:00:00.0,1,NYSE,1,2,3,4"),
    (CSV.format(day=D2), "2024-03-05,2024-03-05 10:0"),
    (CSV.format(day=D2), "2024-03-05,2024-03-05 10:00:00.1,T,ABC,2024-03-05 10:00:00.0,1,NYSE,100,N/A"),
    (CSV.format(day=D2), "2024-03-05,2024-03-05 10:00:00.1,T,ABC,2024-03-05 10:00:00,1,NYSE,100,5.0"),
    (CSV.format(day=D2), "2024-03-05,2024-03-05 10:00:00.1,T,ABC,2024-03-05 10:00:00.0,99999999999,NYSE,100,5.0"),
    (CSV.format(day=D2), "2024-03-05,2024-03-05 10:00:00.1,Q,ABC,2024-03-05 10:00:00.0,1,NYSE,5.0,100,5.1"),
    (CSV.format(day=D2), ""),
    (CSV.format(day=D2), "#~~~~~~~~~~ junk ~~~~~~~~~~"),
    (JSON.format(day=D2), '{"trade_dt": "2024-03-05", "file_tm": "2024-03-05 10:00:00.1", "event_type": "T"'),
    (JSON.format(day=D2), '{"trade_dt": "2024-03-05", "file_tm": "2024-03-05 10:00:00.1", "event_type": "T", '
                          '"symbol": "ABC", "event_tm": "2024-03-05 10:00:00.0", "event_seq_nb": 1, '
                          '"exchange": "NASDAQ", "price": 5.0, "size": 100,}'),
    ("other/2024-03-05/x.txt", "2024-03-05,2024-03-05 10:00:00.1,T,ABC,2024-03-05 10:00:00.0,1,NYSE,100,5.0"),
]
GOOD = [
    (CSV.format(day=D2), "2024-03-05,2024-03-05 10:00:00.1,T,ABC,2024-03-05 10:00:00.0,1,NYSE,100,5.0\r"),
    (CSV.format(day=D2), "2024-03-05,2024-03-05 10:00:00.123456,Q,ABC,2024-03-05 10:00:00.1,2,NYSE,5.0,100,5.1,300"),
    (JSON.format(day=D2), '{"trade_dt": "2024-03-05", "file_tm": "2024-03-05 10:00:00.1", "event_type": "T", '
                          '"symbol": "ABC", "event_tm": "2024-03-05 10:00:00.0", "event_seq_nb": "3", '
                          '"exchange": "NASDAQ", "price": "5.25", "size": 100}'),
]


def test_every_bad_line_is_quarantined_with_its_text(spark):
    df = market.parse_feed_lines(spark.createDataFrame(BAD + GOOD, "source_file string, line string"))
    rows = df.collect()
    assert len(rows) == len(BAD) + len(GOOD)
    bad = [r for r in rows if r["partition"] == "B"]
    assert sorted(r["meta_data"] for r in bad) == sorted(line for _, line in BAD)
    assert all(r["symbol"] is None and r["trade_dt"] is None for r in bad)
    good = sorted((r for r in rows if r["partition"] != "B"), key=lambda r: r["event_seq_nb"])
    assert [r["partition"] for r in good] == ["T", "Q", "T"]
    assert good[0]["trade_pr"] == Decimal("5.000000") and good[0]["bid_pr"] is None
    assert good[1]["ask_size"] == 300 and good[1]["trade_pr"] is None
    assert good[1]["arrival_tm"] == dt.datetime(2024, 3, 5, 10, 0, 0, 123456)
    assert good[2]["trade_pr"] == Decimal("5.250000") and good[2]["exchange"] == "NASDAQ"
    assert all(r["meta_data"] is None for r in good)


def test_dedup_keeps_earliest_arrival_and_its_ties(spark):
    lines = [
        trade(D2, "10:00:00.5", "10:00:00.0", 1, "5.00"),
        trade(D2, "10:00:00.5", "10:00:00.0", 1, "5.00"),
        trade(D2, "11:00:00.5", "10:00:00.0", 1, "5.00"),
        trade(D2, "10:05:00.5", "10:05:00.0", 2, "6.00"),
    ]
    events = market.parse_feed_lines(spark.createDataFrame(lines, "source_file string, line string"))
    cleaned = market.clean_trades(events)
    got = sorted((r["event_seq_nb"], r["arrival_tm"].hour, r["arrival_tm"].minute) for r in cleaned.collect())
    assert got == [(1, 10, 0), (1, 10, 0), (2, 10, 5)]
    # Idempotent.
    again = market.keep_first(cleaned, market.EVENT_KEY, [F.col("arrival_tm")])
    assert again.count() == cleaned.count()


def test_equal_time_trades_and_strictness(spark):
    lines = [
        trade(D2, "10:00:00.5", "10:00:00.0", 1, "5.00"),
        trade(D2, "10:00:00.5", "10:00:00.0", 2, "7.00"),
        trade(D2, "10:00:00.6", "10:00:00.0", 2, "6.00"),
        trade(D2, "10:01:00.5", "10:01:00.0", 3, "9.00"),
        quote(D2, "10:01:00.5", "10:01:00.0", 4, "1.00", "2.00"),
    ]
    events = market.parse_feed_lines(spark.createDataFrame(lines, "source_file string, line string"))
    trades = market.moving_average(events.where("partition = 'T'").select(*market.TRADE_COLUMNS))
    out = market.enrich_quotes(market.land_quotes(events), trades).collect()
    assert len(out) == 1
    # The 10:01 trade is at the quote's time and never matches; of the 10:00 trades the
    # highest sequence number wins, then the highest price.
    assert out[0]["last_trade_pr"] == Decimal("7.000000")


def _brute_asof(quotes, trades):
    out = []
    for key, t in quotes:
        best = None
        for k2, t2, seq, price in trades:
            if k2 == key and t2 < t and (best is None or (t2, seq, price) > best[:3]):
                best = (t2, seq, price)
        out.append((key, t, best[2] if best else None))
    return sorted(out, key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_asof_join_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 5, 9, 30)

    def at():
        # Coarse minutes so that equal times are common; gaps longer than a bucket occur.
        return base + dt.timedelta(minutes=rnd.choice([0, 1, 2, 5, 61, 62, 130, 131, 300]) + rnd.randint(0, 3))

    trades = [(rnd.choice("ab"), at(), rnd.randint(1, 4), rnd.randint(1, 9)) for _ in range(60)]
    quotes = [(rnd.choice("abc"), at()) for _ in range(60)]
    tdf = spark.createDataFrame(trades, "k string, t timestamp_ntz, seq int, price int")
    qdf = spark.createDataFrame(quotes, "k string, t timestamp_ntz")
    want = _brute_asof(quotes, trades)
    for bucket in (None, 1, 7, 30, 60):
        got = asof_join(qdf, tdf, ["k"], "t", {"price": "price"}, tie_break=["seq", "price"], bucket_minutes=bucket)
        rows = sorted(((r["k"], r["t"], r["price"]) for r in got.collect()),
                      key=lambda r: (r[0], r[1], -1 if r[2] is None else r[2]))
        assert rows == want, bucket


@pytest.mark.parametrize("seed", [4, 5])
def test_trailing_mean_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 5, 9, 30)
    rows = [(rnd.choice("ab"), base + dt.timedelta(seconds=rnd.choice([0, 60, 1800, 1801, 3599, 3600]) + rnd.randint(0, 7200)),
             Decimal(rnd.randint(100, 999)) / 100) for _ in range(80)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v decimal(18,6)")
    span = dt.timedelta(minutes=30)
    want = sorted((k, t, float(sum(v2 for k2, t2, v2 in rows if k2 == k and t - span <= t2 <= t)
                              / sum(1 for k2, t2, _ in rows if k2 == k and t - span <= t2 <= t)))
                  for k, t, _ in rows)
    for bucket in (None, 1, 7, 30, 60):
        got = sorted((r["k"], r["t"], r["m"]) for r in trailing_mean(df, ["k"], "t", "v", 30, "m", bucket).collect())
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g[:2] == w[:2] and g[2] == pytest.approx(w[2]), bucket
