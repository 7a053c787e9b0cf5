"""Hourly fraud counts over restarts, rings, relays and the join behind them. All messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
from datetime import timedelta

import pytest

from tessera.operators.components import connected_components
from tessera.operators.rangejoin import range_join
from tessera.plans import transfers as plans
from tessera.streaming import transfers

START = dt.datetime(2024, 5, 1)
SCHEMA = "kafka_partition int, kafka_offset long, published_at timestamp_ntz, value string"


def message(offset, minutes, amount, source="a", target="b"):
    return 0, offset, START + timedelta(minutes=minutes), json.dumps({"source": source, "target": target, "amount": amount})


def test_late_messages_and_restarts_keep_every_count(spark, tmp_path):
    table, out, checkpoint = (str(tmp_path / x) for x in ("transfer_messages.parquet", "hours", "checkpoint"))

    def counted(*messages):
        if messages:
            spark.createDataFrame(messages, SCHEMA).coalesce(1).write.mode("append").parquet(table)
        transfers.start_hourly_alerts(transfers.message_stream(spark, str(tmp_path), max_files_per_trigger=1), out, checkpoint).awaitTermination()
        return [tuple(r) for r in transfers.latest_alerts(spark, out).orderBy("hour").collect()]

    first, second = START, START + timedelta(hours=1)
    assert counted(message(1, 10, 950), message(2, 59.99, 10), message(3, 60, 5)) == [(first, 1, 1, 0, 50.0), (second, 0, 1, 0, 0.0)]
    later = counted((0, 4, START + timedelta(hours=30), None), message(5, 3 * 24 * 60, 900))
    assert later[2:] == [(START + timedelta(hours=30), 0, 0, 1, None), (START + timedelta(days=3), 1, 0, 0, 100.0)]
    # A restart with nothing new, and then a message that is three days late and one published twice.
    assert counted() == later
    assert counted(message(6, 0, 899.99), message(7, 61, 1000), message(7, 61, 1000))[:2] == [(first, 1, 2, 0, 100 / 3), (second, 2, 1, 0, 200 / 3)]


def test_each_part_of_the_counts_has_a_task_of_its_own(spark, tmp_path):
    rows = [message(i, 60 * i, 950) for i in range(500)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(tmp_path / "transfer_messages.parquet"))
    query = transfers.start_hourly_alerts(transfers.message_stream(spark, str(tmp_path)), str(tmp_path / "hours"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    status = spark.sparkContext.statusTracker()
    stages = {i for job in status.getJobIdsForGroup(str(query.runId)) for i in status.getJobInfo(job).stageIds}
    tasks = [status.getStageInfo(i).numTasks for i in stages]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert parts > 1 and sorted(tasks) == [1, parts, parts]  # read, count, write
    assert transfers.latest_alerts(spark, str(tmp_path / "hours")).count() == 500


def test_only_the_named_table_is_read(spark, tmp_path):
    for name in ("transfer_messages", "transfer_messages_old"):
        spark.createDataFrame([message(i, i, 5) for i in range(10)], SCHEMA).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert transfers.transfer_routing(spark, str(tmp_path)).count() == 10


def test_components_equal_merging_sets(spark):
    rng = random.Random(3)
    edges = [(f"n{rng.randrange(120)}", f"n{rng.randrange(120)}") for _ in range(90)]
    edges += [(f"p{i:03}", f"p{i + 1:03}") for i in range(60)] + [("hub", f"h{i}") for i in range(200)] + [("x", "x"), ("X", "x"), (None, "n1"), ("alone", "alone")]
    groups = {n: {n} for e in edges for n in e if None not in e}
    for a, b in edges:
        if a and b and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for n in groups[b]:
                groups[n] = groups[a]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == {n: min(group) for n, group in groups.items()}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_rings_count_suspicious_transfers_only(spark):
    rows = [message(1, 0, 950, "b", "a"), message(2, 0, 900, "c", "b"), message(3, 0, 10, "c", "z"), message(4, 0, 990, "self", "self"),
            message(5, 0, 990, "", "a"), message(6, 0, 990, 7, "a"), message(1, 0, 950, "b", "a"), (0, 9, START, None)]
    found = plans.rings(plans.suspicious_transfers(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(tuple(r) for r in found.collect()) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("self", "self", 1)]


@pytest.mark.parametrize("cells", [1, 4, 7])
def test_range_join_equals_all_pairs(spark, cells):
    rng = random.Random(cells)
    look_back = timedelta(minutes=10)

    def rows(n):  # one key has half of all rows; times repeat and lie exactly a look-back apart
        return [(rng.choice(["hot", "hot", "k1", "k2", None]), START + timedelta(minutes=rng.randrange(-90, 90)), i) for i in range(n)] + [("hot", None, -1)]

    later, earlier = rows(300), rows(300)
    joined = range_join(spark.createDataFrame(later, "k string, t timestamp_ntz, a int"), spark.createDataFrame(earlier, "k string, s timestamp_ntz, b int"),
                        ["k"], "t", "s", look_back, cells)
    want = [(a, b) for k, t, a in later for j, s, b in earlier if k and k == j and t and s and timedelta(0) < t - s <= look_back]
    assert sorted((r.a, r.b) for r in joined.collect()) == sorted(want)
    keys = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "__cell" in keys.split("Join Inner")[1].splitlines()[0]  # the hot key is joined cell by cell
    with pytest.raises(ValueError):
        range_join(joined, joined, ["k"], "t", "s", timedelta(0))


def test_relays_within_the_window(spark):
    rows = [message(1, 0, 950, "a", "b"), message(2, 0, 950, "b", "c"), message(3, 24 * 60, 900, "b", "a"), message(4, 24 * 60 + 0.001, 900, "b", "a"),
            message(5, 5, 950, "b", "b"), message(6, 6, 10, "b", "a"), message(7, 1, 901, "B", "a")]
    found = plans.relays(plans.suspicious_transfers(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [(r.account, r.in_offset, r.out_offset, r.received_from, r.sent_to, r.delay_seconds) for r in found] == [("b", 1, 3, "a", "a", 86400.0)]
