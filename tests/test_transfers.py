"""Payment routing: the amount rules on made-up messages, and the stream equal to the
batch result after a stop and restart."""

from __future__ import annotations

import collections

from tessera.streaming import transfers

# Made-up payment messages for the test.
MESSAGES = [
    (0, 1, '{"source": "AAAAAAAAAAAA", "target": "BBBBBBBBBBBB", "amount": 900.00, "currency": "USD"}', "fraud"),
    (0, 2, '{"source": "AAAAAAAAAAAA", "target": "BBBBBBBBBBBB", "amount": 899.99, "currency": "USD"}', "legit"),
    (0, 3, '{"source": "AAAAAAAAAAAA", "amount": 950, "currency": "EUR"}', "fraud"),
    (0, 4, '{"source": "AAAAAAAAAAAA", "amount": "950.00"}', "invalid"),
    (0, 5, '{"source": "AAAAAAAAAAAA", "currency": "USD"}', "invalid"),
    (0, 6, '{"source": "AAAAAAAAAAAA", "amount": null}', "invalid"),
    (1, 1, None, "invalid"),
    (1, 2, '{"source": "AAAAAAAAAAAA", "amount": 12.5', "invalid"),
    (1, 3, '[{"amount": 950}]', "invalid"),
    (1, 4, '{"amount": 1.00, "note": "' + "x" * 5000 + '"}', "legit"),
    (1, 5, "950", "invalid"),
    (1, 6, '{"amount": true}', "invalid"),
]


def test_routes(spark):
    df = spark.createDataFrame([m[:3] for m in MESSAGES], "kafka_partition int, kafka_offset bigint, value string")
    got = {(r.kafka_partition, r.kafka_offset): (r.route, r.value) for r in transfers.route(df).collect()}
    for p, o, value, want in MESSAGES:
        assert got[(p, o)] == (want, value), (p, o)


def test_stream_equals_batch_after_restart(spark, tmp_path):
    import pandas as pd

    src = tmp_path / "tables" / "transfer_messages.parquet"
    src.mkdir(parents=True)

    def deliver(name, part):
        frame = pd.DataFrame([(p, o, pd.NaT, v) for p, o, v, _ in part],
                             columns=["kafka_partition", "kafka_offset", "published_at", "value"])
        frame = frame.astype({"kafka_partition": "int32", "kafka_offset": "int64", "published_at": "datetime64[us]"})
        frame.to_parquet(src / name, index=False)

    out, ck = str(tmp_path / "topics"), str(tmp_path / "ck")

    def run():
        q = transfers.start_routing(transfers.message_stream(spark, str(src.parent), max_files_per_trigger=1), out, ck)
        q.awaitTermination()
        return spark.read.parquet(out).count()

    deliver("part-1.parquet", MESSAGES[:6])
    assert run() == 6
    deliver("part-2.parquet", MESSAGES[6:9])
    deliver("part-3.parquet", MESSAGES[9:])
    assert run() == len(MESSAGES)
    assert run() == len(MESSAGES)
    streamed = collections.Counter((r.kafka_partition, r.kafka_offset, r.value, r.route)
                                   for r in spark.read.parquet(out).collect())
    batch = collections.Counter((p, o, v, want) for p, o, v, want in MESSAGES)
    assert streamed == batch
