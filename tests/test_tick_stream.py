"""The tick ingest stream on feed files written by the test: output equals the batch
parse, a restart adds nothing twice, and a re-delivered file counts again."""

from __future__ import annotations

import collections

from tessera.plans import market
from tessera.streaming.ticks import feed_line_stream, start_tick_stream

DAY = "2024-03-05"


def _csv(seq, kind="T"):
    if kind == "T":
        return f"{DAY},{DAY} 10:00:0{seq}.5,T,ABC,{DAY} 10:00:0{seq}.1,{seq},NYSE,100,5.{seq}"
    return f"{DAY},{DAY} 10:00:0{seq}.5,Q,ABC,{DAY} 10:00:0{seq}.1,{seq},NYSE,5.0,100,5.1,200"


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines))


def _events(df):
    return collections.Counter(tuple(r) for r in df.select(*market.EVENT_COLUMNS).collect())


def test_stream_restart_and_redelivery(spark, tmp_path):
    landing, out, ck = tmp_path / "landing", str(tmp_path / "events"), str(tmp_path / "ck")
    first = [_csv(1), _csv(2, "Q"), "garbage", _csv(3) + "\r"]
    second = ['{"broken": ', _csv(4, "Q")]
    _write(landing / "d1" / "feeds/csv" / DAY / "NYSE" / "a.txt", first)

    def run():
        q = start_tick_stream(feed_line_stream(spark, str(landing), max_files_per_trigger=1), out, ck)
        q.awaitTermination()
        return spark.read.schema(market.EVENT_SCHEMA).parquet(out)

    assert run().count() == 4
    _write(landing / "d1" / "feeds/json" / DAY / "X" / "b.txt", second)
    # The same file name delivered again in another folder is another delivery.
    _write(landing / "d2" / "feeds/csv" / DAY / "NYSE" / "a.txt", first)
    result = run()
    assert run().count() == result.count() == 10

    batch_rows = [(f"d1/feeds/csv/{DAY}/NYSE/a.txt", x) for x in first] + \
                 [(f"d1/feeds/json/{DAY}/X/b.txt", x) for x in second] + \
                 [(f"d2/feeds/csv/{DAY}/NYSE/a.txt", x) for x in first]
    batch = market.parse_feed_lines(spark.createDataFrame(batch_rows, "source_file string, line string"))
    assert _events(result) == _events(batch)
    assert result.where("partition = 'B'").count() == 4
