"""Properties: every line lands exactly once, and results do not depend on how many
shuffle partitions the session uses."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.plans import chess, market

GOOD_CSV = "2024-03-05,2024-03-05 10:00:00.1,T,ABC,2024-03-05 10:00:00.0,1,NYSE,100,5.0"
GOOD_JSON = ('{"trade_dt": "2024-03-05", "file_tm": "2024-03-05 10:00:00.1", "event_type": "Q", "symbol": "ABC", '
             '"event_tm": "2024-03-05 10:00:00.0", "event_seq_nb": 2, "exchange": "X", "bid_pr": 1, '
             '"bid_size": 1, "ask_pr": 2, "ask_size": 3}')

# Made-up feed text: fragments of real lines mixed with junk characters.
line_text = st.one_of(
    st.text(alphabet=',{}:"TQX0123456789 .-\r', max_size=60),
    st.sampled_from([GOOD_CSV, GOOD_JSON, GOOD_CSV + "\r", GOOD_CSV[:40], GOOD_JSON[:-1], ""]),
)
feed_file = st.sampled_from(["feeds/csv/2024-03-05/NYSE/a.txt", "feeds/json/2024-03-05/X/b.txt", "other/c.txt"])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(feed_file, line_text), min_size=1, max_size=25))
def test_good_plus_bad_equals_input(spark, rows):
    df = market.parse_feed_lines(spark.createDataFrame(rows, "source_file string, line string"))
    out = df.collect()
    assert len(out) == len(rows)
    assert all(r.partition in ("T", "Q", "B") for r in out)
    bad = collections.Counter(r.meta_data for r in out if r.partition == "B")
    assert sum(bad.values()) == sum(1 for r in out if r.partition == "B")
    stripped = collections.Counter(line[:-1] if line.endswith("\r") else line for _, line in rows)
    assert not (bad - stripped)


def _rows(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_results_independent_of_partition_count(spark, sf001):
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append((
                _rows(market.quote_enrichment(spark, sf001)),
                _rows(chess.mate_in_one_chances(spark, sf001)),
                _rows(chess.chance_conversion_by_elo(spark, sf001)),
            ))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
