"""Physical-plan checks over every report on the smallest tables: no Python evaluation,
no Cartesian or nested-loop joins, and column pruning down to the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from tessera.plans import chess, chess_archive, market, pgn, qa, stocks, task_logs, tickets, transfers as transfer_reports, vehicles
from tessera.streaming import transfers

MODULES = [market, pgn, chess, stocks, vehicles, qa, tickets, task_logs, transfer_reports, chess_archive]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")
WRITERS = {"tick_ingest", "trade_clean", "quote_landing", "end_of_day_quotes", "minute_bar_landing",
           "chess_report_tables", "trade_clean_latest", "tick_ingest_price_layout", "daily_bars_from_minutes"}


def _reports():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in WRITERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", fn


REPORTS = dict(_reports())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_python_or_cross_products(spark, tiny, name):
    plan = _plan(REPORTS[name](spark, tiny))
    for bad in FORBIDDEN:
        assert bad not in plan, (name, bad)


def test_projection_reaches_the_scan(spark, tiny):
    plan = _plan(stocks.mean_close(spark, tiny))
    assert "ReadSchema: struct<symbol:string,close:double>" in plan


def test_filters_reach_the_scan(spark, tiny):
    plan = _plan(task_logs.failure_lines(spark, tiny))
    assert "PushedFilters: [IsNotNull(log_path), IsNotNull(line), StringEndsWith(log_path,.log)" in plan


def test_parse_filter_stays_above_the_decoder(spark, tiny):
    lines = spark.read.parquet(f"{tiny}/tick_lines.parquet")
    plan = _plan(market.parse_feed_lines(lines).where("partition = 'T'"))
    # from_json appears once (inside the single decode), not inlined into the filter.
    assert plan.count("from_json") == 1


def test_routing_is_not_python(spark, tiny):
    df = transfers.route(spark.read.parquet(f"{tiny}/transfer_messages.parquet"))
    plan = _plan(df)
    assert not any(bad in plan for bad in FORBIDDEN)


def test_hot_keys_are_split_by_time_bucket(spark, tiny, monkeypatch):
    """Once a key group exceeds the checked bound, the as-of join and the trailing mean
    partition by time bucket, never by the symbol-day alone; below it they use one window
    per key."""
    from tessera.operators import timekeys

    def windows(df):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return [line for line in plan.splitlines() if "Window [" in line]

    small = windows(market.quote_enrichment(spark, tiny))
    assert small and not any("__b" in line for line in small)
    monkeypatch.setattr(timekeys, "MAX_GROUP_ROWS", 10)
    for df in (market.quote_enrichment(spark, tiny), market.trade_moving_average(spark, tiny)):
        found = windows(df)
        assert found and all("__b" in line or "event_seq_nb" in line for line in found)
