"""Stock, minute-bar, vehicle, Q&A, ticket, log, transfer and newer market and chess reports against result SQL."""

from __future__ import annotations

import pytest

from tessera.plans import chess, chess_sql, market, market_sql, pgn, pgn_sql, qa, stocks, stocks_sql, task_logs, tickets, transfers, vehicles
from tessera.streaming import ticks, transfers as transfer_streams
from tests.oracle import assert_same

CASES = [
    (stocks.daily_bar_profile, stocks_sql.DAILY_PROFILE_SQL),
    (stocks.high_volume_ratio, stocks_sql.HIGH_VOLUME_RATIO_SQL),
    (stocks.peak_day, stocks_sql.PEAK_DAY_SQL),
    (stocks.mean_close, stocks_sql.MEAN_CLOSE_SQL),
    (stocks.volume_range, stocks_sql.VOLUME_RANGE_SQL),
    (stocks.days_close_below, stocks_sql.DAYS_CLOSE_BELOW_SQL),
    (stocks.share_high_above, stocks_sql.SHARE_HIGH_ABOVE_SQL),
    (stocks.high_volume_corr, stocks_sql.HIGH_VOLUME_CORR_SQL),
    (stocks.yearly_high, stocks_sql.YEARLY_HIGH_SQL),
    (stocks.monthly_mean_close, stocks_sql.MONTHLY_MEAN_CLOSE_SQL),
    (stocks.minute_bar_landing, stocks_sql.MINUTE_LANDING_SQL),
    (stocks.minute_bar_preview, stocks_sql.MINUTE_PREVIEW_SQL),
    (vehicles.accidents_with_vehicle, vehicles.ACCIDENTS_WITH_VEHICLE_SQL),
    (vehicles.accident_counts, vehicles.ACCIDENT_COUNTS_SQL),
    (qa.answers_per_month, qa.ANSWERS_PER_MONTH_SQL),
    (tickets.top_ticket_event, tickets.TOP_TICKET_EVENT_SQL),
    (task_logs.failure_lines, task_logs.FAILURE_LINES_SQL),
    (task_logs.failure_count, task_logs.FAILURE_COUNT_SQL),
    (stocks.daily_bars_from_minutes, stocks_sql.DAILY_FROM_MINUTES_SQL),
    (stocks.price_risk_report, stocks_sql.PRICE_RISK_SQL),
    (stocks.mean_price_table, stocks_sql.MEAN_PRICES_SQL),
    (qa.question_response_report, qa.QUESTION_RESPONSE_SQL),
    (tickets.event_sales_report, tickets.EVENT_SALES_SQL),
    (task_logs.task_retry_report, task_logs.RETRY_SQL),
    (task_logs.task_log_entries, task_logs.LOG_ENTRIES_SQL),
    (transfers.transfer_relays, transfers.TRANSFER_RELAYS_SQL),
    (transfer_streams.transfer_hourly_alerts, transfer_streams.HOURLY_ALERTS_SQL),
    (ticks.tick_stream_ingest, market_sql.TICK_EVENTS_SQL),
    (market.trade_clean_latest, market_sql.LATEST_TRADES_SQL),
    (market.tick_ingest_price_layout, market_sql.PRICE_LAYOUT_SQL),
    (market.trade_through_report, market_sql.TRADE_THROUGH_SQL),
    (market.feed_activity, market_sql.FEED_ACTIVITY_SQL),
    (pgn.opening_results, pgn_sql.OPENING_RESULTS_SQL),
    (chess.player_own_chances, chess_sql.PLAYER_OWN_CHANCES_SQL),
    (chess.forced_mate_found_by_elo, chess_sql.FORCED_MATES_SQL),
    (chess.move_quality_by_elo, chess_sql.MOVE_QUALITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_result_sql(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), tables, sql)
