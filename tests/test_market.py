"""Market jobs checked against result SQL at sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import pytest

from tessera.plans import market, market_sql
from tests.oracle import assert_same

CASES = [
    ("tick_ingest", market_sql.TICK_EVENTS_SQL),
    ("trade_clean", market_sql.CLEAN_TRADES_SQL),
    ("quote_landing", market_sql.QUOTE_LANDING_SQL),
    ("trade_moving_average", market_sql.MOVING_AVERAGE_SQL),
    ("prior_day_close", market_sql.PRIOR_CLOSE_SQL),
    ("quote_enrichment", market_sql.QUOTE_ENRICHMENT_SQL),
    ("quote_movement", market_sql.QUOTE_MOVEMENT_SQL),
    ("end_of_day_quotes", market_sql.END_OF_DAY_SQL),
    ("tick_quarantine_summary", market_sql.QUARANTINE_SQL),
    ("trade_redeliveries", market_sql.REDELIVERIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_result_sql(spark, data_root, scale, name, sql):
    tables = f"{data_root}/{scale}"
    assert assert_same(getattr(market, name)(spark, tables), tables, sql) > 0
