"""Each batch query against its reference SQL, evaluated by DuckDB over the same tables.

Rows are compared as bags; floating-point values to nine significant digits.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from tradeflow.plans import cleaning, history, market, messages, prices, reconcile, reports, schedule, staging, warehouse
from tradeflow.streaming import board, facts, landing, live

TABLES = ["trade_history", "daily_trades", "trade_messages", "company_observations", "market_holidays"]

CASES = [
    (history.run_historical_report, history.SYMBOL_AVERAGES_SQL),
    (history.run_symbol_total_volume, history.SYMBOL_TOTAL_VOLUME_SQL),
    (history.run_monthly_symbol_averages, history.MONTHLY_SYMBOL_AVERAGES_SQL),
    (history.run_history_key_violations, history.HISTORY_KEY_VIOLATIONS_SQL),
    (history.run_non_trading_day_trades, history.NON_TRADING_DAY_TRADES_SQL),
    (history.run_redelivered_copies, history.REDELIVERED_COPIES_SQL),
    (history.run_export_history_csv, history.HISTORY_ROWS_SQL),
    (staging.run_daily_load_append, staging.DAILY_FILE_OF_EARLIEST_SQL),
    (staging.run_daily_load_replace, staging.DAILY_PARTITION_OF_EARLIEST_SQL),
    (staging.run_daily_backfill, staging.DAILY_BACKFILL_SQL),
    (staging.run_daily_symbol_averages, staging.DAILY_SYMBOL_AVERAGES_SQL),
    (staging.run_normalize_daily_trade_time, staging.NORMALIZED_DAILY_TIME_SQL),
    (staging.run_daily_trades_canonical, staging.DAILY_CANONICAL_SQL),
    (staging.run_late_daily_trades, staging.LATE_DAILY_TRADES_SQL),
    (staging.run_validate_daily_trades, staging.VALIDATE_DAILY_TRADES_SQL),
    (staging.run_staging_load_audit, staging.STAGING_LOAD_AUDIT_SQL),
    (messages.run_decode_trade_messages, messages.DECODE_TRADE_MESSAGES_SQL),
    (messages.run_message_event_time, messages.MESSAGE_EVENT_TIME_SQL),
    (messages.run_messages_canonical, messages.MESSAGES_CANONICAL_SQL),
    (messages.run_round_message_prices, messages.ROUND_MESSAGE_PRICES_SQL),
    (messages.run_message_day_summary, messages.MESSAGE_DAY_SUMMARY_SQL),
    (reconcile.run_staged_stream_reconciliation, reconcile.STAGED_STREAM_RECONCILIATION_SQL),
    (messages.run_quarantine_bad_messages, messages.QUARANTINE_BAD_MESSAGES_SQL),
    (live.run_live_volume, live.LIVE_VOLUME_SQL),
    (live.run_live_average_price, live.LIVE_AVERAGE_PRICE_SQL),
    (landing.run_land_trade_messages, landing.LAND_TRADE_MESSAGES_SQL),
    (cleaning.run_clean_trade_history, cleaning.CLEAN_TRADE_HISTORY_SQL),
    (prices.run_symbol_price_trend, prices.SYMBOL_PRICE_TREND_SQL),
    (board.run_live_price_bars, board.LIVE_PRICE_BARS_SQL),
    (board.run_live_ticker_board, board.LIVE_TICKER_BOARD_SQL),
    (market.run_closing_prices, market.CLOSING_PRICES_SQL),
    (market.run_implausible_prices, market.IMPLAUSIBLE_PRICES_SQL),
    (market.run_sector_price_index, market.SECTOR_PRICE_INDEX_SQL),
    (market.run_related_companies, market.RELATED_COMPANIES_SQL),
    (prices.run_staged_trades_vs_live_price, prices.STAGED_TRADES_VS_LIVE_PRICE_SQL),
    (schedule.run_scheduled_daily_runs, schedule.SCHEDULED_DAILY_RUNS_SQL),
    (warehouse.run_build_company_dimension, warehouse.BUILD_COMPANY_DIMENSION_SQL),
    (warehouse.run_current_companies, warehouse.CURRENT_COMPANIES_SQL),
    (warehouse.run_company_versions_as_of, warehouse.COMPANY_VERSIONS_AS_OF_SQL),
    (warehouse.run_observation_column_violations, warehouse.OBSERVATION_COLUMN_VIOLATIONS_SQL),
    (warehouse.run_observation_conflicts, warehouse.OBSERVATION_CONFLICTS_SQL),
    (warehouse.run_backdated_observations, warehouse.BACKDATED_OBSERVATIONS_SQL),
    (warehouse.run_build_date_dimension, warehouse.BUILD_DATE_DIMENSION_SQL),
    (warehouse.run_company_key_lookup, warehouse.COMPANY_KEY_LOOKUP_SQL),
    (warehouse.run_orphan_trade_symbols, warehouse.ORPHAN_TRADE_SYMBOLS_SQL),
    (warehouse.run_trades_before_listing, warehouse.TRADES_BEFORE_LISTING_SQL),
    (reports.run_turnover_by_sector_quarter, reports.TURNOVER_BY_SECTOR_QUARTER_SQL),
    (reports.run_turnover_by_symbol_year, reports.TURNOVER_BY_SYMBOL_YEAR_SQL),
    (reports.run_weekday_volume_profile, reports.WEEKDAY_VOLUME_PROFILE_SQL),
    (reports.run_daily_symbol_volume, reports.DAILY_SYMBOL_VOLUME_SQL),
    (reports.run_averages_by_company_version, reports.AVERAGES_BY_COMPANY_VERSION_SQL),
    (reports.run_current_sector_averages, reports.CURRENT_SECTOR_AVERAGES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(row):
    return tuple((0, f"{v:.4g}") if isinstance(v, float) else (1, repr(v)) for v in row)


def same_bag(got, want) -> bool:
    """Equal as bags, floats within a relative 1e-9 (summation order changes the last bits)."""
    def rounded(rows):
        return collections.Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r)
                                   for r in rows)
    if rounded(got) == rounded(want):
        return True
    if len(got) != len(want):
        return False
    return all(_close(a, b) for a, b in zip(sorted(got, key=_coarse), sorted(want, key=_coarse)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    yield root, con
    con.close()


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, run, sql):
    root, con = folder
    df = run(spark, root)
    rel = con.execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    want = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    assert same_bag(got, want)


KEYED_CASES = [
    (warehouse.run_build_fact_trades, warehouse.FACT_ROWS_WITHOUT_KEY_SQL),
    (warehouse.run_trades_with_company, warehouse.FACTS_WITH_COMPANY_WITHOUT_KEY_SQL),
    (warehouse.run_trades_in_quarter, warehouse.QUARTER_FACTS_WITHOUT_KEY_SQL),
    (warehouse.run_load_day_facts, warehouse.DAY_FACTS_WITHOUT_KEY_SQL),
    (facts.run_load_message_facts, facts.MESSAGE_FACTS_WITHOUT_KEY_SQL),
]


@pytest.mark.parametrize("run, sql", KEYED_CASES, ids=[c[0].__name__ for c in KEYED_CASES])
def test_fact_query_matches_reference_sql_apart_from_keys(spark, folder, run, sql):
    root, con = folder
    df = run(spark, root)
    assert df.select("trade_id").distinct().count() == df.count()
    assert df.where("trade_id is null").count() == 0
    rest = df.drop("trade_id")
    rel = con.execute(sql)
    assert rest.columns == [d[0] for d in rel.description]
    want = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    got = [tuple(_norm(v) for v in row) for row in rest.collect()]
    assert same_bag(got, want)
