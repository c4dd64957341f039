"""Per-symbol summaries over hand-written trades."""

from __future__ import annotations

import datetime as dt

from tradeflow import schemas
from tradeflow.operators import aggregates

# A made-up staged file with a repeated trade, a NULL price and a NULL symbol.
DAILY_ROWS = [
    ("AAA", 100.0, 100, "2024-03-01 9:7:00"),
    ("AAA", 150.5, 300, "2024-03-01 14:59:00"),
    ("BBB", 50.25, 5000, "2024-03-01 12:0:00"),
    ("BBB", 50.25, 5000, "2024-03-01 12:0:00"),
    ("BBB", None, 200, "2024-03-01 10:15:00"),
    (None, 75.0, 400, "2024-03-01 9:30:00"),
]


def test_symbol_averages_are_plain_means_with_a_null_group(spark):
    df = spark.createDataFrame(DAILY_ROWS, schemas.DAILY_FILE)
    got = {r.symbol: (r.avg_price, r.avg_volume) for r in aggregates.symbol_averages(df).collect()}
    assert got == {"AAA": (125.25, 200.0), "BBB": (50.25, 3400.0), None: (75.0, 400.0)}


def test_symbol_volume_null_when_group_has_no_volume(spark):
    rows = [("AAA", 1.0, 5, None), ("aaa", 1.0, 7, None), (" AAA", 1.0, None, None), ("AAA", 1.0, 10, None)]
    df = spark.createDataFrame(rows, schemas.DAILY_FILE)
    got = {r.symbol: r.total_volume for r in aggregates.symbol_volume(df).collect()}
    assert got == {"AAA": 15, "aaa": 7, " AAA": None}


def test_key_violations_lists_repeats_and_null(spark):
    rows = [(1, "A", 1.0, 1, None), (1, "A", 1.0, 1, None), (2, "B", 1.0, 1, None), (None, "C", 1.0, 1, None)]
    df = spark.createDataFrame(rows, schemas.TRADE_HISTORY)
    got = {(r.trade_id, r.rows) for r in aggregates.key_violations(df, "trade_id").collect()}
    assert got == {(1, 2), (None, 1)}


def test_closed_day_trades_counts_weekends_and_holidays_once(spark):
    trades = spark.createDataFrame([
        (1, "A", 1.0, 10, dt.date(2024, 3, 29)),  # Friday, a holiday listed twice
        (2, "A", 1.0, 5, dt.date(2024, 3, 30)),   # Saturday
        (3, "A", 1.0, None, dt.date(2024, 3, 30)),
        (4, "A", 1.0, 7, dt.date(2024, 4, 1)),    # Monday, open
        (5, "A", 1.0, 7, None),
    ], schemas.TRADE_HISTORY)
    holidays = spark.createDataFrame([(dt.date(2024, 3, 29), "Spring Day"), (dt.date(2024, 3, 29), "Other name")],
                                     schemas.MARKET_HOLIDAYS)
    got = sorted(tuple(r) for r in aggregates.closed_day_trades(trades, holidays).collect())
    assert got == [(dt.date(2024, 3, 29), 5, True, 1, 10), (dt.date(2024, 3, 30), 6, False, 2, 5)]
