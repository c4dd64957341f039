"""Related companies do not depend on how companies are dealt into blocks; empty tables give empty reports."""

from __future__ import annotations

import datetime as dt
import random

from tradeflow import schemas
from tradeflow.plans import market


def test_related_companies_in_many_blocks(spark, monkeypatch):
    rng, rows = random.Random(3), []
    for s in range(12):
        price = 50.0
        for day in range(90):
            price *= 1 + rng.uniform(-0.05, 0.05) if s else 1  # the first never moves, so it is related to none
            rows.append((len(rows), f"S{s}", price, 10, dt.date(2025, 1, 1) + dt.timedelta(days=day)))
    trades = spark.createDataFrame(rows, schemas.TRADE_HISTORY)
    found = []
    for block in (256, 3):
        monkeypatch.setattr(market, "BLOCK", block)
        found.append(sorted((r.symbol, r.rank, r.peer, r.common_days, round(r.correlation, 9)) for r in market.related_companies(trades, peers=4).collect()))
    assert found[0] == found[1] and len(found[0]) == 11 * 4


def test_empty_tables_give_empty_reports(spark):
    trades, dim = spark.createDataFrame([], schemas.TRADE_HISTORY), spark.createDataFrame([], schemas.DIM_COMPANY)
    daily, holidays = spark.createDataFrame([], schemas.DAILY_TRADES), spark.createDataFrame([], schemas.MARKET_HOLIDAYS)
    for report in (market.related_companies(trades), market.sector_price_index(trades, dim), market.implausible_prices(trades),
                   market.closing_prices(daily, dim, holidays)):
        assert report.isEmpty()
