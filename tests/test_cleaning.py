"""Cleaning a small trade history made up for the test."""

from __future__ import annotations

from datetime import date as D

from tradeflow import schemas
from tradeflow.plans.cleaning import clean_trade_history


def test_cleaning_repairs_symbols_and_explains_rejections(spark, scratch):
    day = D(2024, 1, 2)
    obs = spark.createDataFrame([("AAA", "Alpha", None, day, day), ("bbb", "Beta", None, day, day)], schemas.COMPANY_OBSERVATIONS)
    history = spark.createDataFrame([
        (1, "AAA", 1.0, 1, day), (1, "AAA", 1.0, 1, day), (2, " aaa ", 1.0, 1, day), (3, "bbb", 1.0, 1, day),
        (4, "BBB", 1.0, 1, day), (5, "AAA", float("nan"), 0, day), (6, None, None, None, None),
        (7, "AAA", float("inf"), 1, day)], schemas.TRADE_HISTORY)
    clean, rejected = clean_trade_history(history, obs, f"{scratch}/first")
    assert sorted((r.trade_id, r.symbol, r.symbol_repaired) for r in clean.collect()) == [(1, "AAA", False), (2, "AAA", True), (3, "bbb", False)]
    assert {r.trade_id: r.reasons for r in rejected.collect()} == {
        4: ["symbol_unlisted"], 5: ["price_not_positive", "volume_not_positive"],
        6: ["symbol_null", "price_null", "volume_null", "date_null"], 7: ["price_not_positive"]}
    again, none = clean_trade_history(clean, obs, f"{scratch}/second")
    assert sorted(tuple(r)[:5] for r in again.collect()) == sorted(tuple(r)[:5] for r in clean.collect()) and none.isEmpty()
    assert clean_trade_history(history.limit(0), obs, f"{scratch}/third")[0].count() == 0
