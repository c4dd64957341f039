"""The trading calendar."""

from __future__ import annotations

import datetime as dt

from tradeflow import schemas
from tradeflow.operators.calendar import build_date_dimension


def test_calendar_flags_weekends_and_holidays(spark):
    holidays = spark.createDataFrame([(dt.date(2024, 3, 29), "Spring Day"), (dt.date(2024, 3, 29), "Again"),
                                      (dt.date(2030, 1, 1), "Out of range")], schemas.MARKET_HOLIDAYS)
    dim = build_date_dimension(spark, holidays, dt.date(2024, 3, 28), dt.date(2024, 4, 2))
    got = [(r.date_key, r.quarter, r.month, r.day_of_week, r.is_trading_day) for r in dim.orderBy("date_key").collect()]
    assert got == [(20240328, 1, 3, 4, True), (20240329, 1, 3, 5, False), (20240330, 1, 3, 6, False),
                   (20240331, 1, 3, 7, False), (20240401, 2, 4, 1, True)]


def test_calendar_of_2019_to_2027_has_every_day(spark):
    holidays = spark.createDataFrame([], schemas.MARKET_HOLIDAYS)
    dim = build_date_dimension(spark, holidays)
    assert dim.count() == (dt.date(2028, 1, 1) - dt.date(2019, 1, 1)).days
    assert dim.select("date_key").distinct().count() == dim.count()
    assert build_date_dimension(spark, holidays, dt.date(2024, 1, 2), dt.date(2024, 1, 1)).count() == 0
