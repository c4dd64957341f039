"""The trading calendar (date dimension).

The calendar has one row per day of a fixed range, so its size is known before
it is built and it can always be broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.functions.calendar import date_key, iso_day_of_week

DEFAULT_START = dt.date(2019, 1, 1)
DEFAULT_STOP = dt.date(2028, 1, 1)


def date_series(spark: SparkSession, start: dt.date, stop: dt.date) -> DataFrame:
    """One row (``full_date``) per day in ``[start, stop)``, weekends included; empty if stop <= start."""
    days = max((stop - start).days, 0)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def calendar_attributes(dates: DataFrame) -> DataFrame:
    """Add ``date_key`` (yyyyMMdd), year, quarter, month and ISO day of week."""
    d = F.col("full_date")
    return dates.select(date_key(d).alias("date_key"), d, F.year(d).alias("year"),
                        F.quarter(d).alias("quarter"), F.month(d).alias("month"),
                        iso_day_of_week(d).alias("day_of_week"))


def trading_days(calendar: DataFrame, holidays: DataFrame | None) -> DataFrame:
    """Add ``is_trading_day``: a weekday that is not a holiday.

    The calendar is the bounded side: each holiday date is looked up in it,
    so a holiday listed twice counts once and holidays outside the range are ignored.
    """
    if holidays is None:
        flagged = calendar.withColumn("_holiday", F.lit(False))
    else:
        days = holidays.select(F.col("holiday_date").alias("full_date")).where(F.col("full_date").isNotNull())
        marks = days.distinct().withColumn("_holiday", F.lit(True))
        flagged = calendar.join(marks, "full_date", "left")
    is_trading = (F.col("day_of_week") <= 5) & ~F.coalesce(F.col("_holiday"), F.lit(False))
    return flagged.withColumn("is_trading_day", is_trading).drop("_holiday")


def build_date_dimension(spark: SparkSession, holidays: DataFrame | None,
                         start: dt.date = DEFAULT_START, stop: dt.date = DEFAULT_STOP) -> DataFrame:
    """The date dimension of ``[start, stop)`` with trading-day flags."""
    cal = calendar_attributes(date_series(spark, start, stop))
    return trading_days(cal, holidays).select(*schemas.DIM_DATE.fieldNames())

