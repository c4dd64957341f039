"""Repeated scheduled runs over small staged files made up for the test."""

from __future__ import annotations

from datetime import date as D

from tradeflow import schemas
from tradeflow.plans.schedule import scheduled_runs


def test_repeated_runs_replace_only_their_days(spark, scratch):
    good, bad = ("AAA", 1.0, 100, "2025-01-02 9:00:00"), ("AAA", None, 100, "2025-01-02 9:00:00")
    holidays = spark.createDataFrame([(D(2025, 1, 3), "Founders")], schemas.MARKET_HOLIDAYS)
    table = lambda rows: spark.createDataFrame(rows, schemas.DAILY_TRADES)
    first = table([(D(2025, 1, 2), *good), (D(2025, 1, 2), *good), (D(2025, 1, 2), *bad), (D(2025, 1, 7), *good)])
    log = {r.run_date.day: tuple(r)[1:] for r in scheduled_runs(first, holidays, scratch).collect()}
    assert log == {2: ("loaded", 3, 2, 1), 3: ("closed", 0, 0, 0), 4: ("closed", 0, 0, 0), 5: ("closed", 0, 0, 0),
                   6: ("missing", 0, 0, 0), 7: ("loaded", 1, 1, 0)}
    # The file of the 2nd comes again with bad rows only; other days and their log stay.
    again = table([(D(2025, 1, 2), *bad)])
    assert [tuple(r)[1:] for r in scheduled_runs(again, holidays, scratch, D(2025, 1, 2), D(2025, 1, 2)).collect()] == [("loaded", 1, 0, 1)]
    assert [r.stage_date for r in spark.read.parquet(f"{scratch}/staging").collect()] == [D(2025, 1, 7)]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1
    assert spark.read.parquet(f"{scratch}/log").count() == 6
