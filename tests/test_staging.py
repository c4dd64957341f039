"""Staged files, the staging table and CSV round trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.plans import history, staging
from tradeflow.sinks.files import stage_day
from tradeflow.sources.files import scan_day_or_empty, scan_staged_days

D = dt.date

# Made-up staged rows: padded and lower-case symbols, an empty and a NULL time, and a repeat.
ROWS = [
    (D(2024, 3, 1), "AAA", 100.0, 100, "2024-03-01 9:7:00"),
    (D(2024, 3, 1), " AAA ", 150.5, 300, "2024-03-01 14:59:00"),
    (D(2024, 3, 1), "bbb", 50.25, 5000, ""),
    (D(2024, 3, 1), "bbb", 50.25, 5000, ""),
    (D(2024, 3, 1), None, None, None, None),
    (D(2024, 3, 4), "CCC", 0.1, -5, "2024-03-01 10:0:00"),
]


def _daily(spark):
    return spark.createDataFrame(ROWS, schemas.DAILY_TRADES)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_stage_and_read_back_keeps_values(spark, scratch):
    daily = _daily(spark)
    stage_day(daily, scratch, D(2024, 3, 1))
    stage_day(daily, scratch, D(2024, 3, 4))
    back = scan_staged_days(spark, scratch)
    assert _bag(back) == _bag(daily)
    # Rewriting one date replaces only its folder.
    stage_day(daily.where(F.col("symbol") == "CCC").withColumn("volume", F.lit(7)), scratch, D(2024, 3, 4))
    assert scan_staged_days(spark, scratch).where("stage_date = '2024-03-04'").first().volume == 7
    assert scan_staged_days(spark, scratch).where("stage_date = '2024-03-01'").count() == 5


def test_append_twice_doubles_and_replace_twice_does_not(spark, scratch):
    daily = _daily(spark)
    stage_day(daily, f"{scratch}/files", D(2024, 3, 1))
    for _ in range(2):
        assert staging.daily_load(spark, f"{scratch}/files", D(2024, 3, 1), f"{scratch}/append", "append")
        assert staging.daily_load(spark, f"{scratch}/files", D(2024, 3, 1), f"{scratch}/replace", "replace")
    assert staging.read_staging(spark, f"{scratch}/append").count() == 10
    assert staging.read_staging(spark, f"{scratch}/replace", by_date=True).count() == 5
    # A date with no file changes nothing and is not an error.
    assert not staging.daily_load(spark, f"{scratch}/files", D(2024, 3, 2), f"{scratch}/replace", "replace")
    assert staging.read_staging(spark, f"{scratch}/replace", by_date=True).count() == 5


def test_empty_file_clears_its_date_only(spark, scratch):
    daily = _daily(spark)
    for d in (D(2024, 3, 1), D(2024, 3, 4)):
        stage_day(daily, f"{scratch}/files", d)
        staging.daily_load(spark, f"{scratch}/files", d, f"{scratch}/table", "replace")
    stage_day(daily.where("false"), f"{scratch}/files", D(2024, 3, 1))
    rows, found = scan_day_or_empty(spark, f"{scratch}/files", D(2024, 3, 1))
    assert found and rows.count() == 0
    staging.daily_load(spark, f"{scratch}/files", D(2024, 3, 1), f"{scratch}/table", "replace")
    left = staging.read_staging(spark, f"{scratch}/table", by_date=True)
    assert [r.stage_date for r in left.collect()] == [D(2024, 3, 4)]


def test_backfill_rerun_changes_nothing(spark, scratch):
    daily = _daily(spark)
    staging.backfill(daily, scratch)
    staging.backfill(daily.where("stage_date = '2024-03-04'"), scratch)
    back = staging.read_staging(spark, scratch, by_date=True)
    want = daily.withColumn("volume", F.col("volume").cast("bigint"))
    assert _bag(back) == _bag(want)


def test_history_csv_and_lake_round_trip(spark, small_root, scratch):
    src = history.read_history(spark, f"{small_root}/trade_history.parquet")
    for _ in range(2):  # a second export replaces the first
        history.export_history_csv(src, f"{scratch}/csv")
        history.history_to_lake(src, f"{scratch}/lake")
    csv_back = history.read_history(spark, f"{scratch}/csv", fmt="csv")
    assert csv_back.exceptAll(src).count() == 0 and src.exceptAll(csv_back).count() == 0
    lake = history.read_lake(spark, f"{scratch}/lake")
    assert lake.exceptAll(src).count() == 0 and src.exceptAll(lake).count() == 0
    one_day = src.where("trade_date is not null").first().trade_date
    assert (lake.where(F.col("trade_date") == F.lit(one_day)).count()
            == src.where(F.col("trade_date") == F.lit(one_day)).count())


def test_backfill_from_staged_folders_equals_backfill_from_table(spark, scratch):
    daily = _daily(spark)
    for d in (D(2024, 3, 1), D(2024, 3, 4)):
        stage_day(daily, f"{scratch}/files", d)
    staging.backfill_from_staged(spark, f"{scratch}/files", f"{scratch}/from_files")
    staging.backfill(daily, f"{scratch}/from_table")
    assert _bag(staging.read_staging(spark, f"{scratch}/from_files", by_date=True)) == \
        _bag(staging.read_staging(spark, f"{scratch}/from_table", by_date=True))


def test_historical_report_from_csv_replaces_its_output(spark, small_root, scratch, capsys):
    src = history.read_history(spark, f"{small_root}/trade_history.parquet")
    history.export_history_csv(src, f"{scratch}/history.csv")
    for _ in range(2):
        report = history.historical_report(spark, f"{scratch}/history.csv", f"{scratch}/report", fmt="csv")
    assert "only showing top 20 rows" in capsys.readouterr().out
    assert report.count() == src.select("symbol").distinct().count()
    want = {r.symbol: (r.avg_price, r.avg_volume) for r in src.groupBy("symbol").agg(
        F.avg("price").alias("avg_price"), F.avg("volume").alias("avg_volume")).collect()}
    for r in report.collect():
        p, v = want[r.symbol]
        assert (p is None and r.avg_price is None) or abs(p - r.avg_price) <= 1e-9 * max(1.0, abs(p))
        assert (v is None and r.avg_volume is None) or abs(v - r.avg_volume) <= 1e-9 * max(1.0, abs(v))
