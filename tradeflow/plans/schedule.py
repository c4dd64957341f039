"""The scheduled daily load: one run per calendar day, with a log of what each run did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.calendar import date_series
from tradeflow.operators.daily import split_valid
from tradeflow.plans.staging import VALIDATE_DAILY_TRADES_SQL, backfill, load_day
from tradeflow.session import path_kind, workspace
from tradeflow.sinks.files import replace_partition, write_partitioned
from tradeflow.sources import tables

LOG_SCHEMA = "run_date date, status string, rows_read long, rows_loaded long, rows_rejected long"


def run_log(good: DataFrame, bad: DataFrame, holidays: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar day: whether it was loaded, closed or missing, and its row counts."""
    loaded = good.groupBy("stage_date").agg(F.count("*").alias("ok"), F.lit(0).cast("long").alias("not_ok"))
    rejected = bad.groupBy("stage_date").agg(F.lit(0).cast("long").alias("ok"), F.count("*").alias("not_ok"))
    counts = loaded.unionByName(rejected).groupBy("stage_date").agg(F.sum("ok").alias("ok"), F.sum("not_ok").alias("not_ok"))
    closed = holidays.select(F.col("holiday_date").alias("_closed")).distinct()
    days = date_series(good.sparkSession, first, last + dt.timedelta(days=1)).toDF("run_date")
    status = (F.when(F.col("stage_date").isNotNull(), "loaded")
              .when((F.weekday("run_date") >= 5) | F.col("_closed").isNotNull(), "closed").otherwise("missing"))
    n = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (days.join(counts, F.col("run_date") == F.col("stage_date"), "left")
            .join(closed, F.col("run_date") == F.col("_closed"), "left")
            .select("run_date", status.alias("status"), (n("ok") + n("not_ok")).alias("rows_read"),
                    n("ok").alias("rows_loaded"), n("not_ok").alias("rows_rejected")))


def scheduled_runs(daily_table: DataFrame, holidays: DataFrame, target: str,
                   first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Run the load of every calendar day from ``first`` to ``last`` and return the log of these runs.

    Under ``target``, each day's part of ``staging``, ``quarantine`` and ``log`` is
    replaced, so a run can be repeated. A day without a file changes the log only.
    Without dates, the range is that of the staged files. All days load in one job.
    """
    spark = daily_table.sparkSession
    if first is None or last is None:
        low, high = daily_table.agg(F.min("stage_date"), F.max("stage_date")).first()
        first, last = first or low, last or high
    if first is None or last is None:
        return spark.createDataFrame([], LOG_SCHEMA)
    good, bad = split_valid(daily_table.where(F.col("stage_date").between(F.lit(first), F.lit(last))))
    backfill(good, f"{target}/staging")
    write_partitioned(bad, f"{target}/quarantine", "stage_date", dynamic=True)
    in_range = F.col("run_date").between(F.lit(first), F.lit(last))
    years = F.year("run_date").between(first.year, last.year)
    log = run_log(good, bad, holidays, first, last)
    if path_kind(spark, f"{target}/log"):  # keep the other runs of these years; a log has one row a day
        others = spark.read.schema(LOG_SCHEMA).parquet(f"{target}/log").where(years & ~in_range).select(log.columns)
        log = log.unionByName(spark.createDataFrame(others.collect(), LOG_SCHEMA))
    write_partitioned(log.withColumn("year", F.year("run_date")), f"{target}/log", "year", dynamic=True)
    written = spark.read.schema(LOG_SCHEMA).parquet(f"{target}/log").where(in_range).select(*log.columns)
    # A write replaces only days that it has rows for; clear what an earlier run left on the others.
    empty = written.where("status = 'loaded' AND least(rows_loaded, rows_rejected) = 0").select("run_date", "rows_loaded", "rows_rejected")
    for day, n_loaded, n_rejected in empty.collect():
        if not n_loaded and path_kind(spark, f"{target}/staging/stage_date={day}"):
            load_day(good.where("false"), f"{target}/staging", day, "replace")
        if not n_rejected and path_kind(spark, f"{target}/quarantine/stage_date={day}"):
            replace_partition(bad.where("false"), f"{target}/quarantine", "stage_date", day)
    return written


def run_scheduled_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run log of the daily load over the whole staged range."""
    return scheduled_runs(tables.daily_trades(spark, root), tables.market_holidays(spark, root), workspace(spark, "daily-runs"))


SCHEDULED_DAILY_RUNS_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(min(stage_date), max(stage_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM daily_trades),
files AS (SELECT stage_date, count(*) AS n FROM daily_trades GROUP BY ALL),
faults AS (SELECT stage_date, count(*) AS n FROM ({VALIDATE_DAILY_TRADES_SQL}) GROUP BY ALL)
SELECT run_date,
       CASE WHEN f.n > 0 THEN 'loaded'
            WHEN isodow(run_date) >= 6 OR run_date IN (SELECT holiday_date FROM market_holidays) THEN 'closed'
            ELSE 'missing' END AS status,
       coalesce(f.n, 0) AS rows_read, coalesce(f.n, 0) - coalesce(b.n, 0) AS rows_loaded, coalesce(b.n, 0) AS rows_rejected
FROM days LEFT JOIN files f ON f.stage_date = run_date LEFT JOIN faults b ON b.stage_date = run_date
"""
