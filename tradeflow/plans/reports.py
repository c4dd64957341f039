"""Warehouse reports over the trade facts, through the company and date dimensions.

The turnover and volume reports work on fact totals: trade count, volume and
exact turnover per (company_sk, date_key). They come either from a written
fact table (:func:`fact_totals`) or straight from trades
(:func:`fact_totals_from_trades`), which reduces the trades to one row per
(symbol, trade date) in the scan stage and only then looks up each row's
company version. Either way the dimension joins and the final grouping work on
a small table; the sums are exact (decimal turnover, integer volume), so
pre-aggregating changes no result, and a symbol or day holding a large share
of the trades is combined map-side instead of in one task.

The plain price averages need the original double prices, so they aggregate
the trades themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.calendar import date_key
from tradeflow.functions.money import TURNOVER_SUM_TYPE
from tradeflow.operators import companies
from tradeflow.operators.facts import trade_day_totals
from tradeflow.operators.joins import attach_by_key, attach_version, maybe_broadcast
from tradeflow.plans.warehouse import COMPANY_DIMENSION_CTES, DATE_DIMENSION_CTES, company_dimension, date_dimension
from tradeflow.sources import tables

TOTAL_COLUMNS = ["company_sk", "date_key", "trades", "volume_sum", "volume_n", "turnover_sum"]


def fact_totals(facts: DataFrame) -> DataFrame:
    """Per (company_sk, date_key) of a fact table: facts, volume sum and count, turnover sum."""
    return (facts.groupBy("company_sk", "date_key")
            .agg(F.count(F.lit(1)).alias("trades"), F.sum(F.col("volume").cast("bigint")).alias("volume_sum"),
                 F.count("volume").alias("volume_n"), F.sum("turnover").alias("turnover_sum")))


def fact_totals_from_trades(trades: DataFrame, dim_company: DataFrame) -> DataFrame:
    """The totals :func:`fact_totals` gives for the facts of ``trades``, without building the facts.

    Rows are per (symbol, trade date) rather than per (company_sk, date_key);
    every report groups further, so the finer rows change nothing.
    """
    day = trade_day_totals(trades)
    keyed = attach_version(day, dim_company.select("symbol", "start_date", "end_date", "company_sk"))
    return keyed.select("company_sk", date_key("trade_date").alias("date_key"), "trades", "volume_sum",
                        "volume_n", "turnover_sum")


def date_totals(trades: DataFrame) -> DataFrame:
    """Per trade date (as ``date_key``): trades, volume sum and count; no company lookup needed."""
    return (trades.groupBy(date_key("trade_date").alias("date_key"))
            .agg(F.count(F.lit(1)).alias("trades"), F.sum(F.col("volume").cast("bigint")).alias("volume_sum"),
                 F.count("volume").alias("volume_n")))


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.sum(total).cast("double"), F.sum(count))


def _trades() -> Column:
    return F.sum("trades").cast("bigint").alias("trades")


def _volume() -> Column:
    return F.sum("volume_sum").cast("bigint").alias("total_volume")


def _turnover() -> Column:
    return F.sum("turnover_sum").cast(TURNOVER_SUM_TYPE).alias("turnover")


def _with_day(totals: DataFrame, dim_date: DataFrame, take: tuple[str, ...]) -> DataFrame:
    # The calendar's size is fixed by its date range, so it is always broadcast.
    days = dim_date.select(F.col("date_key").alias("_dk"), *take)
    return totals.join(F.broadcast(days), F.col("date_key") == F.col("_dk"), "left").drop("_dk")


def _with_company(totals: DataFrame, dim_company: DataFrame, take: tuple[str, ...]) -> DataFrame:
    dim = dim_company.select("company_sk", *[F.col(c).alias(f"company_{c}") for c in take])
    return attach_by_key(totals, dim, "company_sk", tuple(f"company_{c}" for c in take))


def turnover_by_sector_quarter(totals: DataFrame, dim_company: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trades, volume and exact turnover per company sector, year and quarter.

    Facts without a company (or of a version without a sector) form the NULL
    sector, facts without a date the NULL year and quarter.
    """
    rows = _with_day(_with_company(totals, dim_company, ("sector",)), dim_date, ("year", "quarter"))
    return (rows.groupBy(F.col("company_sector").alias("sector"), "year", "quarter")
            .agg(_trades(), _volume(), _turnover()))


def turnover_by_symbol_year(totals: DataFrame, dim_company: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trades, volume and exact turnover per company symbol and year."""
    rows = _with_day(_with_company(totals, dim_company, ("symbol",)), dim_date, ("year",))
    return (rows.groupBy(F.col("company_symbol").alias("symbol"), "year")
            .agg(_trades(), _volume(), _turnover()))


def daily_symbol_volume(totals: DataFrame, dim_company: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trades, volume and exact turnover per trading day and company symbol (facts with a company only)."""
    known = _with_company(totals.where(F.col("company_sk").isNotNull()), dim_company, ("symbol",))
    rows = _with_day(known, dim_date, ("full_date", "is_trading_day")).where(F.col("is_trading_day"))
    return (rows.groupBy("full_date", F.col("company_symbol").alias("symbol"))
            .agg(_trades(), _volume(), _turnover()))


def weekday_volume_profile(totals: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Trades, volume and mean volume per ISO day of week and trading-day flag."""
    rows = _with_day(totals, dim_date, ("day_of_week", "is_trading_day"))
    return (rows.groupBy("day_of_week", "is_trading_day")
            .agg(_trades(), _volume(), _mean("volume_sum", "volume_n").alias("avg_volume")))


def averages_by_company_version(trades: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Trades and plain mean price and volume per company version (NULL key: no version)."""
    day = trade_day_totals(trades)
    keyed = attach_version(day, dim_company.select("symbol", "start_date", "end_date", "company_sk"))
    return (keyed.groupBy("company_sk")
            .agg(_trades(), _mean("price_sum", "price_n").alias("avg_price"),
                 _mean("volume_sum", "volume_n").alias("avg_volume")))


def current_sector_averages(trades: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Trades, plain mean price and total volume per current sector of each trade's company."""
    per_symbol = (trades.groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("trades"), F.sum("price").alias("price_sum"),
                       F.count("price").alias("price_n"),
                       F.sum(F.col("volume").cast("bigint")).alias("volume_sum")))
    current = companies.current_companies(dim_company).select(F.col("symbol").alias("_cur"), "sector")
    joined = per_symbol.join(maybe_broadcast(current), F.col("symbol") == F.col("_cur"), "left")
    return (joined.groupBy("sector")
            .agg(_trades(), _mean("price_sum", "price_n").alias("avg_price"), _volume()))


# ---- runners over a folder of tables -------------------------------------------------------

def _history_totals(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    dim = company_dimension(spark, root)
    return fact_totals_from_trades(tables.trade_history(spark, root), dim), dim


def run_turnover_by_sector_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Trades, volume and turnover per sector, year and quarter."""
    totals, dim = _history_totals(spark, root)
    return turnover_by_sector_quarter(totals, dim, date_dimension(spark, root))


def run_turnover_by_symbol_year(spark: SparkSession, root: str) -> DataFrame:
    """Trades, volume and turnover per company symbol and year."""
    totals, dim = _history_totals(spark, root)
    return turnover_by_symbol_year(totals, dim, date_dimension(spark, root))


def run_weekday_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trades, volume and mean volume per ISO weekday and trading-day flag."""
    return weekday_volume_profile(date_totals(tables.trade_history(spark, root)), date_dimension(spark, root))


def run_daily_symbol_volume(spark: SparkSession, root: str) -> DataFrame:
    """Trades, volume and turnover per trading day and company symbol."""
    totals, dim = _history_totals(spark, root)
    return daily_symbol_volume(totals, dim, date_dimension(spark, root))


def run_averages_by_company_version(spark: SparkSession, root: str) -> DataFrame:
    """Trades and plain mean price and volume per company version."""
    return averages_by_company_version(tables.trade_history(spark, root), company_dimension(spark, root))


def run_current_sector_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trades, plain mean price and volume per current sector."""
    return current_sector_averages(tables.trade_history(spark, root), company_dimension(spark, root))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

# Facts of the history without their keys: company version, date key, decimal price and turnover.
_FACT_CTES = f"""{COMPANY_DIMENSION_CTES}, {DATE_DIMENSION_CTES},
facts AS (
  SELECT t.*, d.company_sk, d.symbol AS version_symbol, d.sector AS version_sector,
         CAST(strftime(t.trade_date, '%Y%m%d') AS INTEGER) AS date_key,
         CAST(CAST(CAST(t.price AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(10, 2)) AS price_dec
  FROM trade_history t LEFT JOIN dim_company d
    ON d.symbol = t.symbol AND d.start_date <= t.trade_date AND (d.end_date IS NULL OR t.trade_date < d.end_date)),
priced AS (SELECT *, CAST(price_dec * volume AS DECIMAL(15, 2)) AS turnover FROM facts)
"""

TURNOVER_BY_SECTOR_QUARTER_SQL = f"""WITH {_FACT_CTES}
SELECT f.version_sector AS sector, dd.year, dd.quarter, CAST(count(*) AS BIGINT) AS trades,
       CAST(sum(f.volume) AS BIGINT) AS total_volume, CAST(sum(f.turnover) AS DECIMAL(25, 2)) AS turnover
FROM priced f LEFT JOIN dim_date dd ON dd.date_key = f.date_key
GROUP BY ALL
"""

TURNOVER_BY_SYMBOL_YEAR_SQL = f"""WITH {_FACT_CTES}
SELECT f.version_symbol AS symbol, dd.year, CAST(count(*) AS BIGINT) AS trades,
       CAST(sum(f.volume) AS BIGINT) AS total_volume, CAST(sum(f.turnover) AS DECIMAL(25, 2)) AS turnover
FROM priced f LEFT JOIN dim_date dd ON dd.date_key = f.date_key
GROUP BY ALL
"""

WEEKDAY_VOLUME_PROFILE_SQL = f"""WITH {DATE_DIMENSION_CTES}
SELECT dd.day_of_week, dd.is_trading_day, CAST(count(*) AS BIGINT) AS trades,
       CAST(sum(t.volume) AS BIGINT) AS total_volume, CAST(avg(t.volume) AS DOUBLE) AS avg_volume
FROM trade_history t LEFT JOIN dim_date dd ON dd.date_key = CAST(strftime(t.trade_date, '%Y%m%d') AS INTEGER)
GROUP BY ALL
"""

DAILY_SYMBOL_VOLUME_SQL = f"""WITH {_FACT_CTES}
SELECT dd.full_date, f.version_symbol AS symbol, CAST(count(*) AS BIGINT) AS trades,
       CAST(sum(f.volume) AS BIGINT) AS total_volume, CAST(sum(f.turnover) AS DECIMAL(25, 2)) AS turnover
FROM priced f JOIN dim_date dd ON dd.date_key = f.date_key
WHERE f.company_sk IS NOT NULL AND dd.is_trading_day
GROUP BY ALL
"""

AVERAGES_BY_COMPANY_VERSION_SQL = f"""WITH {_FACT_CTES}
SELECT company_sk, CAST(count(*) AS BIGINT) AS trades, avg(price) AS avg_price,
       CAST(avg(volume) AS DOUBLE) AS avg_volume
FROM priced GROUP BY company_sk
"""

CURRENT_SECTOR_AVERAGES_SQL = f"""WITH {COMPANY_DIMENSION_CTES}
SELECT c.sector, CAST(count(*) AS BIGINT) AS trades, avg(t.price) AS avg_price,
       CAST(sum(t.volume) AS BIGINT) AS total_volume
FROM trade_history t LEFT JOIN (SELECT symbol, sector FROM dim_company WHERE is_current) c ON c.symbol = t.symbol
GROUP BY c.sector
"""
