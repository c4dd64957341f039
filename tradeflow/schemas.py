"""Declared schemas of every table the jobs read or write.

Declaring schemas avoids a second pass over the input for type inference and
keeps column types stable no matter what a file happens to contain.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DecimalType, DoubleType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# A historical trade export, one row per trade.
TRADE_HISTORY = _schema(("trade_id", LongType()), ("symbol", StringType()), ("price", DoubleType()),
                        ("volume", IntegerType()), ("trade_date", DateType()))

# The four columns of a staged daily file, in file order.
DAILY_FILE = _schema(("symbol", StringType()), ("price", DoubleType()), ("volume", IntegerType()),
                     ("trade_time", StringType()))

# Staged daily trades with the date of the file they came from.
DAILY_TRADES = _schema(("stage_date", DateType()), *[(f.name, f.dataType) for f in DAILY_FILE.fields])

# The staging table: volume is 64-bit, as a loader without declared types stores it.
STAGING_TRADES = _schema(("symbol", StringType()), ("price", DoubleType()), ("volume", LongType()),
                         ("trade_time", StringType()))
STAGING_BY_DATE = _schema(("stage_date", DateType()), *[(f.name, f.dataType) for f in STAGING_TRADES.fields])

# A message topic as a stream source delivers it.
MESSAGE_ENVELOPE = _schema(("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
                           ("partition", IntegerType()), ("offset", LongType()),
                           ("timestamp", TimestampType()), ("timestampType", IntegerType()))

# The JSON body of one trade message; every field may be absent.
TRADE_MESSAGE = _schema(("symbol", StringType()), ("price", DoubleType()), ("volume", IntegerType()),
                        ("timestamp", StringType()))

# Dated company attributes from the listing feed.
COMPANY_OBSERVATIONS = _schema(("symbol", StringType()), ("company_name", StringType()),
                               ("sector", StringType()), ("effective_date", DateType()),
                               ("received_on", DateType()))

MARKET_HOLIDAYS = _schema(("holiday_date", DateType()), ("holiday_name", StringType()))

# The canonical trade that every source is turned into.
CANONICAL_TRADE = _schema(("trade_id", LongType()), ("symbol", StringType()), ("price", DoubleType()),
                          ("volume", IntegerType()), ("trade_date", DateType()),
                          ("trade_time", TimestampNTZType()))

# Warehouse tables.
DIM_COMPANY = _schema(("company_sk", IntegerType()), ("symbol", StringType()), ("company_name", StringType()),
                      ("sector", StringType()), ("is_current", BooleanType()), ("start_date", DateType()),
                      ("end_date", DateType()))
DIM_DATE = _schema(("date_key", IntegerType()), ("full_date", DateType()), ("year", IntegerType()),
                   ("quarter", IntegerType()), ("month", IntegerType()), ("day_of_week", IntegerType()),
                   ("is_trading_day", BooleanType()))
FACT_TRADES = _schema(("trade_id", LongType()), ("date_key", IntegerType()), ("company_sk", IntegerType()),
                      ("price", DecimalType(10, 2)), ("volume", IntegerType()), ("turnover", DecimalType(15, 2)),
                      ("created_at", TimestampNTZType()))

# Column length limits of the company dimension.
SYMBOL_MAX = 10
COMPANY_NAME_MAX = 255
SECTOR_MAX = 100

TABLE_SCHEMAS = {
    "trade_history": TRADE_HISTORY,
    "daily_trades": DAILY_TRADES,
    "trade_messages": MESSAGE_ENVELOPE,
    "company_observations": COMPANY_OBSERVATIONS,
    "market_holidays": MARKET_HOLIDAYS,
}
