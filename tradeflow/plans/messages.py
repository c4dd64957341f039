"""Batch jobs over the trade message topic, and publishing staged trades as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.timeparse import parse_daily_time
from tradeflow.operators import messages
from tradeflow.session import workspace
from tradeflow.sinks.files import write_parquet
from tradeflow.sinks.messages import publish_messages
from tradeflow.sources import tables


def trade_messages_from_daily(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn staged trades into keyed JSON messages. Returns ``(messages, unpublished)``.

    Only rows whose time parses are published. The key is the symbol's UTF-8
    bytes; the value is a JSON object of symbol, price, volume and the local
    time at the exchange offset (``yyyy-MM-ddTHH:mm:ss+05:30``); NULL fields are
    left out. Rows that cannot be published are returned with their columns.
    """
    typed = daily.withColumn("_ts", parse_daily_time("trade_time"))
    published = messages.encode_trades(typed.where(F.col("_ts").isNotNull()), time_col="_ts")
    unpublished = typed.where(F.col("_ts").isNull()).drop("_ts")
    return published, unpublished


# ---- runners over a folder of tables -------------------------------------------------------

def run_decode_trade_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message decoded into its four trade fields."""
    return messages.decode_trades(tables.trade_messages(spark, root))


def run_message_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Per message: event instant, exchange-local time and date, delay behind the broker."""
    return messages.event_times(tables.trade_messages(spark, root))


def run_messages_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Messages as canonical trades with exchange-local trade time and date."""
    return messages.canonical_messages(tables.trade_messages(spark, root))


def run_round_message_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per message: the decoded price and that price rounded to cents, ties to even."""
    return messages.rounded_prices(tables.trade_messages(spark, root))


def run_message_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages, volume and plain mean price per exchange-local date and symbol."""
    return messages.message_day_summary(tables.trade_messages(spark, root))


def run_quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot give a complete trade, with the first failing check."""
    target = workspace(spark, "message-quarantine")
    write_parquet(messages.quarantine_reasons(tables.trade_messages(spark, root)), target)
    return spark.read.parquet(target)


def run_publish_trade_messages(spark: SparkSession, root: str) -> DataFrame:
    """Staged trades published as keyed JSON messages (unpublished rows set aside)."""
    published, unpublished = trade_messages_from_daily(tables.daily_trades(spark, root))
    target = workspace(spark, "published-messages")
    publish_messages(published, f"{target}/topic")
    write_parquet(unpublished, f"{target}/unpublished")
    return spark.read.parquet(f"{target}/topic")


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

# Strict decoding of a message value in DuckDB: one complete JSON object, then
# each field only when its JSON type fits (volume a 32-bit integer).
DECODED_MESSAGES_SQL = """
WITH raw AS (
  SELECT *, decode(value) AS txt FROM trade_messages),
valid AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS js FROM raw),
obj AS (
  SELECT * REPLACE (CASE WHEN json_type(js) = 'OBJECT' THEN js END AS js),
         coalesce(json_type(js) = 'OBJECT', false) AS ok FROM valid)
SELECT partition, "offset", timestamp AS broker_time, ok AS is_object,
  CASE WHEN ok AND json_type(js, '$.symbol') NOT IN ('NULL', 'OBJECT', 'ARRAY')
       THEN json_extract_string(js, '$.symbol') END AS symbol,
  CASE WHEN ok AND json_type(js, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
       THEN CAST(json_extract(js, '$.price') AS DOUBLE) END AS price,
  CASE WHEN ok AND json_type(js, '$.volume') IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(json_extract_string(js, '$.volume') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(js, '$.volume') AS INTEGER) END AS volume,
  CASE WHEN ok AND json_type(js, '$.timestamp') NOT IN ('NULL', 'OBJECT', 'ARRAY')
       THEN json_extract_string(js, '$.timestamp') END AS "timestamp"
FROM obj
"""

# RFC 3339 text to an instant.
_RFC3339 = r"'^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$'"
EVENT_TIME_SQL = f"""CASE WHEN regexp_matches(d."timestamp", {_RFC3339})
  THEN TRY_CAST(d."timestamp" AS TIMESTAMPTZ) END"""

DECODE_TRADE_MESSAGES_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL})
SELECT symbol, price, volume, "timestamp" FROM d
"""

MESSAGE_EVENT_TIME_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
e AS (SELECT d.*, {EVENT_TIME_SQL} AS event_time FROM d)
SELECT partition, "offset", event_time,
  CAST(timezone('UTC', event_time) + INTERVAL 330 MINUTE AS TIMESTAMP) AS local_time,
  CAST(timezone('UTC', event_time) + INTERVAL 330 MINUTE AS DATE) AS local_date,
  CAST(floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM e
"""

MESSAGES_CANONICAL_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
e AS (SELECT d.*, date_trunc('second', timezone('UTC', {EVENT_TIME_SQL}) + INTERVAL 330 MINUTE) AS lt FROM d)
SELECT CAST(NULL AS BIGINT) AS trade_id, symbol, price, volume, CAST(lt AS DATE) AS trade_date,
       CAST(lt AS TIMESTAMP) AS trade_time
FROM e
"""

ROUND_MESSAGE_PRICES_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL})
SELECT partition, "offset", price AS raw_price,
  CAST(round_even(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS price
FROM d
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
e AS (SELECT d.*, {EVENT_TIME_SQL} AS event_time FROM d)
SELECT partition, "offset",
  CASE WHEN NOT is_object THEN 'not_json'
       WHEN symbol IS NULL THEN 'missing_symbol'
       WHEN price IS NULL THEN 'bad_price'
       WHEN volume IS NULL THEN 'bad_volume'
       WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason
FROM e
WHERE NOT is_object OR symbol IS NULL OR price IS NULL OR volume IS NULL OR event_time IS NULL
"""

MESSAGE_DAY_SUMMARY_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
e AS (SELECT d.*, date_trunc('second', timezone('UTC', {EVENT_TIME_SQL}) + INTERVAL 330 MINUTE) AS lt FROM d)
SELECT CAST(lt AS DATE) AS trade_date, symbol, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(volume) AS BIGINT) AS total_volume, avg(price) AS avg_price
FROM e GROUP BY ALL
"""
