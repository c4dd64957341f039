"""Trade messages: decoding, event time, prices and quarantine.

Every function keeps one row per message (re-sent copies included) and works
the same on a batch table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.functions.codec import decoded_fields, encode_trade, is_json_object, parse_value, value_text
from tradeflow.functions.money import round_half_even
from tradeflow.functions.timeparse import format_with_offset, parse_rfc3339, wall_clock

FIELDS = schemas.TRADE_MESSAGE.fieldNames()


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The four decoded trade fields of each message, plus envelope columns ``keep``.

    Adds ``is_object``: whether the value was one complete JSON object. The
    value is parsed once: the parsed struct passes through ``explode``, which
    keeps later filters from copying the parse.
    """
    parsed = messages.select(*keep, value_text("value").alias("_t")) \
        .select(*keep, "_t", F.explode_outer(F.array(parse_value("_t"))).alias("_m"))
    fields = F.struct(is_json_object("_t", F.col("_m")).alias("ok"), *decoded_fields("_t", F.col("_m")))
    return (parsed.select(*keep, F.explode_outer(F.array(fields)).alias("_f"))
            .select(*keep, F.col("_f.ok").alias("is_object"), *[F.when(F.col("_f.ok"), F.col(f"_f.{f}")).alias(f) for f in FIELDS]))


def encode_trades(trades: DataFrame, time_col: str = "trade_time") -> DataFrame:
    """Keyed JSON messages of trades with a local ``trade_time`` (TIMESTAMP_NTZ).

    ``key`` is the symbol's UTF-8 bytes (NULL for a NULL symbol); ``value`` is a
    JSON object of symbol, price, volume and the time as RFC 3339 text at the
    exchange offset, whole seconds. NULL fields are left out.
    """
    stamp = format_with_offset(time_col)
    return trades.select(F.col("symbol").cast("binary").alias("key"),
                         encode_trade("symbol", "price", "volume", stamp).alias("value"))


def flatten_payload(df: DataFrame, column: str) -> DataFrame:
    """Promote the fields of struct ``column`` to columns, dropping everything else."""
    return df.select(f"{column}.*")


def round_prices(df: DataFrame, column: str = "price", scale: int = 2) -> DataFrame:
    """Round ``column`` to ``scale`` places, ties to even on the shortest decimal text."""
    return df.withColumn(column, round_half_even(column, scale))


def decode_trades(messages: DataFrame) -> DataFrame:
    """Decoded fields only; the key, topic, partition, offset and broker time are dropped."""
    return decode_messages(messages).select(*FIELDS)


def normalize_event_time(decoded: DataFrame) -> DataFrame:
    """Add ``event_time`` (instant), ``local_time`` (exchange wall clock) and ``local_date``."""
    event = parse_rfc3339("timestamp")
    return (decoded.withColumn("event_time", event)
            .withColumn("local_time", wall_clock(F.col("event_time")))
            .withColumn("local_date", F.to_date("local_time")))


def event_times(messages: DataFrame) -> DataFrame:
    """Per message: ``event_time``, ``local_time``, ``local_date`` and ``delay_seconds``.

    ``delay_seconds`` is broker time minus event time in whole seconds, rounded
    down. All four are NULL when the event text is NULL or not RFC 3339.
    """
    decoded = decode_messages(messages.withColumnRenamed("timestamp", "broker_time"),
                              keep=("partition", "offset", "broker_time"))
    timed = normalize_event_time(decoded)
    delay_micros = (F.unix_micros("broker_time") - F.unix_micros("event_time")).cast("decimal(20,0)")
    delay = F.floor(delay_micros / F.lit(1_000_000)).cast("bigint")
    return timed.select("partition", "offset", "event_time", "local_time", "local_date",
                        delay.alias("delay_seconds"))


def message_day_summary(messages: DataFrame) -> DataFrame:
    """Per exchange-local trade date and symbol: messages, volume and plain mean price.

    The daily form of the live summaries. Messages whose event time does not
    parse fall in the NULL-date group, undecodable ones in the NULL-symbol
    group, so every message counts once.
    """
    canonical = canonical_messages(messages)
    return (canonical.groupBy("trade_date", "symbol")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.col("volume").cast("bigint")).alias("total_volume"),
                 F.avg("price").alias("avg_price")))


def canonical_messages(messages: DataFrame) -> DataFrame:
    """Messages as canonical trades: exchange-local trade time to the second and its date."""
    timed = normalize_event_time(decode_messages(messages))
    local = wall_clock(F.col("event_time"), whole_seconds=True)
    return timed.select(F.lit(None).cast("bigint").alias("trade_id"), "symbol", "price", "volume",
                        F.to_date(local).alias("trade_date"), local.alias("trade_time"))


def rounded_prices(messages: DataFrame) -> DataFrame:
    """Per message: the decoded price and that price rounded to cents, ties to even."""
    decoded = decode_messages(messages, keep=("partition", "offset"))
    return decoded.select("partition", "offset", F.col("price").alias("raw_price"),
                          round_half_even("price").alias("price"))


# Checks of a complete trade, in the order the first failing one is reported.
QUARANTINE_CHECKS = ["not_json", "missing_symbol", "bad_price", "bad_volume", "bad_timestamp"]


def judged_messages(messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Decoded messages with their event times and ``reason``: the first failing check, NULL for a complete trade."""
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
              .when(F.col("symbol").isNull(), F.lit("missing_symbol"))
              .when(F.col("price").isNull(), F.lit("bad_price"))
              .when(F.col("volume").isNull(), F.lit("bad_volume"))
              .when(F.col("event_time").isNull(), F.lit("bad_timestamp")))
    return normalize_event_time(decode_messages(messages, keep=keep)).withColumn("reason", reason)


def quarantine_reasons(messages: DataFrame) -> DataFrame:
    """Messages that cannot give a complete trade, with the first failing check."""
    return judged_messages(messages, ("partition", "offset")).select("partition", "offset", "reason").where("reason IS NOT NULL")


def complete_trades(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The messages that give a complete trade, with exchange-local ``trade_time``, their source position and columns ``keep``."""
    decoded = decode_messages(messages.withColumnRenamed("timestamp", "broker_time"), keep=("partition", "offset", "broker_time", *keep))
    timed = normalize_event_time(decoded).where("is_object AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL "
                                                "AND event_time IS NOT NULL")
    return timed.select("symbol", "price", "volume", "event_time", wall_clock("event_time", whole_seconds=True).alias("trade_time"),
                        "broker_time", "partition", "offset", *keep)


def landed_rows(messages: DataFrame) -> DataFrame:
    """Rows of the landed trade table: source position, broker time and decoded fields."""
    decoded = decode_messages(messages.withColumnRenamed("timestamp", "broker_time"),
                              keep=("partition", "offset", "broker_time"))
    return decoded.select("partition", "offset", "broker_time", "symbol", "price", "volume",
                          F.col("timestamp").alias("event_time_text"))
