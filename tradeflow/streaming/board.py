"""Live tables that change by parts: hourly price bars and the ticker board.

After each micro-batch, only the days that its messages touch are written again, in one
step each (see ``sinks.versions``). So a batch costs what its messages and their days hold,
not what the stream has brought so far, and readers never meet a table halfway. A batch that
is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.operators.messages import complete_trades
from tradeflow.plans.messages import DECODED_MESSAGES_SQL, EVENT_TIME_SQL
from tradeflow.plans.prices import LIVE_PRICES_SQL, price_bars
from tradeflow.session import workspace
from tradeflow.sinks.versions import publish, read_current, upsert
from tradeflow.sources.messages import stream_table

BARS = "symbol string, bar_start timestamp_ntz, open double, high double, low double, close double, volume long, trades long"
TRADES = ("message binary, symbol string, price double, volume int, trade_time timestamp_ntz, broker_time timestamp, partition int, offset long, "
          "trade_date date")
#: What orders the copies of a message: the first is the trade.
PLACE = ("broker_time", "partition", "offset")
DAYS = ("symbol string, trade_date date, last_price double, last_time timestamp_ntz, high double, low double, volume long, trades long")
BOARD = f"{DAYS}, previous_close double, change_ratio double"


def started(rows: DataFrame, mode: str, write, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Start a stream whose micro-batches go to ``write``; ``trigger`` is that of ``DataStreamWriter.trigger``."""
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: write(batch))
    return (writer.trigger(**trigger) if trigger else writer).start()


def live_price_bars(messages: DataFrame, store: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start the bar job: bars that a micro-batch changes replace their earlier form in the table ``bars`` of ``store``.

    The checkpoint holds every bar, so late messages still reach theirs, also after a restart.
    """
    def write(changed: DataFrame) -> None:
        upsert(store, "bars", changed.withColumn("day", F.to_date("bar_start")), ["symbol", "bar_start"], "day")

    return started(price_bars(messages), "update", write, checkpoint, trigger)


def distinct_trades(messages: DataFrame) -> DataFrame:
    """The usable messages as trades with their place in the topic; ``message`` tells which are the same trade sent again."""
    sent = F.unhex(F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.sha2("value", 256)), 256))
    return complete_trades(messages.withColumn("message", sent), keep=("message",)).withColumn("trade_date", F.to_date("trade_time"))


def first_copies(trades: DataFrame) -> DataFrame:
    """Each message once, where it stands first.

    The least struct that begins with the place is the row sought, so the shuffle carries each value once, and only those stored.
    """
    row = F.struct(*PLACE, "symbol", "price", "volume", "trade_time", "trade_date")
    return trades.groupBy("message").agg(F.min(row).alias("_row")).select("message", "_row.*")


def day_figures(trades: DataFrame) -> DataFrame:
    """Per symbol and date: the last price and its time, the range, volume and number of trades."""
    last = F.max(F.struct("trade_time", "broker_time", "partition", "offset", "price"))
    return (trades.groupBy("symbol", "trade_date")
            .agg(last.alias("last"), F.max("price").alias("high"), F.min("price").alias("low"), F.sum(F.col("volume").cast("long")).alias("volume"),
                 F.count("*").alias("trades"))
            .select("symbol", "trade_date", F.col("last.price").alias("last_price"), F.col("last.trade_time").alias("last_time"),
                    "high", "low", "volume", "trades"))


def ticker_board(days: DataFrame) -> DataFrame:
    """The latest day of each symbol, with the close of its day before."""
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    previous = F.lag("last_price").over(by_day)
    return (days.withColumns({"previous_close": previous, "_later": F.lead("trade_date").over(by_day)}).where("_later IS NULL").drop("_later")
            .withColumn("change_ratio", F.col("last_price") / F.nullif("previous_close", F.lit(0.0))))


def live_ticker_board(messages: DataFrame, store: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start the board job. Under ``store`` it keeps ``trades`` (each once, at its first place), ``days`` and the ``board``."""
    def write(batch: DataFrame) -> None:
        spark = batch.sparkSession
        touched = upsert(store, "trades", first_copies(batch), ["message"], "trade_date", newest=F.struct(*PLACE))
        if touched:
            publish(store, {"days": (day_figures(read_current(spark, store, "trades", TRADES, touched)), "trade_date")})
            publish(store, {"board": (ticker_board(read_current(spark, store, "days", DAYS)), None)})

    return started(distinct_trades(messages), "append", write, checkpoint, trigger)


# ---- runners over a folder of tables -------------------------------------------------------

def table_after(spark: SparkSession, root: str, job, name: str, schema: str) -> DataFrame:
    """Run a job over the stored message table until it has read all, and return one of its tables."""
    base = workspace(spark, name)
    job(stream_table(spark, f"{root}/trade_messages.parquet"), f"{base}/store", f"{base}/checkpoint", availableNow=True).awaitTermination()
    return read_current(spark, f"{base}/store", name, schema)


def run_live_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly price bars per symbol over the message stream."""
    return table_after(spark, root, live_price_bars, "bars", BARS)


def run_live_ticker_board(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's last price, change and day figures after the whole message stream."""
    return table_after(spark, root, live_ticker_board, "board", BOARD)


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

LIVE_PRICE_BARS_SQL = f"""
WITH {LIVE_PRICES_SQL}
SELECT symbol, CAST(date_trunc('hour', live_time) AS TIMESTAMP) AS bar_start,
       first(price ORDER BY live_time, broker_time, partition, "offset") AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY live_time, broker_time, partition, "offset") AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades
FROM live GROUP BY ALL
"""

LIVE_TICKER_BOARD_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
usable AS (
  SELECT d.symbol, d.price, d.volume, m.key, m.value, d.broker_time, d.partition, d."offset",
         CAST(date_trunc('second', timezone('UTC', {EVENT_TIME_SQL}) + INTERVAL 330 MINUTE) AS TIMESTAMP) AS trade_time
  FROM d JOIN trade_messages m ON m.partition = d.partition AND m."offset" = d."offset"
  WHERE is_object AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND {EVENT_TIME_SQL} IS NOT NULL),
once AS (
  SELECT *, CAST(trade_time AS DATE) AS trade_date FROM usable
  QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY broker_time, partition, "offset") = 1),
days AS (
  SELECT symbol, trade_date, last(price ORDER BY trade_time, broker_time, partition, "offset") AS last_price, max(trade_time) AS last_time,
         max(price) AS high, min(price) AS low, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS trades
  FROM once GROUP BY ALL),
compared AS (SELECT *, lag(last_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close FROM days)
SELECT *, last_price / nullif(previous_close, 0) AS change_ratio FROM compared
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) = 1
"""
