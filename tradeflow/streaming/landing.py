"""Landing decoded messages in a Parquet trade table, exactly once.

The file sink commits each micro-batch's files in its metadata log together
with the source offsets in the checkpoint, so after a stop or crash the query
resumes where it left off and readers never see a batch twice. Each row keeps
its source position (``partition``, ``offset``), which identifies the message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import functions as F

from tradeflow.functions.timeparse import wall_clock
from tradeflow.operators.messages import landed_rows
from tradeflow.plans.messages import DECODED_MESSAGES_SQL
from tradeflow.session import workspace
from tradeflow.sources.messages import stream_table

LANDED_COLUMNS = ["partition", "offset", "broker_time", "symbol", "price", "volume", "event_time_text"]


def land_trade_messages(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append every decoded message to the Parquet table at ``sink``.

    The table is partitioned by ``broker_date`` (the broker time's UTC date), so
    later jobs read single days; a micro-batch touches only the few dates its
    messages arrived on.
    """
    rows = landed_rows(messages).withColumn("broker_date", F.to_date(wall_clock("broker_time", 0)))
    writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("broker_date")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(sink)


def run_land_trade_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages appended exactly once to a Parquet table, read back."""
    base = workspace(spark, "landed-messages")
    messages = stream_table(spark, f"{root}/trade_messages.parquet")
    land_trade_messages(messages, f"{base}/table", f"{base}/checkpoint", available_now=True).awaitTermination()
    return read_landed(spark, f"{base}/table")


def read_landed(spark: SparkSession, sink: str) -> DataFrame:
    """The landed messages (through the sink's commit log, so only committed batches)."""
    return spark.read.parquet(sink).select(*LANDED_COLUMNS)


LAND_TRADE_MESSAGES_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL})
SELECT partition, "offset", broker_time, symbol, price, volume, "timestamp" AS event_time_text FROM d
"""
