"""Running market summaries over the message stream.

The stream is decoded with the same functions as the batch jobs and
aggregated per symbol in complete mode: after every micro-batch the whole
summary is emitted. No watermark is set, so no message is ever late and state
keeps one row per symbol for the life of the query. The state lives in the
checkpoint, so totals survive a stop and restart; the number of state
partitions is fixed by ``spark.sql.shuffle.partitions`` at the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow import schemas
from tradeflow.operators.aggregates import symbol_averages, symbol_volume
from tradeflow.operators.messages import decode_trades
from tradeflow.plans.messages import DECODED_MESSAGES_SQL
from tradeflow.session import workspace
from tradeflow.sources.messages import read_messages, stream_table


def snapshot_writer(sink: str):
    """A ``foreachBatch`` function that replaces the Parquet snapshot at ``sink`` with each batch.

    Replaying an epoch after a restart writes the same snapshot again, so the
    sink is idempotent. Complete mode cannot write files directly, hence the
    batch writer.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)
    return write


def write_snapshots(summary: DataFrame, sink: str, checkpoint: str, available_now: bool = False,
                    processing_time: str | None = None, fmt: str = "parquet",
                    query_name: str | None = None) -> StreamingQuery:
    """Emit the complete aggregate after each micro-batch.

    ``fmt="parquet"`` replaces a snapshot at ``sink``; ``console`` and
    ``memory`` are for inspection (``memory`` registers ``query_name`` as a table).
    """
    writer = summary.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    if fmt == "parquet":
        writer = writer.foreachBatch(snapshot_writer(sink))
    else:
        writer = writer.format(fmt)
        if query_name:
            writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def running_volume(messages: DataFrame) -> DataFrame:
    """Total volume per symbol of a (streaming) message frame."""
    return symbol_volume(decode_trades(messages))


def running_average_price(messages: DataFrame) -> DataFrame:
    """Plain mean price and volume per symbol of a (streaming) message frame."""
    return symbol_averages(decode_trades(messages))


def live_volume(messages: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start the running-volume job: messages -> decode -> per-symbol totals -> snapshot sink."""
    return write_snapshots(running_volume(messages), sink, checkpoint, **trigger)


def live_average_price(messages: DataFrame, sink: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start the running mean price and volume job."""
    return write_snapshots(running_average_price(messages), sink, checkpoint, **trigger)


def after_latest(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """The messages whose offset is above all that ``stored`` holds of their topic partition now.

    The driver sees one row per topic partition.
    """
    latest = stored.groupBy("topic", "partition").agg(F.max("offset").alias("_latest"))
    fixed = stored.sparkSession.createDataFrame(latest.collect(), latest.schema)
    return (messages.join(F.broadcast(fixed), ["topic", "partition"], "left")
            .where(F.col("_latest").isNull() | (F.col("offset") > F.col("_latest")))
            .select(*messages.columns))


def live_volume_from_latest(spark: SparkSession, source: str, *, fmt: str = "kafka", topic: str | None = None,
                            output: str = "console", query_name: str | None = None) -> StreamingQuery:
    """The running-volume job started the simple way: from the latest offsets, printed to the console.

    Totals cover only messages that arrive after the start. Each start gets a
    fresh checkpoint folder under the shared checkpoint area, so nothing is
    resumed: a restart starts from zero and skips what arrived while the job
    was down. Prefer :func:`live_volume` for totals that survive restarts.

    ``fmt="kafka"`` subscribes to ``topic`` at ``source`` from its latest
    offsets. For a topic stored as a folder of envelope files, the latest offset
    of each partition is looked up at the start, and only messages after it
    count. ``output="memory"`` keeps the snapshot as the table ``query_name``.
    """
    if fmt == "kafka":
        messages = read_messages(spark, source, fmt="kafka", topic=topic, starting_offsets="latest")
    else:
        messages = after_latest(read_messages(spark, source, fmt=fmt),
                                spark.read.format(fmt).schema(schemas.MESSAGE_ENVELOPE).load(source))
    writer = (running_volume(messages).writeStream.outputMode("complete").format(output)
              .option("checkpointLocation", workspace(spark, "live-volume-latest-checkpoint")))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


# ---- runners over a folder of tables -------------------------------------------------------

def run_to_end(spark: SparkSession, root: str, label: str, job) -> DataFrame:
    """Run a streaming job over the stored message table until it has read all, and return its snapshot."""
    base = workspace(spark, label)
    messages = stream_table(spark, f"{root}/trade_messages.parquet")
    query = job(messages, f"{base}/snapshot", f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{base}/snapshot")


def run_live_volume(spark: SparkSession, root: str) -> DataFrame:
    """Running total volume per symbol over the message stream, as its last snapshot."""
    return run_to_end(spark, root, "live-volume", live_volume)


def run_live_average_price(spark: SparkSession, root: str) -> DataFrame:
    """Running plain mean price and volume per symbol over the stream, as its last snapshot."""
    return run_to_end(spark, root, "live-average-price", live_average_price)


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

LIVE_VOLUME_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL})
SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume FROM d GROUP BY symbol
"""

LIVE_AVERAGE_PRICE_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL})
SELECT symbol, avg(price) AS avg_price, CAST(avg(volume) AS DOUBLE) AS avg_volume FROM d GROUP BY symbol
"""
