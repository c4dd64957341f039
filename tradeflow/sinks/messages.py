"""Publishing trade messages.

A message is ``key`` (the symbol's UTF-8 bytes) and ``value`` (a JSON trade).
With a broker the messages go to a Kafka topic; otherwise they are appended to
a folder of Parquet envelope files that ``sources.messages`` can stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def publish_messages(messages: DataFrame, sink: str, *, fmt: str = "parquet", topic: str | None = None,
                     **options: str) -> None:
    """Write ``key``/``value`` rows to a topic (``fmt="kafka"``) or a Parquet folder."""
    rows = messages.select("key", "value")
    if fmt == "kafka":
        writer = rows.write.format("kafka").option("kafka.bootstrap.servers", sink).option("topic", topic)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    rows.write.mode("append").parquet(sink)


def publish_message_stream(messages: DataFrame, sink: str, checkpoint: str, *, fmt: str = "parquet",
                           topic: str | None = None, available_now: bool = False,
                           **options: str) -> StreamingQuery:
    """Continuously publish ``key``/``value`` rows of a streaming frame.

    The checkpoint records what has been published: with the file sink a
    restart neither repeats nor loses a message; Kafka delivery is at least once.
    """
    writer = messages.select("key", "value").writeStream.option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        writer = writer.format("kafka").option("kafka.bootstrap.servers", sink).option("topic", topic)
        for k, v in options.items():
            writer = writer.option(k, v)
    else:
        writer = writer.format("parquet").option("path", sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start()
