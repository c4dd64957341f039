"""Trade message topics, as batch tables or streams.

On a cluster the topic is a Kafka topic. Where no broker is reachable the same
envelope (``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``) can be stored as Parquet files in a folder and streamed with
the file source; every job downstream sees the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow import schemas
from tradeflow.session import path_kind


def read_messages(spark: SparkSession, source: str, *, fmt: str = "parquet", topic: str | None = None,
                  starting_offsets: str = "earliest", glob: str | None = None,
                  max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to a topic as a stream of binary messages.

    ``fmt="kafka"``: ``source`` is the bootstrap server list and ``topic`` the
    topic; ``starting_offsets`` is ``earliest`` or ``latest``. Kafka stores the
    consumed offsets in the query checkpoint, so a restart resumes after them.

    ``fmt="parquet"``: ``source`` is a folder of envelope files; ``glob`` limits
    which files count. The file source records the files it has consumed in the
    checkpoint, so a restart neither repeats nor skips a file.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        for key, value in options.items():
            reader = reader.option(key, value)
        return reader.load()
    reader = spark.readStream.schema(schemas.MESSAGE_ENVELOPE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(source)


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """Stream a stored message table, whether it is one Parquet file or a folder of them.

    The file source takes folders only, so a single file is found by name in its folder.
    """
    if path_kind(spark, path) == "file":
        folder, _, name = path.rpartition("/")
        return read_messages(spark, folder, glob=name)
    return read_messages(spark, path)
