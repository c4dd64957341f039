"""Trade facts straight from the message stream, one for each trade however often it was sent.

A broker may deliver a message again at any later time, so the stream remembers
a 32-byte fingerprint of every trade it has seen. This state grows with the
number of distinct trades; on a large topic, keep it on disk by setting
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
Facts and quarantined messages go to file sinks, which commit each micro-batch
together with the source offsets: a restart neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.timeparse import wall_clock
from tradeflow.operators.facts import DEFAULT_LOAD_TIME, build_fact_trades, lost_value_reason
from tradeflow.operators.keys import TAG_SHIFT
from tradeflow.operators.messages import judged_messages
from tradeflow.plans.messages import DECODED_MESSAGES_SQL, EVENT_TIME_SQL
from tradeflow.plans.warehouse import COMPANY_DIMENSION_CTES, company_dimension, read_facts
from tradeflow.schemas import DIM_COMPANY
from tradeflow.session import workspace
from tradeflow.sinks.files import write_parquet
from tradeflow.sources.messages import stream_table

#: Source tag in the keys of message facts; below it come 15 bits of topic partition and 44 of offset.
MESSAGE_TAG = 2
OFFSET_BITS = 44


def message_key() -> F.Column:
    """A unique fact key from the message's place in its topic."""
    fits = (F.col("partition") < (1 << (TAG_SHIFT - OFFSET_BITS))) & (F.col("offset") < (1 << OFFSET_BITS))
    key = F.lit(MESSAGE_TAG << TAG_SHIFT) + F.col("partition").cast("bigint") * (1 << OFFSET_BITS) + F.col("offset")
    return F.when(fits, key).otherwise(F.raise_error(F.lit("the message's partition or offset exceeds the key range")).cast("bigint"))


def judged_trades(messages: DataFrame) -> DataFrame:
    """Decoded messages with their place, broker time, trade date, fingerprint, and the ``reason`` against making a fact, if any."""
    fingerprint = F.unhex(F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.sha2("value", 256)), 256))
    judged = judged_messages(messages.withColumn("fingerprint", fingerprint).withColumnRenamed("timestamp", "broker_time"),
                             ("partition", "offset", "broker_time", "fingerprint"))
    return (judged.withColumn("trade_date", F.to_date(wall_clock("event_time", whole_seconds=True)))
            .withColumn("reason", F.coalesce("reason", lost_value_reason())))


def message_facts(messages: DataFrame, dim_company: DataFrame, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """One fact for each distinct usable message (equal in key and value), keyed to calendar and company version."""
    usable = judged_trades(messages).where("reason IS NULL").dropDuplicates(["fingerprint"])
    return build_fact_trades(usable.withColumn("row_id", message_key()), dim_company, load_time)


def load_message_facts(messages: DataFrame, dim_company: DataFrame, facts: str, quarantine: str, checkpoint: str,
                       load_time=DEFAULT_LOAD_TIME, **trigger) -> list[StreamingQuery]:
    """Start appending facts, partitioned by ``date_key``, and the place and fault of every unusable message.

    ``trigger`` is that of ``DataStreamWriter.trigger``, such as ``availableNow=True``.
    """
    unusable = judged_trades(messages).where("reason IS NOT NULL").select("partition", "offset", "reason")
    writers = [(message_facts(messages, dim_company, load_time).writeStream.partitionBy("date_key"), facts, "facts"),
               (unusable.writeStream, quarantine, "quarantine")]
    return [(writer.trigger(**trigger) if trigger else writer).format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/{name}").start(path) for writer, path, name in writers]


def run_load_message_facts(spark: SparkSession, root: str) -> DataFrame:
    """The facts of the whole message stream, loaded exactly once and read back."""
    base = workspace(spark, "message-facts")
    write_parquet(company_dimension(spark, root), f"{base}/dim_company")
    dim = spark.read.schema(DIM_COMPANY).parquet(f"{base}/dim_company")
    for query in load_message_facts(stream_table(spark, f"{root}/trade_messages.parquet"), dim, f"{base}/facts",
                                    f"{base}/quarantine", f"{base}/checkpoint", availableNow=True):
        query.awaitTermination()
    return read_facts(spark, f"{base}/facts")


# Facts without their key, which is unique but not fixed.
MESSAGE_FACTS_WITHOUT_KEY_SQL = f"""
WITH {COMPANY_DIMENSION_CTES},
d AS ({DECODED_MESSAGES_SQL}),
timed AS (
  SELECT d.*, m.key, m.value, CAST(timezone('UTC', {EVENT_TIME_SQL}) + INTERVAL 330 MINUTE AS DATE) AS trade_date
  FROM d JOIN trade_messages m ON m.partition = d.partition AND m."offset" = d."offset"),
trades AS (
  SELECT DISTINCT key, value, symbol, price, volume, trade_date FROM timed
  WHERE is_object AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND trade_date IS NOT NULL),
priced AS (
  SELECT *, TRY_CAST(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(10, 2)) AS cents FROM trades)
SELECT CAST(strftime(p.trade_date, '%Y%m%d') AS INTEGER) AS date_key, c.company_sk, p.cents AS price, p.volume,
       TRY_CAST(p.cents * p.volume AS DECIMAL(15, 2)) AS turnover, TIMESTAMP '2027-01-01 00:00:00' AS created_at
FROM priced p LEFT JOIN dim_company c
  ON c.symbol = p.symbol AND c.start_date <= p.trade_date AND (c.end_date IS NULL OR p.trade_date < c.end_date)
WHERE p.cents IS NOT NULL AND TRY_CAST(p.cents * p.volume AS DECIMAL(15, 2)) IS NOT NULL
"""
