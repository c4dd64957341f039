"""Trade facts from the message stream while the company dimension changes.

Two streams feed one store (see ``sinks.versions``). Messages become facts, keyed to the
company versions received so far. Observations change the dimension, after which stored facts that
a version now covers get their new key. A fact has two keys: the one of the dimension as it
stood on the day of its first message, and the one of the dimension now.

Either stream may run ahead. An observation that comes late in the stream may have been received
before messages already stored, so the dimension is replayed from all observations by the day they were
received (they are few), and both keys of the facts concerned are found anew.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow import schemas
from tradeflow.functions.calendar import date_key
from tradeflow.functions.money import to_price, turnover
from tradeflow.operators.joins import maybe_broadcast
from tradeflow.operators.replay import replay_company_batches
from tradeflow.plans.nightly import HISTORY
from tradeflow.session import path_kind, workspace
from tradeflow.sinks.versions import part_name, publish, read_current, upsert
from tradeflow.sources.messages import stream_table
from tradeflow.streaming.facts import judged_trades

FACTS = ("message binary, partition int, offset long, broker_time timestamp, symbol string, trade_date date, date_key int, company_sk int, "
         "first_company_sk int, price decimal(10,2), volume int, turnover decimal(15,2)")
RESULT = ["partition", "offset", "date_key", "company_sk", "first_company_sk", "price", "volume", "turnover"]
UNUSABLE = "partition int, offset long, reason string, day date"


def key_as_known(facts: DataFrame, history: DataFrame, name: str, known_on: Column | None = None) -> DataFrame:
    """Set the column ``name`` to the company version of each fact, in the dimension as it stood on the day ``known_on``,
    or as it stands now. At most one version fits."""
    versions = history.select(F.col("symbol").alias("_symbol"), F.col("company_sk").alias("_sk"), "start_date", "end_date", "opened_in", "closed_in")
    ended = F.col("end_date").isNotNull() & (F.col("trade_date") >= F.col("end_date"))
    fits = (F.col("symbol") == F.col("_symbol")) & (F.col("trade_date") >= F.col("start_date"))
    fits &= ~ended if known_on is None else (F.col("opened_in") <= known_on) & ~(ended & (F.col("closed_in") <= known_on))
    return facts.drop(name).join(maybe_broadcast(versions), fits, "left").withColumn(name, F.col("_sk")).select(facts.columns)


def keyed(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Facts with both keys. A message's day is that of its broker time in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("broker_time") / 86_400).cast("int"))
    return key_as_known(key_as_known(facts, history, "company_sk"), history, "first_company_sk", day)


def follow_companies(messages: DataFrame | None, observations: DataFrame | None, store: str, checkpoint: str, **trigger) -> list[StreamingQuery]:
    """Start both streams. ``store`` keeps the tables ``facts``, ``unusable``, ``observations``, ``companies`` and ``refused``.

    ``trigger`` is that of ``DataStreamWriter.trigger``. The streams of one call take turns in writing to the store.
    Without one of the two, only the other starts.
    """
    turn = Lock()

    def add_facts(batch: DataFrame, _: int) -> None:
        with turn:
            spark = batch.sparkSession
            judged = judged_trades(batch).withColumnRenamed("fingerprint", "message")
            unusable = judged.where("reason IS NOT NULL").select("partition", "offset", "reason", F.to_date("broker_time").alias("day"))
            upsert(store, "unusable", unusable, ["partition", "offset"], "day")
            place, price = F.struct("broker_time", "partition", "offset"), to_price("price")
            none = F.lit(None).cast("int")
            facts = judged.where("reason IS NULL").select(
                "message", "partition", "offset", "broker_time", "symbol", "trade_date", date_key("trade_date").alias("date_key"), none.alias("company_sk"),
                none.alias("first_company_sk"), price.alias("price"), "volume", turnover(price, "volume").alias("turnover"))
            once = facts.groupBy("message").agg(F.min_by(F.struct(*facts.columns), place).alias("_row")).select("_row.*")
            upsert(store, "facts", keyed(once, read_current(spark, store, "companies", HISTORY)), ["message"], "date_key", newest=place)

    def merge_companies(batch: DataFrame, number: int) -> None:
        with turn:
            spark = batch.sparkSession
            # Parted by micro-batch, so a repeated one replaces itself.
            publish(store, {"observations": (batch.withColumn("batch", F.lit(number)), "batch")}, {"observations": [part_name("batch", number)]})
            known = read_current(spark, store, "observations", schemas.COMPANY_OBSERVATIONS)
            _, history, refused = replay_company_batches(known)
            publish(store, {"companies": (history, None), "refused": (refused, None)})
            correct_facts(spark, store)

    writers = [(messages, add_facts, "messages"), (observations, merge_companies, "observations")]
    queries = []
    for rows, write, name in writers:
        if rows is None:
            continue
        writer = rows.writeStream.option("checkpointLocation", f"{checkpoint}/{name}").foreachBatch(write)
        queries.append((writer.trigger(**trigger) if trigger else writer).start())
    return queries


def correct_facts(spark: SparkSession, store: str) -> None:
    """Give stored facts the keys that the companies now in the store give them; only days with a changed key are written."""
    facts, history = read_current(spark, store, "facts", FACTS), read_current(spark, store, "companies", HISTORY)
    both = keyed(facts.withColumns({"_old": F.col("company_sk"), "_old_first": F.col("first_company_sk")}), history)
    outdated = both.where("NOT (company_sk <=> _old AND first_company_sk <=> _old_first)").select("date_key").distinct()
    parts = [part_name("date_key", r[0]) for r in outdated.collect()]  # bounded by the calendar
    if parts:
        publish(store, {"facts": (keyed(read_current(spark, store, "facts", FACTS, parts), history), "date_key")})


def stream_observations(spark: SparkSession, path: str) -> DataFrame:
    """Stream the stored observation table, whether it is one Parquet file or a folder of them."""
    reader = spark.readStream.schema(schemas.COMPANY_OBSERVATIONS)
    if path_kind(spark, path) == "file":
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


def run_message_facts_follow_companies(spark: SparkSession, root: str) -> DataFrame:
    """The facts of the whole message stream, keyed to the companies as first known and as known at the end."""
    base = workspace(spark, "following-facts")
    for query in follow_companies(stream_table(spark, f"{root}/trade_messages.parquet"), stream_observations(spark, f"{root}/company_observations.parquet"),
                                  f"{base}/store", f"{base}/checkpoint", availableNow=True):
        query.awaitTermination()
    return read_current(spark, f"{base}/store", "facts", FACTS).select(RESULT)
