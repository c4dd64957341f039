"""The nightly warehouse run: company changes, the day's facts, corrected keys and a log, in force together.

The warehouse is one store (see ``sinks.versions``), so a run that stops at any moment leaves
the tables of the run before. Nights that are due are worked off in one pass: the history
of the company dimension tells which version a trade had after any night, so each night's
part of the log comes out as if it had run alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow import schemas
from tradeflow.functions.calendar import date_key
from tradeflow.functions.money import to_price
from tradeflow.functions.timeparse import parse_daily_time
from tradeflow.operators import replay
from tradeflow.operators.companies import DIMENSION_COLUMNS, OBSERVATION_COLUMNS
from tradeflow.operators.daily import DAILY_COLUMNS, with_faults
from tradeflow.operators.facts import DEFAULT_LOAD_TIME, FACT_COLUMNS, apply_defaults, conform_types, unfit_reasons
from tradeflow.operators.joins import maybe_broadcast
from tradeflow.operators.keys import sequential_ids
from tradeflow.session import workspace
from tradeflow.sinks.files import write_parquet
from tradeflow.sinks.versions import part_name, publish, read_current
from tradeflow.sources import tables

LOG = "run_date date, new_versions long, facts_loaded long, rows_rejected long, facts_unkeyed long, facts_rekeyed long"
HISTORY = ("company_sk int, symbol string, company_name string, sector string, is_current boolean, start_date date, end_date date, "
           "opened_in date, closed_in date")
#: Facts keep their symbol and date, by which a later company version finds them, and their file's date.
FACTS = ("trade_id long, date_key int, company_sk int, price decimal(10,2), volume int, turnover decimal(15,2), created_at timestamp_ntz, "
         "symbol string, trade_date date, source_date date")
#: The columns of facts whose values may not fit.
MEASURES = StructType([f for f in schemas.FACT_TRADES if f.name in ("price", "volume", "turnover")])
#: Keys of a file's facts: its date as yyyyMMdd times this, plus the row's number in the file.
STRIDE = 10_000_000_000


def night_of(day: Column, nights: list[dt.date]) -> Column:
    """The first of ``nights`` on or after a day; null if none is."""
    return F.array_min(F.filter(F.array(*[F.lit(n) for n in nights]), lambda n: n >= day))


def held_keys(trades: DataFrame, history: DataFrame, nights: list[dt.date]) -> DataFrame:
    """Each trade (symbol, trade_date, ...) with every company version it has had: ``company_sk``, from the night
    ``since`` until before the night ``until`` (null: to this day). Trades without any keep one row of nulls.

    A version that opens and loses the trade between two nights was never seen.
    """
    of_trade = F.col("end_date").isNotNull() & (F.col("trade_date") >= F.col("end_date"))
    versions = history.select(F.col("symbol").alias("_symbol"), F.col("company_sk").alias("_sk"), "start_date", "end_date",
                              night_of(F.col("opened_in"), nights).alias("since"), night_of(F.col("closed_in"), nights).alias("_lost"))
    lasting = ~of_trade | F.col("_lost").isNull() | (F.col("since") < F.col("_lost"))
    on = (F.col("symbol") == F.col("_symbol")) & (F.col("trade_date") >= F.col("start_date")) & lasting
    return (trades.join(maybe_broadcast(versions), on, "left").withColumn("until", F.when(of_trade, F.col("_lost")))
            .withColumn("company_sk", F.col("_sk")).drop("_symbol", "_sk", "start_date", "end_date", "_lost"))


def checked_rows(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged rows that become facts (with ``trade_date``), and those set aside with all their ``reasons``."""
    exact = to_price("price") * F.col("volume").cast("decimal(10,0)")
    checked = with_faults(daily.select(*DAILY_COLUMNS)).withColumn("turnover", exact)
    checked = checked.withColumn("reasons", F.concat("reasons", unfit_reasons(MEASURES)))
    good = checked.where("size(reasons) = 0").drop("reasons").withColumn("trade_date", F.to_date(parse_daily_time("trade_time")))
    return good, checked.where("size(reasons) > 0").drop("turnover")


def numbered_rows(rows: DataFrame) -> DataFrame:
    """Add ``row_id``: repeatable keys from a row's file and its number there, in the order of the file's columns."""
    numbered = sequential_ids(rows, ["stage_date", "symbol", "price", "volume", "trade_time"], "_n")
    firsts = numbered.groupBy("stage_date").agg(F.min("_n").alias("_first"))  # one row per file
    day = F.date_format("stage_date", "yyyyMMdd").cast("long")
    return numbered.join(F.broadcast(firsts), "stage_date").withColumn("row_id", day * STRIDE + F.col("_n") - F.col("_first")).drop("_n", "_first")


def run_due_nights(store: str, daily: DataFrame, observations: DataFrame, through: dt.date | None = None,
                   load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Bring the warehouse at ``store`` up to date through a night, and return the whole log.

    A night is due for each staged file later than the last one in the log. It merges the observations received up to
    its date, loads its file, and points earlier facts to versions that are new. Repeating a run finds nothing due.
    """
    spark = daily.sparkSession
    log = read_current(spark, store, "log", LOG)
    last = log.agg(F.max("run_date")).first()[0]
    due = daily if last is None else daily.where(F.col("stage_date") > F.lit(last))
    due = due if through is None else due.where(F.col("stage_date") <= F.lit(through))
    nights = sorted(r[0] for r in due.select("stage_date").distinct().collect())  # bounded by the calendar
    if not nights:
        return log
    state = read_current(spark, store, "dim_company", HISTORY)
    _, history, rejected = replay.replay_company_batches(observations.where(F.col("received_on") <= F.lit(nights[-1])),
                                                         state if last else None, last)
    work = workspace(spark, "nightly")
    write_parquet(history, f"{work}/history")
    history = spark.read.schema(HISTORY).parquet(f"{work}/history")
    known = nights if last is None else [last, *nights]

    good, bad = checked_rows(due)
    held = held_keys(numbered_rows(good), history, known)
    # The version at the night of the file is the one a fact is loaded with; later ones are corrections.
    in_force = lambda night: F.col("since").isNull() | ((F.col("since") <= night) & (F.col("until").isNull() | (F.col("until") > night)))
    write_parquet(held.withColumn("at_load", in_force(F.col("stage_date"))), f"{work}/held")
    held = spark.read.parquet(f"{work}/held")
    # Of a trade's versions, the one without an end holds now.
    now = F.max(F.when(F.col("until").isNull(), F.col("company_sk")))
    trades = held.groupBy(F.col("row_id").alias("trade_id"), "symbol", "price", "volume", "turnover", "trade_date",
                          F.col("stage_date").alias("source_date")).agg(now.alias("company_sk")).withColumn("date_key", date_key("trade_date"))
    facts = conform_types(apply_defaults(trades, "fact_trades", load_time), StructType.fromDDL(FACTS))

    # Earlier facts that a version opened since the last run has taken over.
    stored = read_current(spark, store, "facts", FACTS)
    fresh = history.where(F.col("opened_in") > F.lit(last)) if last else history.limit(0)
    moved = held_keys(stored.join(maybe_broadcast(fresh.select("symbol").distinct()), "symbol", "left_semi"), fresh, known).where("since IS NOT NULL")
    write_parquet(moved, f"{work}/moved")
    moved = spark.read.schema(moved.schema).parquet(f"{work}/moved")
    parts = [part_name("source_date", r[0]) for r in moved.select("source_date").distinct().collect()]  # bounded by the calendar
    new_keys = moved.where("until IS NULL").select("trade_id", F.col("company_sk").alias("_sk"))
    corrected = (read_current(spark, store, "facts", FACTS, parts).join(new_keys, "trade_id", "left")
                 .withColumn("company_sk", F.coalesce("_sk", "company_sk")).select(stored.columns))

    entry = lambda rows, night, column: rows.groupBy(night.alias("run_date")).agg(F.count("*").alias(column))
    later = held.where(F.col("since") > F.col("stage_date")).select("since").unionByName(moved.select("since"))
    counts = [entry(fresh if last else history, night_of(F.col("opened_in"), known), "new_versions"), entry(trades, F.col("source_date"), "facts_loaded"),
              entry(bad, F.col("stage_date"), "rows_rejected"), entry(later, F.col("since"), "facts_rekeyed")]
    keyed = held.where("at_load AND company_sk IS NOT NULL").groupBy(F.col("stage_date").alias("run_date")).agg(F.count("*").alias("keyed"))
    lines = spark.createDataFrame([(n,) for n in nights], "run_date date")
    for found in [*counts, keyed]:
        lines = lines.join(found, "run_date", "left")
    lines = lines.fillna(0).withColumn("facts_unkeyed", F.col("facts_loaded") - F.col("keyed")).select(log.columns)

    refused = read_current(spark, store, "refused_observations", rejected.schema).unionByName(rejected)
    publish(store, {"dim_company": (history, None), "facts": (facts.unionByName(corrected), "source_date"), "quarantine": (bad, "stage_date"),
                    "refused_observations": (refused.select(*OBSERVATION_COLUMNS, "reason"), None), "log": (log.unionByName(lines), None)})
    return read_current(spark, store, "log", LOG)


def warehouse_facts(spark: SparkSession, store: str) -> DataFrame:
    """The fact table in force."""
    return read_current(spark, store, "facts", FACTS).select(*FACT_COLUMNS)


def warehouse_companies(spark: SparkSession, store: str) -> DataFrame:
    """The company dimension in force."""
    return read_current(spark, store, "dim_company", HISTORY).select(*DIMENSION_COLUMNS)


def run_nightly_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """The log of one run for each staged file, from an empty warehouse on."""
    return run_due_nights(workspace(spark, "nightly-warehouse"), tables.daily_trades(spark, root), tables.company_observations(spark, root))
