"""The star schema: company and date dimensions, trade facts and lookups over them."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.functions.calendar import date_key
from tradeflow.operators import companies, daily, replay
from tradeflow.operators.calendar import build_date_dimension
from tradeflow.operators.facts import DEFAULT_LOAD_TIME, FACT_COLUMNS, build_fact_trades, lost_values
from tradeflow.operators.joins import attach_by_key, attach_version, maybe_broadcast
from tradeflow.operators.keys import TAG_SHIFT, assign_trade_ids, sequential_ids
from tradeflow.plans.staging import DAILY_TS_SQL, load_day
from tradeflow.session import path_kind, workspace
from tradeflow.sinks.files import append_parquet, replace_partition, write_parquet, write_partitioned
from tradeflow.sinks.versions import part_name, publish, read_current
from tradeflow.sources import tables
from tradeflow.sources.files import scan_day_or_empty

# Source tags of lineage-derived trade keys (see operators.keys.lineage_ids).
HISTORY_TAG = 1
# Keys of facts loaded from a staged day: the file date's yyyyMMdd times this, plus the
# row number, so a file may hold up to 10^10 rows. For file dates up to the year 5000
# these keys stay below the lineage keys of history facts, which start at 2^59.
DAY_KEY_STRIDE = 10_000_000_000
LAST_DAY_KEYED = dt.date(5000, 12, 31)
assert (int(LAST_DAY_KEYED.strftime("%Y%m%d")) + 1) * DAY_KEY_STRIDE <= (HISTORY_TAG << TAG_SHIFT)
MERGE_CUTOFF = dt.date(2025, 1, 1)
AS_OF_DEFAULT = dt.date(2023, 6, 30)


# ---- building blocks -------------------------------------------------------------------------

def history_with_keys(spark: SparkSession, root: str, where=None) -> DataFrame:
    """The trade history with ``row_id``, a unique key repeatable on the same input files.

    ``where`` filters the rows (it reaches the Parquet scan); file numbering
    always uses the whole table, so keys do not depend on the filter.
    """
    return assign_trade_ids(tables.trade_history(spark, root), HISTORY_TAG, where=where)


def company_dimension(spark: SparkSession, root: str) -> DataFrame:
    return companies.build_company_dimension(tables.company_observations(spark, root))[0]


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_date_dimension(spark, tables.market_holidays(spark, root))


def read_dimension(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(schemas.FACT_TRADES).option("basePath", path).parquet(path)
    return df.select(*FACT_COLUMNS)


def trades_in_period(facts: DataFrame, dim_date: DataFrame, predicate) -> DataFrame:
    """Facts of the calendar days matching ``predicate``, with ``full_date`` and ``is_trading_day``.

    The calendar is bounded by its date range, so it is always broadcast.
    """
    days = dim_date.where(predicate).select(F.col("date_key").alias("_day_key"), "full_date", "is_trading_day")
    return (facts.join(F.broadcast(days), F.col("date_key") == F.col("_day_key"))
            .select(*FACT_COLUMNS, "full_date", "is_trading_day"))


def trades_with_company(facts: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Facts with the symbol, name and sector of their company version (NULL without a key)."""
    return attach_by_key(facts, dim_company, "company_sk", ("symbol", "company_name", "sector")) \
        .select(*FACT_COLUMNS, "symbol", "company_name", "sector")


def facts_for_day(day_rows: DataFrame, dim_company: DataFrame, day: dt.date,
                  load_time=DEFAULT_LOAD_TIME) -> tuple[DataFrame, DataFrame]:
    """Facts of one staged file. Returns ``(facts, set_aside)``.

    Rows whose time does not parse are set aside. Each fact is keyed to the
    company version valid on its own trade date (a late row keeps its earlier
    date). Keys are the file date's yyyyMMdd x 10^10 plus the row's number in a
    fixed order of the file's columns, so a reload gives the same keys.
    """
    if day > LAST_DAY_KEYED:
        raise ValueError(f"file date {day} is beyond the key range of staged facts")
    typed = daily.normalize_trade_time(day_rows).withColumn("trade_date", F.to_date("trade_ts"))
    set_aside = typed.where(F.col("trade_ts").isNull()).drop("trade_ts", "trade_date")
    good = typed.where(F.col("trade_ts").isNotNull())
    base = int(day.strftime("%Y%m%d")) * DAY_KEY_STRIDE
    numbered = sequential_ids(good, ["symbol", "price", "volume", "trade_time", "stage_date"], "row_id", start=base)
    too_many = F.raise_error(F.lit(f"the file of {day} has more than {DAY_KEY_STRIDE} rows")).cast("bigint")
    numbered = numbered.withColumn("row_id", F.when(F.col("row_id") < base + DAY_KEY_STRIDE, F.col("row_id")).otherwise(too_many))
    return build_fact_trades(numbered, dim_company, load_time), set_aside


def load_day_facts(day_rows: DataFrame, dim_company: DataFrame, day: dt.date, target: str,
                   quarantine: str, load_time=DEFAULT_LOAD_TIME) -> None:
    """Load one staged day into the daily fact table, replacing the facts of that file only.

    The table is partitioned by ``source_date`` (the file's date), so a reload
    rewrites exactly the facts that came from the file, late rows included.
    """
    facts, set_aside = facts_for_day(day_rows, dim_company, day, load_time)
    replace_partition(facts.withColumn("source_date", F.lit(day)), target, "source_date", day)
    replace_partition(set_aside.withColumn("source_date", F.lit(day)), quarantine, "source_date", day)


def read_day_facts(spark: SparkSession, target: str, day: dt.date) -> DataFrame:
    return spark.read.schema(schemas.FACT_TRADES).parquet(f"{target}/source_date={day.isoformat()}")


def rekey_facts(trades: DataFrame, before: DataFrame, after: DataFrame, store: str) -> DataFrame:
    """Point facts to the company versions that a merge added, and return the trades this concerns.

    ``trades`` are the trades behind the table ``facts`` of ``store`` (see ``sinks.versions``), with the
    ``row_id`` that became the fact's key; ``before`` and ``after`` are the
    dimension on both sides of the merge. A merge only adds versions and closes
    earlier ones, so exactly the trades that fall in an added version change
    their key. Only the days that hold a fact with an outdated key are written
    again, and all of them come into force in one step: a run that stops midway
    loses nothing and can be repeated, and a repeated run finds nothing to correct.
    """
    spark = trades.sparkSession
    added = after.join(before.select("company_sk"), "company_sk", "left_anti")
    found = attach_version(trades, added, how="inner").withColumnRenamed("company_sk", "new_company_sk")
    work = workspace(spark, "rekeyed-trades")
    write_parquet(attach_version(found, before).withColumnRenamed("company_sk", "old_company_sk"), work)
    moved = spark.read.parquet(work)
    keys = moved.select(F.col("row_id").alias("trade_id"), F.col("new_company_sk").alias("_new"), date_key("trade_date").alias("_day"))

    def parts(rows: DataFrame, column: str) -> list[str]:  # bounded by the calendar
        return [part_name("date_key", r[0]) for r in rows.select(column).distinct().collect()]

    touched = read_current(spark, store, "facts", schemas.FACT_TRADES, parts(keys, "_day")).join(keys.drop("_day"), "trade_id", "left")
    outdated = parts(touched.where(F.col("_new").isNotNull() & ~F.col("_new").eqNullSafe(F.col("company_sk"))), "date_key")
    if outdated:
        facts = read_current(spark, store, "facts", schemas.FACT_TRADES, outdated).join(keys.drop("_day"), "trade_id", "left")
        publish(store, {"facts": (facts.withColumn("company_sk", F.coalesce("_new", "company_sk")).select(*FACT_COLUMNS), "date_key")})
    return moved


def dimension_check(name: str, dim: DataFrame, key: str) -> DataFrame:
    """One report row: the dimension's row count and its rows whose key is NULL or repeated."""
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(0)
    return per_key.agg(F.lit(name).alias("table_name"),
                       F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                       F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("orphan_count"))


def star_schema_report(dim_company: DataFrame, dim_date: DataFrame, facts: DataFrame) -> DataFrame:
    """Row counts and broken references of the three tables, one row per table.

    For a dimension the broken rows are those with a NULL or repeated key; for
    the facts, a non-NULL ``date_key`` or ``company_sk`` without a dimension row.
    The facts are checked in one scan against both (broadcast) key sets.
    """
    day_keys = dim_date.select(F.col("date_key").alias("_dk")).distinct()
    company_keys = maybe_broadcast(dim_company.select(F.col("company_sk").alias("_ck"))
                                   .where(F.col("_ck").isNotNull()).distinct())
    refs = (facts.select("date_key", "company_sk")
            .join(F.broadcast(day_keys), F.col("date_key") == F.col("_dk"), "left")
            .join(company_keys, F.col("company_sk") == F.col("_ck"), "left"))
    broken = (F.when(F.col("date_key").isNotNull() & F.col("_dk").isNull(), 1).otherwise(0)
              + F.when(F.col("company_sk").isNotNull() & F.col("_ck").isNull(), 1).otherwise(0))
    fact_row = refs.agg(F.lit("fact_trades").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                        F.coalesce(F.sum(broken), F.lit(0)).cast("bigint").alias("orphan_count"))
    return (dimension_check("dim_company", dim_company, "company_sk")
            .unionByName(dimension_check("dim_date", dim_date, "date_key"))
            .unionByName(fact_row))


def load_star_schema(spark: SparkSession, observations: DataFrame, holidays: DataFrame, history: DataFrame,
                     target: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Write ``dim_company``, ``dim_date`` and ``fact_trades``, check them, then publish them under ``target``.

    ``history`` carries a unique ``row_id`` per trade. Each load writes into a
    folder of its own; facts are keyed against the dimensions as written. Only a
    load without broken keys or references becomes the published one (see
    :func:`published`); otherwise the tables of the load before stay in force.
    Returns the report: row counts and broken references per table.
    """
    base, target = target, f"{target}/loads/{uuid.uuid4().hex}"
    dim_company, quarantine = companies.build_company_dimension(observations)
    write_parquet(dim_company, f"{target}/dim_company")
    write_parquet(quarantine, f"{target}/dim_company_quarantine")
    write_parquet(build_date_dimension(spark, holidays), f"{target}/dim_date")
    dim_c = read_dimension(spark, f"{target}/dim_company", schemas.DIM_COMPANY)
    dim_d = read_dimension(spark, f"{target}/dim_date", schemas.DIM_DATE)
    write_partitioned(build_fact_trades(history, dim_c, load_time), f"{target}/fact_trades", "date_key")
    report = star_schema_report(dim_c, dim_d, read_facts(spark, f"{target}/fact_trades"))
    write_parquet(report.coalesce(1), f"{target}/report")
    checked = spark.read.parquet(f"{target}/report").select("table_name", "row_count", "orphan_count")
    if checked.where("orphan_count > 0").isEmpty():
        write_parquet(spark.range(1).select(F.lit(target).alias("folder")), f"{base}/published")
    return checked


def published(spark: SparkSession, target: str) -> str:
    """The folder that holds the tables of the last sound load of :func:`load_star_schema`."""
    return spark.read.parquet(f"{target}/published").first().folder


def replay_with_saves(observations: DataFrame, target: str, days_per_save: int = 365) -> DataFrame:
    """Apply observations by received day, saving under ``target`` as it goes; a new call resumes after the last save.

    Returns the history of the dimension, from which :func:`replay.dimension_after`
    gives the dimension after any single day. One save covers up to
    ``days_per_save`` received days. The list of these days is bounded by the calendar.
    """
    spark = observations.sparkSession
    progress = f"{target}/progress"
    last = spark.read.parquet(progress).orderBy(F.desc("through")).first() if path_kind(spark, progress) else None
    state = spark.read.parquet(last.history) if last else None
    through = last.through if last else None
    later = observations.where(F.col("received_on") > F.lit(through)) if last else observations
    days = sorted(r.received_on for r in later.select("received_on").distinct().collect())
    steps = days[days_per_save - 1::days_per_save]
    if days and (not steps or steps[-1] != days[-1]):
        steps.append(days[-1])
    for end in steps:
        _, history, quarantine = replay.replay_company_batches(observations.where(F.col("received_on") <= F.lit(end)), state, through)
        write_parquet(history, f"{target}/history/{end}")
        write_parquet(quarantine, f"{target}/quarantine/{end}")
        done = spark.range(1).select(F.lit(end).alias("through"), F.lit(f"{target}/history/{end}").alias("history"))
        append_parquet(done, progress)
        state, through = spark.read.parquet(f"{target}/history/{end}"), end
    return state if state is not None else replay.replay_company_batches(observations)[1]


# ---- runners over a folder of tables -------------------------------------------------------

def run_build_company_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The type-2 company dimension from all observations, written and read back."""
    dim, quarantine = companies.build_company_dimension(tables.company_observations(spark, root))
    target = workspace(spark, "dim-company")
    write_parquet(dim, f"{target}/dim_company")
    write_parquet(quarantine, f"{target}/quarantine")
    return read_dimension(spark, f"{target}/dim_company", schemas.DIM_COMPANY)


def run_current_companies(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every company."""
    return companies.current_companies(company_dimension(spark, root))


def run_company_versions_as_of(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DEFAULT) -> DataFrame:
    """The version of every company valid on 2023-06-30."""
    return companies.versions_as_of(company_dimension(spark, root), as_of)


def run_observation_column_violations(spark: SparkSession, root: str) -> DataFrame:
    """Company observations breaking a column rule, one row per rule."""
    return companies.column_violations(tables.company_observations(spark, root))


def run_observation_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Symbols and dates with more than one distinct (name, sector)."""
    return companies.observation_conflicts(tables.company_observations(spark, root))


def run_backdated_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observations received after a later-dated one of the same symbol."""
    return companies.backdated_observations(tables.company_observations(spark, root))


def merged_dimensions(spark: SparkSession, root: str, cutoff: dt.date = MERGE_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """The dimension of observations received before ``cutoff``, and the same after merging the later ones."""
    obs = tables.company_observations(spark, root)
    existing, _ = companies.build_company_dimension(obs.where(F.col("received_on") < F.lit(cutoff)))
    target = workspace(spark, "dim-company-merge")
    write_parquet(existing, f"{target}/before")
    before = read_dimension(spark, f"{target}/before", schemas.DIM_COMPANY)
    merged, quarantine = companies.merge_company_batch(before, obs.where(F.col("received_on") >= F.lit(cutoff)))
    write_parquet(merged, f"{target}/after")  # a new location, never over the input
    write_parquet(quarantine, f"{target}/quarantine")
    return before, read_dimension(spark, f"{target}/after", schemas.DIM_COMPANY)


def run_merge_company_batch(spark: SparkSession, root: str) -> DataFrame:
    """The dimension of observations before 2025 merged with the later ones as one batch."""
    return merged_dimensions(spark, root)[1]


def run_rekey_facts_after_merge(spark: SparkSession, root: str) -> DataFrame:
    """The trades whose company key changed when the later observations were merged; their facts are corrected."""
    before, after = merged_dimensions(spark, root)
    history = history_with_keys(spark, root)
    store = workspace(spark, "rekeyed-facts")
    publish(store, {"facts": (build_fact_trades(history, before), "date_key")})
    moved = rekey_facts(history, before, after, store)
    return moved.select("trade_id", "symbol", "trade_date", "old_company_sk", "new_company_sk")


def run_replay_company_batches(spark: SparkSession, root: str) -> DataFrame:
    """The dimension maintained one received day at a time from empty."""
    history = replay_with_saves(tables.company_observations(spark, root), workspace(spark, "dim-company-replay"))
    return history.select(*companies.DIMENSION_COLUMNS)


def run_build_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The trading calendar of 2019-2027, written and read back."""
    target = workspace(spark, "dim-date")
    write_parquet(date_dimension(spark, root), target)
    return read_dimension(spark, target, schemas.DIM_DATE)


def run_build_fact_trades(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the whole history, written partitioned by date key and read back."""
    history = history_with_keys(spark, root)
    target = workspace(spark, "fact-trades")
    write_partitioned(build_fact_trades(history, company_dimension(spark, root)), f"{target}/facts", "date_key")
    write_parquet(lost_values(history), f"{target}/lost_values")
    return read_facts(spark, f"{target}/facts")


def run_load_day_facts(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Facts of the earliest staged file, loaded twice (the reload changes nothing)."""
    source = tables.daily_trades(spark, root)
    day = day or source.agg(F.min("stage_date")).first()[0]
    target = workspace(spark, "day-facts")
    dim = company_dimension(spark, root)
    for _ in range(2):  # a reload replaces the same facts
        load_day_facts(source.where(F.col("stage_date") == F.lit(day)), dim, day,
                       f"{target}/facts", f"{target}/quarantine")
    return read_day_facts(spark, f"{target}/facts", day)


def run_load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write both dimensions and the facts; row counts and broken references per table."""
    return load_star_schema(spark, tables.company_observations(spark, root), tables.market_holidays(spark, root),
                            history_with_keys(spark, root), workspace(spark, "star-schema"))


def run_company_key_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every history trade with the key of the company version valid on its date."""
    return companies.lookup_company_key(tables.trade_history(spark, root), company_dimension(spark, root))


def run_trades_in_quarter(spark: SparkSession, root: str, year: int = 2024, quarter: int = 1) -> DataFrame:
    """Facts of 2024 Q1 with their calendar date and trading-day flag."""
    first = dt.date(year, 3 * quarter - 2, 1)
    after = dt.date(year + (quarter == 4), (3 * quarter) % 12 + 1, 1)
    # The quarter's dates bound trade_date, so the filter reaches the Parquet scan.
    in_range = (F.col("trade_date") >= F.lit(first)) & (F.col("trade_date") < F.lit(after))
    facts = build_fact_trades(history_with_keys(spark, root, where=in_range), company_dimension(spark, root))
    return trades_in_period(facts, date_dimension(spark, root),
                            (F.col("year") == year) & (F.col("quarter") == quarter))


def run_trades_with_company(spark: SparkSession, root: str) -> DataFrame:
    """Every fact with the symbol, name and sector of its company version."""
    dim = company_dimension(spark, root)
    return trades_with_company(build_fact_trades(history_with_keys(spark, root), dim), dim)


def run_orphan_trade_symbols(spark: SparkSession, root: str) -> DataFrame:
    """History trades whose symbol no observation lists."""
    listed = (tables.company_observations(spark, root).select(F.col("symbol").alias("_listed"))
              .where(F.col("_listed").isNotNull()).distinct())
    history = tables.trade_history(spark, root)
    return (history.where(F.col("symbol").isNotNull())
            .join(maybe_broadcast(listed), F.col("symbol") == F.col("_listed"), "left_anti"))


def run_trades_before_listing(spark: SparkSession, root: str) -> DataFrame:
    """History trades dated before their symbol's first company version."""
    firsts = companies.first_listing(company_dimension(spark, root)).withColumnRenamed("symbol", "_listed")
    history = tables.trade_history(spark, root).where(F.col("trade_date").isNotNull())
    joined = history.join(maybe_broadcast(firsts), (F.col("symbol") == F.col("_listed"))
                          & (F.col("trade_date") < F.col("first_start")))
    return joined.select("trade_id", "symbol", "trade_date", "first_start")


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

# The company dimension as common table expressions (ends with ``dim_company``).
COMPANY_DIMENSION_CTES = """
valid_obs AS (
  SELECT DISTINCT symbol, company_name, sector, effective_date FROM company_observations
  WHERE symbol IS NOT NULL AND length(symbol) <= 10
    AND (company_name IS NULL OR length(company_name) <= 255) AND (sector IS NULL OR length(sector) <= 100)),
clean_obs AS (
  SELECT * FROM valid_obs QUALIFY count(*) OVER (PARTITION BY symbol, effective_date) = 1),
marked_obs AS (
  SELECT *, row_number() OVER w AS n, lag(company_name) OVER w AS prev_name, lag(sector) OVER w AS prev_sector
  FROM clean_obs WINDOW w AS (PARTITION BY symbol ORDER BY effective_date)),
opened AS (
  SELECT symbol, company_name, sector, effective_date AS start_date FROM marked_obs
  WHERE n = 1 OR NOT (company_name IS NOT DISTINCT FROM prev_name AND sector IS NOT DISTINCT FROM prev_sector)),
dim_company AS (
  SELECT CAST(row_number() OVER (ORDER BY symbol, start_date) AS INTEGER) AS company_sk, symbol, company_name,
         sector, (lead(start_date) OVER s) IS NULL AS is_current, start_date, lead(start_date) OVER s AS end_date
  FROM opened WINDOW s AS (PARTITION BY symbol ORDER BY start_date))
"""

BUILD_COMPANY_DIMENSION_SQL = f"WITH {COMPANY_DIMENSION_CTES} SELECT * FROM dim_company"

CURRENT_COMPANIES_SQL = f"WITH {COMPANY_DIMENSION_CTES} SELECT * FROM dim_company WHERE is_current"

COMPANY_VERSIONS_AS_OF_SQL = f"""WITH {COMPANY_DIMENSION_CTES}
SELECT * FROM dim_company
WHERE start_date <= DATE '2023-06-30' AND (end_date IS NULL OR DATE '2023-06-30' < end_date)
"""

# The date dimension of 2019-2027.
DATE_DIMENSION_CTES = """
hol AS (SELECT DISTINCT holiday_date FROM market_holidays WHERE holiday_date IS NOT NULL),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, CAST(isodow(d) AS INTEGER) AS day_of_week,
         isodow(d) <= 5 AND h.holiday_date IS NULL AS is_trading_day
  FROM range(DATE '2019-01-01', DATE '2028-01-01', INTERVAL 1 DAY) t(d)
  LEFT JOIN hol h ON h.holiday_date = CAST(d AS DATE))
"""

BUILD_DATE_DIMENSION_SQL = f"WITH {DATE_DIMENSION_CTES} SELECT * FROM dim_date"

OBSERVATION_COLUMN_VIOLATIONS_SQL = """
SELECT symbol, company_name, sector, effective_date, received_on, reason FROM (
  SELECT *, 'symbol_null' AS reason FROM company_observations WHERE symbol IS NULL
  UNION ALL SELECT *, 'symbol_too_long' FROM company_observations WHERE length(symbol) > 10
  UNION ALL SELECT *, 'name_too_long' FROM company_observations WHERE length(company_name) > 255
  UNION ALL SELECT *, 'sector_too_long' FROM company_observations WHERE length(sector) > 100)
"""

OBSERVATION_CONFLICTS_SQL = """
SELECT symbol, effective_date, CAST(count(DISTINCT (company_name, sector)) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS rows
FROM company_observations WHERE symbol IS NOT NULL
GROUP BY symbol, effective_date HAVING count(DISTINCT (company_name, sector)) > 1
"""

BACKDATED_OBSERVATIONS_SQL = """
SELECT o.symbol, o.company_name, o.sector, o.effective_date, o.received_on,
  (SELECT max(e.effective_date) FROM company_observations e
   WHERE e.symbol = o.symbol AND e.received_on < o.received_on) AS newer_effective
FROM company_observations o
WHERE o.symbol IS NOT NULL AND EXISTS (
  SELECT 1 FROM company_observations e
  WHERE e.symbol = o.symbol AND e.received_on < o.received_on AND e.effective_date > o.effective_date)
"""

COMPANY_KEY_LOOKUP_SQL = f"""WITH {COMPANY_DIMENSION_CTES}
SELECT t.trade_id, t.symbol, t.price, t.volume, t.trade_date, d.company_sk
FROM trade_history t LEFT JOIN dim_company d
  ON d.symbol = t.symbol AND d.start_date <= t.trade_date AND (d.end_date IS NULL OR t.trade_date < d.end_date)
"""

ORPHAN_TRADE_SYMBOLS_SQL = """
SELECT * FROM trade_history t
WHERE t.symbol IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM company_observations o WHERE o.symbol = t.symbol)
"""

TRADES_BEFORE_LISTING_SQL = f"""WITH {COMPANY_DIMENSION_CTES},
firsts AS (SELECT symbol, min(start_date) AS first_start FROM dim_company GROUP BY symbol)
SELECT t.trade_id, t.symbol, t.trade_date, f.first_start
FROM trade_history t JOIN firsts f ON f.symbol = t.symbol
WHERE t.trade_date IS NOT NULL AND t.trade_date < f.first_start
"""

# Fact rows without their key (trade keys are unique but not fixed), for the fact queries.
_FACT_ROWS_CTE = f"""{COMPANY_DIMENSION_CTES},
keyed AS (
  SELECT t.*, d.company_sk, d.symbol AS company_symbol, d.company_name, d.sector
  FROM trade_history t LEFT JOIN dim_company d
    ON d.symbol = t.symbol AND d.start_date <= t.trade_date AND (d.end_date IS NULL OR t.trade_date < d.end_date)),
facts AS (
  SELECT CAST(strftime(trade_date, '%Y%m%d') AS INTEGER) AS date_key, company_sk,
         CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(10, 2)) AS price, volume,
         CAST(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(10, 2)) * volume AS DECIMAL(15, 2))
           AS turnover,
         TIMESTAMP '2027-01-01 00:00:00' AS created_at, company_symbol, company_name, sector
  FROM keyed)
"""

FACT_ROWS_WITHOUT_KEY_SQL = f"""WITH {_FACT_ROWS_CTE}
SELECT date_key, company_sk, price, volume, turnover, created_at FROM facts
"""

FACTS_WITH_COMPANY_WITHOUT_KEY_SQL = f"""WITH {_FACT_ROWS_CTE}
SELECT date_key, company_sk, price, volume, turnover, created_at, company_symbol AS symbol, company_name, sector
FROM facts
"""

QUARTER_FACTS_WITHOUT_KEY_SQL = f"""WITH {_FACT_ROWS_CTE}, {DATE_DIMENSION_CTES}
SELECT f.date_key, f.company_sk, f.price, f.volume, f.turnover, f.created_at, dd.full_date, dd.is_trading_day
FROM facts f JOIN dim_date dd ON dd.date_key = f.date_key
WHERE dd.year = 2024 AND dd.quarter = 1
"""

DAY_FACTS_WITHOUT_KEY_SQL = f"""WITH {COMPANY_DIMENSION_CTES},
day_rows AS (
  SELECT *, CAST({DAILY_TS_SQL} AS DATE) AS trade_date FROM daily_trades
  WHERE stage_date = (SELECT min(stage_date) FROM daily_trades)),
keyed AS (
  SELECT r.*, d.company_sk FROM day_rows r LEFT JOIN dim_company d
    ON d.symbol = r.symbol AND d.start_date <= r.trade_date AND (d.end_date IS NULL OR r.trade_date < d.end_date)
  WHERE r.trade_date IS NOT NULL)
SELECT CAST(strftime(trade_date, '%Y%m%d') AS INTEGER) AS date_key, company_sk,
       CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(10, 2)) AS price, volume,
       CAST(CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 18)) AS DECIMAL(10, 2)) * volume AS DECIMAL(15, 2))
         AS turnover,
       TIMESTAMP '2027-01-01 00:00:00' AS created_at
FROM keyed
"""


def daily_job(spark: SparkSession, staged_root: str, day: dt.date, warehouse_root: str, dim_company: DataFrame,
              load_time=DEFAULT_LOAD_TIME) -> bool:
    """The once-a-day job: stage, check and load the file of ``day``. Returns False when it has no file.

    Under ``warehouse_root`` it replaces the day's partition of ``staging``
    (the rows that pass every check), of ``quarantine`` (rows failing a check, with their
    reasons) and of ``day_facts`` (facts of the file's parseable rows). Every
    step replaces only that day, so a rerun changes nothing, and a date with no
    file changes nothing at all.
    """
    rows, found = scan_day_or_empty(spark, staged_root, day)
    if not found:
        return False
    staged = rows.withColumn("stage_date", F.lit(day))
    good, bad = daily.split_valid(staged)
    load_day(good, f"{warehouse_root}/staging", day, mode="replace")
    replace_partition(bad, f"{warehouse_root}/quarantine", "stage_date", day)
    load_day_facts(good, dim_company, day, f"{warehouse_root}/day_facts", f"{warehouse_root}/day_facts_set_aside",
                   load_time)
    return True
