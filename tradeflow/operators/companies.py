"""The type-2 (SCD2) company dimension built from dated company observations.

Rules shared by every builder here:

* A row is rejected when its symbol is NULL or over 10 characters, its name is
  over 255 characters or its sector over 100 (characters, not bytes).
* Rows equal in symbol, name, sector and effective date count once.
* When one symbol and effective date carry more than one distinct
  (name, sector) pair, all of those rows are conflicts and are set aside.
* Per symbol in effective-date order, a row opens a version when its
  (name, sector) differs from the previous row's, comparing exact text with
  NULL equal to NULL. Validity is ``[start_date, end_date)``; the current
  version has a NULL ``end_date``.
* ``company_sk`` numbers versions in ``(symbol, start_date)`` order.

Repeated observations are combined before anything is shuffled; the windows
that follow are all partitioned by symbol and share one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.operators.joins import attach_version
from tradeflow.operators.keys import sequential_ids

OBSERVATION_COLUMNS = ["symbol", "company_name", "sector", "effective_date", "received_on"]
ATTRIBUTES = ["company_name", "sector"]
DIMENSION_COLUMNS = schemas.DIM_COMPANY.fieldNames()

def rules() -> list[tuple[str, Column]]:
    """``(name, broken)`` per column rule, in the order rules are reported.

    Lengths count characters, and a NULL text breaks no length rule.
    """
    return [
        ("symbol_null", F.col("symbol").isNull()),
        ("symbol_too_long", F.char_length("symbol") > schemas.SYMBOL_MAX),
        ("name_too_long", F.char_length("company_name") > schemas.COMPANY_NAME_MAX),
        ("sector_too_long", F.char_length("sector") > schemas.SECTOR_MAX),
    ]


def _rule_flags() -> list[Column]:
    return [F.coalesce(cond, F.lit(False)) for _, cond in rules()]


def column_violations(observations: DataFrame) -> DataFrame:
    """One row per observation and broken column rule, with the rule in ``reason``."""
    reasons = F.array(*[F.when(flag, F.lit(name)) for (name, _), flag in zip(rules(), _rule_flags())])
    return (observations.select(*OBSERVATION_COLUMNS, F.explode(F.array_compact(reasons)).alias("reason")))


def is_valid() -> Column:
    """True for observations that break no column rule."""
    flags = _rule_flags()
    any_broken = flags[0]
    for f in flags[1:]:
        any_broken = any_broken | f
    return ~any_broken


def first_violation() -> Column:
    """Name of the first broken rule, NULL when none."""
    expr = None
    for (name, _), flag in reversed(list(zip(rules(), _rule_flags()))):
        expr = F.when(flag, F.lit(name)) if expr is None else F.when(flag, F.lit(name)).otherwise(expr)
    return expr


def observation_conflicts(observations: DataFrame) -> DataFrame:
    """Symbols and dates whose rows carry more than one distinct (name, sector) pair."""
    pair = F.struct(*[F.col(c) for c in ATTRIBUTES])
    return (observations.where(F.col("symbol").isNotNull())
            .groupBy("symbol", "effective_date")
            .agg(F.count_distinct(pair).alias("variants"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("variants") > 1))


def backdated_observations(observations: DataFrame) -> DataFrame:
    """Rows received after a later-dated row of the same symbol had already arrived.

    ``newer_effective`` is the latest effective date among rows of the symbol
    received strictly earlier. A running maximum over receipt days, partitioned
    by symbol, replaces the pairwise comparison.
    """
    obs = observations.where(F.col("symbol").isNotNull())
    per_day = (obs.groupBy("symbol", "received_on")
               .agg(F.max("effective_date").alias("_day_max")))
    earlier = Window.partitionBy("symbol").orderBy("received_on").rowsBetween(Window.unboundedPreceding, -1)
    newer = per_day.select("symbol", "received_on", F.max("_day_max").over(earlier).alias("newer_effective"))
    return (obs.join(newer, ["symbol", "received_on"])
            .where(F.col("newer_effective") > F.col("effective_date"))
            .select(*OBSERVATION_COLUMNS, "newer_effective"))


def _clean(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid, deduplicated, conflict-free rows (by symbol) and the quarantined ones with a reason."""
    rejected = (observations.where(~is_valid())
                .select(*OBSERVATION_COLUMNS, first_violation().alias("reason")))
    # Deduplicate first: the aggregation combines repeats map-side, so only
    # distinct rows are shuffled to the per-symbol windows below.
    valid = (observations.where(is_valid())
             .select("symbol", *ATTRIBUTES, "effective_date")
             .dropDuplicates(["symbol", *ATTRIBUTES, "effective_date"]))
    # Rows of the same symbol and date, counted over the per-symbol window (a
    # zero-width range on the date) so that every window here shares one exchange.
    same_date = Window.partitionBy("symbol").orderBy("effective_date").rangeBetween(0, 0)
    counted = valid.withColumn("_variants", F.count(F.lit(1)).over(same_date))
    clean = counted.where(F.col("_variants") == 1).drop("_variants")
    conflict_keys = counted.where(F.col("_variants") > 1).select("symbol", "effective_date").distinct()
    conflicts = (observations.join(conflict_keys, ["symbol", "effective_date"], "left_semi")
                 .where(is_valid()).select(*OBSERVATION_COLUMNS, F.lit("conflict").alias("reason")))
    return clean, rejected.unionByName(conflicts)


def _same_attributes(prefix_a: str, prefix_b: str) -> Column:
    cond = F.lit(True)
    for c in ATTRIBUTES:
        cond = cond & F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
    return cond


def versions_from_rows(rows: DataFrame) -> DataFrame:
    """Collapse dated rows into versions: a row opens one when its attributes change.

    ``rows`` holds ``symbol``, the attributes and ``effective_date``, at most one
    row per symbol and date. Returns versions without keys.
    """
    by_symbol = Window.partitionBy("symbol").orderBy("effective_date")
    with_prev = rows.select("*", *[F.lag(c).over(by_symbol).alias(f"_prev_{c}") for c in ATTRIBUTES],
                            F.row_number().over(by_symbol).alias("_n"))
    opened = with_prev.where((F.col("_n") == 1) | ~_same_attributes("", "_prev_"))
    versions = opened.select("symbol", *ATTRIBUTES, F.col("effective_date").alias("start_date"))
    by_start = Window.partitionBy("symbol").orderBy("start_date")
    return (versions.withColumn("end_date", F.lead("start_date").over(by_start))
            .withColumn("is_current", F.col("end_date").isNull()))


def company_history(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Versions (without keys) from dated observations. Returns ``(versions, quarantine)``."""
    clean, quarantine = _clean(observations)
    return versions_from_rows(clean), quarantine


def assign_company_keys(versions: DataFrame, after: int = 0) -> DataFrame:
    """Number versions ``after + 1, after + 2, ...`` in ``(symbol, start_date)`` order."""
    return sequential_ids(versions, ["symbol", "start_date"], "company_sk", start=after + 1, id_type="int")


def build_company_dimension(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the dimension from all observations. Returns ``(dimension, quarantine)``.

    The quarantine lists rejected rows (the first broken rule) and conflicting
    rows (``conflict``) with their five columns.
    """
    versions, quarantine = company_history(observations)
    return assign_company_keys(versions).select(*DIMENSION_COLUMNS), quarantine


def lookup_company_key(trades: DataFrame, dim: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Add ``company_sk`` of the version valid on each trade's date (NULL when none)."""
    return attach_version(trades, dim.select("symbol", "start_date", "end_date", "company_sk"), date_col=date_col)


def current_companies(dim: DataFrame) -> DataFrame:
    """The current version of every company."""
    return dim.where(F.col("is_current"))


def versions_as_of(dim: DataFrame, as_of) -> DataFrame:
    """The version of each company valid on ``as_of`` (absent before its first version)."""
    d = F.lit(as_of).cast("date")
    return dim.where((F.col("start_date") <= d) & (F.col("end_date").isNull() | (d < F.col("end_date"))))


def first_listing(dim: DataFrame) -> DataFrame:
    """The earliest start date of every symbol."""
    return dim.groupBy("symbol").agg(F.min("start_date").alias("first_start"))


def merge_company_batch(dim: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply one batch of observations to an existing dimension. Returns ``(merged, quarantine)``.

    * Batch rows are cleaned with the usual rejection, duplicate and conflict rules.
    * A row dated on or before its symbol's current ``start_date`` is ignored when
      its attributes equal those of the version valid on its date, else it is
      quarantined as ``backdated``.
    * The remaining rows extend each symbol's history in date order, starting
      from the current version: a change closes the current version
      (``end_date`` = the row's date) and opens a new one.
    * Existing keys never change; new versions are numbered after the existing
      maximum in ``(symbol, start_date)`` order; new symbols start their own history.
    """
    clean, quarantine = _clean(batch)
    current = (current_companies(dim)
               .select("symbol", F.col("start_date").alias("_cur_start"),
                       *[F.col(c).alias(f"_cur_{c}") for c in ATTRIBUTES]))
    staged = clean.join(current, "symbol", "left")
    late = staged.where(F.col("_cur_start").isNotNull() & (F.col("effective_date") <= F.col("_cur_start")))
    fresh = staged.where(F.col("_cur_start").isNull() | (F.col("effective_date") > F.col("_cur_start")))

    # Late rows: a replay of the version valid on its date is harmless; anything else is backdated.
    then = dim.select("symbol", "start_date", "end_date", F.lit(True).alias("_then_found"),
                      *[F.col(c).alias(f"_then_{c}") for c in ATTRIBUTES])
    valid_then = attach_version(late.select("symbol", *ATTRIBUTES, "effective_date"), then,
                                date_col="effective_date",
                                take=("_then_found", *[f"_then_{c}" for c in ATTRIBUTES]))
    replay = F.coalesce(F.col("_then_found"), F.lit(False)) & _same_attributes("", "_then_")
    backdated_keys = (valid_then.where(~replay)
                      .select(*[F.col(c).alias(f"_k_{c}") for c in ["symbol", *ATTRIBUTES, "effective_date"]]))
    backdated = (batch.where(is_valid())
                 .join(backdated_keys, _null_safe_on(backdated_keys), "left_semi")
                 .select(*OBSERVATION_COLUMNS, F.lit("backdated").alias("reason")))

    # Fresh rows extend the history; each symbol's current version is the starting point.
    seeds = (current.join(fresh.select("symbol").distinct(), "symbol", "left_semi")
             .select("symbol", *[F.col(f"_cur_{c}").alias(c) for c in ATTRIBUTES],
                     F.col("_cur_start").alias("effective_date"), F.lit(True).alias("_seed")))
    rows = fresh.select("symbol", *ATTRIBUTES, "effective_date", F.lit(False).alias("_seed")).unionByName(seeds)
    by_symbol = Window.partitionBy("symbol").orderBy("effective_date")
    opened = (rows.select("*", *[F.lag(c).over(by_symbol).alias(f"_prev_{c}") for c in ATTRIBUTES],
                          F.row_number().over(by_symbol).alias("_n"))
              .where(~F.col("_seed") & ((F.col("_n") == 1) | ~_same_attributes("", "_prev_")))
              .select("symbol", *ATTRIBUTES, F.col("effective_date").alias("start_date")))
    by_start = Window.partitionBy("symbol").orderBy("start_date")
    added = (opened.withColumn("end_date", F.lead("start_date").over(by_start))
             .withColumn("is_current", F.col("end_date").isNull()))

    first_new = added.groupBy("symbol").agg(F.min("start_date").alias("_close_on"))
    closed = (dim.join(first_new, "symbol", "left")
              .withColumn("end_date", F.when(F.col("is_current") & F.col("_close_on").isNotNull(),
                                             F.col("_close_on")).otherwise(F.col("end_date")))
              .withColumn("is_current", F.col("end_date").isNull())
              .select(*DIMENSION_COLUMNS))
    top = dim.agg(F.max("company_sk")).first()[0] or 0
    keyed = assign_company_keys(added, after=top)
    merged = closed.unionByName(keyed.select(*DIMENSION_COLUMNS))
    return merged, quarantine.unionByName(backdated)


def _null_safe_on(keys: DataFrame) -> Column:
    cond = F.lit(True)
    for c in ["symbol", *ATTRIBUTES, "effective_date"]:
        cond = cond & F.col(c).eqNullSafe(keys[f"_k_{c}"])
    return cond
