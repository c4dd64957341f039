"""Trade facts of the warehouse.

A fact keeps one row per source trade, repeated trades included. It is keyed
to the calendar by ``date_key`` and to the company version valid on the trade
date by ``company_sk``; price becomes DECIMAL(10,2) and turnover is the exact
price x volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.functions.calendar import date_key
from tradeflow.functions.money import to_price, turnover
from tradeflow.operators.joins import attach_version

FACT_COLUMNS = schemas.FACT_TRADES.fieldNames()
DEFAULT_LOAD_TIME = "2027-01-01 00:00:00"


def load_time_literal(load_time) -> F.Column:
    """The load time as TIMESTAMP_NTZ (text or datetime)."""
    return F.lit(str(load_time)).cast("timestamp_ntz")


def build_fact_trades(trades: DataFrame, dim_company: DataFrame, load_time=DEFAULT_LOAD_TIME,
                      id_col: str = "row_id", date_col: str = "trade_date") -> DataFrame:
    """Turn trades into fact rows.

    ``trades`` has ``symbol``, ``price``, ``volume``, a trade date and a unique,
    repeatable row key ``id_col`` that becomes ``trade_id``. ``company_sk`` is
    NULL for NULL symbols or dates, unlisted symbols and trades before a listing.
    """
    keyed = attach_version(trades, dim_company.select("symbol", "start_date", "end_date", "company_sk"),
                           date_col=date_col)  # the as-of company lookup
    price = to_price("price")
    return keyed.select(F.col(id_col).cast("bigint").alias("trade_id"),
                        date_key(date_col).alias("date_key"), F.col("company_sk").cast("int").alias("company_sk"),
                        price.alias("price"), F.col("volume").cast("int").alias("volume"),
                        turnover(price, "volume").alias("turnover"),
                        load_time_literal(load_time).alias("created_at"))


def lost_value_reason() -> Column:
    """Why a trade's ``price`` or turnover does not fit the fact table, where it would be NULL; NULL if both fit."""
    price = to_price("price")
    return (F.when(F.col("price").isNotNull() & price.isNull(), "price_does_not_fit")
            .when(price.isNotNull() & F.col("volume").isNotNull() & turnover(price, "volume").isNull(), "turnover_does_not_fit"))


def lost_values(trades: DataFrame) -> DataFrame:
    """Trades whose price or turnover does not fit the fact table, where it is NULL, with the ``reason``."""
    return trades.withColumn("reason", lost_value_reason()).where("reason IS NOT NULL")


def trade_day_totals(trades: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """Per (symbol, trade date): trade count, price and volume sums and counts, exact turnover.

    Reports over facts aggregate this first: the partial aggregation runs in the
    scan stage, so only one small row per symbol and day reaches the shuffle and
    the dimension joins, whatever the size of the history.
    """
    price = to_price("price")
    return (trades.groupBy("symbol", F.col(date_col).alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.sum("price").alias("price_sum"), F.count("price").alias("price_n"),
                 F.sum(F.col("volume").cast("bigint")).alias("volume_sum"), F.count("volume").alias("volume_n"),
                 F.sum(turnover(price, "volume")).alias("turnover_sum")))


def conform_types(df: DataFrame, schema) -> DataFrame:
    """Cast the columns of ``schema`` to its types (e.g. float price to DECIMAL(10,2)).

    Values that do not fit the target type become NULL instead of failing the
    load; :func:`unfit_reasons` names them beforehand.
    """
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def unfit_reasons(schema) -> Column:
    """The columns of ``schema`` whose value :func:`conform_types` would lose, as an array of ``<column>_does_not_fit``."""
    lost = lambda f: F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
    return F.array_compact(F.array(*[F.when(lost(f), F.lit(f"{f.name}_does_not_fit")) for f in schema.fields]))


def apply_defaults(df: DataFrame, table: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Add warehouse columns that ``df`` omits: ``is_current`` (true) and ``start_date``
    (the load date) for companies, ``created_at`` (the load time) for facts.

    Only absent columns are added; an explicit NULL stays NULL.
    """
    load = load_time_literal(load_time)
    defaults = {
        "dim_company": {"is_current": F.lit(True), "start_date": F.to_date(load)},
        "fact_trades": {"created_at": load},
    }[table]
    return df.withColumns({name: value for name, value in defaults.items() if name not in df.columns})


def with_turnover(df: DataFrame, price: str = "price", volume: str = "volume") -> DataFrame:
    """Add ``turnover``: the DECIMAL(10,2) price times volume as DECIMAL(15,2)."""
    return df.withColumn("turnover", turnover(to_price(price), volume))
