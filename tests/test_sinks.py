"""Sinks and small table operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.operators.facts import apply_defaults, conform_types, with_turnover
from tradeflow.operators.messages import flatten_payload, round_prices
from tradeflow.sinks.files import replace_day
from tradeflow.sinks.tables import append_jdbc

D = dt.date


def test_jdbc_append_creates_then_duplicates(spark):
    # An embedded in-memory database inside the Spark JVM; no server is started.
    url = "jdbc:derby:memory:tradeflow_staging;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame([("AAA", 1.5, 10, "2024-03-01 9:7:00"), (None, None, None, None)],
                                 schemas.STAGING_TRADES)
    for _ in range(2):
        append_jdbc(rows, url, "staging_trades", props, num_partitions=2)
    back = spark.read.jdbc(url, "staging_trades", properties=props)
    assert back.count() == 4
    assert back.where(F.col("symbol").isNull()).count() == 2


def test_replace_day_is_repeatable(spark, scratch):
    df = spark.createDataFrame([(D(2024, 3, 1), "A", 1.0, 1, "x"), (D(2024, 3, 2), "B", 2.0, 2, "y")],
                               schemas.DAILY_TRADES)
    for _ in range(2):
        replace_day(df, scratch, D(2024, 3, 1))
        replace_day(df, scratch, "2024-03-02")
    back = spark.read.schema(schemas.DAILY_TRADES).parquet(scratch)
    assert sorted((r.stage_date, r.symbol) for r in back.collect()) == [(D(2024, 3, 1), "A"), (D(2024, 3, 2), "B")]


def test_conform_defaults_and_turnover(spark):
    df = spark.createDataFrame([(1, 20240301, None, 150.5, 300), (2, None, 3, 1e12, 1)],
                               "trade_id long, date_key int, company_sk int, price double, volume int")
    facts = apply_defaults(with_turnover(df), "fact_trades", "2027-01-01 00:00:00")
    conformed = conform_types(facts, schemas.FACT_TRADES)
    rows = conformed.orderBy("trade_id").collect()
    assert conformed.columns == schemas.FACT_TRADES.fieldNames()
    assert rows[0].price == Decimal("150.50") and rows[0].turnover == Decimal("45150.00")
    assert rows[1].price is None and rows[1].turnover is None  # too large for DECIMAL(10,2)
    assert rows[0].created_at == dt.datetime(2027, 1, 1)
    dims = spark.createDataFrame([("A", None)], "symbol string, is_current boolean")
    filled = apply_defaults(dims, "dim_company", "2027-01-01 00:00:00").first()
    assert filled.is_current is None and filled.start_date == D(2027, 1, 1)


def test_flatten_and_round(spark):
    df = spark.createDataFrame([((1.005, "A"), 2.675), ((0.125, "B"), None)],
                               "m struct<price:double,symbol:string>, p double")
    assert flatten_payload(df, "m").columns == ["price", "symbol"]
    assert [r.p for r in round_prices(df, "p").collect()] == [2.68, None]
