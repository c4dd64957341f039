"""Column functions: time parsing, money, and the JSON message codec."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradeflow.functions.codec import decode_value, encode_trade
from tradeflow.functions.money import round_half_even, to_price, turnover
from tradeflow.functions.timeparse import format_daily_time, parse_daily_time, parse_rfc3339, wall_clock


def test_parse_daily_time_accepts_unpadded_and_rejects_the_rest(spark):
    # Made-up staged times, including deliberately malformed ones.
    cases = [
        ("2024-03-01 9:7:00", dt.datetime(2024, 3, 1, 9, 7, 0)),
        ("2024-03-01 14:59:00", dt.datetime(2024, 3, 1, 14, 59, 0)),
        ("2024-03-01 0:0:59", dt.datetime(2024, 3, 1, 0, 0, 59)),
        ("2024-03-01 25:10:00", None),      # hour 25
        ("2024-03-01 9:60:00", None),       # minute 60
        ("2024-03-01 9:7:60", None),        # second 60
        ("2024-03-01 9:7", None),           # no seconds
        ("2024-03-01 9:7:0", None),         # one-digit seconds
        ("2024-03-01T09:07:00", None),      # ISO separator
        ("2024-02-30 9:7:00", None),        # no such day
        ("2024-3-01 9:7:00", None),         # unpadded month
        (" 2024-03-01 9:7:00", None),       # leading space
        ("N/A", None), ("", None), (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_daily_time("t")).collect()]
    assert got == [want for _, want in cases]


def test_daily_time_formats_back_to_unpadded_text(spark):
    df = spark.createDataFrame([("2024-03-01 9:7:05",), ("2024-12-31 14:59:00",)], "t string")
    back = [r[0] for r in df.select(format_daily_time(parse_daily_time("t"))).collect()]
    assert back == ["2024-03-01 9:7:05", "2024-12-31 14:59:00"]


def test_rfc3339_honours_offsets_and_local_wall_clock(spark):
    df = spark.createDataFrame([("2024-03-01T09:30:00+05:30",), ("2024-03-01T04:00:01Z",),
                                ("2024-03-01T04:00:01.250Z",), ("2024-03-01 04:00:01Z",),
                                ("2024-03-01T04:00:01",), ("garbage",), (None,)], "t string")
    rows = df.select(F.unix_micros(parse_rfc3339("t")).alias("u"),
                     wall_clock(parse_rfc3339("t")).alias("local")).collect()
    base = int(dt.datetime(2024, 3, 1, 4, 0, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert [r.u for r in rows] == [base, base + 1_000_000, base + 1_250_000, None, None, None, None]
    assert rows[0].local == dt.datetime(2024, 3, 1, 9, 30)
    assert rows[1].local == dt.datetime(2024, 3, 1, 9, 30, 1)


def test_wall_clock_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2024-03-01T04:00:01Z",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(wall_clock(parse_rfc3339("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 3, 1, 9, 30, 1)


def test_prices_round_from_shortest_text(spark):
    df = spark.createDataFrame([(123.455,), (1.005,), (0.125,), (2.675,), (150.5,), (None,)], "p double")
    rows = df.select(to_price("p").alias("dec"), round_half_even("p").alias("even")).collect()
    assert [r.dec for r in rows] == [Decimal("123.46"), Decimal("1.01"), Decimal("0.13"), Decimal("2.68"),
                                     Decimal("150.50"), None]
    assert [r.even for r in rows] == [123.46, 1.0, 0.12, 2.68, 150.5, None]


def test_turnover_is_exact_and_overflow_is_null(spark):
    df = spark.createDataFrame([(150.50, 300), (99999999.99, 100000), (99999999.99, 100001), (None, 5),
                                (1.0, None)], "p double, v int")
    got = [r[0] for r in df.select(turnover(to_price("p"), "v")).collect()]
    assert got == [Decimal("45150.00"), Decimal("9999999999000.00"), None, None, None]


def test_decode_keeps_good_fields_and_nulls_bad_ones(spark):
    # Made-up message values, including deliberately broken ones.
    values = [
        '{"symbol":"AAA","price":100.125,"volume":10,"timestamp":"2024-03-01T09:30:00+05:30"}',
        '{"symbol":"AAA","price":101.5,"volume":7,"timestamp":"2020-01-01T00:00:00Z","venue":"X"}',
        '{"symbol":"CCC","price":60.0,"volume":"many"}',
        '{"symbol":"AAA","price":1.0,"volume":3000000000}',
        '{"symbol":"DDD","price":2,"volume":1.5}',
        '{"price":70.0,"volume":3}',
        "not json",
        '{"symbol":"EEE","price":1.0,"volu',
        '{"symbol":"FFF","price":1.0} trailing',
        "{symbol:GGG}",
        "[1, 2]",
        "",
        None,
    ]
    df = spark.createDataFrame([(None if v is None else v.encode(),) for v in values], "value binary")
    rows = [tuple(r) for r in df.select(decode_value("value").alias("m")).select("m.*").collect()]
    assert rows == [
        ("AAA", 100.125, 10, "2024-03-01T09:30:00+05:30"),
        ("AAA", 101.5, 7, "2020-01-01T00:00:00Z"),
        ("CCC", 60.0, None, None),
        ("AAA", 1.0, None, None),
        ("DDD", 2.0, None, None),
        (None, 70.0, 3, None),
    ] + [(None, None, None, None)] * 7


def test_encode_omits_null_fields_and_round_trips(spark):
    df = spark.createDataFrame([("AAA", 100.25, 10, "2024-03-01T09:30:00+05:30"), (None, 1.5, None, "x")],
                               "s string, p double, v int, t string")
    enc = df.select(encode_trade("s", "p", "v", "t").alias("value"))
    texts = [bytes(r[0]).decode() for r in enc.collect()]
    assert texts[1] == '{"price":1.5,"timestamp":"x"}'
    back = [tuple(r) for r in enc.select(decode_value("value").alias("m")).select("m.*").collect()]
    assert back == [("AAA", 100.25, 10, "2024-03-01T09:30:00+05:30"), (None, 1.5, None, "x")]


def test_canonical_message_time_ignores_session_time_zone(spark):
    from tradeflow import schemas
    from tradeflow.operators.messages import canonical_messages

    # A made-up message whose exchange-local time falls in New York's 2024 spring-forward gap.
    value = b'{"symbol":"A","price":1.0,"volume":1,"timestamp":"2024-03-09T21:00:00.700Z"}'
    df = spark.createDataFrame([(value, value, "t", 0, 0, dt.datetime(2024, 3, 9, 21, 0, 5), 0)],
                               schemas.MESSAGE_ENVELOPE)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = canonical_messages(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.trade_time == dt.datetime(2024, 3, 10, 2, 30) and row.trade_date == dt.date(2024, 3, 10)
