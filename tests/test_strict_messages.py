"""Strict decoding of message values, message tables in folders, and times free of the session's zone."""

from __future__ import annotations

import datetime as dt

import pytest

from tradeflow import schemas
from tradeflow.functions.timeparse import format_daily_time, format_with_offset, parse_rfc3339
from tradeflow.operators.messages import decode_messages
from tradeflow.plans.staging import run_daily_load_replace
from tradeflow.streaming.landing import run_land_trade_messages
from tradeflow.streaming.live import run_live_average_price, run_live_volume

GOOD = '{"symbol":"ABC","price":1.5,"volume":3,"timestamp":"2026-01-05T10:00:00Z"}'
TIME = "2026-01-05T10:00:00Z"

# Message texts made up for this test, deliberately broken, and what each decodes to.
CASES = [
    (GOOD, (True, "ABC", 1.5, 3, TIME)),
    (f" {GOOD}\n", (True, "ABC", 1.5, 3, TIME)),
    (GOOD + GOOD, (False, None, None, None, None)),
    (GOOD + " junk}", (False, None, None, None, None)),
    (GOOD.replace('"', "'"), (False, None, None, None, None)),
    ('{"symbol":"ABC","price":NaN}', (False, None, None, None, None)),
    ('{"symbol":"ABC","price":"NaN","volume":3}', (True, "ABC", None, 3, None)),
    ('{"symbol":123,"price":1.5,"volume":3}', (True, None, 1.5, 3, None)),
    ('{"symbol":"123","price":1.5,"volume":3}', (True, "123", 1.5, 3, None)),
    ('{"symbol":{"x":1},"volume":3}', (True, None, None, 3, None)),
    ('{"symbol":"ABC","note":1,"note":2,"price":1.5,"volume":"many"}', (True, "ABC", 1.5, None, None)),
    ("", (False, None, None, None, None)),
    (None, (False, None, None, None, None)),
]


def test_decoding_follows_json_strictly(spark):
    rows = spark.createDataFrame([(i, t.encode() if t is not None else None) for i, (t, _) in enumerate(CASES)], "n int, value binary")
    got = {r[0]: tuple(r)[1:] for r in decode_messages(rows, keep=("n",)).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_the_value_is_parsed_once_under_a_filter(spark):
    rows = spark.createDataFrame([(b"{}",)], "value binary")
    plan = decode_messages(rows).where("price IS NULL OR volume IS NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StructField(symbol") <= 1 and plan.count("from_json(StructField(symbol") <= 1


@pytest.mark.parametrize("job", [run_live_volume, run_live_average_price, run_land_trade_messages])
def test_streams_read_a_file_and_a_folder_alike(spark, small_root, scratch, job):
    spark.read.schema(schemas.MESSAGE_ENVELOPE).parquet(f"{small_root}/trade_messages.parquet").repartition(3) \
        .write.parquet(f"{scratch}/trade_messages.parquet")
    rounded = lambda df: sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.collect())
    assert rounded(job(spark, scratch)) == rounded(job(spark, small_root)) != []


def test_written_times_ignore_the_session_zone(spark):
    # 02:30 on this day does not exist in New York.
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:00' AS t")
            assert tuple(rows.select(format_with_offset("t"), format_daily_time("t")).first()) == ("2025-03-09T02:30:00+05:30", "2025-03-09 2:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_trailing_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2026-01-05T10:00:00Z\n",)], "t string")
    assert rows.select(parse_rfc3339("t")).first()[0] is None


def test_a_day_without_a_file_loads_nothing_into_a_new_table(spark, small_root):
    assert run_daily_load_replace(spark, small_root, dt.date(1999, 1, 1)).count() == 0
