"""Property tests: generated values round-trip through the parsers and the codec.

Each example is a whole batch, checked with one Spark job.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradeflow.functions.codec import decode_value, encode_trade
from tradeflow.functions.timeparse import parse_daily_time

TIMES = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2999, 12, 31)).map(
    lambda t: t.replace(microsecond=0))

# Made-up trades: any text symbol (including empty, spaces and non-ASCII), finite prices, 32-bit volumes.
TRADES = st.tuples(st.one_of(st.none(), st.text(max_size=12)),
                   st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
                   st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)),
                   st.one_of(st.none(), st.text(max_size=30)))

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TIMES, min_size=1, max_size=200))
def test_unpadded_times_parse_back(spark, times):
    texts = [f"{t:%Y-%m-%d} {t.hour}:{t.minute}:{t.second:02d}" for t in times]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    assert [r[0] for r in df.select(parse_daily_time("t")).collect()] == times


@SETTINGS
@given(st.lists(TRADES, min_size=1, max_size=100))
def test_encoded_trades_decode_back(spark, trades):
    df = spark.createDataFrame(trades, "symbol string, price double, volume int, timestamp string")
    encoded = df.select(encode_trade("symbol", "price", "volume", "timestamp").alias("value"))
    decoded = [tuple(r) for r in encoded.select(decode_value("value").alias("m")).select("m.*").collect()]
    assert decoded == [tuple(t) for t in trades]
