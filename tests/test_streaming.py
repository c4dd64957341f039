"""Streaming jobs: totals survive restarts and equal the batch result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.operators.aggregates import symbol_averages, symbol_volume
from tradeflow.operators.messages import decode_trades, landed_rows
from tradeflow.sources import tables
from tradeflow.sources.messages import read_messages
from tradeflow.streaming.facts import load_message_facts
from tradeflow.streaming.landing import land_trade_messages, read_landed
from tradeflow.streaming.live import after_latest, live_average_price, live_volume


def _envelope(spark, values, start_offset=0):
    rows = [(None if v is None else v.encode(), None if v is None else v.encode(), "trade_ticks", 0,
             start_offset + i, dt.datetime(2024, 3, 1, 4, 0, i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGE_ENVELOPE)


# Made-up message values: a first run, then a late trade, a repeat, a mistyped and
# an overflowing volume, a missing symbol and text that is not JSON.
FIRST = ['{"symbol":"AAA","price":100.125,"volume":10,"timestamp":"2024-03-01T09:30:00+05:30"}',
         '{"symbol":"BBB","price":50,"volume":5,"timestamp":"2024-03-01T04:00:01Z"}']
SECOND = ['{"symbol":"AAA","price":101.5,"volume":7,"timestamp":"2020-01-01T00:00:00Z","venue":"X"}',
          '{"symbol":"BBB","price":50,"volume":5,"timestamp":"2024-03-01T04:00:01Z"}',
          '{"symbol":"CCC","price":60.0,"volume":"many"}',
          '{"symbol":"AAA","price":1.0,"volume":3000000000}',
          '{"price":70.0,"volume":3}',
          "not json"]


def test_live_volume_keeps_totals_across_a_restart(spark, scratch):
    topic, sink, ckpt = f"{scratch}/topic", f"{scratch}/snapshot", f"{scratch}/ckpt"
    _envelope(spark, FIRST).write.mode("append").parquet(topic)
    live_volume(read_messages(spark, topic), sink, ckpt, available_now=True).awaitTermination()
    assert {r.symbol: r.total_volume for r in spark.read.parquet(sink).collect()} == {"AAA": 10, "BBB": 5}
    _envelope(spark, SECOND, start_offset=2).write.mode("append").parquet(topic)
    live_volume(read_messages(spark, topic), sink, ckpt, available_now=True).awaitTermination()
    got = {r.symbol: r.total_volume for r in spark.read.parquet(sink).collect()}
    assert got == {"AAA": 17, "BBB": 10, "CCC": None, None: 3}


def test_stream_results_equal_batch_however_split(spark, small_root, scratch):
    messages = tables.trade_messages(spark, small_root)
    # Split the topic into several files, streamed one file per micro-batch across two runs.
    messages.repartition(5).write.parquet(f"{scratch}/topic")
    ckpt_v, ckpt_a = f"{scratch}/ckv", f"{scratch}/cka"
    for _ in range(2):
        src = read_messages(spark, f"{scratch}/topic", max_files_per_trigger=2)
        live_volume(src, f"{scratch}/vol", ckpt_v, available_now=True).awaitTermination()
        src = read_messages(spark, f"{scratch}/topic", max_files_per_trigger=3)
        live_average_price(src, f"{scratch}/avg", ckpt_a, available_now=True).awaitTermination()
    batch_v = symbol_volume(decode_trades(messages))
    stream_v = spark.read.parquet(f"{scratch}/vol")
    assert stream_v.exceptAll(batch_v).count() == 0 and batch_v.exceptAll(stream_v).count() == 0
    batch_a = {r.symbol: (r.avg_price, r.avg_volume) for r in symbol_averages(decode_trades(messages)).collect()}
    stream_a = {r.symbol: (r.avg_price, r.avg_volume) for r in spark.read.parquet(f"{scratch}/avg").collect()}
    assert batch_a.keys() == stream_a.keys()
    for k, (p, v) in batch_a.items():
        sp, sv = stream_a[k]
        assert (p is None and sp is None) or abs(p - sp) <= 1e-9 * max(1.0, abs(p))
        assert (v is None and sv is None) or abs(v - sv) <= 1e-9 * max(1.0, abs(v))


def test_landing_is_exactly_once_across_restarts(spark, small_root, scratch):
    messages = tables.trade_messages(spark, small_root)
    messages.where("partition < 3").write.mode("append").parquet(f"{scratch}/topic")
    land_trade_messages(read_messages(spark, f"{scratch}/topic"), f"{scratch}/table", f"{scratch}/ckpt",
                        available_now=True).awaitTermination()
    messages.where("partition >= 3").write.mode("append").parquet(f"{scratch}/topic")
    for _ in range(2):  # the second restart finds nothing new
        land_trade_messages(read_messages(spark, f"{scratch}/topic"), f"{scratch}/table", f"{scratch}/ckpt",
                            available_now=True).awaitTermination()
    landed = read_landed(spark, f"{scratch}/table")
    assert landed.count() == messages.count()
    assert spark.read.parquet(f"{scratch}/table").select("broker_date").distinct().count() > 1
    assert landed.select("partition", "offset").distinct().count() == messages.count()
    want = landed_rows(messages)
    assert landed.exceptAll(want).count() == 0 and want.exceptAll(landed).count() == 0
    assert landed.where(F.col("symbol").isNull()).count() > 0


def test_published_stream_round_trips_exactly_once(spark, small_root, scratch):
    from tradeflow.plans.messages import trade_messages_from_daily
    from tradeflow.sinks.messages import publish_message_stream

    daily = tables.daily_trades(spark, small_root)
    days = [r[0] for r in daily.select("stage_date").distinct().orderBy("stage_date").collect()]
    half = days[len(days) // 2]
    daily.where(F.col("stage_date") <= F.lit(half)).write.mode("append").parquet(f"{scratch}/staged")
    for part in ("first", "second"):
        source = spark.readStream.schema(schemas.DAILY_TRADES).parquet(f"{scratch}/staged")
        published, _ = trade_messages_from_daily(source)
        publish_message_stream(published, f"{scratch}/topic", f"{scratch}/ckpt", available_now=True).awaitTermination()
        if part == "first":
            daily.where(F.col("stage_date") > F.lit(half)).write.mode("append").parquet(f"{scratch}/staged")
    want, _ = trade_messages_from_daily(daily)
    got = spark.read.parquet(f"{scratch}/topic")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    decoded = decode_trades(got)
    assert decoded.where(F.col("timestamp").endswith("+05:30")).count() == got.count()


def test_messages_after_the_latest_offset_of_their_partition(spark):
    rows = lambda *spots: spark.createDataFrame([(None, None, "t", p, o, None, 0) for p, o in spots], schemas.MESSAGE_ENVELOPE)
    found = after_latest(rows((0, 1), (0, 2), (0, 3), (1, 1), (2, 0)), rows((0, 1), (0, 2), (1, 5)))
    assert sorted((r.partition, r.offset) for r in found.collect()) == [(0, 3), (2, 0)]


def test_a_trade_sent_again_after_a_restart_makes_no_second_fact(spark, scratch):
    companies = spark.createDataFrame([(7, "AAA", "A", None, True, dt.date(2021, 1, 1), None)], schemas.DIM_COMPANY)
    too_dear = '{"symbol":"BBB","price":123456789,"volume":5,"timestamp":"2024-03-01T04:00:01Z"}'
    for part, values in enumerate([[*FIRST, FIRST[0]], [FIRST[0], *SECOND, too_dear]]):
        _envelope(spark, values, start_offset=10 * part).write.mode("append").parquet(f"{scratch}/topic")
        for query in load_message_facts(read_messages(spark, f"{scratch}/topic"), companies, f"{scratch}/facts",
                                        f"{scratch}/bad", f"{scratch}/ckpt", availableNow=True):
            query.awaitTermination()
    facts = spark.read.parquet(f"{scratch}/facts").collect()
    assert sorted((r.date_key, r.company_sk, str(r.turnover)) for r in facts if r.company_sk) == [(20240301, 7, "1001.30")]
    assert sorted((r.date_key, str(r.price)) for r in facts if not r.company_sk) == [(20200101, "101.50"), (20240301, "50.00")]
    assert len({r.trade_id for r in facts}) == 3
    assert {r.offset: r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()} == {
        13: "bad_volume", 14: "bad_volume", 15: "missing_symbol", 16: "not_json", 17: "price_does_not_fit"}
