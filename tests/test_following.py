"""The nightly run and the facts that follow company changes, against plain models on data made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from tests.models import replay
from tradeflow import schemas
from tradeflow.plans import nightly
from tradeflow.sinks.versions import read_current
from tradeflow.sources.messages import read_messages
from tradeflow.streaming import board, following

DAY = dt.timedelta(days=1)
START = dt.date(2026, 1, 5)
SYMBOLS = ["AAA", "BBB", "CCC", "DDD", "aaa"]


@pytest.fixture(scope="module")
def observations():
    rng, rows = random.Random(4), []
    for _ in range(70):
        received = START + rng.randint(-20, 14) * DAY
        rows.append({"symbol": rng.choice(SYMBOLS[:4]), "company_name": rng.choice(["One", "Two"]), "sector": rng.choice(["Food", "Steel", None]),
                     "effective_date": received - rng.choice([0, 0, 1, 5, 12]) * DAY, "received_on": received})
    return [*rows, rows[0], {**rows[0], "symbol": None}, {**rows[1], "symbol": "TOOLONGSYMBOL"}]


def key(observations, known_on, symbol, day):
    """The company version of a trade in the dimension after all observations received up to a day."""
    dim = replay([o for o in observations if o["received_on"] <= known_on])
    return next((v["company_sk"] for v in dim if v["symbol"] == symbol and v["start_date"] <= day and (v["end_date"] is None or day < v["end_date"])), None)


def frame(spark, observations):
    return spark.createDataFrame([tuple(o[c] for c in schemas.COMPANY_OBSERVATIONS.fieldNames()) for o in observations], schemas.COMPANY_OBSERVATIONS)


@pytest.fixture(scope="module")
def daily():
    rng, rows = random.Random(5), []
    for night in range(0, 14, 2):
        for _ in range(25):
            made = START + (night - rng.choice([0, 0, 0, 1, 3])) * DAY
            rows.append((START + night * DAY, rng.choice([*SYMBOLS, None]), rng.choice([10.5, 12.0, -1.0, 1e12, None]), rng.choice([100, 200, 2_000_000_000]),
                         rng.choice([f"{made} 9:5:07", "N/A"])))
    return rows


def good(row):
    _, symbol, price, volume, time = row
    return symbol is not None and price is not None and 0 < price < 1e8 and price * volume < 1e13 and time != "N/A"


def test_nightly_log_and_facts_match_a_plain_model(spark, scratch, observations, daily):
    table, obs = spark.createDataFrame(daily, schemas.DAILY_TRADES), frame(spark, observations)
    log = nightly.run_due_nights(f"{scratch}/once", table, obs)
    want, earlier, versions = [], [], 0
    for night in sorted({r[0] for r in daily}):
        known = {(s, d): key(observations, night, s, d) for s in SYMBOLS for d in {START + n * DAY for n in range(-4, 15)}}
        find = lambda r, known=known: known[r[1], dt.date.fromisoformat(r[4].split()[0])]
        rows = [r for r in daily if r[0] == night]
        loaded = [[r, find(r)] for r in rows if good(r)]
        moved = 0
        for fact in earlier:
            moved += fact[1] != find(fact[0])
            fact[1] = find(fact[0])
        count = len(replay([o for o in observations if o["received_on"] <= night]))
        want.append((night, count - versions, len(loaded), len(rows) - len(loaded), sum(k is None for _, k in loaded), moved))
        earlier, versions = earlier + loaded, count
    assert sorted(map(tuple, log.collect())) == want
    assert sum(w[5] for w in want) > 0
    facts = nightly.warehouse_facts(spark, f"{scratch}/once").collect()
    assert sorted((f.company_sk or 0, float(f.price), f.volume) for f in facts) == sorted((k or 0, r[2], r[3]) for r, k in earlier)

    # One night at a time, each run repeated, gives the same tables.
    for night in sorted({r[0] for r in daily}):
        for _ in range(2):
            last = nightly.run_due_nights(f"{scratch}/nightly", table, obs, through=night)
    assert sorted(map(tuple, last.collect())) == want
    both = [sorted(map(tuple, read(spark, f"{scratch}/{s}").collect()), key=str) for s in ("once", "nightly")
            for read in (nightly.warehouse_facts, nightly.warehouse_companies)]
    assert both[:2] == both[2:]


@pytest.fixture(scope="module")
def messages():
    """Trades in four deliveries; some are sent again, later or earlier by broker time than the copy that arrives first."""
    rng, rows = random.Random(6), []
    for i in range(160):
        if i % 8 == 7:
            value = rows[rng.randrange(len(rows))][1]
        else:
            value = json.dumps({"symbol": rng.choice(SYMBOLS), "price": rng.choice([10.0, 11.5, 12.25]), "volume": i + 1,
                                "timestamp": f"{START + rng.randint(0, 6) * DAY}t1{rng.randint(0, 2)}:00:00z"}).encode()
        broker = dt.datetime(2026, 1, 5 + rng.randint(0, 9), rng.randint(0, 23), tzinfo=dt.timezone.utc)
        rows.append((b"k", value, "trades", i % 3, i, broker, 0))
    return [*rows, (None, b"not json", "trades", 0, 999, broker, 0)]


def delivered(spark, scratch, rows, parts, name):
    for i in range(parts):
        spark.createDataFrame(rows[i::parts], schemas.MESSAGE_ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
    return read_messages(spark, f"{scratch}/{name}", max_files_per_trigger=1)


@pytest.mark.parametrize("companies_first", [True, False])
def test_facts_follow_companies_whichever_stream_runs_ahead(spark, scratch, observations, messages, companies_first):
    first = {}
    for row in sorted(messages[:-1], key=lambda r: (r[5], r[3], r[4])):
        first.setdefault(row[1], row)
    want = []
    for value, row in first.items():
        trade = json.loads(value)
        day = (dt.datetime.fromisoformat(trade["timestamp"].upper()) + dt.timedelta(hours=5, minutes=30)).date()
        want.append((row[3], row[4], int(day.strftime("%Y%m%d")), key(observations, START + 99 * DAY, trade["symbol"], day),
                     key(observations, row[5].date(), trade["symbol"], day), trade["volume"]))
    stream = delivered(spark, scratch, messages, 3, "messages")
    for i in range(2):
        frame(spark, observations[i::2]).coalesce(1).write.mode("append").parquet(f"{scratch}/observations")
    seen = following.stream_observations(spark, f"{scratch}/observations")
    alone = [(None, seen), (stream, None)]
    for part in [*(alone if companies_first else alone[::-1]), (stream, seen)]:  # the last finds nothing new
        for query in following.follow_companies(*part, f"{scratch}/store", f"{scratch}/checkpoint", availableNow=True):
            query.awaitTermination()
    got = read_current(spark, f"{scratch}/store", "facts", following.FACTS).select("partition", "offset", "date_key", "company_sk", "first_company_sk", "volume")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert any(a != b for _, _, _, a, b, _ in want)
    assert [tuple(r)[:3] for r in read_current(spark, f"{scratch}/store", "unusable", following.UNUSABLE).collect()] == [(0, 999, "not_json")]


def test_board_and_bars_do_not_depend_on_micro_batches(spark, scratch, messages):
    found = []
    for parts in (1, 4):
        stream = delivered(spark, scratch, messages, parts, f"split{parts}")
        base = f"{scratch}/run{parts}"
        for job in (board.live_ticker_board, board.live_price_bars):
            job(stream, f"{base}/{job.__name__}", f"{base}/{job.__name__}-checkpoint", availableNow=True).awaitTermination()
        found.append([sorted(map(tuple, read_current(spark, f"{base}/{store}", name, schema).collect()))
                      for store, name, schema in (("live_ticker_board", "board", board.BOARD), ("live_price_bars", "bars", board.BARS))])
    assert found[0] == found[1] and len(found[0][0]) == len(SYMBOLS) and found[0][1]


def test_first_copies_shuffle_each_message_once(spark):
    at = dt.datetime(2026, 1, 5, 9)
    copies = [(b"k", b'{"symbol": "A", "price": 2.5, "volume": 3, "timestamp": "2026-01-05T09:00:00Z"}', "trades", p, o, at + day * DAY, 0)
              for p, o, day in ((0, 7, 1), (1, 9, 0), (1, 8, 0), (2, 1, 0))]
    others = [(None, copies[0][1], "trades", 5, 1, at, 0), (b"k", None, "trades", 5, 2, at, 0), (b"k", b"{}", "trades", 5, 3, at, 0)]
    once = board.first_copies(board.distinct_trades(spark.createDataFrame([*copies, *others], schemas.MESSAGE_ENVELOPE)))
    assert sorted((r.partition, r.offset) for r in once.collect()) == [(1, 8), (5, 1)]
    plan = once._jdf.queryExecution().executedPlan().toString()
    carried = [line for line in plan.splitlines() if "partial_min" in line]
    assert carried and not any("message, message#" in line or "event_time" in line for line in carried)
