"""The type-2 company dimension: build, lookups, merge and replay."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from tests import models
from tests.models import sort_key
from tradeflow import schemas
from tradeflow.operators import companies, replay
from tradeflow.operators.joins import attach_version
from tradeflow.plans import warehouse
from tradeflow.sources import tables

D = dt.date

# Made-up dated observations: an unchanged repeat, a change and a change back, and a NULL sector.
HISTORY = [
    ("AAA", "Alpha", "Banks", D(2024, 1, 1), D(2024, 1, 2)),
    ("AAA", "Alpha", "Banks", D(2024, 2, 1), D(2024, 2, 2)),
    ("AAA", "Alpha", "Telecom", D(2024, 3, 1), D(2024, 3, 2)),
    ("AAA", "Alpha", "Banks", D(2024, 4, 1), D(2024, 4, 2)),
    ("BBB", "Beta", None, D(2024, 1, 1), D(2024, 1, 2)),
    ("BBB", "Beta", "Energy", D(2024, 3, 1), D(2024, 3, 2)),
]

EXPECTED_VERSIONS = [
    (1, "AAA", "Alpha", "Banks", False, D(2024, 1, 1), D(2024, 3, 1)),
    (2, "AAA", "Alpha", "Telecom", False, D(2024, 3, 1), D(2024, 4, 1)),
    (3, "AAA", "Alpha", "Banks", True, D(2024, 4, 1), None),
    (4, "BBB", "Beta", None, False, D(2024, 1, 1), D(2024, 3, 1)),
    (5, "BBB", "Beta", "Energy", True, D(2024, 3, 1), None),
]


def _obs(spark, rows):
    return spark.createDataFrame(rows, schemas.COMPANY_OBSERVATIONS)


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def test_build_gives_the_expected_versions(spark):
    dim, quarantine = companies.build_company_dimension(_obs(spark, HISTORY))
    assert sorted((tuple(r) for r in dim.collect()), key=sort_key) == EXPECTED_VERSIONS
    assert quarantine.count() == 0


def test_build_quarantines_invalid_and_conflicting_rows(spark):
    rows = HISTORY + [
        (None, "Nobody", "X", D(2024, 1, 1), D(2024, 1, 1)),
        ("ABCDEFGHIJK", "Long", "X", D(2024, 1, 1), D(2024, 1, 1)),
        ("ABCDEFGHIJ", "Ten", "X", D(2024, 1, 1), D(2024, 1, 1)),
        ("CCC", "Gamma", "Banks", D(2024, 5, 1), D(2024, 5, 1)),
        ("CCC", "Gamma", "Energy", D(2024, 5, 1), D(2024, 5, 3)),
        ("CCC", "Gamma", "Energy", D(2024, 5, 1), D(2024, 5, 3)),
        ("CCC", "Gamma", "Energy", D(2024, 6, 1), D(2024, 6, 3)),
    ]
    dim, quarantine = companies.build_company_dimension(_obs(spark, rows))
    reasons = sorted((r.symbol or "", r.reason) for r in quarantine.collect())
    assert reasons == [("", "symbol_null"), ("ABCDEFGHIJK", "symbol_too_long"),
                       ("CCC", "conflict"), ("CCC", "conflict"), ("CCC", "conflict")]
    symbols = {r.symbol: r.start_date for r in dim.where("is_current").collect()}
    assert symbols["ABCDEFGHIJ"] == D(2024, 1, 1) and symbols["CCC"] == D(2024, 6, 1)


def test_as_of_lookup_matches_the_valid_version(spark):
    dim, _ = companies.build_company_dimension(_obs(spark, HISTORY))
    trades = spark.createDataFrame([("AAA", D(2024, 2, 29)), ("AAA", D(2024, 3, 1)), ("BBB", D(2030, 1, 1)),
                                    ("AAA", D(2023, 12, 31)), ("ZZZ", D(2024, 3, 1)), ("aaa", D(2024, 3, 1)),
                                    (None, D(2024, 3, 1)), ("AAA", None)], "symbol string, trade_date date")
    got = [r.company_sk for r in attach_version(trades, dim).collect()]
    assert sorted(got, key=lambda v: -1 if v is None else v) == [None, None, None, None, None, 1, 2, 5]
    assert trades.count() == attach_version(trades, dim, max_broadcast_rows=0).count()
    salted = {(r.symbol, r.trade_date, r.company_sk) for r in attach_version(trades, dim, max_broadcast_rows=0).collect()}
    plain = {(r.symbol, r.trade_date, r.company_sk) for r in attach_version(trades, dim).collect()}
    assert salted == plain


def test_current_and_as_of(spark):
    dim, _ = companies.build_company_dimension(_obs(spark, HISTORY))
    assert sorted(r.company_sk for r in companies.current_companies(dim).collect()) == [3, 5]
    assert sorted(r.company_sk for r in companies.versions_as_of(dim, D(2024, 3, 15)).collect()) == [2, 5]
    assert companies.versions_as_of(dim, D(2023, 1, 1)).count() == 0


def test_conflicts_backdated_and_violations(spark):
    rows = [
        ("AAA", "Alpha", "Banks", D(2024, 1, 1), D(2024, 1, 5)),
        ("AAA", "Alpha ", "Banks", D(2024, 1, 1), D(2024, 1, 5)),  # trailing space: a different name
        ("AAA", "Alpha", "Banks", D(2024, 1, 1), D(2024, 1, 6)),
        ("AAA", "Alpha", "Banks", D(2024, 3, 1), D(2024, 3, 2)),
        ("AAA", "Alpha", "Energy", D(2024, 2, 1), D(2024, 4, 1)),  # arrives after the March row
        (None, "N" * 300, "S" * 101, D(2024, 1, 1), D(2024, 1, 1)),
    ]
    obs = _obs(spark, rows)
    conflicts = [tuple(r) for r in companies.observation_conflicts(obs).collect()]
    assert conflicts == [("AAA", D(2024, 1, 1), 2, 3)]
    backdated = [(r.effective_date, r.newer_effective) for r in companies.backdated_observations(obs).collect()]
    assert backdated == [(D(2024, 2, 1), D(2024, 3, 1))]
    violations = sorted(r.reason for r in companies.column_violations(obs).collect())
    assert violations == ["name_too_long", "sector_too_long", "symbol_null"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merge_matches_the_model(spark, data_dir, folder):
    obs = tables.company_observations(spark, os.path.join(data_dir, folder))
    rows = _dicts(obs)
    cutoff = D(2025, 1, 1)
    before = [r for r in rows if r["received_on"] < cutoff]
    batch = [r for r in rows if r["received_on"] >= cutoff]
    existing, _ = companies.build_company_dimension(obs.where(F.col("received_on") < F.lit(cutoff)))
    assert models.as_tuples(_dicts(existing)) == models.as_tuples(models.build(before))
    merged, _ = companies.merge_company_batch(existing, obs.where(F.col("received_on") >= F.lit(cutoff)))
    want = models.as_tuples(models.merge(models.build(before), batch))
    assert sorted((tuple(r) for r in merged.select(*companies.DIMENSION_COLUMNS).collect()), key=sort_key) == want


def test_merge_keeps_existing_keys_and_quarantines_backdated(spark):
    dim, _ = companies.build_company_dimension(_obs(spark, HISTORY))
    batch = _obs(spark, [
        ("AAA", "Alpha", "Telecom", D(2024, 3, 15), D(2024, 5, 1)),  # replay of the version valid then
        ("AAA", "Alpha", "Energy", D(2024, 2, 1), D(2024, 5, 1)),    # backdated change
        ("AAA", "Alpha", "Energy", D(2024, 5, 1), D(2024, 5, 1)),    # a real change
        ("DDD", "Delta", "Retail", D(2024, 5, 1), D(2024, 5, 1)),    # a new listing
    ])
    merged, quarantine = companies.merge_company_batch(dim, batch)
    got = sorted((tuple(r) for r in merged.collect()), key=sort_key)
    assert got[:2] == EXPECTED_VERSIONS[:2]
    assert got[2] == (3, "AAA", "Alpha", "Banks", False, D(2024, 4, 1), D(2024, 5, 1))
    assert got[5:] == [(6, "AAA", "Alpha", "Energy", True, D(2024, 5, 1), None),
                       (7, "DDD", "Delta", "Retail", True, D(2024, 5, 1), None)]
    assert [(r.effective_date, r.reason) for r in quarantine.collect()] == [(D(2024, 2, 1), "backdated")]


def test_replay_matches_the_model(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        obs = tables.company_observations(spark, os.path.join(data_dir, folder))
        dim, history, _ = replay.replay_company_batches(obs)
        want = models.as_tuples(models.replay(_dicts(obs)))
        assert sorted((tuple(r) for r in dim.collect()), key=sort_key) == want, folder
        # Laws: one current version per symbol, intervals never overlap.
        versions = _dicts(dim)
        for symbol in {v["symbol"] for v in versions}:
            mine = sorted((v for v in versions if v["symbol"] == symbol), key=lambda v: v["start_date"])
            assert sum(v["is_current"] for v in mine) == 1
            assert all(a["end_date"] == b["start_date"] for a, b in zip(mine, mine[1:]))


def test_replay_history_gives_the_dimension_after_each_batch(spark):
    obs = _obs(spark, HISTORY)
    _, history, _ = replay.replay_company_batches(obs)
    after_feb = sorted((tuple(r)[1:] for r in replay.dimension_after(history, D(2024, 2, 2)).collect()), key=sort_key)
    assert after_feb == [("AAA", "Alpha", "Banks", True, D(2024, 1, 1), None),
                         ("BBB", "Beta", None, True, D(2024, 1, 1), None)]


def test_replay_resumes_from_a_saved_state(spark, small_root, scratch):
    obs = tables.company_observations(spark, small_root)
    days = sorted({r.received_on for r in obs.select("received_on").distinct().collect()})
    middle = days[len(days) // 2]
    _, first_half, _ = replay.replay_company_batches(obs.where(F.col("received_on") <= F.lit(middle)))
    first_half.write.parquet(f"{scratch}/state")
    saved = spark.read.parquet(f"{scratch}/state")
    resumed, _, _ = replay.replay_company_batches(obs, state=saved, applied_through=middle)
    full, _, _ = replay.replay_company_batches(obs)
    assert sorted((tuple(r) for r in resumed.collect()), key=sort_key) == \
        sorted((tuple(r) for r in full.collect()), key=sort_key)


def test_replay_quarantine_keeps_repeated_rows(spark):
    rows = HISTORY + [
        ("CCC", "Gamma", "Banks", D(2024, 5, 1), D(2024, 5, 3)),
        ("CCC", "Gamma", "Energy", D(2024, 5, 1), D(2024, 5, 3)),
        ("CCC", "Gamma", "Energy", D(2024, 5, 1), D(2024, 5, 3)),
        ("AAA", "Alpha", "Energy", D(2024, 2, 1), D(2024, 6, 1)),  # backdated, sent twice
        ("AAA", "Alpha", "Energy", D(2024, 2, 1), D(2024, 6, 1)),
        (None, "Nobody", None, D(2024, 1, 1), D(2024, 1, 1)),
    ]
    _, _, quarantine = replay.replay_company_batches(_obs(spark, rows))
    got = sorted((r.symbol or "", r.reason) for r in quarantine.collect())
    assert got == [("", "symbol_null"), ("AAA", "backdated"), ("AAA", "backdated"),
                   ("CCC", "conflict"), ("CCC", "conflict"), ("CCC", "conflict")]


def test_replay_resumes_after_its_last_save(spark, small_root, scratch):
    obs = tables.company_observations(spark, small_root)
    days = sorted(r[0] for r in obs.select("received_on").distinct().collect())
    warehouse.replay_with_saves(obs.where(F.col("received_on") <= F.lit(days[len(days) // 2])), scratch)
    resumed = warehouse.replay_with_saves(obs, scratch)
    assert spark.read.parquet(f"{scratch}/progress").count() == 2  # the second call did not start over
    full = replay.replay_company_batches(obs)[1].select(*resumed.columns)
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, full.collect()))
