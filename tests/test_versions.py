"""Stores of tables that change in one step."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradeflow.session import ensure_checkpoint_dir, file_names
from tradeflow.sinks import versions
from tradeflow.sinks.versions import publish, read_current, upsert

ROWS = "day int, key string, value int"


def content(spark, store, name="t"):
    return sorted(map(tuple, read_current(spark, store, name, ROWS).collect()), key=str)


def rows(spark, *values):
    return spark.createDataFrame(list(values), ROWS)


def test_parts_are_replaced_kept_or_emptied(spark, scratch):
    assert content(spark, scratch) == []
    publish(scratch, {"t": (rows(spark, (1, "a", 1), (2, "b", 2), (None, "c", 3)), "day")})
    publish(scratch, {"t": (rows(spark, (2, "d", 4)), "day"), "u": (rows(spark, (5, "e", 5)), None)}, emptied={"t": ["day=1"]})
    assert content(spark, scratch) == [(2, "d", 4), (None, "c", 3)]
    assert content(spark, scratch, "u") == [(5, "e", 5)]
    assert read_current(spark, scratch, "t", ROWS, ["day=2"]).count() == 1


def test_a_run_that_stops_at_any_step_changes_nothing(spark, scratch, monkeypatch):
    publish(scratch, {"t": (rows(spark, (1, "a", 1)), "day"), "u": (rows(spark, (1, "a", 1)), None)})
    change = {"t": (rows(spark, (1, "z", 9), (2, "z", 9)), "day"), "u": (rows(spark, (1, "z", 9)), None)}

    def stop(*_):
        raise RuntimeError("stopped")

    broken = {"t": change["t"], "u": (change["u"][0].withColumn("value", F.raise_error(F.lit("stopped")).cast("int")), None)}
    for stopped in (broken, change):
        with monkeypatch.context() as at:
            at.setattr(versions, "create_file", stop)
            with pytest.raises(Exception, match="stopped"):
                publish(scratch, stopped)
        assert content(spark, scratch) == content(spark, scratch, "u") == [(1, "a", 1)]
    publish(scratch, change)
    assert content(spark, scratch) == [(1, "z", 9), (2, "z", 9)]


def test_a_taken_number_is_an_error(spark, scratch, monkeypatch):
    publish(scratch, {"t": (rows(spark, (1, "a", 1)), "day")})
    names = versions.file_names
    monkeypatch.setattr(versions, "file_names", lambda spark, folder: [] if folder.endswith("lists") else names(spark, folder))
    with pytest.raises(Exception, match="(?i)exist"):
        publish(scratch, {"t": (rows(spark, (1, "b", 2)), "day")})
    assert content(spark, scratch) == [(1, "a", 1)]


def test_upsert_replaces_rows_and_writes_only_their_parts(spark, scratch):
    publish(scratch, {"t": (rows(spark, (1, "a", 1), (1, "b", 2), (2, "a", 3), (None, None, 4)), "day")})
    before = versions.listed_folders(spark, scratch)
    assert sorted(upsert(scratch, "t", rows(spark, (1, "a", 10), (None, None, 40)), ["key"], "day")) == ["day=1", "day=__HIVE_DEFAULT_PARTITION__"]
    assert content(spark, scratch) == [(1, "a", 10), (1, "b", 2), (2, "a", 3), (None, None, 40)]
    after = versions.listed_folders(spark, scratch)
    assert after["t", "day=2"] == before["t", "day=2"] and after["t", "day=1"] != before["t", "day=1"]
    assert upsert(scratch, "t", rows(spark).limit(0), ["key"], "day") == []


def test_upsert_can_keep_the_row_that_comes_first(spark, scratch):
    for value in (5, 3, 4):
        upsert(scratch, "t", rows(spark, (1, "a", value)), ["key"], "day", newest=F.col("value"))
    assert content(spark, scratch) == [(1, "a", 3)]
    assert len(os.listdir(f"{scratch}/versions")) >= 3


def parquet_files(folder):
    return [f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]


@pytest.fixture(params=["true", "false"])
def adaptive(spark, request):
    """With and without adaptive execution: streams with state run without it."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.adaptive.enabled", before)


def test_upsert_reads_its_rows_once_and_writes_few_files(spark, scratch, adaptive):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    days, tasks = 12, int(spark.conf.get("spark.sql.shuffle.partitions"))
    new = spark.range(days * 20, numPartitions=3).selectExpr(f"CAST(id % {days} AS INT) AS day", "CAST(id AS STRING) AS key", "1 AS value")
    assert len(upsert(scratch, "t", new.mapInArrow(counted, ROWS), ["key"], "day")) == days
    assert read.value == len(content(spark, scratch)) == days * 20
    assert days <= len(parquet_files(f"{scratch}/t")) <= days + tasks
    assert not [name for name in file_names(spark, f"{ensure_checkpoint_dir(spark)}/tradeflow") if name.startswith("upsert-")]


def test_upsert_spreads_a_part_with_most_rows_over_tasks(spark, scratch, adaptive):
    new = spark.range(2_000).selectExpr("IF(id % 10 = 0, 1, NULL) AS day", "CAST(id AS STRING) AS key", "1 AS value")
    upsert(scratch, "t", new, ["key"], "day")
    assert len(content(spark, scratch)) == 2_000
    if adaptive == "false":  # else so few rows stay in one task
        assert len(parquet_files(f"{scratch}/t")) > 3


def test_upsert_with_equal_and_null_keys(spark, scratch):
    upsert(scratch, "t", rows(spark, (1, None, 5), (None, "a", 6), (None, None, 7)), ["key"], "day", newest=F.col("value"))
    upsert(scratch, "t", rows(spark, (1, None, 4), (1, None, 3), (None, "a", 9), (2, None, 1)), ["key"], "day", newest=F.col("value"))
    assert content(spark, scratch) == sorted([(1, None, 3), (None, "a", 6), (None, None, 7), (2, None, 1)], key=str)
