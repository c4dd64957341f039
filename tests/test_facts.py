"""Keys, facts and the star-schema checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.operators import companies
from tradeflow.operators.facts import build_fact_trades, lost_values
from tradeflow.operators.keys import lineage_ids, sequential_ids
from tradeflow.plans import warehouse
from tradeflow.sources import tables

D = dt.date


def test_sequential_ids_are_consecutive_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("v")).repartition(13)
    numbered = sequential_ids(df, ["v"], "n", start=10)
    got = [(r.v, r.n) for r in numbered.collect()]
    assert sorted(got) == [(v, v + 10) for v in range(5000)]


def test_lineage_ids_are_unique_and_repeatable(spark, small_root, scratch):
    # Two files in one folder, so the file number matters.
    src = tables.trade_history(spark, small_root)
    src.where("trade_id % 2 = 0").write.parquet(f"{scratch}/a b%c/part=0")
    src.where("trade_id % 2 = 1 or trade_id is null").write.parquet(f"{scratch}/a b%c/part=1")

    def keyed():
        scan = tables.with_source_position(spark.read.schema(schemas.TRADE_HISTORY).parquet(f"{scratch}/a b%c"))
        return lineage_ids(scan, "row_id", 1)

    first = keyed().select("trade_id", "row_id")
    assert first.count() == src.count()
    assert first.select("row_id").distinct().count() == src.count()
    again = keyed().select("trade_id", "row_id")
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_facts_keep_rows_and_key_by_date(spark):
    obs = spark.createDataFrame([("AAA", "Alpha", "Banks", D(2024, 1, 1), D(2024, 1, 1))],
                                schemas.COMPANY_OBSERVATIONS)
    dim, _ = companies.build_company_dimension(obs)
    trades = spark.createDataFrame([
        (1, "AAA", 150.5, 300, D(2024, 3, 1)),
        (1, "AAA", 150.5, 300, D(2024, 3, 1)),    # a re-delivered copy: a separate fact
        (2, "AAA", 123.455, 1, D(2023, 12, 31)),  # before the listing
        (3, "aaa", 10.0, 1, D(2024, 3, 1)),       # not the listed text
        (4, None, None, None, None),
    ], schemas.TRADE_HISTORY).withColumn("row_id", F.monotonically_increasing_id())
    facts = build_fact_trades(trades, dim, "2027-01-01 00:00:00")
    got = sorted((r.date_key or 0, r.company_sk or 0, r.price, r.turnover) for r in facts.collect())
    assert got == [(0, 0, None, None), (20231231, 0, Decimal("123.46"), Decimal("123.46")),
                   (20240301, 0, Decimal("10.00"), Decimal("10.00")),
                   (20240301, 1, Decimal("150.50"), Decimal("45150.00")),
                   (20240301, 1, Decimal("150.50"), Decimal("45150.00"))]
    assert [(f.name, f.dataType) for f in facts.schema] == [(f.name, f.dataType) for f in schemas.FACT_TRADES]
    assert {r.created_at for r in facts.collect()} == {dt.datetime(2027, 1, 1)}


def test_star_schema_reports_counts_and_broken_references(spark, small_root, scratch):
    report = warehouse.load_star_schema(spark, tables.company_observations(spark, small_root),
                                        tables.market_holidays(spark, small_root),
                                        warehouse.history_with_keys(spark, small_root), f"{scratch}/star")
    got = {r.table_name: (r.row_count, r.orphan_count) for r in report.collect()}
    assert got["fact_trades"] == (tables.trade_history(spark, small_root).count(), 0)
    assert got["dim_date"] == (3287, 0)
    assert got["dim_company"][1] == 0
    facts = warehouse.read_facts(spark, f"{warehouse.published(spark, f'{scratch}/star')}/fact_trades")
    assert facts.select("trade_id").distinct().count() == facts.count()
    # A second load writes the same facts and keys.
    warehouse.load_star_schema(spark, tables.company_observations(spark, small_root),
                               tables.market_holidays(spark, small_root),
                               warehouse.history_with_keys(spark, small_root), f"{scratch}/star2")
    again = warehouse.read_facts(spark, f"{warehouse.published(spark, f'{scratch}/star2')}/fact_trades")
    assert facts.exceptAll(again).count() == 0 and again.exceptAll(facts).count() == 0


def test_broken_load_leaves_the_published_tables(spark, scratch):
    obs = spark.createDataFrame([("AAA", "Alpha", "Banks", D(2024, 1, 1), D(2024, 1, 1))], schemas.COMPANY_OBSERVATIONS)
    holidays = spark.createDataFrame([], schemas.MARKET_HOLIDAYS)
    load = lambda day: warehouse.load_star_schema(
        spark, obs, holidays, spark.createDataFrame([(1, "AAA", 1.0, 1, day)], schemas.TRADE_HISTORY).withColumn("row_id", F.lit(1)),
        f"{scratch}/star")
    load(D(2024, 1, 2))
    first = warehouse.published(spark, f"{scratch}/star")
    broken = load(D(2090, 1, 2))  # a day outside the calendar
    assert broken.where("orphan_count > 0").count() == 1
    assert warehouse.published(spark, f"{scratch}/star") == first
    load(D(2024, 1, 3))
    assert warehouse.published(spark, f"{scratch}/star") != first


def test_values_that_do_not_fit_are_reported(spark):
    trades = spark.createDataFrame([(1, "A", 1e9, 1, None), (2, "A", 9e7, 2_000_000_000, None), (3, "A", 2.0, 3, None),
                                    (4, "A", None, 3, None)], schemas.TRADE_HISTORY)
    assert {r.trade_id: r.reason for r in lost_values(trades).collect()} == {1: "price_does_not_fit", 2: "turnover_does_not_fit"}


def test_report_counts_injected_faults(spark):
    dim_c = spark.createDataFrame([(1, "A", "a", None, True, D(2024, 1, 1), None),
                                   (1, "B", "b", None, True, D(2024, 1, 1), None),
                                   (None, "C", "c", None, True, D(2024, 1, 1), None)], schemas.DIM_COMPANY)
    dim_d = spark.createDataFrame([(20240101, D(2024, 1, 1), 2024, 1, 1, 1, False)], schemas.DIM_DATE)
    facts = spark.createDataFrame([(1, 20240101, 1, None, 1, None, None), (2, 20990101, 99, None, 1, None, None),
                                   (3, None, None, None, 1, None, None)], schemas.FACT_TRADES)
    got = {r.table_name: (r.row_count, r.orphan_count)
           for r in warehouse.star_schema_report(dim_c, dim_d, facts).collect()}
    assert got == {"dim_company": (3, 3), "dim_date": (1, 0), "fact_trades": (3, 2)}


def test_day_facts_reload_replaces_only_that_file(spark, small_root, scratch):
    daily = tables.daily_trades(spark, small_root)
    days = [r[0] for r in daily.select("stage_date").distinct().orderBy("stage_date").limit(2).collect()]
    dim = warehouse.company_dimension(spark, small_root)
    for day in days + days[:1]:
        warehouse.load_day_facts(daily.where(F.col("stage_date") == F.lit(day)), dim, day,
                                 f"{scratch}/facts", f"{scratch}/quarantine")
    for day in days:
        facts = warehouse.read_day_facts(spark, f"{scratch}/facts", day)
        source = daily.where(F.col("stage_date") == F.lit(day))
        parsed = source.where(F.col("trade_time").rlike(r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{1,2}:\d{2}$"))
        assert facts.count() <= parsed.count() <= source.count()
        assert facts.select("trade_id").distinct().count() == facts.count()
    assert spark.read.parquet(f"{scratch}/facts").count() == sum(
        warehouse.read_day_facts(spark, f"{scratch}/facts", d).count() for d in days)


def test_orphan_keys_ignores_null_keys(spark):
    from tradeflow.operators.joins import orphan_keys
    dim = spark.createDataFrame([(1, "A"), (2, "B")], "company_sk int, symbol string")
    facts = spark.createDataFrame([(10, 1), (11, 99), (12, None), (13, 2)], "trade_id long, company_sk int")
    assert [r.trade_id for r in orphan_keys(facts, dim, "company_sk").collect()] == [11]
    assert [r.trade_id for r in orphan_keys(facts, dim, "company_sk", max_broadcast_rows=0).collect()] == [11]


def test_daily_job_loads_a_day_and_reruns_unchanged(spark, small_root, scratch):
    from tradeflow.sinks.files import stage_day

    daily = tables.daily_trades(spark, small_root)
    day = daily.agg(F.min("stage_date")).first()[0]
    stage_day(daily, f"{scratch}/files", day)
    dim = warehouse.company_dimension(spark, small_root)
    results = []
    for _ in range(2):
        assert warehouse.daily_job(spark, f"{scratch}/files", day, f"{scratch}/wh", dim)
        results.append((spark.read.parquet(f"{scratch}/wh/staging").count(),
                        spark.read.parquet(f"{scratch}/wh/day_facts").drop("source_date").collect()))
    assert results[0][0] == results[1][0] == daily.where(F.col("stage_date") == F.lit(day)).count()
    assert sorted(results[0][1]) == sorted(results[1][1])
    assert not warehouse.daily_job(spark, f"{scratch}/files", day - dt.timedelta(days=1), f"{scratch}/wh", dim)


def test_fact_keys_do_not_depend_on_a_filter(spark, small_root):
    dim = warehouse.company_dimension(spark, small_root)
    in_q1 = (F.col("trade_date") >= F.lit(D(2024, 1, 1))) & (F.col("trade_date") < F.lit(D(2024, 4, 1)))
    quarter = build_fact_trades(warehouse.history_with_keys(spark, small_root, where=in_q1), dim)
    full = build_fact_trades(warehouse.history_with_keys(spark, small_root), dim)
    part = full.where((F.col("date_key") >= 20240101) & (F.col("date_key") < 20240401))
    assert quarter.count() > 0
    assert quarter.exceptAll(part).count() == 0 and part.exceptAll(quarter).count() == 0
