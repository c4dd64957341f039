"""Physical plans: built-in expressions only, broadcast dimensions, pruned and filtered scans."""

from __future__ import annotations

from tradeflow.plans import history, messages, reports, staging, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _analyzed_plan_text(df) -> str:
    df.collect()  # adaptive plans show their final form after running
    return _plan(df)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_core_queries_run_without_python(spark, small_root):
    for run in (history.run_symbol_total_volume, staging.run_normalize_daily_trade_time,
                messages.run_decode_trade_messages, messages.run_message_event_time,
                warehouse.run_company_key_lookup, reports.run_turnover_by_sector_quarter):
        text = _analyzed_plan_text(run(spark, small_root))
        assert not any(node in text for node in PYTHON_NODES), run.__name__


def test_scan_reads_only_needed_columns(spark, small_root):
    df = history.run_symbol_total_volume(spark, small_root)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<symbol:string,volume:int>" in text


def test_quarter_filter_reaches_the_scan(spark, small_root):
    df = warehouse.run_trades_in_quarter(spark, small_root)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date,2024-01-01)" in text


def test_dimension_joins_are_broadcast_and_trades_shuffle_once(spark, small_root):
    df = warehouse.run_company_key_lookup(spark, small_root)
    text = _analyzed_plan_text(df)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    report = reports.run_turnover_by_sector_quarter(spark, small_root)
    text = _analyzed_plan_text(report)
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text


def test_day_load_reads_only_its_date(spark, small_root):
    from pyspark.sql import functions as F
    from tradeflow.sources import tables
    rows = staging.file_of(tables.daily_trades(spark, small_root), __import__("datetime").date(2025, 1, 2))
    text = rows._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(stage_date,2025-01-02)" in text
    assert rows.count() == tables.daily_trades(spark, small_root).where(F.col("stage_date") == "2025-01-02").count()
