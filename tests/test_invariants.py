"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

from tradeflow.plans import reports, warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_reports_and_keys_do_not_depend_on_partitioning(spark, small_root):
    runs = []
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for partitions, adaptive in (("1", "false"), ("7", "false"), ("4", "true")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
            runs.append((_rows(reports.run_turnover_by_sector_quarter(spark, small_root)),
                         _rows(warehouse.company_dimension(spark, small_root))))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert runs[0] == runs[1] == runs[2]


def test_reports_from_a_fact_table_equal_reports_from_trades(spark, small_root, scratch):
    from tradeflow.operators.facts import build_fact_trades
    from tradeflow.sinks.files import write_partitioned
    from tradeflow.sources import tables

    dim = warehouse.company_dimension(spark, small_root)
    days = warehouse.date_dimension(spark, small_root)
    write_partitioned(build_fact_trades(warehouse.history_with_keys(spark, small_root), dim), scratch, "date_key")
    from_facts = reports.fact_totals(warehouse.read_facts(spark, scratch))
    from_trades = reports.fact_totals_from_trades(tables.trade_history(spark, small_root), dim)
    for report in (reports.turnover_by_sector_quarter, reports.turnover_by_symbol_year, reports.daily_symbol_volume):
        assert _rows(report(from_facts, dim, days)) == _rows(report(from_trades, dim, days)), report.__name__
    assert _rows(reports.weekday_volume_profile(from_facts, days)) == \
        _rows(reports.weekday_volume_profile(reports.date_totals(tables.trade_history(spark, small_root)), days))
