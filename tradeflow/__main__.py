"""Command line: run any job over a folder of input tables.

    python -m tradeflow list
    python -m tradeflow load-day --staged /data/staged --date 2025-01-02 --table /data/staging [--mode append]
    python -m tradeflow load-day --staged /data/staged --date 2025-01-02 --jdbc jdbc:postgresql://host/db --table staging
    python -m tradeflow run-days --root /data/tables --target /data/warehouse [--first 2025-01-02] [--last 2025-01-31]
    python -m tradeflow live-volume --servers broker:9092 --topic trades
    python -m tradeflow run turnover_by_sector_quarter --root /data/tables [--out /data/out] [--master local[8]]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet (replacing ``--out``). The checkpoint folder comes from the session's
``spark.checkpoint.dir`` or ``--checkpoint-dir``. Master and shuffle settings
given to ``spark-submit`` stay unless ``--master`` replaces the first.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from tradeflow.plans.schedule import scheduled_runs
from tradeflow.plans.staging import daily_load, staging_rows
from tradeflow.session import build_session, temporary_workspaces
from tradeflow.sinks.files import preview, write_parquet
from tradeflow.sinks.tables import append_jdbc
from tradeflow.sources import tables
from tradeflow.sources.files import scan_day_or_empty
from tradeflow.streaming.live import live_volume_from_latest

MODULES = ["tradeflow.plans.history", "tradeflow.plans.staging", "tradeflow.plans.messages",
           "tradeflow.plans.warehouse", "tradeflow.plans.reports", "tradeflow.plans.reconcile",
           "tradeflow.plans.cleaning", "tradeflow.plans.prices", "tradeflow.plans.schedule", "tradeflow.plans.market",
           "tradeflow.plans.nightly", "tradeflow.streaming.live", "tradeflow.streaming.board", "tradeflow.streaming.landing",
           "tradeflow.streaming.facts", "tradeflow.streaming.following"]


def jobs() -> dict:
    """Every ``run_<name>`` function of the plan and streaming modules, by ``<name>``."""
    found = {}
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module_name:
                found[name[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tradeflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    load = sub.add_parser("load-day", help="load one staged day's file into a Parquet or database table")
    load.add_argument("--staged", required=True, help="folder holding trades_<date>.csv")
    load.add_argument("--date", required=True, type=dt.date.fromisoformat)
    load.add_argument("--table", required=True, help="path of the Parquet table, or name of the database table")
    load.add_argument("--jdbc", help="database URL; its table is appended to")
    load.add_argument("--mode", choices=["append", "replace"], default="replace", help="for a Parquet table")
    days = sub.add_parser("run-days", help="run the daily load for a date or range, with a run log")
    days.add_argument("--root", required=True, help="folder holding daily_trades.parquet and market_holidays.parquet")
    days.add_argument("--target", required=True, help="folder of the staging, quarantine and log tables")
    days.add_argument("--first", type=dt.date.fromisoformat, help="first run date; by default that of the earliest file")
    days.add_argument("--last", type=dt.date.fromisoformat, help="last run date; by default that of the latest file")
    live = sub.add_parser("live-volume", help="print running volumes per symbol from the latest offsets of a topic")
    live.add_argument("--servers", required=True)
    live.add_argument("--topic", required=True)
    for command in (run, load, days, live):
        command.add_argument("--master", default=None)
        command.add_argument("--checkpoint-dir", default=None)
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(name + (f": {doc[0]}" if doc else ""))
        return
    if args.command == "run" and args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    spark = build_session(args.master, f"tradeflow-{args.command}", shuffle_partitions=None, checkpoint_dir=args.checkpoint_dir)
    if args.command == "load-day":
        if args.jdbc:
            rows, found = scan_day_or_empty(spark, args.staged, args.date)
            if found:
                append_jdbc(staging_rows(rows), args.jdbc, args.table)
        else:
            found = daily_load(spark, args.staged, args.date, args.table, args.mode)
        print(f"{args.date}: {'loaded' if found else 'no file, nothing to load'}")
        return
    if args.command == "run-days":
        preview(scheduled_runs(tables.daily_trades(spark, args.root), tables.market_holidays(spark, args.root),
                               args.target, args.first, args.last), order_by=["run_date"])
        return
    if args.command == "live-volume":
        live_volume_from_latest(spark, args.servers, topic=args.topic).awaitTermination()
        return
    with temporary_workspaces(spark):
        result = available[args.job](spark, args.root)
        if args.out:
            write_parquet(result, args.out)
        else:
            preview(result, args.rows)


if __name__ == "__main__":
    main()
