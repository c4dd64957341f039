"""Replaying company observations one received day at a time.

Each received day is a batch applied to the dimension left by the previous
one, so whether a row is accepted depends on what earlier batches did to its
symbol: a fold that plain window functions cannot express. Symbols are
independent, so Spark groups the observations by symbol and each group is
folded in pandas (``applyInPandas``); the keys of all new versions are then
numbered in one distributed pass in (batch, symbol, start_date) order.

A group holds the distinct observations of one listing (identical rows are
counted, not repeated, before the shuffle), not trades, so its size does not
grow with trading volume or with re-sent feed rows.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.companies import DIMENSION_COLUMNS, OBSERVATION_COLUMNS, first_violation, is_valid
from tradeflow.operators.keys import sequential_ids

FOLD_SCHEMA = ("kind string, symbol string, company_name string, sector string, effective_date date, "
               "received_on date, start_date date, end_date date, opened_in date, closed_in date, "
               "company_sk int, n bigint, reason string")

_EMPTY = {"kind": None, "symbol": None, "company_name": None, "sector": None, "effective_date": None,
          "received_on": None, "start_date": None, "end_date": None, "opened_in": None, "closed_in": None,
          "company_sk": None, "n": None, "reason": None}


def _text(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _day(v):
    if v is None or (not isinstance(v, dt.date) and pd.isna(v)):
        return None
    return v.date() if isinstance(v, pd.Timestamp) else v


def _key(v):
    return None if v is None or pd.isna(v) else int(v)


def fold_symbol(rows: pd.DataFrame) -> pd.DataFrame:
    """Apply one symbol's observations batch by batch (by ``received_on``).

    ``kind='state'`` rows are versions already in the dimension (with their
    keys); ``kind='obs'`` rows are observations still to apply. Returns
    ``kind='version'`` rows (with the batch that opened and, if any, closed
    each, and the existing key if it had one) and ``kind='rejected'`` rows.
    """
    versions: list[dict] = []
    obs: list[dict] = []
    for r in rows.itertuples(index=False):
        if r.kind == "state":
            versions.append({"company_name": _text(r.company_name), "sector": _text(r.sector),
                             "start_date": _day(r.start_date), "end_date": _day(r.end_date),
                             "opened_in": _day(r.opened_in), "closed_in": _day(r.closed_in),
                             "company_sk": _key(r.company_sk)})
        else:
            obs.append({"symbol": _text(r.symbol), "company_name": _text(r.company_name), "sector": _text(r.sector),
                        "effective_date": _day(r.effective_date), "received_on": _day(r.received_on),
                        "n": int(r.n)})
    versions.sort(key=lambda v: v["start_date"])
    out: list[dict] = []
    for received in sorted({r["received_on"] for r in obs}):
        batch = [r for r in obs if r["received_on"] == received]
        variants: dict[dt.date, set] = {}
        for r in batch:
            variants.setdefault(r["effective_date"], set()).add((r["company_name"], r["sector"]))
        conflicts = {d for d, pairs in variants.items() if len(pairs) > 1}
        out += [{**_EMPTY, **r, "kind": "rejected", "reason": "conflict"}
                for r in batch if r["effective_date"] in conflicts]
        current_start = versions[-1]["start_date"] if versions else None
        distinct = sorted({(r["effective_date"], r["company_name"], r["sector"]) for r in batch
                           if r["effective_date"] not in conflicts}, key=lambda t: t[0])
        backdated: set = set()
        for eff, name, sector in distinct:
            if current_start is not None and eff <= current_start:
                then = next((v for v in versions if v["start_date"] <= eff
                             and (v["end_date"] is None or eff < v["end_date"])), None)
                if then is None or (then["company_name"], then["sector"]) != (name, sector):
                    backdated.add((eff, name, sector))
                continue
            last = versions[-1] if versions else None
            if last is None or (last["company_name"], last["sector"]) != (name, sector):
                if last is not None:
                    last["end_date"], last["closed_in"] = eff, received
                versions.append({"company_name": name, "sector": sector, "start_date": eff, "end_date": None,
                                 "opened_in": received, "closed_in": None, "company_sk": None})
        out += [{**_EMPTY, **r, "kind": "rejected", "reason": "backdated"} for r in batch
                if (r["effective_date"], r["company_name"], r["sector"]) in backdated]
    symbol = rows["symbol"].iloc[0] if len(rows) else None
    out += [{**_EMPTY, **v, "kind": "version", "symbol": _text(symbol)} for v in versions]
    return pd.DataFrame(out, columns=list(_EMPTY))


HISTORY_COLUMNS = [*DIMENSION_COLUMNS, "opened_in", "closed_in"]


def replay_company_batches(observations: DataFrame, state: DataFrame | None = None,
                           applied_through: dt.date | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay observations by received day. Returns ``(dimension, history, quarantine)``.

    ``history`` is the dimension with ``opened_in`` and ``closed_in`` (the
    batches that opened and closed each version): the dimension after any batch
    ``b`` is its rows opened on or before ``b``, with ``end_date`` cleared where
    ``closed_in`` is later than ``b`` (see :func:`dimension_after`).

    To resume a stopped run, pass the saved ``history`` as ``state`` and the
    last batch it applied as ``applied_through``: only later batches are
    applied, existing versions keep their keys, and new versions are numbered
    after the largest existing key.
    """
    valid = observations.where(is_valid()).select(*OBSERVATION_COLUMNS)
    invalid = observations.where(~is_valid()).select(*OBSERVATION_COLUMNS, first_violation().alias("reason"))
    if applied_through is not None:
        valid = valid.where(F.col("received_on") > F.lit(applied_through))
        invalid = invalid.where(F.col("received_on") > F.lit(applied_through))
    nulls = {c: F.lit(None) for c in ("start_date", "end_date", "opened_in", "closed_in")}
    # Identical observations travel as one row with a count (map-side combine).
    counted = valid.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    obs_rows = counted.select(F.lit("obs").alias("kind"), *OBSERVATION_COLUMNS,
                              *[v.cast("date").alias(k) for k, v in nulls.items()],
                              F.lit(None).cast("int").alias("company_sk"), "n")
    rows = obs_rows
    top = 0
    if state is not None:
        state_rows = state.select(F.lit("state").alias("kind"), "symbol", "company_name", "sector",
                                  F.lit(None).cast("date").alias("effective_date"),
                                  F.lit(None).cast("date").alias("received_on"),
                                  "start_date", "end_date", "opened_in", "closed_in", "company_sk",
                                  F.lit(None).cast("bigint").alias("n"))
        rows = obs_rows.unionByName(state_rows)
        top = state.agg(F.max("company_sk")).first()[0] or 0
    folded = rows.groupBy("symbol").applyInPandas(fold_symbol, FOLD_SCHEMA)
    folded = folded.checkpoint(eager=True)  # the fold runs once; every output reads it
    versions = folded.where(F.col("kind") == "version")
    versions = versions.drop("n")
    kept = versions.where(F.col("company_sk").isNotNull())
    fresh = sequential_ids(versions.where(F.col("company_sk").isNull()).drop("company_sk"),
                           ["opened_in", "symbol", "start_date"], "company_sk", start=top + 1, id_type="int")
    history = (kept.unionByName(fresh.select(*kept.columns))
               .withColumn("is_current", F.col("end_date").isNull())
               .select(*HISTORY_COLUMNS))
    rejected = (folded.where(F.col("kind") == "rejected")
                .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n"))))  # restore repeats
                .select(*OBSERVATION_COLUMNS, "reason"))
    return history.select(*DIMENSION_COLUMNS), history, invalid.unionByName(rejected)


def dimension_after(history: DataFrame, batch: dt.date) -> DataFrame:
    """The dimension as it stood after applying the batch received on ``batch``."""
    b = F.lit(batch)
    end = F.when(F.col("closed_in") <= b, F.col("end_date"))
    return (history.where(F.col("opened_in") <= b)
            .withColumn("end_date", end).withColumn("is_current", end.isNull())
            .select(*DIMENSION_COLUMNS))
