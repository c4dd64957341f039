"""Facts get the company keys that a rebuild after the merge would give them."""

from __future__ import annotations

import os

import pytest

from tradeflow import schemas
from tradeflow.operators.facts import build_fact_trades
from tradeflow.plans import warehouse
from tradeflow.sinks.versions import listed_folders, publish, read_current


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrected_facts_equal_a_rebuild(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    before, after = warehouse.merged_dimensions(spark, root)
    history = warehouse.history_with_keys(spark, root)
    publish(scratch, {"facts": (build_fact_trades(history, before), "date_key")})
    files = lambda: sorted(listed_folders(spark, scratch).items())
    untouched = set(files())
    moved = warehouse.rekey_facts(history, before, after, scratch)

    keys = lambda dim, name: warehouse.companies.lookup_company_key(history, dim).withColumnRenamed("company_sk", name)
    both = keys(before, "old").join(keys(after, "new").select("row_id", "new"), "row_id").where("NOT old <=> new")
    want = {r.row_id: (r.old, r.new) for r in both.collect()}
    assert {r.row_id: (r.old_company_sk, r.new_company_sk) for r in moved.collect()} == want and want
    rebuilt, got = build_fact_trades(history, after), read_current(spark, scratch, "facts", schemas.FACT_TRADES)
    assert got.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(got).isEmpty()
    assert untouched & set(files())  # days without a change keep their files

    now = files()
    warehouse.rekey_facts(history, before, after, scratch)
    assert files() == now
