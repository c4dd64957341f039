"""Large CSV files are read by many tasks and give the rows that one task would read."""

from __future__ import annotations

import random
from contextlib import contextmanager

import pytest

from tradeflow.sinks.files import write_csv
from tradeflow.sources import long_csv
from tradeflow.sources.files import CSV_READ_OPTIONS, scan_csv

SCHEMA = "symbol string, note string, volume int, remark string"


@contextmanager
def splits_of(spark, size):
    names = {"spark.sql.files.maxPartitionBytes": str(size), "spark.sql.files.openCostInBytes": "1"}
    before = {n: spark.conf.get(n) for n in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def whole(spark, path):
    return sorted(map(repr, spark.read.schema(SCHEMA).options(**CSV_READ_OPTIONS, multiLine=True).csv(path).collect()))


def notes(rng):
    """Made-up values full of the signs that matter to the format."""
    return rng.choice([None, "", "plain", "".join(rng.choices(['"', "\\", ",", "\n", "x", " ", "é", "\n\n"], k=rng.randint(1, 30)))])


@pytest.mark.parametrize("size", [60, 333, 5_000])
def test_rows_match_those_of_one_task(spark, scratch, size):
    rng = random.Random(size)
    rows = [(f"S{i}", notes(rng), i, notes(rng)) for i in range(1500)] + [("BIG", "line\n" * 2_000, 1, 'a "quoted" end')]
    path = f"{scratch}/notes"
    write_csv(spark.createDataFrame(rows, SCHEMA).coalesce(2), path)
    with splits_of(spark, size):
        assert long_csv.has_long_files(spark, path) and long_csv.has_broken_lines(spark, path)
        found = scan_csv(spark, path, spark.createDataFrame([], SCHEMA).schema)
        assert found.rdd.getNumPartitions() > 8
        assert sorted(map(repr, found.collect())) == whole(spark, path)


@pytest.mark.parametrize("text", [
    'a,b"c,1,x\nd,"two\nlines",2,"y"\n"e" f,"g"h,3,"i\nj"\n',
    's,n,1,r\r\n"a","b\r\nc",2,"d"\r\n',
    's,n,1,r\n"never closed,1,2\nmore\nand more',
    's,n,1,r\n\n\n"a\n\n\nb",,,\n',
    '"a\n","b\\\\",1,"\\"\n"\n' * 30,
], ids=["stray quotes", "carriage returns", "open end", "empty lines", "quotes at line starts"])
def test_irregular_files(spark, scratch, text):
    path = f"{scratch}/odd.csv"
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write("symbol,note,volume,remark" + ("\r\n" if "\r\n" in text else "\n") + text)
    with splits_of(spark, 7):
        found = long_csv.read_in_splits(spark, path, spark.createDataFrame([], SCHEMA).schema, CSV_READ_OPTIONS).drop("file")
        assert sorted(map(repr, found.collect())) == whole(spark, path)


def test_a_large_file_without_line_breaks_in_values_is_read_by_many_tasks(spark, scratch):
    path = f"{scratch}/plain"
    write_csv(spark.range(3000).selectExpr("id", "'a, b' AS note").coalesce(1), path)
    with splits_of(spark, 1000):
        found = scan_csv(spark, path, file="origin")
        assert found.rdd.getNumPartitions() > 8 and found.dtypes[0] == ("id", "int")
        assert found.where("note = 'a, b' AND origin LIKE '%/plain/part-%'").count() == 3000
