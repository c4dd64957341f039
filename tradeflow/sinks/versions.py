"""A store of tables whose changes take effect in one step.

A store keeps lists of folders. One list names the folders of all its tables as they stand
after a write: a table is one folder, or one for each value of the column that parts it. A
write puts new folders beside the old ones, then a new list, and last an empty file with the
list's number. Only this file brings the list into force. So a run that stops at any moment
leaves all tables as they were, several tables change together, and readers never meet a
table halfway. Folders no longer listed stay until someone removes them.

Two writers at a time cannot both succeed: the second finds its number taken and fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow.session import create_file, file_names, written
from tradeflow.sinks.files import write_partitioned

LISTED = "name string, part string, folder string"


def listed_folders(spark: SparkSession, store: str) -> dict[tuple[str, str], str]:
    """The folder of each table and part in force."""
    numbers = [int(n) for n in file_names(spark, f"{store}/versions")]
    if not numbers:
        return {}
    return {(r.name, r.part): r.folder for r in spark.read.schema(LISTED).parquet(f"{store}/lists/{max(numbers)}").collect()}


def part_name(column: str, value) -> str:
    """The name of the part that holds ``value``, as Spark names partition folders (dates and numbers)."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def read_current(spark: SparkSession, store: str, name: str, schema: StructType | str, parts: list[str] | None = None) -> DataFrame:
    """A table of the store as it stands, or only the named ``parts``. Empty if nothing has been written."""
    folders = [f"{store}/{name}/{folder}/{part}" for (table, part), folder in listed_folders(spark, store).items()
               if table == name and (parts is None or part in parts)]
    empty = spark.createDataFrame([], schema)
    if not folders:
        return empty
    return spark.read.schema(empty.schema).option("basePath", f"{store}/{name}").parquet(*folders).select(empty.columns)


def publish(store: str, changes: dict[str, tuple[DataFrame, str | None]], emptied: dict[str, list[str]] | None = None,
            arranged: bool = False) -> None:
    """Write new content for tables and bring all of it into force together.

    ``changes`` gives for each table its rows and the column that parts it: parts with new rows are replaced, others
    stay, and parts in ``emptied`` go unless they have new rows. Without a column, the whole table is replaced.
    ``arranged`` says that the rows of a part already lie together in few tasks.
    """
    spark = next(iter(changes.values()))[0].sparkSession
    folder, found = f"write={uuid.uuid4().hex}", {}
    for name, (rows, column) in changes.items():
        path = f"{store}/{name}/{folder}"
        if column is None:
            rows.write.parquet(path)
            found[name, ""] = folder
        else:
            write_partitioned(rows, path, column, arranged=arranged)
            found |= {(name, part): folder for part in file_names(spark, path) if part.startswith(f"{column}=")}
    gone = {(name, part) for name, parts in (emptied or {}).items() for part in parts}
    kept = {key: old for key, old in listed_folders(spark, store).items() if key not in gone}
    number = max((int(n) for n in file_names(spark, f"{store}/lists")), default=0) + 1
    spark.createDataFrame([(*key, value) for key, value in (kept | found).items()], LISTED).coalesce(1).write.parquet(f"{store}/lists/{number}")
    create_file(spark, f"{store}/versions/{number}")


def merged(old: DataFrame, rows: DataFrame, keys: list[str], column: str, newest: Column | None) -> DataFrame:
    """One row for each part and key of both, as :func:`upsert` chooses it.

    Ranges of part and key bring equal keys together and also suit the write: a task holds few parts, and a part with
    many rows is spread over several tasks. This needs no adaptive execution, which streams with state do without.
    """
    order = F.struct(newest, F.lit(0)) if newest is not None else F.struct(F.lit(0))
    both = rows.withColumn("_rank", F.lit(0)).unionByName(old.withColumn("_rank", F.lit(1)))
    best = F.min_by(F.struct(*rows.columns), F.struct(order, "_rank"))
    grouping = [column, *(k for k in keys if k != column)]
    return (both.repartitionByRange(*grouping).groupBy(*[F.col(k).alias(f"_key_{k}") for k in grouping])
            .agg(best.alias("_row")).select("_row.*"))


def upsert(store: str, name: str, rows: DataFrame, keys: list[str], column: str, newest: Column | None = None) -> list[str]:
    """Put ``rows`` into a table parted by ``column``: a row replaces the one with equal ``keys`` in its part.

    With ``newest``, of rows with equal keys the one with the smallest such value stays, whichever came first. Only
    parts that ``rows`` touch are read and written again. Returns their names; there are as many as distinct values.
    """
    # Finding the parts, choosing the ranges and merging each read the rows.
    with written(rows, "upsert") as rows:
        touched = [part_name(column, r[0]) for r in rows.select(column).distinct().collect()]
        if touched:
            old = read_current(rows.sparkSession, store, name, rows.schema, touched)
            publish(store, {name: (merged(old, rows, keys, column, newest), column)}, arranged=True)
        return touched
