"""Reading large CSV files in many tasks although quoted values may hold line breaks.

A task that starts in the middle of a file cannot tell whether it stands within quotes.
So a first pass finds, for each split, in which state it ends for either state it may
begin in. Following the splits of a file in order then gives every split its true state.
In the second pass each task joins lines within quotes to whole rows; the few rows that
cross the edge of a split are put together from their parts.

Files without a quoted line break need none of this: Spark's own reader splits them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow.session import stored_bytes

#: The rest of a quoted value up to its closing quote, and an unclosed one up to the end of the line.
CLOSED, UNCLOSED = r'[^"\\]*+(?:\\.[^"\\]*+)*+"', r'[^"\\]*+(?:\\.?[^"\\]*+)*+\z'
#: From the start of a value: the line ends within quotes.
OPENS = rf'(?:(?:"{CLOSED}[^,]*+|(?!")[^,]*+),)*+"{UNCLOSED}'
PART = "file string, start long, owner long, value string"


def marked_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of each split (``file``, ``start``), and whether each ends within quotes if it
    begins outside (``opens``) or inside (``stays``)."""
    line = F.col("value")
    quotes = F.contains(line, F.lit('"'))
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
                    (quotes & line.rlike(f"(?s)^{OPENS}")).alias("opens"),
                    (~quotes | line.rlike(f"(?s)^(?:{UNCLOSED}|{CLOSED}[^,]*+,{OPENS})")).alias("stays")))


def split_states(lines: DataFrame) -> DataFrame:
    """For each split, whether it begins (``inside``) and ends (``open``) within quotes, and the split in which
    the row began that is open at its start (``owner``).

    Only lines that change the state are gathered, within their split; a file has one row per split.
    """
    changes = F.when(F.col("opens") | ~F.col("stays"), F.struct("id", "opens", "stays"))
    begin = F.struct(F.lit(False).alias("opens"), F.lit(True).alias("stays"), F.lit(False).alias("ends"))

    def follow(state: Column, line: Column) -> Column:
        after = lambda inside: F.when(inside, line.stays).otherwise(line.opens)
        return F.struct(after(state.opens).alias("opens"), after(state.stays).alias("stays"), (state.ends | ~after(state.stays)).alias("ends"))

    splits = (lines.withColumn("id", F.monotonically_increasing_id()).groupBy("file", "start").agg(F.array_sort(F.collect_list(changes)).alias("changes"))
              .select("file", "start", F.aggregate("changes", begin, follow).alias("whole")).select("file", "start", "whole.*"))

    def in_order(file: pd.DataFrame) -> pd.DataFrame:
        file, inside, owner, found = file.sort_values("start"), False, -1, []
        for s in file.itertuples():
            after = s.stays if inside else s.opens
            found.append((s.file, s.start, inside, after, owner if inside else -1))
            owner = s.start if after and (not inside or s.ends) else owner
            inside = after
        return pd.DataFrame(found, columns=["file", "start", "inside", "open", "owner"])

    return splits.groupBy("file").applyInPandas(in_order, "file string, start long, inside boolean, open boolean, owner long")


def whole_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each split to rows, without the header. Parts of a row that crosses splits name its ``owner``."""
    split, inside, owner, held = None, False, None, []

    def written(rows: list[tuple[str, int, int | None, str]]) -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["file", "start", "owner", "value"])

    for batch in batches:
        file, start, begun, first, value, opens, stays = (batch.column(c).to_pylist() for c in
                                                          ("file", "start", "inside", "owner", "value", "opens", "stays"))
        rows = []
        for i, line in enumerate(value):
            if (file[i], start[i]) != split:
                if held:
                    rows.append((*split, split[1] if owner is None else owner, "\n".join(held)))
                split, inside, held = (file[i], start[i]), begun[i], []
                owner = first[i] if inside else None
                header = start[i] == 0
            held.append(line)
            inside = stays[i] if inside else opens[i]
            if not inside:
                if not header:
                    rows.append((*split, owner, "\n".join(held)))
                owner, held, header = None, [], False
        if rows:
            yield written(rows)
    if held:
        yield written([(*split, split[1] if owner is None else owner, "\n".join(held))])


def has_long_files(spark: SparkSession, path: str) -> bool:
    """Whether any file is larger than a split; only names and lengths are read."""
    most = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    return stored_bytes(spark, path) > most and not spark.read.format("binaryFile").load(path).where(F.col("length") > most).isEmpty()


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether any quoted value holds a line break."""
    return not marked_lines(spark, path).where("opens").isEmpty()


def read_in_splits(spark: SparkSession, path: str, schema: StructType, options: dict[str, str]) -> DataFrame:
    """The rows of headed CSV files, and the ``file`` of each as last column, read in splits."""
    lines = marked_lines(spark, path)
    states = spark.createDataFrame(split_states(lines).toArrow())  # one row per split
    changed = F.raise_error(F.lit("the files were split differently when their quotes were counted")).cast("boolean")
    known = lines.join(F.broadcast(states), ["file", "start"], "left").withColumn("inside", F.coalesce("inside", changed))
    rows = known.mapInArrow(whole_rows, PART).where("owner IS NULL")
    crossing = (known.where("inside OR open").mapInArrow(whole_rows, PART).where("owner IS NOT NULL")
                .groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("parts"))
                .select("file", F.array_join("parts.value", "\n").alias("value")))
    # Where lines end with a carriage return as well, Spark's own reader gives those within values as plain line breaks.
    plain = F.when(F.endswith("value", F.lit("\r")), F.replace(F.rtrim("value", F.lit("\r")), F.lit("\r\n"), F.lit("\n"))).otherwise(F.col("value"))
    return (rows.select("file", "value").unionByName(crossing).select("file", plain.alias("value"))
            .where("value != ''").select("file", F.from_csv("value", schema.simpleString(), options).alias("row")).select("row.*", "file"))
