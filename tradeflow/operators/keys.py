"""Surrogate and row keys that stay correct at any scale.

Neither helper sorts the whole input in one task or collects it to the driver.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.session import ensure_checkpoint_dir
from tradeflow.sources.tables import with_source_position

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits

# Layout of a lineage key: 4 bits of source tag, 23 bits of file number, 36 bits of row index.
TAG_SHIFT = 59
FILE_SHIFT = 36
MAX_FILES = 1 << (TAG_SHIFT - FILE_SHIFT)


def sequential_ids(df: DataFrame, order_by: Sequence[str | Column], id_col: str,
                   start: int = 1, id_type: str = "bigint") -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order (which should be unique).

    The rows are range-partitioned and sorted within partitions. Each row's
    partition and position are recorded and frozen with a reliable checkpoint,
    so the partition counts and the numbering see the same partitions even if
    an executor is lost. Offsets come from a running sum over the per-partition
    counts, a table with one row per partition. No step puts all rows in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)))
    frozen = ranged.checkpoint(eager=True)
    sizes = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = frozen.join(F.broadcast(offsets), "_part")
    ident = (F.lit(start) + F.col("_offset") + F.col("_pos")).cast(id_type)
    return numbered.withColumn(id_col, ident).drop("_part", "_pos", "_offset")


def metadata_path(uri: str) -> str:
    """A file's path as the scan's metadata column writes it, from the URI that the file list holds."""
    return re.sub(r"^([\w+.-]+):///", r"\1:/", uri)


def path_hash(path: str) -> int:
    """The first 60 bits of the path's SHA-256."""
    return int(hashlib.sha256(path.encode()).hexdigest()[:15], 16)


def lineage_ids(df: DataFrame, id_col: str, tag: int, file_col: str = "source_file",
                row_col: str = "source_row", files_of: DataFrame | None = None) -> DataFrame:
    """A unique, repeatable BIGINT per row from where it sits in its source file.

    ``df`` carries the row's file path and row index (see
    ``sources.tables.with_source_position``). Files are numbered in path order;
    the key packs ``tag``, the file number and the row index, so two sources
    with different tags never collide. The file list is the one that the scan
    has already made, so no job runs for it. Rows find their file's number by a
    64-bit hash of its path; Spark chooses the join by the size of that list, 12
    bytes a file. Pass the unfiltered scan as ``files_of`` when ``df`` is
    filtered, so file numbers (and so keys) do not depend on the filter.
    """
    if not 0 < tag < 16:
        raise ValueError("tag must be between 1 and 15")
    source = files_of if files_of is not None else df
    paths = sorted(metadata_path(uri) for uri in source.inputFiles())
    if len(paths) >= MAX_FILES:
        raise ValueError(f"{len(paths)} source files exceed the {MAX_FILES} a lineage key can number")
    numbers = {path_hash(path): i for i, path in enumerate(paths)}
    if len(numbers) < len(paths):
        raise ValueError("two source files share a path hash; rename one of them")
    files = df.sparkSession.createDataFrame(
        pa.table({"_file": pa.array(numbers.keys(), pa.int64()), "_file_no": pa.array(numbers.values(), pa.int32())}))
    number = F.coalesce("_file_no", F.raise_error(F.concat(F.lit("not among the scan's files: "), F.col(file_col))).cast("int"))
    key = F.lit(tag << TAG_SHIFT) + number * F.lit(1 << FILE_SHIFT) + F.col(row_col)
    hashed = F.conv(F.substring(F.sha2(F.col(file_col), 256), 1, 15), 16, 10).cast("bigint")
    return (df.withColumn("_file", hashed).join(files, "_file", "left")
            .withColumn(id_col, key.cast("bigint")).select(*df.columns, id_col))


def assign_trade_ids(scan: DataFrame, tag: int, where=None, id_col: str = "row_id") -> DataFrame:
    """Give every trade of a Parquet scan a unique, repeatable key (see :func:`lineage_ids`).

    ``scan`` is the raw scan; ``where`` optionally filters it (the filter still
    reaches the scan, and keys stay those of the unfiltered table).
    """
    positioned = with_source_position(scan)
    rows = positioned.where(where) if where is not None else positioned
    return lineage_ids(rows, id_col, tag, files_of=positioned)
