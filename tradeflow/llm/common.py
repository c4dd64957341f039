"""Helpers the operators share: tables by name, saved intermediate results, Arrow text access."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.session import workspace

#: Characters that separate words: space and the controls from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK = re.compile(rb"[ \t-\r]")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps do not recompute it."""
    path = workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def finite(vector: str) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold kept from training: crc32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def sampled(rows: DataFrame, limit: int, label: str | None = None) -> DataFrame:
    """About ``limit`` rows, or all if they are fewer. A hash of the whole row draws them, so copies of a text count apart.

    The column ``label`` is left out of the hash: if it was joined to the others, they are drawn before the join.
    """
    n = rows.count()
    drawn = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns if c != label])
    return rows if n <= limit else rows.where(F.pmod(drawn, F.lit(1 << 62)) < (limit << 62) // n)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part's texts hold about ``max_bytes``; a longer text stands alone.

    Array work on a text takes many times its bytes, so parts bound a task's memory.
    """
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // max_bytes
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, batch.num_rows]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(start, end - start)


def word_blocks(text: bytes, most: int = 1 << 20) -> Iterator[bytes]:
    """A text in parts of about ``most`` bytes, cut before blanks, so that lists of its words stay short."""
    start = 0
    while start < len(text):
        cut = BLANK.search(text, start + most)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (with the end appended)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if column.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
