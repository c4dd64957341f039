"""Helpers for joins on similarity: groups of rows compared in bounded blocks, and connected components.

A group of any size is compared without listing its pairs: rows of a large group
are dealt into blocks, and every two blocks meet in one task. Tasks report
totals and, for each row, one link towards a local root, so their output grows
with the rows and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.common import saved

GROUP = ["key", "left", "right"]


def in_blocks(rows: DataFrame, block_rows: int, row_id: str = "id") -> DataFrame:
    """Add ``block``, ``left`` and ``right`` to rows with a ``key``, sorted so that each group's rows follow one another.

    Groups of up to ``block_rows`` rows are one block. In a larger one, a row joins every pair of blocks
    that its own is part of.
    """
    large = (rows.groupBy("key").count().where(F.col("count") > block_rows)
             .select("key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    dealt = (rows.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
            .drop("blocks", "other").repartition(*GROUP).sortWithinPartitions(*GROUP, "block"))


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str] = GROUP, rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Collect sorted batches into tables of whole groups, each with the bounds of its groups."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows - 1, bool)
        for name in columns:
            values = table.column(name).to_numpy()
            change |= values[1:] != values[:-1]
        return np.r_[0, np.flatnonzero(change) + 1, table.num_rows]

    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            bounds = cut(table)
            if len(bounds) > 2:
                yield table.slice(0, bounds[-2]), bounds[:-1]
                held = table.slice(bounds[-2]).to_batches()
                count = sum(b.num_rows for b in held)
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, cut(table)


def pairs(table: pa.Table, bounds: np.ndarray, most: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows to compare, about ``most`` at a time: within a block, or between a group's two blocks."""
    n = table.num_rows
    left, right, block = (table.column(c).to_numpy() for c in ("left", "right", "block"))
    end = np.repeat(bounds[1:], np.diff(bounds))
    start = np.arange(1, n + 1)
    across = left != right
    if across.any():
        # Rows of the left block come first in their group; they meet those of the right one.
        firsts = np.add.reduceat((block == left).astype(np.int64), bounds[:-1]) + bounds[:-1]
        start = np.where(across, np.where(block == left, np.repeat(firsts, np.diff(bounds)), end), start)
    count = end - start
    part = np.cumsum(count) // most
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, n]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        total = count[a:b].sum()
        if total:
            i = np.repeat(np.arange(a, b), count[a:b])
            yield i, start[i] + np.arange(total) - np.repeat(np.cumsum(count[a:b]) - count[a:b], count[a:b])


def merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the trees in ``root`` that hold the linked rows ``i`` and ``j``."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def links_to_roots(ids: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row that is linked to another, its id and that of its local root."""
    linked = np.flatnonzero(root != np.arange(len(root)))
    return ids[linked], ids[root[linked]]


def exact_links(members: DataFrame, block_rows: int, alike: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Compare all rows (id, copies, key, ...) of each key; ``alike`` says for a table's rows which are linked.

    Returns rows (id, links, root), one for each time a row was compared: ``links`` are the copies behind the
    rows it is linked to, ``root`` is a row of its local tree.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, rows=500):
            ids, copies = rows.column("id").to_numpy(), rows.column("copies").to_numpy()
            left, right, block = (rows.column(c).to_numpy() for c in ("left", "right", "block"))
            links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                linked = alike(rows.slice(a, b - a))
                np.fill_diagonal(linked, False)
                if left[a] != right[a]:
                    linked &= block[a:b, None] != block[None, a:b]
                links[a:b] = linked @ copies[a:b]
                i, j = np.nonzero(np.triu(linked))
                merge(root, i + a, j + a)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(ids[root])], ["id", "links", "root"])

    return in_blocks(members, block_rows).mapInArrow(compare, "id long, links long, root long")


def linked_classes(copies: DataFrame, links: DataFrame) -> DataFrame:
    """From classes of copies (first, copies, ...) and their exact links: each class's ``component`` and ``n_links``."""
    joined = components(links.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (copies.join(links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
            .join(joined.withColumnRenamed("id", "first"), "first", "left")
            .withColumns({"component": F.coalesce("component", "first"),
                          "n_links": F.coalesce("links", F.lit(0)) + F.col("copies") - 1}).drop("links"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of all that ``links`` (a, b) connect.

    Each round, every node moves to its neighbour that comes first in an order new to the round, and links move
    along. The nodes shrink by a constant factor on average, however long the chains.
    """
    links = saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    moved, turn = [], 0
    while not links.isEmpty():
        turn += 1
        rank = lambda c, turn=turn: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("to"))
        both = links.select(F.col("a").alias("id"), rank("b").alias("next")).unionByName(links.select(F.col("b").alias("id"), rank("a").alias("next")))
        step = saved(both.groupBy("id").agg(F.min("next").alias("next"))
                     .select("id", F.least("next", rank("id")).getField("to").alias("to")), "component-step")
        moved.append(step)
        links = (links.join(step.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
                 .join(step.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
                 .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        links = saved(links, "links")
    if not moved:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = moved[0]
    for step in moved[1:]:
        found = found.join(step.select(F.col("id").alias("to"), F.col("to").alias("then")), "to", "left").select("id", F.coalesce("then", "to").alias("to"))
    found = saved(found, "components")
    least = found.groupBy("to").agg(F.min("id").alias("component"))
    return found.join(least, "to").select("id", "component")
