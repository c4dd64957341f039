"""Exact top-k search by inner product over whole-number vectors, as a Voronoi join.

Rows belong to the cell of their nearest pivot, and cells that lie near each other form
groups that fit in a task. A cell's summary, its number of rows with the nearest and the
furthest distances to its pivot, bounds every score a query can reach there, from above
and from below. From the lower bounds follows a score that a query's k best surely
reach; only cells whose upper bound comes up to it can hold one of them. Queries are
grouped by the same pivots. A group of data meets only the groups of queries that need
it, each query is compared with the cells it or its neighbours need, and answers merge.

The number of pivots grows with the square root of the rows, so cells of clustered
vectors stay narrow. Vectors without clusters cannot be told apart by any bound; then
every query meets every row, in bounded parts.

Defined cases: vectors that are null or hold null or non-finite components take no part;
a vector is no answer to its own query; equal scores rank by smaller id; with fewer
candidates than k, all are returned; vectors of different lengths are not compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.common import finite, saved, table, vectors

#: Pivots for each unit of the square root of the number of rows.
PIVOTS = 8
#: Components that all pivots, the data of a task and its queries hold at most, about.
PIVOT_VALUES, DATA_VALUES, QUERY_VALUES = 1 << 23, 1_280_000, 640_000
#: Neighbouring queries that are compared together.
TOGETHER = 16


def whole_numbers(column: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    return np.floor(scale * vectors(column))


def neighbours_together(points: np.ndarray) -> np.ndarray:
    """An order of the points in which near ones mostly stand near: halves along the longest extent, halved again."""
    order, parts = np.arange(len(points)), [(0, len(points))]
    while parts:
        start, end = parts.pop()
        if end - start > 2:
            some = points[order[start:end]]
            one = some[((some - some.mean(axis=0)) ** 2).sum(axis=1).argmax()]
            other = some[((some - one) ** 2).sum(axis=1).argmax()]
            order[start:end] = order[start:end][np.argsort(some @ (other - one), kind="stable")]
            middle = (start + end) // 2
            parts += [(start, middle), (middle, end)]
    return order


@dataclass(frozen=True)
class Cells:
    """Pivots with the summaries of their cells: rows, some of the nearest distances (in order) and the furthest one."""

    pivots: np.ndarray
    rows: np.ndarray
    nearest: np.ndarray
    furthest: np.ndarray

    def above(self, query: np.ndarray, cells: slice = slice(None)) -> np.ndarray:
        """A score that no row of each cell exceeds, for each query."""
        length, reach = np.linalg.norm(query, axis=1)[:, None], self.furthest[cells]
        pivots = self.pivots[cells]
        # Distances are rounded, by far less than this part of the numbers they come from.
        slack = 1e-6 * (1 + np.linalg.norm(pivots, axis=1) + reach)
        return np.where(self.rows[cells] > 0, query @ pivots.T + length * (reach + slack), -np.inf)

    def sure(self, query: np.ndarray) -> np.ndarray:
        """A score that as many rows as ``nearest`` has columns reach, for each query."""
        length, most = np.linalg.norm(query, axis=1), self.nearest.shape[1]
        slack = 1e-6 * (1 + np.linalg.norm(self.pivots, axis=1))
        near = np.where(np.isfinite(self.nearest), self.nearest + slack[:, None], -1)
        centre = query @ self.pivots.T
        low = np.where(near[:, 0] >= 0, centre - length[:, None] * near[:, 0], -np.inf)
        # The best rows lie in the cells whose nearest rows are best.
        best = np.argpartition(-low, most - 1, axis=1)[:, :most] if low.shape[1] > most else np.tile(np.arange(low.shape[1]), (len(low), 1))
        every = np.where(near[best] >= 0, np.take_along_axis(centre, best, 1)[:, :, None] - length[:, None, None] * near[best], -np.inf)
        return np.partition(every.reshape(len(query), -1), -most, axis=1)[:, -most]


def cells_of(data: DataFrame, k: int, scale: int) -> tuple[DataFrame, Cells]:
    """The rows (id, vector) with their ``cell``, and the cells. Vectors have one length."""
    most = min(PIVOTS * math.isqrt(data.count()) + 1, max(1, PIVOT_VALUES // len(data.first()["vector"])))
    some = data.orderBy(F.xxhash64("id"), "id").limit(most).toArrow().column("vector")
    pivots = np.unique(whole_numbers(some, scale), axis=0)
    pivots = pivots[neighbours_together(pivots)]
    squares = (pivots**2).sum(axis=1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                points = whole_numbers(part.column("vector"), scale)
                cell = (squares - 2 * points @ pivots.T).argmin(axis=1)
                away = np.linalg.norm(points - pivots[cell], axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell), pa.array(away)], ["id", "vector", "cell", "away"])

    placed = saved(data.mapInArrow(place, "id long, vector array<float>, cell long, away double"), "cells")
    # The nearest row of each of k + 1 shares of a cell: one of them may be the query itself.
    share = F.pmod(F.xxhash64("id"), F.lit(k + 1))
    found = placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("away").alias("furthest"),
                                       *[F.min(F.when(share == i, F.col("away"))).alias(f"near_{i}") for i in range(k + 1)]).toArrow()
    cell = found.column("cell").to_numpy()
    count, furthest, nearest = np.zeros(len(pivots), np.int64), np.zeros(len(pivots)), np.full((len(pivots), k + 1), np.inf)
    count[cell], furthest[cell] = found.column("rows").to_numpy(), found.column("furthest").to_numpy()
    for i in range(k + 1):
        nearest[cell, i] = found.column(f"near_{i}").fill_null(np.inf).to_numpy()
    return placed.drop("away"), Cells(pivots, count, np.sort(nearest, axis=1), furthest)


def groups_of(rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Join neighbouring cells to groups of about ``most`` rows: each cell's group, and the parts a larger cell is cut into."""
    return np.unique((np.cumsum(rows) - rows) // most, return_inverse=True)[1].astype(np.int64), np.maximum(1, -(-rows // most))


def search_length(data: DataFrame, query: DataFrame, k: int, scale: int) -> DataFrame:
    """The search among vectors of one length; ``data`` and ``query`` hold id and vector."""
    spark = data.sparkSession
    placed, cells = cells_of(data, k, scale)
    width = cells.pivots.shape[1]
    # Small tables are dealt into 64 groups all the same, so that many tasks share the work.
    group, parts = groups_of(cells.rows, max(1, min(DATA_VALUES // width, -(-int(cells.rows.sum()) // 64))))
    starts = np.r_[0, np.flatnonzero(np.diff(group)) + 1]
    group_parts = np.maximum.reduceat(parts, starts)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                points = whole_numbers(some.column("vector"), scale)
                sure = cells.sure(points)
                row, to = np.nonzero(np.maximum.reduceat(cells.above(points), starts, axis=1) >= sure[:, None])
                near = ((cells.pivots**2).sum(axis=1) - 2 * points @ cells.pivots.T).argmin(axis=1)
                times = group_parts[to]
                part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row, to = np.repeat(row, times), np.repeat(to, times)
                yield pa.RecordBatch.from_arrays([*some.take(pa.array(row)).columns, *map(pa.array, (near[row], sure[row], to, part))],
                                                 ["id", "vector", "near", "sure", "group", "part"])

    routed = saved(query.mapInArrow(route, "id long, vector array<float>, near long, sure double, group long, part long"), "routed-queries")
    # Queries of neighbouring cells take turns together at a group of data.
    asking = routed.dropDuplicates(["id"]).groupBy("near").count().toArrow()
    asked = np.zeros(len(cells.rows), np.int64)
    asked[asking.column("near").to_numpy()] = asking.column("count").to_numpy()
    turn, turns = groups_of(asked, max(1, QUERY_VALUES // width))
    layout = F.broadcast(spark.createDataFrame(pa.table({"cell": np.arange(len(group)), "group": group, "parts": parts, "turn": turn, "turns": turns})))
    piece = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    keys = ["group", "part", "turn", "turn_part"]
    asks = routed.join(layout.select(F.col("cell").alias("near"), "turn", "turns"), "near").withColumn("turn_part", piece("turns")).drop("turns")
    holds = (placed.join(layout.select("cell", "group", "parts"), "cell").withColumn("part", piece("parts")).drop("parts")
             .join(asks.select(*keys).distinct(), ["group", "part"]))
    holds = holds.toDF(*holds.columns)

    def answer(ask: pa.Table, have: pa.Table) -> pa.Table:
        out = {"query_id": [np.zeros(0, np.int64)], "vec_id": [np.zeros(0, np.int64)], "score": [np.zeros(0, np.int64)]}
        if ask.num_rows and have.num_rows:
            ask, have = ask.sort_by("near"), have.sort_by("id")
            q, x = whole_numbers(ask.column("vector"), scale), whole_numbers(have.column("vector"), scale)
            cell, sure = have.column("cell").to_numpy(), ask.column("sure").to_numpy()
            first = int(cell.min())
            needed = [(cells.above(q[at:at + TOGETHER], slice(first, int(cell.max()) + 1)) >= sure[at:at + TOGETHER, None]).any(axis=0)
                      for at in range(0, len(q), TOGETHER)]
            if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * q.shape[1] * (len(x) + 1) >= 2**53:
                q, x = q.astype(np.int64), x.astype(np.int64)
            ids, asks = have.column("id").to_numpy(), ask.column("id").to_numpy()
            for at, need in zip(range(0, len(q), TOGETHER), needed, strict=True):
                near = np.flatnonzero(need[cell - first])
                if not len(near):
                    continue
                score = q[at:at + TOGETHER] @ (x if len(near) == len(x) else x[near]).T
                # Rows stand by id, so a small step down for each keeps ties in order.
                rank = score * len(near) - np.arange(len(near))
                rank[asks[at:at + TOGETHER, None] == ids[near]] = -np.iinfo(np.int64).max if rank.dtype == np.int64 else -np.inf
                best = np.argpartition(-rank, k - 1, axis=1)[:, :k] if len(near) > k else np.tile(np.arange(len(near)), (len(rank), 1))
                row, col = np.repeat(np.arange(len(rank)), best.shape[1]), best.ravel()
                other = asks[at + row] != ids[near[col]]
                out["query_id"].append(asks[at + row[other]])
                out["vec_id"].append(ids[near[col[other]]])
                out["score"].append(score[row[other], col[other]].astype(np.int64))
        return pa.table({n: np.concatenate(v) for n, v in out.items()})

    return (asks.groupBy(*keys).cogroup(holds.groupBy(*keys))
            .applyInArrow(answer, "query_id long, vec_id long, score long"))


def top_k(data: DataFrame, query: DataFrame, k: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best rows of ``data`` for each row of ``query``: query_id, rank, vec_id and score.

    A component x counts as the whole number ``floor(scale * x)``.
    """
    clean = lambda df: df.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<float>").alias("vector")).where(finite("vector"))
    data, query = clean(data), clean(query)
    lengths = [r[0] for r in query.select(F.size("vector")).intersect(data.select(F.size("vector"))).collect() if r[0] > 0]
    found = data.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    for d in sorted(lengths):
        found = found.unionByName(search_length(data.where(F.size("vector") == d), query.where(F.size("vector") == d), k, scale))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The five best answers to every 50th embedding among all others."""
    data = table(spark, root, "embeddings")
    return top_k(data, data.where(F.col("vec_id") % 50 == 0))
