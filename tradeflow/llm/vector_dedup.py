"""Near duplicates among embeddings: all pairs of vectors whose cosine is at least 0.95.

Vectors are projected on random lines. Near vectors lie near each other on every line,
so each vector has a window around itself on each line, and a pair's count of windows
that hold the other tells near from far. To meet at all, both must fall into the same
ranges of some lines; several such sets of ranges, each on random lines of its own, give
every near pair its chance. The width of windows and ranges, the least count and the number of sets
follow from the cosine and the recall asked for, under the normal distribution that
projections of a near pair's difference have. The lines stand at right angles, so the
distances on them also add up to the pair's distance, or to a share of it that is known
well enough: a pair that is only almost near fails there. Pairs that pass hang together
in candidate groups, and the exact cosine decides within each.

Defined cases: vectors that are null, zero or hold null or non-finite components are
linked with nothing; vectors of different lengths are not compared; equal vectors are
one class, so many copies cost no pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import finite, mixed, saved, table, text_bytes, vectors
from tradeflow.llm.groups import components, exact_links, in_blocks, linked_classes, links_to_roots, merge, pairs, whole_groups

#: Lines whose windows are counted; vectors with no more components are held whole by them.
LINES = 64
#: Widths in standard deviations of a near pair's distance on a line.
WINDOW, RANGE = 2.0, 5.0
#: Vectors that should share a set of ranges by chance.
CROWD = 40
BLOCK = 2_000
#: Steps, in which places on a line are written, to that standard deviation.
STEPS = 7


def least_count(lines: int, recall: float) -> int:
    """The largest count of windows that a pair at the threshold reaches with the given chance."""
    inside = 2 * NormalDist().cdf(WINDOW) - 1
    missed = 0.0
    for count in range(lines + 1):
        missed += math.comb(lines, count) * inside**count * (1 - inside) ** (lines - count)
        if missed > 1 - recall:
            return count
    return lines


def most_apart(size: int, missed: float) -> float:
    """The sum of squared steps over all lines that a pair at the threshold exceeds with the given chance.

    Vectors have ``size`` components. The sum follows a chi-square distribution, narrower the more of them the lines hold.
    """
    lines = min(size, LINES)
    rounding = 2 / (3 * STEPS**2 * lines)
    spread = (2 * (size - lines) / (lines * (size + 2)) + rounding) / 9
    return lines * (STEPS**2 * (1 - spread + NormalDist().inv_cdf(1 - missed) * math.sqrt(spread)) ** 3 + 1 / 6)


def range_sets(rows: int, lines: int, recall: float) -> tuple[int, int]:
    """How many lines make a set of ranges for so many vectors, and how many sets meet the recall."""
    own = max(1, min(lines, round(math.log(max(rows / CROWD, 1)) / 0.7)))
    together = (1 - math.sqrt(2 / math.pi) / RANGE) ** own
    return own, math.ceil(math.log(1 - recall) / math.log(1 - together))


def range_keys(matrix: np.ndarray, far: float, own: int, sets: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """For each set of ranges, a key of the ranges that every row falls into.

    Each set has new lines: on shared ones, a pair that lies far apart on some would fail in many sets together.
    """
    d = matrix.shape[1]
    for nth in range(sets):
        spots = matrix @ (rng.standard_normal((d, own)) / math.sqrt(d))
        cell = np.floor(spots / (RANGE * far) + rng.random(own)).astype(np.int64).view(np.uint64)
        key = np.full(len(matrix), nth * 1_000_003 + d, np.uint64)
        for column in cell.T:
            key = mixed(key * np.uint64(31) + column)
        yield key.view(np.int64)


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, also where squares would overflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def candidate_groups(classes: DataFrame, cosine: float, recall: float) -> DataFrame:
    """``id`` and ``component`` of the vectors (id, vector) that hang together by pairs which seem near."""
    # Of the pairs that may be missed, a tenth each is left to the count of windows and to the distance.
    missed = (1 - recall) / 10
    own, sets = range_sets(classes.count(), LINES, recall + 2 * missed)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("vector").value_lengths().to_numpy()
            for d in np.unique(size):
                part = batch.filter(pa.array(size == d))
                rng = np.random.default_rng(int(d))
                lines = np.linalg.qr(rng.standard_normal((d, d)))[0][:, :LINES]
                far = math.sqrt((2 - 2 * cosine) / d)
                matrix = unit(vectors(part.column("vector")))
                # Steps count modulo 256, which leaves small differences as they are.
                codes = np.zeros((len(matrix), LINES), np.int8)
                codes[:, :lines.shape[1]] = np.round(matrix @ lines * (STEPS / far)).astype(np.int64).astype(np.int8)
                data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(LINES), len(codes), [None, pa.py_buffer(codes.tobytes())]).cast(pa.binary())
                for key in range_keys(matrix, far, own, sets, rng):
                    yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(key), pa.array(size[size == d]), data], ["id", "key", "size", "codes"])

    least = least_count(LINES, 1 - missed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches):
            codes = np.frombuffer(text_bytes(rows.column("codes").combine_chunks())[0], np.int8).reshape(-1, LINES)
            sizes, size = np.unique(rows.column("size").to_numpy(), return_inverse=True)
            most = np.array([most_apart(int(d), missed) for d in sizes])[size]
            root = np.arange(rows.num_rows)
            for i, j in pairs(rows, bounds, 1 << 17):
                apart = codes[i] - codes[j]
                near = np.flatnonzero(((apart <= WINDOW * STEPS) & (apart >= -WINDOW * STEPS)).sum(axis=1) >= least)
                apart = apart[near].astype(np.float32)
                near = near[np.einsum("ij,ij->i", apart, apart) <= most[i[near]]]
                merge(root, i[near], j[near])
            a, b = links_to_roots(rows.column("id").to_numpy(), root)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    spots = saved(classes.select("id", "vector").mapInArrow(project, "id long, key long, size int, codes binary"), "projections")
    return components(in_blocks(spots, BLOCK).mapInArrow(count, "a long, b long"))


def near_classes(data: DataFrame, cosine: float = 0.95, recall: float = 0.99, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and whether it is ``kept`` as its component's first."""
    data = data.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    usable = data.where(finite("vector")).where(F.exists("vector", lambda x: x != 0)) \
        .select("id", "vector", F.xxhash64("vector").alias("key_a"), F.xxhash64(F.lit(1), "vector").alias("key_b"))
    same = saved(usable.groupBy("key_a", "key_b").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vector-copies")
    firsts = same.select(F.col("first").alias("id"), "copies")
    classes = saved(usable.select("id", "vector").join(firsts, "id").dropDuplicates(["id"]), "vector-classes")
    groups = candidate_groups(classes, cosine, recall)
    members = groups.withColumnRenamed("component", "key").join(classes, "id")

    def alike(rows: pa.Table) -> np.ndarray:
        matrix = unit(vectors(rows.column("vector")))
        return matrix @ matrix.T >= cosine

    found = linked_classes(same, saved(exact_links(members, BLOCK, alike), "vector-links"))
    member = usable.select("id", "key_a", "key_b").join(found, ["key_a", "key_b"]).select("id", "component", "n_links").dropDuplicates(["id"])
    component = F.coalesce("component", "id")
    return (data.select("id").join(member, "id", "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))


def run_vector_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's links, its component and whether it is the one to keep."""
    return near_classes(table(spark, root, "embeddings"))
