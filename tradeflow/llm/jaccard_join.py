"""Similarity join of texts: every pair of documents whose word five-grams agree to 0.8 or more.

Texts with the same words are one class; only one of each class is compared. Each
class has a set of hashed word n-grams and a sketch of 64 minimum hashes. The
chosen-path method finds candidates: a node of a path picks some sketch positions at
random, and classes that agree there go on together. The first nodes follow at once, so texts
that share no more than a common passage hardly meet. Groups that are still large split again, small ones are compared by sketch. Independent runs repeat this until a pair at
the threshold is met with the target recall, however often its groups split. Candidates that hang together then meet
with their full n-gram sets, and the exact similarity decides.

Defined cases: words are runs of anything but blanks, in lower case; a text of fewer
words than an n-gram has one n-gram, all its words; texts without words (also null) are
linked with nothing; very long texts count whole; rows that repeat count as copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import mixed, saved, slices, table, text_bytes, whole_text
from tradeflow.llm.groups import components, exact_links, in_blocks, linked_classes, links_to_roots, merge, pairs, whole_groups

SKETCH = 64
#: A group of at most so many classes is compared rather than split again.
SMALL = 3_000
#: Nodes of a path before groups are looked at, and at most.
FIRST, DEEPEST = 3, 6
#: Rows per block in comparisons by sketch, and by full sets.
SKETCH_BLOCK, SET_BLOCK = 4_000, 1_000
STEP = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
_seeds = mixed(np.arange(1, 2 * SKETCH + 1, dtype=np.uint64) * np.uint64(STEP))
FACTORS, SHIFTS = _seeds[:SKETCH] | np.uint64(1), _seeds[SKETCH:]


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(n, base & MASK, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in UTF-8 ``data``, and where each text's words begin (with the end appended)."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    begin = np.zeros(len(data) + 1, bool)
    begin[texts] = True
    word = ~blank
    first, last = word.copy(), word.copy()
    first[1:] &= blank[:-1] | begin[1:-1]
    last[:-1] &= blank[1:] | begin[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    # A polynomial over the bytes of each word, from sums over all bytes.
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(STEP, len(data)), dtype=np.uint64)]
    inverse = powers(pow(STEP, -1, 1 << 64), len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, texts)


def shingles(words: np.ndarray, texts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``n`` words in a row, and where each text's begin (with the end appended)."""
    count = np.diff(texts)
    own = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    ends = np.cumsum(own)
    at = np.repeat(texts[:-1] - ends + own, own) + np.arange(ends[-1] if len(ends) else 0)
    stop = np.repeat(texts[1:], own)
    total = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(powers(0xD6E8FEB86659FD93, n + 1)[1:]):
        inside = at + k < stop
        total[inside] += words[at[inside] + k] * factor
    return mixed(total), np.r_[0, ends]


def sketches(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """For each text with words: two hashes of its words in order, and its minimum hashes."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, at = word_hashes(*text_bytes(part.column("text")))
            full = np.diff(at) > 0
            if not full.any():
                continue
            texts = np.r_[at[:-1][full], at[-1]]
            order = [np.add.reduceat(words * mixed(np.arange(len(words), dtype=np.uint64) - np.repeat(texts[:-1], np.diff(texts)).astype(np.uint64)
                                                   + np.uint64(seed)), texts[:-1]).view(np.int64) for seed in (1, 1 << 40)]
            grams, starts = shingles(words, texts, n)
            least = np.stack([np.minimum.reduceat(grams * f + s, starts[:-1]) >> np.uint64(32) for f, s in zip(FACTORS, SHIFTS, strict=True)], axis=1)
            data = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * SKETCH), len(least), [None, pa.py_buffer(least.astype(np.uint32).tobytes())])
            yield pa.RecordBatch.from_arrays([part.column("id").filter(pa.array(full)), pa.array(order[0]), pa.array(order[1]), data.cast(pa.binary())],
                                             ["id", "key_a", "key_b", "sketch"])


def sketch_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(text_bytes(column)[0], np.uint32).reshape(-1, SKETCH)


def next_paths(batches: Iterator[pa.RecordBatch], threshold: float, runs: range) -> Iterator[pa.RecordBatch]:
    """The children of each path: at ``1 / threshold`` positions on average, the path goes on with the value there.

    Rows without a ``key`` begin one path for each run, which goes on for ``FIRST`` nodes.
    """
    chance = np.uint64(int((1 << 64) / (threshold * SKETCH)))
    steps = (np.arange(SKETCH, dtype=np.uint64) + np.uint64(1)) * np.uint64(STEP)
    for batch in batches:
        for at in range(0, batch.num_rows, 20_000):
            part = batch.slice(at, 20_000)
            sketch = sketch_array(part.column("sketch"))
            begun = "key" in part.schema.names
            for path in [part.column("key").to_numpy().view(np.uint64)] if begun else mixed(np.arange(runs.start + 1, runs.stop + 1, dtype=np.uint64)):
                row, key = np.arange(len(sketch)), np.broadcast_to(path, len(sketch))
                for _ in range(1 if begun else FIRST):
                    here = mixed(key[:, None] + steps)
                    parent, position = np.nonzero(here < chance)
                    row = row[parent]
                    key = mixed(here[parent, position] + sketch[row, position] * np.uint64(0xFF51AFD7ED558CCD))
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(row)), pa.array(key.view(np.int64))], ["id", "key"])


def agreements(threshold: float) -> np.ndarray:
    """The chance of each number of equal sketch positions, for a pair at the threshold."""
    return np.array([math.comb(SKETCH, k) * threshold**k * (1 - threshold) ** (SKETCH - k) for k in range(SKETCH + 1)])


def least_agreement(threshold: float, missed: float) -> int:
    """The largest number of equal sketch positions that a pair at the threshold stays below with at most the chance ``missed``."""
    return int(np.searchsorted(np.cumsum(agreements(threshold)), missed, side="right"))


def runs_for(threshold: float, missed: float, depth: int) -> int:
    """Runs until a pair at the threshold stays together down to ``depth`` in one of them, but for the chance ``missed``.

    Pairs that the comparison by sketch leaves out do not count.
    """
    equal = np.arange(least_agreement(threshold, missed), SKETCH + 1)
    parted = np.zeros(len(equal))
    for _ in range(depth):
        parted = (1 - (1 - parted) / (threshold * SKETCH)) ** equal
    runs = 1
    while agreements(threshold)[equal] @ parted**runs > missed:
        runs += 1
    return runs


def meetings(members: DataFrame, threshold: float, runs: range) -> tuple[DataFrame, DataFrame, int]:
    """Follow ``runs`` over rows (id, sketch) until groups are small.

    Returns the rows (id, key) of the last groups, the members whose first groups split again, and the depth reached.
    """
    front, groups, split = members.select("id", "sketch"), None, None
    for depth in range(FIRST, DEEPEST + 1):
        paths = saved(front.mapInArrow(lambda b: next_paths(b, threshold, runs), "id long, key long"), "paths")
        shared = paths.groupBy("key").count().where("count > 1")
        met = saved(paths.join(shared, "key"), "paths-shared")
        done = met.select("id", "key") if depth == DEEPEST else met.where(F.col("count") <= SMALL).select("id", "key")
        groups = done if groups is None else groups.unionByName(done)
        front = met.where(F.col("count") > SMALL)
        split = front.select("id").distinct() if split is None else split
        if depth == DEEPEST or front.isEmpty():
            break
        front = front.join(members, "id").select("id", "key", "sketch")
    return groups, members.join(split, "id", "left_semi"), depth


def candidate_links(classes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links (a, b) between classes that meet in a small group and look alike by sketch.

    The deeper groups split, the more pairs part on the way, so members of groups that split again take part in more runs.
    """
    # A pair can be missed in the first groups, further down, and in the comparison by sketch.
    missed = (1 - recall) / 3
    groups, members, begun, depth = None, classes, 0, FIRST
    while begun < (runs := runs_for(threshold, missed, depth)):
        met, split, reached = meetings(members, threshold, range(begun, runs))
        groups = met if groups is None else groups.unionByName(met)
        members = members if begun else saved(split, "split-again")
        begun, depth = runs, max(depth, reached)
    least = least_agreement(threshold, missed) / SKETCH

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches):
            sketch = sketch_array(rows.column("sketch").combine_chunks()).astype(np.uint16)
            root = np.arange(rows.num_rows)
            for i, j in pairs(rows, bounds, 1 << 17):
                alike = (sketch[i] == sketch[j]).mean(axis=1) >= least
                merge(root, i[alike], j[alike])
            a, b = links_to_roots(rows.column("id").to_numpy(), root)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return in_blocks(groups.join(classes, "id"), SKETCH_BLOCK).mapInArrow(compare, "a long, b long")


def overlaps(grams: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many n-grams every two of a group's sets share, and the size of each set."""
    n = len(starts) - 1
    owner = np.repeat(np.arange(n), np.diff(starts))
    value, code = np.unique(grams, return_inverse=True)
    member = np.unique(code * n + owner)
    code, owner = member // n, member % n
    size = np.bincount(owner, minlength=n)
    often = np.bincount(code, minlength=len(value)) > 1
    kept = often[code]
    column = (np.cumsum(often) - 1)[code[kept]]
    shared, owner = np.zeros((n, n), np.float32), owner[kept]
    for low in range(0, int(often.sum()), 4096):
        some = (column >= low) & (column < low + 4096)
        present = np.zeros((n, min(4096, int(often.sum()) - low)), np.float32)
        present[owner[some], column[some] - low] = 1
        shared += present @ present.T
    return shared, size


def jaccard_classes(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id`` (the smallest id reachable over links) and ``n_links``."""
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.lower(whole_text(text)).alias("text"))
    found = saved(docs.where("id IS NOT NULL").mapInArrow(lambda b: sketches(b, n), "id long, key_a long, key_b long, sketch binary"), "sketches")
    same = saved(found.groupBy("key_a", "key_b").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "copies")
    firsts = same.select(F.col("first").alias("id"), "copies")
    classes = saved(found.select("id", "sketch").join(firsts.select("id"), "id", "left_semi").dropDuplicates(["id"]), "classes")
    near = components(candidate_links(classes, threshold, recall))
    members = near.withColumnRenamed("component", "key").join(firsts, "id").join(docs, "id").dropDuplicates(["id"])

    def alike(rows: pa.Table) -> np.ndarray:
        shared, size = overlaps(*shingles(*word_hashes(*text_bytes(rows.column("text").combine_chunks())), n))
        return shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-6

    links = saved(exact_links(members, SET_BLOCK, alike), "exact-links")
    classes = linked_classes(same, links).withColumnRenamed("component", "class_id")
    member = found.select("id", "key_a", "key_b").join(classes, ["key_a", "key_b"]).select("id", "class_id", "n_links")
    return (docs.select("id").join(member.dropDuplicates(["id"]), "id", "left")
            .select(F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def run_jaccard_join(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates and its number of direct links."""
    return jaccard_classes(table(spark, root, "documents"))
