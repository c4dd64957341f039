"""Mixing sources to target weights: choose how often each document enters a training mix.

Each source gets a target number of words. A document of the source is then taken
``target / size`` times on average: the whole part for certain, the fraction by
balanced sampling. The cube method moves the fractional probabilities of three
documents at a time along the null space of two constraints, the number of
documents and the number of words, until one of the three is settled at 0 or 1.
Blocks of documents are settled side by side and leave at most two open documents
each; those meet in one more pass per source, which leaves two at most to land.

Defined cases: a null text has no words; a null source is a source of its own and
comes last; rows that agree in id, source and text are decided together; a source
without words has target 0. The choice depends on the rows alone, so reruns agree.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import saved, table, whole_text

#: Documents that one task settles at a time.
BLOCK_ROWS = 20_000
#: An open probability this near 0 or 1 is settled.
EPSILON = 1e-9


def source_targets(sizes: Sequence[int], weights: Iterable[float], total: float, most: float) -> list[float]:
    """Split ``total`` words over sources by weight; none gets over ``most`` times its size.

    What a full source cannot take goes to the others by weight, until all fit.
    """
    weight = list(itertools.islice(itertools.cycle(weights), len(sizes)))
    target, free, left = [0.0] * len(sizes), [i for i, n in enumerate(sizes) if n], float(total)
    while free:
        share = left / sum(weight[i] for i in free)
        full = [i for i in free if share * weight[i] >= most * sizes[i]]
        for i in full or free:
            target[i] = most * sizes[i] if full else share * weight[i]
        if not full:
            break
        left -= sum(target[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return target


def settle(prob: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Settle the probabilities at 0 or 1 so that their sum and the sum of ``prob * size`` hold.

    At most two stay open; with ``land`` they take the 0s and 1s that miss the words least.
    """
    out = prob.astype(float).copy()
    p, s = out.tolist(), size.astype(float).tolist()
    luck = rng.random(len(p)).tolist()
    held: list[int] = []
    for k in range(len(p)):
        if EPSILON < p[k] < 1 - EPSILON:
            held.append(k)
        else:
            p[k] = float(round(p[k]))
        if len(held) < 3:
            continue
        a, b, c = held
        move = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / m if m > 0 else p[i] / -m for i, m in zip(held, move, strict=True) if m)
        down = min(p[i] / m if m > 0 else (1 - p[i]) / -m for i, m in zip(held, move, strict=True) if m)
        step = up if luck[k] * (up + down) < down else -down
        for i, m in zip(held, move, strict=True):
            p[i] += step * m
            if not EPSILON < p[i] < 1 - EPSILON:
                p[i] = float(round(p[i]))
        held = [i for i in held if 0 < p[i] < 1]
    if land and held:
        words, docs = sum(p[i] * s[i] for i in held), sum(p[i] for i in held)
        best = min(itertools.product((0.0, 1.0), repeat=len(held)),
                   key=lambda x: (abs(sum(v * s[i] for v, i in zip(x, held, strict=True)) - words), abs(sum(x) - docs)))
        for v, i in zip(best, held, strict=True):
            p[i] = v
    out[:] = p
    return out


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             text: str = "text") -> DataFrame:
    """One row per document: its words, its source's words and target, and how often the mix takes it.

    ``weights`` repeat over the sources in code-point order. The totals per source,
    one row each, are all that the driver sees.
    """
    units = saved(docs.select("doc_id", "source", whole_text(text).alias("text"))
                  .select("doc_id", "source", F.xxhash64("doc_id", "source", "text").alias("key_a"),
                          F.xxhash64(F.lit(1), "doc_id", "source", "text").alias("key_b"),
                          F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"))
                  .groupBy("key_a", "key_b").agg(F.first("doc_id").alias("doc_id"), F.first("source").alias("source"),
                                                 F.first("size").alias("size"), F.count("*").alias("rows")), "mix-sizes")
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("words"), F.count("*").alias("docs")).collect()
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    words = [r.words for r in totals]
    targets = source_targets(words, weights, share * sum(words), most)
    plan = docs.sparkSession.createDataFrame(
        [(r.source, i, r.words, t, t / r.words if r.words else 0.0, -(-r.docs // BLOCK_ROWS))
         for i, (r, t) in enumerate(zip(totals, targets, strict=True))],
        "source string, nth int, source_size long, target double, rate double, blocks long")
    blocked = (units.alias("u").join(plan.alias("p"), F.col("u.source").eqNullSafe(F.col("p.source")))
               .select("key_a", "key_b", "doc_id", "size", "rows", "nth", "source_size", "target", "rate",
                       F.pmod("key_a", "blocks").alias("block"), (F.col("rate") % 1).alias("open")))

    def flight(land: bool):
        def one(rows: pd.DataFrame) -> pd.DataFrame:
            # The largest come first, so the few that stay open to the end weigh little.
            rows = rows.sort_values(["size", "key_b", "key_a"], ascending=False, ignore_index=True)
            rng = np.random.default_rng([int(rows.nth[0]), int(rows.block[0]), int(land)])
            return rows.assign(open=settle(rows.open.to_numpy(), (rows["size"] * rows.rows).to_numpy(), rng, land))
        return one

    first = saved(blocked.groupBy("nth", "block").applyInPandas(flight(False), blocked.schema), "mix-first")
    is_open = (F.col("open") > 0) & (F.col("open") < 1)
    last = first.where(is_open).groupBy("nth").applyInPandas(flight(True), blocked.schema)
    return (first.where(~is_open).unionByName(last)
            .withColumn("copies", (F.floor("rate") + F.col("open")).cast("int"))
            .drop("open", "block", "nth", "rate"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                text: str = "text") -> DataFrame:
    """The mix itself: every document as often as the plan takes it, with the columns of ``docs``."""
    plan = plan_mix(docs, weights, share, most, text).where("copies > 0").select("key_a", "key_b", "copies")
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", "source", whole_text(text).alias("text")) \
        .select("row", F.xxhash64("doc_id", "source", "text").alias("key_a"),
                F.xxhash64(F.lit(1), "doc_id", "source", "text").alias("key_b"))
    return (keyed.join(plan, ["key_a", "key_b"])
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def run_mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    return (plan_mix(table(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
