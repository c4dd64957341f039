"""Quality classifier: an ensemble of readable rules over text statistics.

Small decision trees on random parts of the labelled rows propose rules: every path
from a root is a conjunction of thresholds. A logistic regression with a lasso
penalty weighs the rules and drops most of them. What remains is compiled into one
Spark column expression, so scoring runs without Python.

Defined cases: a null text counts as empty, and an empty text has statistics of 0 and
is scored like any other; without labelled rows every score is 0.5; very long texts
are measured whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import held_out, sampled, table, whole_text

#: At most so many labelled rows train the model.
TRAINING_ROWS = 20_000
Rule = tuple[tuple[str, bool, float], ...]


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; shares are per word."""
    words = F.regexp_count(text, F.lit(r"\S+"))
    per_word = lambda pattern: F.regexp_count(text, F.lit(pattern)) / F.greatest(words, F.lit(1))
    return {
        "words": words.cast("double"),
        "symbols": per_word(r"[^\p{L}\p{N}\s.,;:'\"()-]+"),
        "capitals": per_word(r"\p{Lu}{2,}"),
        "repeats": per_word(r"(?<!\S)(\S+)\s(?=\1(?!\S))"),
        "numbers": per_word(r"[0-9]+"),
        "characters": F.length(text) / F.greatest(words, F.lit(1)),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule holds if each of its (statistic, above, threshold) holds."""

    rules: list[Rule]
    weights: list[float]
    intercept: float

    def score(self) -> Column:
        """The chance of label 1, over columns named as the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            holds = F.lit(True)
            for name, above, threshold in rule:
                holds = holds & ((F.col(name) > threshold) if above else (F.col(name) <= threshold))
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(x: np.ndarray, y: np.ndarray, names: list[str], rng: np.random.Generator, depth: int, path: Rule = ()) -> Iterator[Rule]:
    """The path to every node below the root of a tree that splits by Gini impurity."""
    if depth == 0 or len(y) < 20 or y.min() == y.max():
        return
    best = (y.var() * len(y) - 1e-9, 0, 0.0)
    for column in rng.choice(len(names), size=max(2, len(names) * 2 // 3), replace=False):
        for cut in np.unique(np.quantile(x[:, column], np.linspace(0.02, 0.98, 25), method="lower")):
            low = x[:, column] <= cut
            if 5 <= low.sum() <= len(y) - 5:
                best = min(best, (y[low].var() * low.sum() + y[~low].var() * (~low).sum(), column, float(cut)))
    if best[0] >= y.var() * len(y) - 1e-9:
        return
    _, column, cut = best
    for above in (False, True):
        part = (x[:, column] > cut) == above
        longer = (*path, (names[column], above, cut))
        yield longer
        yield from tree_rules(x[part], y[part], names, rng, depth - 1, longer)


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept by accelerated proximal gradient steps; the intercept bears no penalty."""
    x1 = np.c_[x, np.ones(len(x))]
    step = 4 * len(x1) / max(np.linalg.norm(x1, 2) ** 2, 1e-9)
    w = ahead = np.zeros(x1.shape[1])
    for k in range(rounds):
        gradient = x1.T @ (1 / (1 + np.exp(-np.clip(x1 @ ahead, -30, 30))) - y) / len(y)
        new = ahead - step * gradient
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * penalty, 0)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def train(labelled: DataFrame, label: str, text: str = "text", limit: int = TRAINING_ROWS, trees: int = 30, penalty: float = 2e-4) -> RuleModel:
    """Fit rules on ``labelled``. With more than ``limit`` rows, a sample by row hash trains."""
    rows = sampled(labelled.where(F.col(label).isNotNull()), limit, label)
    stats = statistics(whole_text(text))
    found = rows.select(*[c.alias(k) for k, c in stats.items()], F.col(label).cast("double").alias("_label")).toPandas()
    if found.empty:
        return RuleModel([], [], 0.0)
    names, x, y = list(stats), found[list(stats)].to_numpy(), found._label.to_numpy()
    order = np.lexsort([*x.T, y])  # rows come in any order, but the model must not depend on it
    x, y, rng, rules = x[order], y[order], np.random.default_rng(7), {}
    for _ in range(trees):
        part = rng.choice(len(y), size=max(1, len(y) * 2 // 3), replace=False)
        rules |= dict.fromkeys(tree_rules(x[part], y[part], names, rng, depth=3))
    column = {name: i for i, name in enumerate(names)}
    held = np.array([np.logical_and.reduce([(x[:, column[name]] > cut) == above for name, above, cut in rule]) for rule in rules])
    if not len(held):
        rate = np.clip(y.mean(), 0.01, 0.99)
        return RuleModel([], [], float(np.log(rate / (1 - rate))))
    weights, intercept = lasso_logistic(held.T.astype(float), y, penalty)
    kept = [(r, float(w)) for r, w in zip(rules, weights, strict=True) if abs(w) > 1e-6]
    return RuleModel([r for r, _ in kept], [w for _, w in kept], intercept)


def score_quality(docs: DataFrame, model: RuleModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` and ``predicted``, which is 1 from ``threshold`` on."""
    row = docs.select(F.struct("*").alias("_row"), *[c.alias(k) for k, c in statistics(whole_text(text)).items()])
    return (row.select("_row", model.score().alias("score"))
            .select(*[F.col(f"_row.`{c}`") for c in docs.columns if c not in ("score", "predicted")],
                    "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def run_score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with rules that never saw the labels of one fold in five."""
    docs = table(spark, root, "documents").select("doc_id", "text").withColumn("held_out", held_out("doc_id", 5, 0))
    labels = table(spark, root, "labels").select("doc_id", "quality")
    model = train(docs.where("NOT held_out").join(labels, "doc_id"), "quality")
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")
