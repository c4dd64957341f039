"""Language identification for documents that may mix languages.

A model holds the probability of hashed letter trigrams in each language. A document
is taken as a mixture: expectation-maximisation estimates the share of each language
from the likelihoods of its trigrams. It starts from all languages and drops one at a
time while the penalised likelihood gains from it, so noise adds no language.

Trigrams whose likelihoods look alike in all languages are counted together: a
document becomes a short histogram over such profiles, and the estimation runs on
whole batches of histograms.

Defined cases: a text that is null or holds no letter is ``und`` with score 0; very
long texts are counted whole; ties go to the language that comes first by code point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import held_out, mixed, sampled, slices, table, whole_text

BUCKETS = 1 << 16
UNKNOWN = "und"
#: At most so many labelled documents train the model.
TRAINING_DOCS = 20_000


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the profile of each trigram bucket, and each profile's likelihood per language."""

    languages: list[str]
    profile: np.ndarray
    likelihood: np.ndarray


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigrams of all texts in a row, and the text each belongs to.

    Letters are lower-cased and everything else counts as one gap between words.
    """
    texts = [f" {t.lower()} " for t in texts]
    code = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (code >= 97) & (code <= 122) | (code >= 0xC0)
    code = np.where(letter, code, 32)
    keep = np.ones(len(code), bool)
    keep[1:] = letter[1:] | letter[:-1]
    sizes = [len(t) for t in texts]
    keep[np.cumsum([0, *sizes[:-1]])] = True  # each text begins with a gap
    where = np.repeat(np.arange(len(texts)), sizes)[keep]
    code = code[keep].astype(np.uint64)
    if len(code) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram = mixed(code[:-2] << np.uint64(42) | code[1:-1] << np.uint64(21) | code[2:])
    same = where[:-2] == where[2:]
    return (gram[same] & np.uint64(BUCKETS - 1)).astype(np.int64), where[:-2][same]


def train(docs: DataFrame, limit: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from ``docs`` (text, lang). With more than ``limit`` rows, a sample by row hash trains."""
    rows = sampled(docs.where("lang IS NOT NULL AND text IS NOT NULL"), limit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                bucket, where = trigram_buckets(part.column("text").to_pylist())
                langs = np.array(part.column("lang").to_pylist(), object)
                for lang in set(langs):
                    found[lang] = found.get(lang, 0) + np.bincount(bucket[(langs == lang)[where]], minlength=BUCKETS)
        for lang, counts in found.items():
            hit = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(hit)), pa.array(hit), pa.array(counts[hit])], ["lang", "bucket", "n"])

    counts = (rows.select("text", "lang").mapInArrow(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(counts.lang))
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS, np.int64), np.ones((1, 0)))
    seen = np.zeros((BUCKETS, len(languages)))
    seen[counts.bucket, counts.lang.map({x: i for i, x in enumerate(languages)})] = counts.n
    prob = (seen + 0.5) / (seen + 0.5).sum(axis=0)
    # Buckets are alike if their log likelihoods, taken below the best language's, agree in steps of 1.5 down to -6.
    below = np.maximum(np.log(prob) - np.log(prob.max(axis=1, keepdims=True)), -6)
    kinds, profile = np.unique(np.round(below / 1.5), axis=0, return_inverse=True)
    weight = seen.sum(axis=1) + 0.5
    mean = np.stack([np.bincount(profile.ravel(), weight * x, len(kinds)) for x in below.T], axis=1)
    return LanguageModel(languages, profile.ravel(), np.exp(mean / np.bincount(profile.ravel(), weight)[:, None]).astype(np.float32))


def shares(histogram: np.ndarray, likelihood: np.ndarray, allowed: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Language shares per document by expectation-maximisation over the allowed languages, and the log likelihood."""
    share = (allowed / np.maximum(allowed.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    total = np.maximum(histogram.sum(axis=1, keepdims=True), 1)
    for _ in range(rounds):
        mix = np.maximum(share @ likelihood.T, 1e-30)
        share = share * ((histogram / mix) @ likelihood) / total
    return share, (histogram * np.log(np.maximum(share @ likelihood.T, 1e-30))).sum(axis=1)


def mixture(histogram: np.ndarray, likelihood: np.ndarray) -> np.ndarray:
    """Shares over the language set that the penalised likelihood selects for each document.

    The penalty for each language is half the logarithm of the number of trigrams, times 3.
    """
    penalty = 1.5 * np.log(np.maximum(histogram.sum(axis=1), 2))
    allowed = np.ones((len(histogram), likelihood.shape[1]))
    share, fit = shares(histogram, likelihood, allowed)
    active = np.arange(len(histogram))
    for _ in range(likelihood.shape[1] - 1):
        fewer = allowed[active].copy()
        fewer[np.arange(len(active)), np.where(fewer > 0, share[active], np.inf).argmin(axis=1)] = 0
        other, other_fit = shares(histogram[active], likelihood, fewer)
        better = other_fit + penalty[active] >= fit[active]
        active, fewer, other, other_fit = active[better], fewer[better], other[better], other_fit[better]
        allowed[active], share[active], fit[active] = fewer, other, other_fit
        if not len(active):
            break
    return share


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the language with the largest share, and ``score``, that share."""
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(model)
    spot = docs.columns.index(text)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        kinds = len(model.likelihood)
        for batch in batches:
            for part in slices(batch, "_text"):
                texts = part.column("_text").to_pylist()
                bucket, where = trigram_buckets(texts)
                histogram = np.bincount(where * kinds + model.profile[bucket], minlength=len(texts) * kinds).reshape(len(texts), kinds)
                best, score = np.full(len(texts), -1), np.zeros(len(texts))
                if model.languages:
                    share = mixture(histogram.astype(np.float32), model.likelihood)
                    lettered = np.array(part.column("_letters").to_pylist(), bool)
                    best, score = np.where(lettered, share.argmax(axis=1), -1), np.where(lettered, np.clip(share.max(axis=1), 0, 1), 0.0)
                names = np.array([*model.languages, UNKNOWN], object)[best]
                columns = [part.column(f"c{i}") for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                                 [f"c{i}" for i in range(len(kept) + 2)])

    names = [f"c{i}" for i in range(len(kept) + 2)]
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(kept, names, strict=False)],
                       whole_text(f"`{docs.columns[spot]}`").alias("_text"), whole_text(f"`{text}`").rlike(r"\p{L}").alias("_letters"))
    schema = rows.select(*names[:-2], F.lit("").alias(names[-2]), F.lit(0.0).alias(names[-1])).schema
    return rows.mapInArrow(predict, schema).toDF(*kept, "lang_pred", "score")


def run_identify_language(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with a model that never saw one fold in four."""
    docs = table(spark, root, "documents").withColumn("held_out", held_out("doc_id", 4, 2))
    model = train(docs.where("NOT held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
