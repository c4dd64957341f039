"""The pipeline and its operators on odd rows made up for the tests: nulls, repeats, empty tables, clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradeflow.llm import language_id, line_dedup, mixing, pii, quality, sentencepiece

TEXT = "the quick brown fox jumps over a lazy dog while seven old friends watch from their warm window and cheer for"
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ROWS = [(1, f"{TEXT} joy", "en", "web", 9), (2, f"{TEXT}  joy", "en", "web", 9), (2, f"{TEXT}  joy", "en", "web", 9),
        (3, "Eine ganz andere Zeile\nüber das Wetter", "de", None, None), (3, "Eine ganz andere Zeile\nüber das Wetter", "de", None, None),
        (None, "no id but words", None, "web", 1), (None, "no id but words", None, "web", 1),
        (4, None, "en", "web", None), (5, "", None, None, 0), (6, "12 34 !", "en", "web", 7), (7, "long " * 20_000, "en", "books", 1)]


def test_stages_on_odd_rows(spark):
    docs, seen = spark.createDataFrame(ROWS, DOCS), []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, ""), f"test-{name}")
        assert name == "tokens" or docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        seen.append(sorted((r.doc_id or 0) for r in docs.select("doc_id").collect()))
    assert seen[0] == seen[1] == [0, 0, 1, 2, 2, 3, 3, 7]  # those without letters go
    assert seen[2] == [0, 1, 3, 7]
    assert set(seen[3]) <= set(seen[2]) and seen[4] == seen[3]
    assert docs.where("NOT exact OR n_tokens = 0").isEmpty()


def test_a_corpus_without_labels_passes_the_language_stage(spark):
    docs = spark.createDataFrame(ROWS, DOCS).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 2, 2, 3, 3, 7]


def test_one_of_many_copies_keeps_its_text(spark):
    page = f"{TEXT} joy\nand a second line"
    rows = [(i, page if i < 12 else f"Menu\nstory {i} of its own", "en", "web", 9) for i in range(24)]
    docs = spark.createDataFrame(rows, DOCS)
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = corpus_pipeline.saved(stage(spark, docs, ""), f"test-{name}")
    assert sorted(r.text for r in docs.collect()) == sorted([page, *[f"story {i} of its own" for i in range(12, 24)]])


def test_pipeline_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


CLASHING = ["id", "key", "size", "rows", "copies", "block", "words", "symbols", "row", "_row", "_text", "_spans", "c0", "c1",
            "lines", "drop", "kept", "pos", "value", "part", "key_a", "doc_a", "line_a", "label", "open"]


@pytest.mark.parametrize("operator", [
    line_dedup.drop_common_lines,
    lambda docs: mixing.mix_sources(docs, most=1.0),
    lambda docs: language_id.identify(docs, language_id.train(docs)),
    lambda docs: quality.score_quality(docs, quality.train(docs.withColumn("label", F.lit(1)), "label")),
    lambda docs: pii.find_pii(docs, pii.train(docs)),
    lambda docs: sentencepiece.encode(docs, sentencepiece.vocabulary(docs.sparkSession), exact="exact"),
], ids=["lines", "mix", "language", "quality", "pii", "tokens"])
def test_other_columns_pass_unchanged_whatever_their_names(spark, operator):
    docs = spark.createDataFrame(ROWS, DOCS).select("*", *[F.lit(f"value of {c}").alias(c) for c in CLASHING])
    out = operator(docs)
    assert set(docs.columns) <= set(out.columns)
    assert out.select(*CLASHING).distinct().collect() == [tuple(f"value of {c}" for c in CLASHING)]
