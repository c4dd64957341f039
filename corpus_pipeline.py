"""From raw documents to tokens for training, in five stages.

Each stage takes the documents that the one before it kept, and writes what it keeps.
All but the last return the columns of ``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import saved, table
from tradeflow.llm.jaccard_join import jaccard_classes
from tradeflow.llm.language_id import UNKNOWN, identify, train
from tradeflow.llm.line_dedup import drop_common_lines
from tradeflow.llm.mixing import mix_sources
from tradeflow.llm.sentencepiece import encode, vocabulary


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, whose language cannot be told. A corpus without any label keeps all others too."""
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model)
    return found.where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that ten or more different documents share.

    Copies of a text count once: else ten of them would lose all their lines, and the next stage could keep none.
    """
    return drop_common_lines(docs, copies_once=True).select(docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates; a row that repeats stays once.

    A document without an id has no class and stays, unless its text repeats.
    """
    others = jaccard_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some twice, so that the sources reach their target weights."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``exact`` says that the tokens decode to the same text."""
    return (encode(docs, vocabulary(spark), exact="exact")
            .select("doc_id", "source", "lang", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "exact"))


STAGES = [
    ("language", known_language),
    ("line_dedup", without_common_lines),
    ("near_duplicates", one_of_each_class),
    ("mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
