"""Source divergence audit: how much the vocabulary of each source differs from the others of its language.

Every (language, source) group and every language has a smoothed share, in whole
billionths, of each term that enough of the language's documents use. Two sets of shares
p and q diverge by the sum of (p - q)^2 / (p + q), rounded down for each term.

All pairs of a language's sources form a cube with its terms. A task owns one cell: a block
of sources, another block of sources and a block of terms. It gets copies of just these
slices, adds up the divergence of its pairs over its terms, and the sums of all cells along
the term axis make the result. Terms that neither source of a cell uses count in one go.

All arithmetic is on whole numbers, so the result is exact and the same on every run.

Defined cases: null texts, languages and sources count as empty text, which is a group like
any other; groups without terms take part; a language without common terms has
divergences of 0; rows that repeat are documents of their own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.llm.common import saved, table, whole_text, word_blocks

#: Sources and terms of a block, on average.
SOURCES, TERMS = 64, 8_192
#: Counts that a task holds before it passes them on.
HELD = 150_000
#: Terms are runs of ASCII letters and of all characters beyond ASCII; only ASCII letters are lower-cased.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, source and term, its documents and occurrences; an empty term marks that the group occurs."""
    def written() -> pa.RecordBatch:
        size = [len(terms) for terms in counts.values()]
        repeated = lambda names: pa.array(names, pa.string()).take(pa.array(np.repeat(np.arange(len(size)), size)))
        each = lambda values, kind: pa.array((v for group, terms in counts.items() for v in values(group, terms)), kind, size=sum(size))
        return pa.RecordBatch.from_arrays([repeated([lang for lang, _ in counts]), repeated([source for _, source in counts]),
                                           each(lambda _, terms: terms, pa.binary()), each(lambda group, terms: map(docs[group].__getitem__, terms), pa.int64()),
                                           each(lambda _, terms: terms.values(), pa.int64())], ["lang", "source", "term", "docs", "n"])

    counts, docs = defaultdict(lambda: Counter({b"": 0})), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text"), strict=True):
            found = Counter()
            for block in word_blocks(text.as_py()):
                found.update(block.translate(TERM_BYTES).split())
            counts[lang, source].update(found)
            docs[lang, source].update(found.keys())
        if sum(map(len, counts.values())) > HELD:
            yield written()
            counts.clear()
            docs.clear()
    if counts:
        yield written()


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count in whole billionths, at least 1. Decimals keep large counts exact."""
    part = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def cell(rows: pa.Table) -> pa.Table:
    """The divergences of all pairs of sources in one cell, over the terms that occur in it.

    ``rows`` are (group, term, p, block, left, right); those without a term hold the share of unused terms.
    """
    group, p, block = (rows.column(c).to_numpy() for c in ("group", "p", "block"))
    unused = rows.column("term").is_null().to_numpy()
    groups, first = np.unique(group[unused], return_index=True)
    place, (terms, column) = np.searchsorted(groups, group[~unused]), np.unique(rows.column("term").to_numpy()[~unused], return_inverse=True)
    shares = np.repeat(p[unused][first][:, None], len(terms), axis=1)
    shares[place, column] = p[~unused]
    side, across = block[unused][first], rows.column("left")[0] != rows.column("right")[0]
    found = []
    for i in range(len(groups)):
        others = np.flatnonzero(side > side[i]) if across else np.arange(i + 1, len(groups))
        value = ((shares[others] - shares[i]) ** 2 // (shares[others] + shares[i])).sum(axis=1)
        found.append((np.full(len(others), groups[i]), groups[others], value, np.full(len(others), len(terms))))
    return pa.table(dict(zip(("a", "b", "value", "seen"), map(np.concatenate, zip(*found, strict=True)), strict=True)))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, text: str = "text", lang: str = "lang",
                      source: str = "source") -> DataFrame:
    """For each group (lang, source): its divergence from every other source of the language (part ``pair``),
    and the ``top`` terms that it uses more than the language does (part ``term``), as ranked values.

    A language's terms are those of at least ``min_docs`` of its documents.
    """
    # Tasks have added up their counts, so one shuffle by term is all these need.
    of_term = Window.partitionBy("lang", "term")
    counts = saved(docs.select(whole_text(lang).alias("lang"), whole_text(source).alias("source"), whole_text(text).cast("binary").alias("text"))
                   .mapInArrow(term_counts, "lang string, source string, term binary, docs long, n long").repartition("lang", "term")
                   .groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
                   .select("lang", "source", F.col("term").cast("string").alias("term"), "n", F.sum("docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("total"))
                   .where((F.col("docs") >= min_docs) | (F.col("term") == "")), "term-counts")
    found = counts.where("term = ''").select("lang", "source")
    terms = saved(counts.where("term != ''").select("lang", "term", "total").distinct().withColumn("term_id", F.monotonically_increasing_id()), "common-terms")
    used = counts.drop("docs", "total").join(terms, ["lang", "term"])
    langs = (found.groupBy("lang").agg(F.count("*").alias("sources"))
             .join(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_n")), "lang", "left").fillna(0, ["terms", "lang_n"]))
    sizes = counts.where("term != ''").groupBy("lang", "source").agg(F.sum("n").alias("group_n"))
    groups = found.join(sizes, ["lang", "source"], "left").fillna(0, ["group_n"]).join(langs, "lang")
    groups = saved(groups.withColumn("group", F.monotonically_increasing_id()), "source-groups")

    shares = (used.join(groups, ["lang", "source"])
              .select("lang", "source", "term", "term_id", "group", "sources", "terms", share(F.col("n"), F.col("group_n"), F.col("terms")).alias("p"),
                      share(F.col("total"), F.col("lang_n"), F.col("terms")).alias("q")))
    unused = share(F.lit(0), F.col("group_n"), F.col("terms"))
    blocks = lambda count, size: F.ceil(F.greatest(F.col(count), F.lit(1)) / size)
    slices = (shares.select("lang", "group", "sources", F.col("term_id").alias("term"), "p", F.pmod(F.xxhash64("term_id"), blocks("terms", TERMS)).alias("part"))
              .unionByName(groups.select("lang", "group", "sources", F.lit(None).cast("long").alias("term"), unused.alias("p"),
                                         F.explode(F.sequence(F.lit(0).cast("long"), blocks("terms", TERMS) - 1)).alias("part"))))
    cells = (slices.withColumn("block", F.pmod(F.xxhash64("group"), blocks("sources", SOURCES)))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks("sources", SOURCES) - 1)))
             .select("lang", "part", "group", "term", "p", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))
    sums = (cells.groupBy("lang", "left", "right", "part").applyInArrow(cell, "a long, b long, value long, seen long")
            .groupBy("a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))

    named = lambda side: groups.select(F.col("group").alias(side), F.struct("lang", "source", "terms", unused.alias("unused")).alias(f"of_{side}"))
    value = F.col("value") + (F.col("of_a.terms") - F.col("seen")) * divergence(F.col("of_a.unused"), F.col("of_b.unused"))
    both = sums.join(named("a"), "a").join(named("b"), "b").select("of_a", "of_b", value.alias("value"))
    row = lambda own, item: F.struct(F.col(f"{own}.lang"), F.col(f"{own}.source"), F.lit("pair").alias("part"), F.col(f"{item}.source").alias("item"), "value")
    pairs = both.select(F.inline(F.array(row("of_a", "of_b"), row("of_b", "of_a"))))
    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top))


def run_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Every source's divergence from the others of its language, and its most typical terms."""
    return source_divergence(table(spark, root, "documents"))
