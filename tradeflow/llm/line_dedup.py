"""Line deduplication: drop lines that many documents share, such as menus, footers and licence notes.

Each document's lines become keys (trimmed, ASCII letters lower-cased), the keys
become hashes, and the documents per hash are counted. Lines whose key occurs in
at least ``min_docs`` documents go from every document; the others are put back
together by position.

Defined cases: a null or empty text is one empty line; keys shorter than
``min_chars`` code points never count; each row counts as one document, also when
rows repeat; other columns pass through unchanged, but for earlier ``n_lines`` and
``n_dropped`` columns, which are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import BLANKS, table, whole_text

#: Copies of each common key that the joined rows spread over, so a line found everywhere is no single task.
SALTS = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, text: str = "text",
                      doc_id: str = "doc_id", copies_once: bool = False) -> DataFrame:
    """``docs`` with the common lines cut from ``text``, and the columns ``n_lines`` and ``n_dropped``.

    A document is known by two hashes of its id and text, so rows that repeat share the answer. Each line's key is a pair of 64-bit hashes.
    With ``copies_once``, documents with the same lines count as one, so that copies of a text do not make its lines common.
    """
    keyed = (docs.select(F.col(doc_id).alias("id"), whole_text(text).alias("text"))
             .select(*doc_keys(), F.transform(lines_of(F.col("text")), line_key).alias("keys"))  # once a text, not once a line
             .select("doc_a", "doc_b", F.posexplode("keys").alias("pos", "key"))
             .where(F.length("key") >= min_chars)
             .select("doc_a", "doc_b", "pos", *line_hashes()))
    per_doc = (docs.select(F.explode(F.array_distinct(F.transform(lines_of(whole_text(text)), line_key))).alias("key"))
               .where(F.length("key") >= min_chars).select(*line_hashes()))
    if copies_once:
        lines = F.filter(F.array_distinct(F.transform(lines_of(whole_text(text)), line_key)), lambda key: F.length(key) >= min_chars)
        per_doc = (docs.select(lines.alias("keys"))
                   .select(F.xxhash64("keys").alias("text_a"), F.xxhash64(F.lit(1), "keys").alias("text_b"), F.explode("keys").alias("key"))
                   .select("text_a", "text_b", *line_hashes()).distinct())
    common = (per_doc.groupBy("line_a", "line_b").count().where(F.col("count") >= min_docs)
              .select("line_a", "line_b", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    dropped = (keyed.withColumn("salt", F.pmod(F.hash("doc_a", "pos"), F.lit(SALTS)))
               .join(common, ["line_a", "line_b", "salt"])
               .groupBy("doc_a", "doc_b").agg(F.collect_set("pos").alias("drop")))
    lines = (docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), whole_text(text).alias("text"))
             .select("row", "text", *doc_keys())
             .join(dropped, ["doc_a", "doc_b"], "left")
             .select("row", "drop", lines_of(F.col("text")).alias("lines")))
    # Sets of positions and access by position keep long texts at linear time.
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drop")
    kept = F.transform(left, lambda position: F.get("lines", position))
    return (lines.withColumn("kept", F.when(F.col("drop").isNull(), F.col("lines")).otherwise(kept))
            .select(*[F.array_join("kept", "\n").alias(c) if c == text else F.col(f"row.`{c}`")
                      for c in docs.columns if c not in ("n_lines", "n_dropped")],
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped")))


def doc_keys() -> list[Column]:
    return [F.xxhash64("id", "text").alias("doc_a"), F.xxhash64(F.lit(1), "id", "text").alias("doc_b")]


def line_hashes() -> list[Column]:
    return [F.xxhash64("key").alias("line_a"), F.xxhash64(F.lit(1), "key").alias("line_b")]


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and the SHA-256 of the text it keeps."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return (drop_common_lines(docs)
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256")))


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(l, 1) AS pos, unnest(l) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)),
keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""
