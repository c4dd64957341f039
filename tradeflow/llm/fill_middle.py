"""Fill-in-the-middle transformation: move the middle of some documents to their end.

A model trained on such documents learns to write what stands between a given
beginning and end. Two cuts, drawn from a hash of the document's id, part a text into
prefix, middle and suffix. Each part gets a mark in front, and neighbouring parts change
places within one buffer by three reversals. The same exchange backwards restores the text.

Forms: ``psm`` is prefix, suffix, middle; ``spm`` is suffix, prefix, middle; ``plain``
leaves the text alone.

Defined cases: a null text counts as empty; empty texts, and texts that hold one of the
marks, stay plain; a null id draws its cuts like an empty one, so rows with equal ids and
texts get equal results; very long texts are cut whole; other columns pass through.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, table, text_bytes, whole_text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3
FIELDS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def exchange(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Swap the neighbouring blocks ``start:middle`` and ``middle:end`` in place by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text`` with marks before its parts, which the byte positions ``first`` and ``second`` separate."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    exchange(buffer, 0 if form == "spm" else first + MARK, second + 2 * MARK, len(buffer))
    return bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text behind an output of :func:`rearranged`."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    start, middle = (0, buffer.find(PREFIX)) if form == "spm" else (buffer.find(SUFFIX), buffer.find(MIDDLE))
    exchange(buffer, start, middle, len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.find(mark)
        del buffer[at:at + MARK]
    return bytes(buffer)


def transform(texts: pa.Array, ids: list[int | None], seed: int, percent: int, spm_percent: int) -> list[list]:
    """For each text its units, form, prefix and middle length, and output.

    A unit is a word with the blanks before it; blanks at the end of a text are one more.
    """
    data, starts = text_bytes(texts)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    last = np.zeros(len(data), bool)
    last[starts[1:][np.diff(starts) > 0] - 1] = True
    last[:-1] |= ~blank[:-1] & blank[1:]
    ends = np.flatnonzero(last) + 1
    nth = np.searchsorted(ends, starts, side="right")
    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    rows = []
    for i, doc_id in enumerate(ids):
        start, n = int(starts[i]), int(nth[i + 1] - nth[i])
        text = data[start:starts[i + 1]].tobytes()
        draw = np.frombuffer(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()[:16], ">u4").tolist()
        if not text or draw[2] % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            rows.append((n, "plain", None, None, text))
            continue
        first, second = (int(ends[nth[i] + cut - 1]) if cut else start for cut in sorted((draw[0] % (n + 1), draw[1] % (n + 1))))
        form = "spm" if draw[3] % 100 < spm_percent else "psm"
        rows.append((n, form, int(chars[first] - chars[start]), int(chars[second] - chars[first]),
                     rearranged(text, first - start, second - start, form)))
    return [list(column) for column in zip(*rows, strict=True)]


def with_columns(docs: DataFrame, made: Column, fields: tuple[str, ...]) -> DataFrame:
    """``docs`` with the fields of the struct ``made`` as columns, in place of columns of these names."""
    rows = docs.select(F.struct("*").alias("_row"), made.alias("_made"))
    return rows.select(*[F.col(f"_row.`{c}`") for c in docs.columns if c not in fields], *[F.col(f"_made.{f}") for f in fields])


def fill_in_middle(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 42, percent: int = 50,
                   spm_percent: int = 80) -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.

    ``percent`` of the documents are rearranged, and ``spm_percent`` of those begin with their suffix.
    """
    @F.arrow_udf("n_units long, form string, prefix_chars long, middle_chars long, output binary")
    def change(ids: pa.Array, texts: pa.Array) -> pa.Array:
        columns = [[] for _ in FIELDS]
        for part in slices(pa.RecordBatch.from_arrays([ids, texts], ["id", "text"]), "text"):
            for column, more in zip(columns, transform(part.column("text"), part.column("id").to_pylist(), seed, percent, spm_percent), strict=True):
                column += more
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], FIELDS)

    made = change(F.col(doc_id).cast("long"), whole_text(text).cast("binary"))
    return with_columns(docs, made, FIELDS).withColumn("output", F.col("output").cast("string"))


def restore(docs: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """``docs`` with ``restored``, the text that each output was made of."""
    @F.arrow_udf("binary")
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([restored(o, f) for o, f in zip(outputs.to_pylist(), forms.to_pylist(), strict=True)], pa.binary())

    return docs.withColumn("restored", back(F.col(output).cast("binary"), F.col(form)).cast("string"))


def run_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form and cuts, with digests of its output and of the text restored from it."""
    docs = restore(fill_in_middle(table(spark, root, "documents").select("doc_id", "text")))
    return docs.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
