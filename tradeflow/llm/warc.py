"""Write web pages as WARC archives and read archives back in parallel.

Writing: one record per page. Pages whose payloads are equal become one response
record, the one with the largest page id, and revisit records that refer to it.

Reading: an archive is cut at every occurrence of the version line, wherever a task
begins. Such a place may also lie inside a payload, so it is only a candidate. Each
candidate names the offset of its successor, from its content length. Within a task
the chains are followed at once; between tasks, pointer jumping from the start of
the file keeps the candidates that can be reached, in as many rounds as the
logarithm of a file's splits. All others are payload text.

Defined cases: a null payload is empty; a null url is left out; a null page id is
written as ``none`` and read as null; rows with equal ids and payloads are all responses
if their id is the largest.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tradeflow.llm.common import saved, table, whole_text
from tradeflow.session import workspace

MAGIC = b"WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
RECORD_ID = "urn:x-page:"
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LENGTH = re.compile(rb"(?:^|\r\n)Content-Length:[ \t]*([0-9]+)", re.IGNORECASE)
#: Copies of each shared digest that pages spread over, so a page copied everywhere is no single task.
SALTS = 8


def base32_of_hex(digest: Column) -> Column:
    """A SHA-1 given as 40 hex digits, as the 32 base-32 digits archives use: 15 hex digits make 12 of them."""
    parts = [F.lpad(F.conv(F.substring(digest, start, n), 16, 32), width, "0") for start, n, width in ((1, 15, 12), (16, 15, 12), (31, 10, 8))]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def write_warc(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) to the folder ``path``; payloads under ``min_bytes`` are never revisits."""
    rows = (pages.select("page_id", "url", whole_text("html").alias("html"))
            .withColumns({"sha1": F.sha1("html"), "bytes": F.octet_length("html")}))
    # Saved, so that Spark knows its size: pages are shuffled only if it is too large to send to every executor.
    shared = (rows.where(F.col("bytes") >= min_bytes).groupBy("sha1").agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
              .where("n > 1").select("sha1", "response", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    rows = rows.withColumn("salt", F.pmod(F.hash("page_id"), F.lit(SALTS))).join(saved(shared, "warc-shared"), ["sha1", "salt"], "left")
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit("\r\n\r\n"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(http, "html"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    record = F.concat(
        F.lit(MAGIC.decode()), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), page, F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_of_hex(F.col("sha1")))),
        line("X-Payload-Length", F.col("bytes").cast("string")),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{RECORD_ID}"), F.col("response").cast("string"), F.lit(">")))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), "block")
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


def pieces(spark: SparkSession, path: str) -> DataFrame:
    """What lies between version lines, in file order within each split of a file."""
    return (spark.read.option("lineSep", MAGIC.decode()).text(path)
            .select(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.col("value").cast("binary").alias("value")))


def next_record(head: bytes) -> int:
    """Bytes from a record's version line to its successor's, given the header; -1 if this is no record."""
    length = LENGTH.search(head)
    return len(MAGIC) + len(head) + 4 + int(length[1]) + 4 if length else -1


def split_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: a row for each candidate with the offset where its chain leaves the split, and a row with the split's length.

    Offsets count from the split's first piece. ``last`` is the last record of the chain within the split.
    """
    def rows(key: tuple[int, int], found: list[tuple[int, int]], end: int) -> pa.RecordBatch:
        leaves: dict[int, tuple[int, int]] = {}
        for at, size in reversed(found):
            leaves[at] = leaves.get(at + size, (at + size, at)) if size >= 0 else (-1, at)
        kept = [(at, *leaves[at]) for at, _ in found] + [(None, end, None)]
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]] * len(kept), pa.int64()), pa.array([key[1]] * len(kept), pa.int64()),
             *(pa.array(list(x), pa.int64()) for x in zip(*kept, strict=True))], ["file", "split", "at", "leaves", "last"])

    key, found, end = None, [], 0
    for batch in batches:
        for file, split, size, head in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != (file, split):
                if key:
                    yield rows(key, found, end)
                key, found, end = (file, split), [], 0
                first = split == 0  # what comes before a file's first version line is no record
            if not first:
                found.append((end - len(MAGIC), next_record(head) if head is not None else -1))
            first, end = False, end + size + len(MAGIC)
    if key:
        yield rows(key, found, end)


def split_entries(candidates: DataFrame) -> DataFrame:
    """Per split: its offset in the file, the first true record in it, and the record that runs into it."""
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = saved(candidates.where("at IS NULL").select("file", "split", F.col("leaves").alias("length"))
                   .select("file", "split", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("base"),
                           F.count("*").over(Window.partitionBy("file")).alias("n")), "warc-splits")
    chains = (candidates.where("at IS NOT NULL").join(splits, ["file", "split"])
              .select("file", "split", (F.col("base") + F.col("at")).alias("at"),
                      F.when(F.col("leaves") >= 0, F.col("base") + F.col("leaves")).alias("leaves"),
                      (F.col("base") + F.col("last")).alias("last")))
    targets = chains.select("file", F.col("leaves").alias("at")).where("at IS NOT NULL").distinct()
    nodes = saved(chains.join(targets, ["file", "at"], "left_semi").unionByName(chains.where("at = 0")).distinct(), "warc-nodes")
    reached = nodes.where("at = 0").select("file", "at")
    jump = nodes.select("file", "at", F.col("leaves").alias("to"))
    rounds = (splits.agg(F.max("n")).first()[0] or 1).bit_length()
    for _ in range(rounds if rounds > 1 else 0):
        step = reached.join(jump, ["file", "at"]).select("file", F.col("to").alias("at"))
        reached = saved(reached.unionByName(step.where("at IS NOT NULL")).distinct(), "warc-reached")
        far = jump.select("file", F.col("at").alias("to"), F.col("to").alias("then"))
        jump = saved(jump.join(far, ["file", "to"]).select("file", "at", F.col("then").alias("to")), "warc-jumps")
    entries = nodes.join(reached, ["file", "at"], "left_semi").select("file", "split", F.col("at").alias("entry"), "last")
    return saved(splits.join(entries, ["file", "split"], "left")
                 .select("file", "split", "base", "entry", F.last("last", ignorenulls=True).over(before).alias("owner")), "warc-entries")


RECORD = T.StructType([T.StructField(n, t) for n, t in (
    ("record_type", T.StringType()), ("record_id", T.StringType()), ("refers_to", T.StringType()), ("url", T.StringType()),
    ("payload_bytes", T.LongType()), ("payload_digest", T.StringType()), ("payload", T.BinaryType()))])


def parse_record(record: bytes, with_payload: bool) -> tuple:
    """One record's fields. A response's payload is measured and hashed; a revisit states both."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = block[:int(fields.get("content-length", 0))]
    kind = fields.get("warc-type")
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    if kind == "revisit":
        size, digest = int(fields.get("x-payload-length", 0)), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    else:
        size, digest = len(payload), b32encode(hashlib.sha1(payload).digest()).decode()
    return (kind, fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-target-uri"), size, digest,
            payload if with_payload and kind != "revisit" else None)


#: A parsed record, or a piece of one that other splits complete.
FOUND = T.StructType([*RECORD.fields, *(T.StructField(n, t) for n, t in (
    ("file", T.LongType()), ("start", T.LongType()), ("part", T.LongType()), ("piece", T.BinaryType())))])


def split_records(batches: Iterator[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    """Parse the true records of each split; what a split begins or ends with may be part of a record."""
    schema = to_arrow_schema(FOUND)
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)
    key, out, size = None, [], 0
    start, need, held, begun = None, 0, [], 0

    def unfinished() -> tuple:
        return (*[None] * len(RECORD), key[0], start, begun, b"".join(held))

    for batch in batches:
        for file, split, value, base, entry, owner in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != (file, split):
                if held:
                    out.append(unfinished())
                key, end = (file, split), base
                start, need, held, begun = owner, entry if entry is not None else float("inf"), [], base
                if split == 0:
                    end, value = base + len(value) + len(MAGIC), None
            if value is None:
                continue
            at = end - len(MAGIC)
            if at >= need:
                if held:
                    out.append(unfinished())
                start, begun, held = at, at, []
                need = at + next_record(value.partition(b"\r\n\r\n")[0])
            held.append(MAGIC + value)
            end += len(value) + len(MAGIC)
            size += len(value)
            if begun == start and end - len(MAGIC) >= need - 4:
                out.append((*parse_record(b"".join(held), with_payload), *[None] * 4))
                held = []
            if size > 8 << 20:
                yield batch_of(out)
                out, size = [], 0
    if held:
        out.append(unfinished())
    yield batch_of(out)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the uncompressed archives in ``path``, with its payload if asked for."""
    found = pieces(spark, path)
    heads = found.select("file", "split", F.octet_length("value").alias("size"),
                         F.expr(r"""CASE WHEN instr(value, '\r\n\r\n') > 0
                                THEN cast(substring_index(cast(value AS STRING), '\r\n\r\n', 1) AS BINARY) END""").alias("head"))
    candidates = saved(heads.mapInArrow(split_chains, "file long, split long, at long, leaves long, last long"), "warc-chains")
    parts = saved(found.join(split_entries(candidates), ["file", "split"]).select("file", "split", "value", "base", "entry", "owner")
                  .mapInArrow(partial(split_records, with_payload=with_payload), FOUND), "warc-records")
    glued = (parts.where("piece IS NOT NULL").groupBy("file", "start")
             .agg(F.array_sort(F.collect_list(F.struct("part", "piece"))).alias("parts"))
             .select(F.expr("cast(concat_ws('', transform(parts, p -> cast(p.piece AS STRING))) AS BINARY)").alias("record")))

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([parse_record(x, with_payload) for x in frame.record], columns=RECORD.names)

    return parts.where("piece IS NULL").select(*RECORD.names).unionByName(glued.mapInPandas(parse, RECORD))


def run_warc_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's payload and record."""
    path = workspace(spark, "warc")
    write_warc(table(spark, root, "pages"), path)
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, '{RECORD_ID}(.*)>', 1) AS BIGINT)")
    return (read_warc(spark, path, with_payload=False)
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")))
