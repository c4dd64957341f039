"""Packing documents into training sequences of a fixed length, with little padding.

Documents are dealt at random over tasks, and each task packs groups of bounded size on
their own. Whole sequences are cut off a long document first. What is left of each document
goes, longest first, into the first sequence with room: a tournament tree over the free
places finds it in as many steps as the logarithm of the group's sequences. The emptiest
sequences are then taken apart to fill the gaps that remain in the others, and a group's
rest becomes sequences whose length is a power of two, which need no padding.

The result has one row for each piece: a run of a document's tokens at its place in a
sequence. :func:`sequences` puts the pieces together.

Defined cases: a null text counts as empty, and an empty text has one token, the end mark;
a document of any length is cut, never shortened; rows that repeat are packed each on their own.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradeflow.llm.common import table, whole_text, word_blocks

LENGTH = 2048
#: The token that ends a document.
END = 1
#: Tokens that are packed together, in sequences.
GROUP = 1_000
#: Gaps up to this many tokens are padded rather than filled with so short a piece.
PADDED = 8
#: Bytes that a worker may use to remember the tokens of words; besides its letters and tokens, a word takes about 200.
REMEMBERED = 40 << 20
#: Bytes of texts whose new words are learned together.
TOGETHER = 2 << 20
Piece = tuple[int | None, int, bytes, int]
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Words(dict):
    """The tokens of words met so far, as bytes. Words part at blanks, where the tokenizer always parts them too.

    If the tokenizer marks the ends of words, it must also part letters from the ``MARKS`` around them:
    then "word", "word," and "(word)" share the tokens of their letters.
    """

    #: Characters that are cut off around letters. An apostrophe can belong to the letters after it, and "<" begins a special token.
    MARKS = (string.digits + string.punctuation).translate({ord("'"): None, ord("<"): None}).encode()
    #: Where letters are looked for: from Latin to Georgian, and Latin and Greek with accents. None of them combine with each other.
    ALPHABETS = (*range(0x1100), *range(0x1E00, 0x2000))

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer, self.bytes = Tokenizer.from_str(tokenizer), 0
        suffix, names = json.loads(tokenizer)["model"].get("end_of_word_suffix"), self.tokenizer.get_vocab()
        self.ends = np.zeros(max(names.values()) + 1, bool)
        self.ends[[i for name, i in names.items() if suffix and name.endswith(suffix)]] = True
        letters = [c for c in map(chr, self.ALPHABETS) if c.isalpha()]
        # Letters that the tokenizer keeps in one word with those beside them.
        self.letters = {c for c, ids in zip(letters, self.numbers([f"a{c}a" for c in letters]), strict=True) if self.ends[ids].sum() == 1}

    def numbers(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The tokens of new words. They are remembered while there is room; frequent words are met early."""
        parts, plain, others = {}, set(), set()
        for word in words:
            letters = word.strip(self.MARKS)
            if letters and self.letters.issuperset(letters.decode("utf-8", "replace")):
                plain.add(letters)
                if letters != word:
                    parts[word] = before, _, after = word.partition(letters)
                    others |= {before, after}
            else:
                others.add(word)
        found = {w: self[w] for w in plain | others if w in self}
        plain, others = list(plain - found.keys()), list(others - found.keys())
        new = dict(zip(others, (ids.tobytes() for ids in self.numbers([w.decode("utf-8", "replace") for w in others])), strict=True))
        if plain:
            (ids,) = self.numbers([b" ".join(plain).decode()])
            cuts, data = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), ids.tobytes()
            new.update(zip(plain, (data[a:b] for a, b in pairwise([0, *cuts])), strict=True))
        found |= new
        new |= {word: b"".join([found[p] for p in pieces]) for word, pieces in parts.items()}
        if self.bytes < REMEMBERED:
            self.update(new)
            self.bytes += 200 * len(new) + 3 * sum(map(len, new))
        return found | new

    def tokens(self, texts: list[bytes]) -> Iterator[bytes]:
        """The tokens of each text. New words of all texts are learned at once, which takes much less time than one text after the other."""
        words, ends = [], [0]
        for text in texts:
            words += text.split()
            ends.append(len(words))
        ids = list(map(self.get, words))
        new = [i for i, known in enumerate(ids) if known is None]
        found = self.learn({words[i] for i in new}) if new else {}
        for i in new:
            ids[i] = found[words[i]]
        return (b"".join(ids[a:b]) for a, b in pairwise(ends))

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The tokens of each text and the end mark, as little-endian 32-bit numbers."""
        end, held, size = END.to_bytes(4, "little"), [], 0
        for text in texts:
            # The tokenizer takes no notice of case, except in the names of special tokens.
            text = text if b"<|" in text else text.lower()
            if size + len(text) > TOGETHER:
                yield from (ids + end for ids in self.tokens(held))
                held, size = [], 0
            if len(text) > TOGETHER:
                yield b"".join([*(ids for block in word_blocks(text) for ids in self.tokens([block])), end])
            else:
                held.append(text)
                size += len(text)
        yield from (ids + end for ids in self.tokens(held))


@lru_cache(maxsize=1)
def known_words(tokenizer: str) -> Words:
    """The words of a tokenizer, given as JSON text; a worker keeps them from task to task."""
    return Words(tokenizer)


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin that each size goes to, in turn: the first with room, by a tournament tree of free places."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free, bins = [capacity] * (2 * leaves), []
    for size in sizes:
        node = 1
        while node < leaves:
            node *= 2
            node += free[node] < size
        bins.append(node - leaves)
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


Places = list[tuple[int, int, int]]


def take(pieces: Places, size: int) -> Places:
    """Move up to ``size`` tokens from the end of a sequence; the last piece may be cut."""
    moved = []
    while size and pieces:
        doc, start, n = pieces.pop()
        moved.append((doc, start, min(n, size)))
        if n > size:
            pieces.append((doc, start + size, n - size))
        size -= moved[-1][2]
    return moved


def packed(sizes: list[int], length: int) -> list[Places]:
    """Sequences of pieces (document, start, length) for documents shorter than a sequence.

    All but one are full. What is left for the last goes into sequences of a power of two, which need no padding.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    bins: dict[int, Places] = {}
    for i, b in zip(order, first_fit([sizes[i] for i in order], length), strict=True):
        bins.setdefault(b, []).append((i, 0, sizes[i]))
    count = lambda pieces: sum(p[2] for p in pieces)
    full, done = sorted(bins.values(), key=count), []
    while full:
        pieces = full.pop()  # the fullest; the emptiest, which comes first, fills its gap
        while full and (gap := length - count(pieces)) > PADDED:
            pieces += take(full[0], gap)
            if not full[0]:
                del full[0]
        while 0 < (size := count(pieces)) < length - PADDED:
            done.append(take(pieces, 1 << size.bit_length() - 1))
        if pieces:
            done.append(pieces)
    return done


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The pieces of all ``docs``: document, start and length there, ids (little-endian 32-bit numbers),
    the document's number of tokens, the sequence and the offset in it.

    ``tokenizer`` is a file of the library tokenizers. It is sent to the executors, which need not see its path.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        words = known_words(model.value)
        number = TaskContext.get().partitionId() << 40

        def written(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for pieces in sequences:
                offset = 0
                for doc, start, ids, total in pieces:
                    rows.append((doc, start, len(ids) // 4, ids, total, number, offset))
                    offset += len(ids) // 4
                number += 1
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                              [c.split()[0] for c in PIECE.split(", ")])

        def group(held: list[Piece]) -> pa.RecordBatch:
            return written([[(held[i][0], held[i][1] + start, held[i][2][4 * start:4 * (start + size)], held[i][3]) for i, start, size in pieces]
                            for pieces in packed([len(ids) // 4 for _, _, ids, _ in held], length)])

        held, tokens = [], 0
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            for doc, ids in zip(batch.column("id").to_pylist(), words.encode(texts), strict=True):
                total = len(ids) // 4
                rest = total // length * length
                for start in range(0, rest, length * 100):
                    yield written([[(doc, at, ids[4 * at:4 * (at + length)], total)] for at in range(start, min(start + length * 100, rest), length)])
                if rest < total:
                    held.append((doc, rest, ids[4 * rest:], total))
                    tokens += total - rest
                if tokens >= GROUP * length:
                    yield group(held)
                    held, tokens = [], 0
        if held:
            yield group(held)

    rows = docs.select(F.col(doc_id).cast("long").alias("id"), whole_text(text).alias("text"))
    return (rows.withColumn("place", F.xxhash64("id", "text")).repartition("place").sortWithinPartitions("place")
            .select("id", F.col("text").cast("binary").alias("text")).mapInArrow(task, PIECE))


def sequences(pieces: DataFrame, length: int = LENGTH, padding: int = 0) -> DataFrame:
    """One row per sequence: its id and its tokens, padded to ``length`` unless their number is a power of two."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece.ids))
    size = F.octet_length("ids") / 4
    padded = F.rpad("ids", 4 * length, F.lit(padding.to_bytes(4, "little")))
    return (pieces.groupBy("sequence_id").agg(joined.alias("ids"))
            .select("sequence_id", F.when(F.bit_count(size.cast("long")) == 1, F.col("ids")).otherwise(padded).alias("ids")))


def run_pack(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies, with a check sum of its tokens."""
    pieces = pack(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
