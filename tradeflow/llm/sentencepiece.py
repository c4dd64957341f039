"""SentencePiece encoding and decoding by the Unigram model.

A model file gives pieces and scores. The pieces stand in a double-array trie over
UTF-8 bytes, and the Viterbi algorithm picks the pieces with the best total score.
Characters without a piece fall back to one token per byte. A text gets one blank in
front, and blanks show as U+2581 in piece names; decoding undoes both, so every text
comes back exactly, U+2581 itself included.

Pieces hold blanks only in front, so a text splits at blanks without changing the
result. Each distinct word is solved once and remembered, many words at a time. In
scripts without blanks a word can be a whole text; a long one is cut where no piece
spans the cut, which leaves the result as it is too.

A file whose scores are merge ranks has no log scores; its pieces then get those of
Zipf's law, by rank.

Defined cases: a null text has null tokens; an empty text has none; null tokens decode
to null; very long texts, also without blanks, are encoded whole; of two equally good
ways, the one whose last piece is longer wins.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, table

WORD = re.compile(r" +[^ ]*")
#: Words whose tokens a task remembers, and the bytes they may have in all.
REMEMBERED, REMEMBERED_BYTES = 100_000, 4_000_000
#: Words solved side by side, and their bytes; the arrays for them take about 150 bytes for each of these.
SOLVED, SOLVED_BYTES = 20_000, 1 << 18
#: Bytes after which a word is cut at the next place that allows it.
LONG_WORD = 500


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: the trie's arrays, the score and bytes of each piece, and the token of each byte."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    texts: list[bytes]
    byte_ids: np.ndarray
    unknown: float


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A trie as arrays: the child of state s by byte c is ``base[s] + c`` if ``check`` there names s."""
    ordered = sorted(keys)
    size = 4 * sum(map(len, ordered)) + 1024
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used, tried = bytearray(size), [1] * 257  # where the last node with so many children found room
    used[0] = 1
    level = [(0, 0, len(ordered), 0)]
    while level:
        deeper = []
        for state, low, high, depth in level:
            if low < high and len(ordered[low]) == depth:
                piece[state] = keys[ordered[low]]
                low += 1
            starts, last = [], -1
            for i in range(low, high):
                if ordered[i][depth] != last:
                    last = ordered[i][depth]
                    starts.append((last, i))
            if not starts:
                continue
            at, codes = max(tried[len(starts)], starts[0][0]), [c - starts[0][0] for c, _ in starts]
            while used[at] or any(used[at + c] for c in codes):
                at += 1
            tried[len(starts)] = at
            base[state] = at - starts[0][0]
            for (c, i), end in zip(starts, [i for _, i in starts[1:]] + [high], strict=True):
                used[base[state] + c], check[base[state] + c] = 1, state
                deeper.append((int(base[state]) + c, i, end, depth + 1))
        level = deeper
    top = int(np.flatnonzero(check >= 0).max(initial=0)) + 257
    return base[:top], check[:top], piece[:top]


def pieces_of(names: list[str], scores: list[float], byte_ids: dict[int, int], special: set[int]) -> Pieces:
    """Build the vocabulary. ``special`` tokens never come from text; ``byte_ids`` maps byte values to tokens."""
    texts = [b"" if i in special else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    ids = np.zeros(256, np.int32)
    for value, i in byte_ids.items():
        texts[i], ids[value] = bytes([value]), i
    plain = {texts[i]: i for i in range(len(names) - 1, -1, -1) if i not in special and i not in set(byte_ids.values()) and texts[i]}
    known = np.array(scores, float)
    own = np.array(sorted(plain.values()), int)
    real = own[known[own] > -1e8]
    if len(real) > 1 and (known[real] == np.round(known[real])).all() and len(set(known[real])) == len(real):
        rank = np.argsort(np.argsort(-known[real])) + 1
        known[real] = -np.log(rank) - np.log((1 / rank).sum())
    lowest = known[real].min() if len(real) else 0.0
    return Pieces(*double_array(plain), known, texts, ids, float(lowest) - 10)


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file that has byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    return pieces_of(names, [model.get_score(i) for i in range(n)], {int(names[i][1:-1], 16): i for i in range(n) if model.is_byte(i)},
                     {i for i in range(n) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)})


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every stretch, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def occurrences(data: np.ndarray, end: np.ndarray, model: Pieces) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, stop and number of every piece that occurs, by length. ``end`` says for each byte where its word ends."""
    # The trie is walked from all positions at once.
    at, state, depth = np.arange(len(data)), np.zeros(len(data), np.int32), 0
    found = []
    while len(at):
        child = model.base[state] + data[at + depth]
        ok = model.check[child] == state
        at, state, depth = at[ok], child[ok], depth + 1
        hit = model.piece[state] >= 0
        found.append((at[hit], at[hit] + depth, model.piece[state[hit]]))
        more = at + depth < end[at]
        at, state = at[more], state[more]
    return found


def short_parts(word: bytes, model: Pieces) -> Iterator[bytes]:
    """Cut a long word between characters where no piece spans the cut. Where there is no such place, it stays whole."""
    start, size = 0, SOLVED_BYTES
    longest = max(map(len, model.texts))
    while len(word) - start > LONG_WORD:
        size = min(size, len(word) - start)
        data = np.frombuffer(word, np.uint8, size, start).astype(np.int32)
        inside = np.zeros(size + 1, np.int64)
        for begin, stop, _ in occurrences(data, np.full(size, size), model):
            inside += np.bincount(begin + 1, minlength=size + 1) - np.bincount(stop, minlength=size + 1)
        free = np.flatnonzero((np.cumsum(inside)[:size] == 0) & ((data & 0xC0) != 0x80))
        # Pieces that reach beyond these bytes are not seen.
        free = free[free <= (size if start + size == len(word) else size - longest)]
        nth = np.searchsorted(free, np.arange(LONG_WORD, size, LONG_WORD))
        cuts = np.unique(free[nth[nth < len(free)]]).tolist()
        for a, b in zip([0, *cuts], cuts, strict=False):
            yield word[start + a:start + b]
        if start + size == len(word):
            start += cuts[-1] if cuts else 0
            break
        start, size = (start + cuts[-1], SOLVED_BYTES) if cuts else (start, 2 * size)
    yield word[start:]


def best_pieces(words: list[bytes], model: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The best tokens of all words in a row, and how many each word has."""
    size = np.array([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
    first = np.cumsum(size) - size
    end = np.repeat(first + size, size)
    found = occurrences(data, end, model)
    # Characters without a piece of their own may also go byte by byte; the first byte bears the cost.
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    width = np.diff(np.r_[lead, len(data)])
    single = np.zeros(len(data), bool)
    for start, stop, _ in found[:4]:
        single[start[np.isin(start, lead) & (stop - start == width[np.searchsorted(lead, start).clip(max=len(lead) - 1)])]] = True
    alone = ~single[lead]
    loose = spread(lead[alone], width[alone])
    cost = np.zeros(len(data))
    cost[lead] = model.unknown
    start = np.concatenate([f[0] for f in found] + [loose])
    stop = np.concatenate([f[1] for f in found] + [loose + 1])
    token = np.concatenate([f[2] for f in found] + [model.byte_ids[data[loose]]])
    gain = np.concatenate([model.scores[f[2]] for f in found] + [cost[loose]])
    # Viterbi over all words side by side, from their first bytes to their last.
    offset = np.repeat(np.arange(len(words)), size)
    node = stop + offset[start]  # each word has one node more than bytes
    origin = start + offset[start]
    order = np.lexsort((start, stop - first[offset[start]]))
    node, origin, token, gain = node[order], origin[order], token[order], gain[order]
    steps = (stop - first[offset[start]])[order]
    best, via = np.full(len(data) + len(words), -np.inf), np.zeros(len(data) + len(words), np.int64)
    best[first + np.arange(len(words))] = 0
    cuts = np.r_[0, np.flatnonzero(np.diff(steps)) + 1, len(steps)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        value = best[origin[a:b]] + gain[a:b]
        np.maximum.at(best, node[a:b], value)
        won = np.flatnonzero(value == best[node[a:b]])[::-1] + a  # of equals, the longest piece is written last
        via[node[won]] = won
    here, word = first + size + np.arange(len(words)), np.arange(len(words))
    tokens, owners = [], []
    while len(word):
        step = via[here]
        tokens.append(token[step])
        owners.append(word)
        here = origin[step]
        more = here > first[word] + word
        here, word = here[more], word[more]
    owner = np.concatenate(owners)[::-1]
    return np.concatenate(tokens)[::-1][np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


class Encoder(dict):
    """Numbers the distinct words it meets and keeps their tokens."""

    def __init__(self, model: Pieces) -> None:
        self.model, self.new, self.size = model, [], 0
        self.tokens, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        if len(self) > REMEMBERED or self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
            self.tokens, self.starts, self.counts = self.tokens[:0], self.starts[:0], self.counts[:0]
        numbers, ends = [], []
        for text in texts:
            if text:
                numbers += map(self.__getitem__, WORD.findall(f" {text}"))
            ends.append(len(numbers))
        if self.new:
            parts = words = [w.encode() for w in self.new]
            size = np.array(list(map(len, words)))
            self.size += int(size.sum())
            long = size.max() > LONG_WORD
            if long:
                cut = [list(short_parts(w, self.model)) if len(w) > LONG_WORD else [w] for w in words]
                parts = [p for w in cut for p in w]
                size = np.array(list(map(len, parts)))
            turn = (np.cumsum(size) - size) // SOLVED_BYTES + np.arange(len(parts)) // SOLVED
            cuts = np.r_[0, np.flatnonzero(np.diff(turn)) + 1, len(parts)]
            tokens, counts = (np.concatenate(x) for x in zip(*[best_pieces(parts[a:b], self.model) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], strict=True))
            if long:
                each = np.array(list(map(len, cut)))
                counts = np.add.reduceat(counts, np.cumsum(each) - each)
            self.starts = np.r_[self.starts, len(self.tokens) + np.cumsum(counts) - counts]
            self.tokens, self.counts, self.new = np.r_[self.tokens, tokens.astype(np.int32)], np.r_[self.counts, counts], []
        number = np.array(numbers, np.int64)
        counts = self.counts[number]
        offsets = np.r_[0, np.cumsum(counts)][np.r_[0, np.array(ends, np.int64)]].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(self.tokens[spread(self.starts[number], counts)]),
                                        mask=pa.array([t is None for t in texts]))


class Decoder:
    """Turns lists of tokens back into texts."""

    def __init__(self, model: Pieces) -> None:
        self.length = np.array([len(t) for t in model.texts])
        self.start, self.flat = np.cumsum(self.length) - self.length, np.frombuffer(b"".join(model.texts), np.uint8)

    def decode(self, lists: pa.ListArray) -> list[str | None]:
        ids = lists.flatten().to_numpy()
        ends = np.cumsum(np.r_[0, lists.value_lengths().fill_null(0).to_numpy()])
        data = self.flat[spread(self.start[ids], self.length[ids])].tobytes()
        cuts = np.r_[0, np.cumsum(self.length[ids])][ends].tolist()
        return [data[a:b].decode("utf-8", "replace")[1:] if ok else None
                for a, b, ok in zip(cuts[:-1], cuts[1:], lists.is_valid().to_pylist(), strict=True)]


def _added(docs: DataFrame, source: str, new: dict[str, str], task) -> DataFrame:
    """``docs`` with the columns ``new`` (name and type) that ``task`` makes of each Arrow batch's column ``source``."""
    kept = [c for c in docs.columns if c not in new]
    short, made = [f"c{i}" for i in range(len(kept))], [f"new{i}" for i in range(len(new))]
    rows = docs.select(*[F.col(f"`{c}`").alias(s) for c, s in zip(kept, short, strict=True)], F.col(f"`{source}`").alias("value"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, columns in task(batches):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], [*short, *made])

    schema = rows.select(*short, *[F.lit(None).cast(t).alias(m) for m, t in zip(made, new.values(), strict=True)]).schema
    return rows.mapInArrow(run, schema).toDF(*kept, *new)


def encode(docs: DataFrame, model: Broadcast[Pieces], text: str = "text", name: str = "token_ids", exact: str | None = None) -> DataFrame:
    """``docs`` with the tokens of ``text``, and if ``exact`` names a column, whether they decode to the text again."""
    def task(batches):
        encoder, decoder = Encoder(model.value), Decoder(model.value)
        for batch in batches:
            for part in slices(batch, "value", 1 << 20):
                texts = part.column("value").to_pylist()
                tokens = encoder.encode(texts)
                same = [pa.array([a == b for a, b in zip(decoder.decode(tokens), texts, strict=True)], pa.bool_())] if exact else []
                yield part, [tokens, *same]
    return _added(docs, text, {name: "array<int>"} | ({exact: "boolean"} if exact else {}), task)


def decode(docs: DataFrame, model: Broadcast[Pieces], tokens: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``tokens`` stand for. Bytes that form no character become U+FFFD."""
    def task(batches):
        decoder = Decoder(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield part, [pa.array(decoder.decode(part.column("value")), pa.string())]
    return _added(docs, tokens, {name: "string"}, task)


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast[Pieces]:
    """The vocabulary for all executors. Without ``path``, the first model file in the folder TOKENIZER_DIR."""
    folder = os.environ.get("TOKENIZER_DIR", ".")
    path = path or os.path.join(folder, min(f for f in os.listdir(folder) if f.endswith(".model")))
    return spark.sparkContext.broadcast(load_pieces(path))


def run_sentencepiece(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, and whether they decode to its text again."""
    docs = encode(table(spark, root, "documents").select("doc_id", "text"), vocabulary(spark), exact="exact")
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "exact")
