"""Fill-in-the-middle, packing and source divergence against plain models, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradeflow.llm import fill_middle, packing, source_divergence

DOCS = "doc_id long, text string, lang string, source string, output string"
WORDS = "The quick brown fox jumps over a lazy dog while SEVEN old friends' naïve ÉCOLE watch 12 x-rays".split()
ODD = [None, "", " \n", "word", "a<P>b c d", "a <M", "S> b < M>", "  two  words \n", "\ttab\x0bvt\x0c", "ένα δύο τρία", "long " * 30_000, "z" * 5_000]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [*ODD, *[" ".join(rng.choices(WORDS, k=rng.randint(1, 900))) for _ in range(240)]]
    made = [(i, t, rng.choice(["en", "de", None]), rng.choice(["web", "books", "", None, "wiki", "news"]), "x") for i, t in enumerate(texts)]
    return [*made, made[-1], (None, "no id", "en", "web", "x"), (None, "no id", "en", "web", "x"), (900, "only here", "fr", "web", "x")]


def cut(doc_id, text):
    """The number of units, form, prefix, middle and suffix, by the rule in its plainest form."""
    units = [m.end() for m in re.finditer(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)]
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = ([0, *units][k] for k in sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1))))
    plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50
    return len(units), "plain" if plain else "spm" if h[3] % 100 < 80 else "psm", text[:a], text[a:b], text[b:]


def test_fill_in_middle_matches_the_plain_rule_and_restores(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    out = fill_middle.restore(fill_middle.fill_in_middle(docs))
    assert out.columns == ["doc_id", "text", "lang", "source", *fill_middle.FIELDS, "restored"]
    got = out.collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "spm", "psm"}
    for r in got:
        n, form, prefix, middle, suffix = cut(r.doc_id, r.text or "")
        forms = {"plain": r.text or "", "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) == (n, form, *sizes, forms[form], r.text or "")


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_make_up_all_documents(spark, rows, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 20)
    pieces = packing.pack(spark.createDataFrame(rows, DOCS), tokenizer_file())
    got = [r for r in pieces.collect() if r.doc_id is not None]
    model = Tokenizer.from_file(tokenizer_file())
    texts = {r[0]: r[1] or "" for r in rows}
    copies = Counter(r[0] for r in rows)
    for doc, text in texts.items():
        if doc is None:
            continue
        ids = np.array([*model.encode(text, add_special_tokens=False).ids, 1], "<u4")
        mine = [r for r in got if r.doc_id == doc]
        assert all(r.doc_tokens == len(ids) and bytes(r.ids) == ids[r.start:r.start + r.length].tobytes() for r in mine)
        assert Counter(at for r in mine for at in range(r.start, r.start + r.length)) == dict.fromkeys(range(len(ids)), copies[doc])


@pytest.mark.parametrize(("together", "remembered"), [(2 << 20, 40 << 20), (50, 2_000)])
def test_words_have_the_tokens_of_their_texts(monkeypatch, together, remembered):
    monkeypatch.setattr(packing, "TOGETHER", together)
    monkeypatch.setattr(packing, "REMEMBERED", remembered)
    # Made up for the test: letters that combine, change or part when the tokenizer normalizes them, marks and special tokens.
    parts = ["a", "Wo", "the", "é", "É", "e\u0301", "İ", "ß", "Σ", "ж", "ế", "語", "\u1100", "\u1161", "ª", "ŉ", "\u0338", "'", "'s", "'ll", "<", "|", ">",
             "<|endoftext|>", "</w>", "3", "²", "٣", ".", ",", "(", ")", "-", "\0", "\x1c", "\x85", "\xa0", "\u3000", " ", " ", " ", "\n"]
    rng = random.Random(together)
    texts = ["", " ", *["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(3_000)]]
    with open(tokenizer_file(), encoding="utf-8") as file:
        words = packing.Words(file.read())
    got = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(t.encode() for t in texts)]
    assert got == [[*e.ids, 1] for e in Tokenizer.from_file(tokenizer_file()).encode_batch(texts, add_special_tokens=False)]


def test_letters_are_tokenized_once_whatever_marks_surround_them(monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as file:
        words = packing.Words(file.read())
    seen, numbers = [], words.numbers
    monkeypatch.setattr(words, "numbers", lambda texts: seen.extend(texts) or numbers(texts))
    for texts in (["Thereof, (thereof) été", 'thereof. "thereof"'], ["thereof; -thereof!", "(été) été?"]):
        list(words.encode(t.encode() for t in texts))
    assert " ".join(seen).count("thereof") == " ".join(seen).count("été") == 1


def test_sequences_are_gapless_and_hardly_padded(spark, rows):
    pieces = packing.pack(spark.createDataFrame(rows, DOCS), tokenizer_file()).collect()
    used, padded = Counter(), 0
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    for n in used.values():
        padded += 0 if n & (n - 1) == 0 else 2048 - n
    assert max(used.values()) <= 2048 and padded < 0.01 * sum(used.values())


def test_whole_sequences_hold_their_pieces_in_order(spark):
    pieces = spark.createDataFrame([(5, 2, b"\2\0\0\0"), (5, 0, b"\7\0\0\0\1\0\0\0"), (6, 0, b"\3\0\0\0\4\0\0\0")], "sequence_id long, offset long, ids binary")
    got = {r.sequence_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in packing.sequences(pieces, length=8, padding=9).collect()}
    assert got == {5: [7, 1, 2, 9, 9, 9, 9, 9], 6: [3, 4]}


def test_first_fit_takes_the_first_sequence_with_room():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 100) for _ in range(500)), reverse=True)
    free, want = [100] * 500, []
    for s in sizes:
        want.append(next(i for i, room in enumerate(free) if room >= s))
        free[want[-1]] -= s
    assert packing.first_fit(sizes, 100) == want
    assert packing.first_fit([], 100) == []


def divergences(rows, min_docs):
    """Every pair of sources and every typical term, with whole numbers of any size."""
    counts, documents = {}, {}
    for _, text, lang, source, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(words)
        documents.setdefault(lang or "", Counter()).update(set(words))
    f = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in counts.items():
        terms = [t for t, n in documents[lang].items() if n >= min_docs]
        shares = lambda c, terms=terms: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[x] for x in terms) + 2 * len(terms)) for t in terms}
        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            others = sorted((-sum(f(p[s][t], p[o][t]) for t in terms), o.encode()) for o in sources if o != s)
            typical = sorted((-f(p[s][t], q[t]), t.encode()) for t in terms if sources[s][t] and p[s][t] > q[t])[:10]
            for part, ranked in (("pair", others), ("term", typical)):
                yield from ((lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked))


@pytest.mark.parametrize(("sources", "terms"), [(64, 8_192), (2, 3)])
def test_source_divergence_matches_brute_force(spark, rows, monkeypatch, sources, terms):
    monkeypatch.setattr(source_divergence, "SOURCES", sources)
    monkeypatch.setattr(source_divergence, "TERMS", terms)
    got = source_divergence.source_divergence(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, got)) == sorted(divergences(rows, 10))


def test_shares_of_very_large_counts_are_exact(spark):
    from pyspark.sql import functions as F
    n, total = 9 * 10**17, 10**18 + 7
    got = spark.range(1).select(source_divergence.share(F.lit(n), F.lit(total), F.lit(1000))).first()[0]
    assert got == 1 + 10**9 * (n + 2) // (total + 2000)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    for out in (fill_middle.restore(fill_middle.fill_in_middle(docs)), packing.pack(docs, tokenizer_file()), source_divergence.source_divergence(docs)):
        assert out.count() == 0


def test_check_sums_are_those_of_the_token_bytes(spark):
    from pyspark.sql import functions as F
    assert spark.range(1).select(F.crc32(F.lit(b"\1\0\0\0"))).first()[0] == zlib.crc32(b"\1\0\0\0")
