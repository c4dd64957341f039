"""Unigram tokens against a plain search for the best pieces, with pieces and texts made up for the test."""

from __future__ import annotations

import random

import pytest

from tradeflow.llm import sentencepiece

LETTERS = "ab語é"


def best_score(text, scores, unknown):
    """The best total score of ``text`` (a word with a blank in front), one character after the other."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        ways = [best[start] + scores[text[start:end]] for start in range(end) if text[start:end] in scores]
        best.append(max([*ways, *([best[end - 1] + unknown] if text[end - 1] not in scores else [])]))
    return best[-1]


@pytest.mark.parametrize(("long", "solved"), [(500, 1 << 18), (10, 1 << 18), (10, 40)])
def test_tokens_have_the_best_score_and_decode(monkeypatch, long, solved):
    monkeypatch.setattr(sentencepiece, "LONG_WORD", long)
    monkeypatch.setattr(sentencepiece, "SOLVED_BYTES", solved)
    rng = random.Random(long + solved)
    made = {"".join(rng.choices(LETTERS, k=rng.randint(2, 4))) for _ in range(25)} | {" a", " 語b", " ", "a", "b", "語"}
    scores = {piece: -rng.uniform(1, 9) for piece in sorted(made)}
    names = ["<unk>", *[f"<0x{i:02X}>" for i in range(256)], *[p.replace(" ", "▁") for p in scores]]
    model = sentencepiece.pieces_of(names, [0.0] * 257 + [*scores.values()], {i: i + 1 for i in range(256)}, {0})
    texts = [None, "", " ", *["".join(rng.choices(LETTERS + "xö ", k=rng.randint(1, 300))) for _ in range(200)]]
    lists = sentencepiece.Encoder(model).encode(texts)
    assert sentencepiece.Decoder(model).decode(lists) == texts
    for text, tokens in zip(texts, lists.to_pylist(), strict=True):
        if not text:
            continue
        total, at, data = 0.0, 0, f" {text}".encode()
        for token in tokens:
            if token > 256:
                total += scores[names[token].replace("▁", " ")]
            elif data[at] & 0xC0 != 0x80:
                total += model.unknown
            at += len(model.texts[token])
        want = sum(best_score(word, scores, model.unknown) for word in sentencepiece.WORD.findall(f" {text}"))
        assert total == pytest.approx(want)
