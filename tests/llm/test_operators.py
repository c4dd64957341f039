"""The training-data operators against plain models, on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from tradeflow.llm import (jaccard_join, language_id, line_dedup, mixing, pii, quality, sentencepiece, topk_search, vector_dedup,
                           warc)
from tradeflow.llm.groups import components

DOCS = "doc_id long, text string, lang string, source string, row string"
WORDS = "the quick brown fox jumps over a lazy dog while seven old friends watch from their warm window".split()


def documents(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    some = [" ".join(rng.choices(WORDS, k=rng.randint(8, 60))) for _ in range(40)]
    near = [" ".join([*some[0].split(), *["extra"] * k]) for k in range(3)]
    return [None, "", " \n", "word", "Menu\nword", *["menu \nline"] * 10, *some, *near, some[3], "long " * 30_000]


def test_line_dedup_matches_sql(spark, texts):
    docs = documents(spark, texts)
    out = line_dedup.drop_common_lines(docs)
    got = {r.doc_id: (r.n_lines, r.n_dropped) for r in out.collect()}
    with duckdb.connect() as db:
        documents_table = docs.toArrow()
        db.register("documents", documents_table)
        assert got == {r[0]: r[1:3] for r in db.sql(line_dedup.LINE_DEDUP_SQL).fetchall()}
    assert out.columns[:5] == docs.columns


def test_mix_keeps_targets_and_caps(spark):
    rows = [(i, "w " * (i % 50), "en", "abc"[i % 3], "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.plan_mix(docs).collect()
    taken = Counter()
    for r in plan:
        assert 0 <= r.copies <= 2
        taken[r.target] += r.copies * r["size"]
    assert all(abs(words - target) <= 50 for target, words in taken.items())
    assert sorted((r.doc_id, r.copies) for r in mixing.plan_mix(docs).collect()) == sorted((r.doc_id, r.copies) for r in plan)
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in plan)


def test_targets_reshare_what_a_full_source_cannot_take():
    assert mixing.source_targets([10, 100, 0], [3, 1, 2], 110, 2) == [20, 90, 0]


def test_jaccard_classes_match_brute_force(spark, texts):
    grams = []
    for t in texts:
        w = (t or "").lower().split()
        grams.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    alike = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [sum(alike(a, b) for j, b in enumerate(grams) if i != j) for i, a in enumerate(grams)]
    got = {r.doc_id: r for r in jaccard_join.jaccard_classes(documents(spark, texts)).collect()}
    assert [got[i].n_links for i in range(len(texts))] == links
    first = {i: min([i, *[j for j, b in enumerate(grams) if alike(a, b)]]) for i, a in enumerate(grams)}
    while any(first[first[i]] != first[i] for i in first) or any(first[i] != first[j] for i, a in enumerate(grams) for j, b in enumerate(grams) if alike(a, b)):
        first = {i: min([first[first[i]], *[first[j] for j, b in enumerate(grams) if alike(a, b)]]) for i, a in enumerate(grams)}
    assert {i: r.class_id for i, r in got.items()} == first


def test_pairs_meet_though_all_their_groups_split_to_the_last(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL", 1)
    rng = np.random.default_rng(3)
    one = rng.integers(0, 1 << 32, (1000, jaccard_join.SKETCH), np.uint32)
    other = np.where(rng.random(one.shape) < 0.8, one, one + np.uint32(1))
    rows = [(i + 1000 * k, bytearray(s.tobytes())) for k, side in enumerate((one, other)) for i, s in enumerate(side)]
    links = jaccard_join.candidate_links(spark.createDataFrame(rows, "id long, sketch binary"), 0.8, 0.999)
    assert links.select("a", "b").distinct().count() >= 996


def test_texts_that_share_a_passage_hardly_meet(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL", 20)
    rng, written, saved = np.random.default_rng(6), [], jaccard_join.saved
    monkeypatch.setattr(jaccard_join, "saved", lambda df, label: written.append((label, saved(df, label))) or written[-1][1])
    own = rng.integers(0, 1 << 32, (2000, jaccard_join.SKETCH), np.uint32)
    texts = np.where(rng.random(own.shape) < 0.2, own[0], own)
    jaccard_join.candidate_links(spark.createDataFrame([(i, bytearray(c.tobytes())) for i, c in enumerate(texts)], "id long, sketch binary"), 0.8, 0.999)
    assert sum(df.count() for label, df in written if label == "paths-shared") < 10 * len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    assert Counter(r.component for r in components(links).collect()) == {0: 201, 500: 2}


def vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 16))
    rows = [*base, *(base[:20] + 0.03 * rng.standard_normal((20, 16))), base[0], base[0]]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    return np.array(rows, np.float32).astype(float), spark.createDataFrame(data, "vec_id long, embedding array<float>")


def test_vector_links_match_brute_force(spark):
    matrix, data = vectors(spark)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    got = {r.vec_id: r for r in vector_dedup.near_classes(data).collect()}
    assert [got[i].n_links for i in range(len(unit))] == ((unit @ unit.T >= 0.95).sum(axis=1) - 1).tolist()
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(6))


@pytest.mark.parametrize("rows", [2_000, 1_000_000, 10_000_000])
def test_near_vectors_share_ranges_whatever_the_table_size(rows):
    rng = np.random.default_rng(4)
    one, other = (vector_dedup.unit(rng.standard_normal((10_000, 64))) for _ in range(2))
    other = vector_dedup.unit(other - (one * other).sum(axis=1, keepdims=True) * one)
    both = np.r_[one, 0.95 * one + np.sqrt(1 - 0.95**2) * other]
    own, sets = vector_dedup.range_sets(rows, vector_dedup.LINES, 0.99)
    met = np.zeros(len(one), bool)
    for key in vector_dedup.range_keys(both, np.sqrt(0.1 / 64), own, sets, np.random.default_rng(64)):
        met |= key[:len(one)] == key[len(one):]
    assert met.mean() >= 0.987


def test_top_k_matches_brute_force(spark):
    matrix, data = vectors(spark)
    whole = np.floor(256 * matrix).astype(int)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk_search.top_k(data, data.where("vec_id % 10 = 0"), 5).where("query_id < 80").collect()}
    for q in range(0, 80, 10):
        ranked = sorted(((-int(whole[q] @ whole[j]), j) for j in range(len(whole)) if j != q))
        # the all-zero vector takes part as well
        ranked = sorted([*ranked, (0, 1002)])[:5]
        assert [got[q, k + 1] for k in range(5)] == [(j, -s) for s, j in ranked]


def test_top_k_of_large_components_has_all_answers(spark):
    data = spark.createDataFrame([(i, [1e5, 1e5]) for i in range(12)], "vec_id long, embedding array<float>")
    got = topk_search.top_k(data, data.where("vec_id = 1"), 3, scale=1 << 10).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [0, 2, 3]


def test_warc_ignores_records_inside_payloads(spark, tmp_path):
    trap = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(i, "http://a", f"{i} " + trap * (i % 5) + "é" * i) for i in range(60)] + [(98, None, None), (99, "u", ""), (100, "u", trap * 50)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/w")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2500")  # splits smaller than a record
        got = {r.record_id: (r.record_type, r.payload) for r in warc.read_warc(spark, f"{tmp_path}/w").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(rows) and got.pop("<urn:x-page:98>") == ("revisit", None)
    assert got == {f"<urn:x-page:{i}>": ("response", (h or "").encode()) for i, _, h in rows if i != 98}


def test_tokens_are_optimal_and_decode():
    names = ["<unk>", *[f"<0x{i:02X}>" for i in range(256)], "▁", "a", "b", "ab", "▁a", "bab"]
    scores = [0.0] * 257 + [-3.5, -2.0, -2.5, -3.1, -2.2, -4.4]
    model = sentencepiece.pieces_of(names, scores, {i: i + 1 for i in range(256)}, {0})
    lists = sentencepiece.Encoder(model).encode(["abab", "", None, "a ▁é b"])
    assert [names[i] for i in lists[0].as_py()] == ["▁a", "bab"]
    assert sentencepiece.Decoder(model).decode(lists) == ["abab", "", None, "a ▁é b"]


def test_language_of_mixed_and_empty_texts(spark):
    rng = random.Random(2)
    german = "der schnelle braune fuchs springt über den faulen hund während alte freunde zusehen".split()
    make = lambda words, n: " ".join(rng.choices(words, k=n))
    train = documents(spark, [make(WORDS, 40) for _ in range(20)]).unionByName(documents(spark, [make(german, 40) for _ in range(20)], "de"))
    docs = documents(spark, [make(WORDS, 30), make(german, 30), make(WORDS, 60) + " " + make(german, 20), None, "12 !"])
    got = {r.doc_id: r for r in language_id.identify(docs, language_id.train(train)).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "de", "en", "und", "und"]
    assert got[0].score > 0.95 and 0.5 < got[2].score < 0.95


def test_quality_rules_separate_junk(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choices(WORDS, k=30)) for _ in range(60)]
    rows = [(t, 1) for t in good] + [(t.replace(" ", "*** "), 0) for t in good]
    model = quality.train(spark.createDataFrame(rows, "text string, quality int"), "quality")
    scored = quality.score_quality(spark.createDataFrame([*rows, (None, None), ("", None)], "text string, quality int"), model).collect()
    assert all(r.predicted == r.quality for r in scored if r.quality is not None) and all(0 <= r.score <= 1 for r in scored)


def test_regular_personal_data():
    text = "é a.b@mail.example.com 10.0.0.255 10.0.0.256 4111 1111 1111 1111 4111 1111 1111 1112 x +1 (499) 555-6503"  # made-up data
    assert [(text[a:b], k) for a, b, k in pii.regular_spans(text)] == [("a.b@mail.example.com", "email"), ("10.0.0.255", "ip"), ("+1 (499) 555-6503", "phone")]
    assert [k for *_, k in pii.regular_spans("card 4111-1111-1111-1111.")] == ["card"]
    assert pii.regular_spans("") == []


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = documents(spark, ["x"]).limit(0)
    data = vectors(spark)[1].limit(0)
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/w")
    for out in (line_dedup.drop_common_lines(docs), mixing.plan_mix(docs), mixing.mix_sources(docs), jaccard_join.jaccard_classes(docs),
                language_id.identify(docs, language_id.train(docs)), pii.find_pii(docs, pii.train(docs)), vector_dedup.near_classes(data),
                topk_search.top_k(data, data), warc.read_warc(spark, f"{tmp_path}/w")):
        assert out.count() == 0
