"""Searches over clustered vectors, made up for the tests: exact results from few comparisons."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import topk_search, vector_dedup


@pytest.fixture(scope="module")
def clustered(spark):
    """Vectors around 100 centres; a third of all rows are one and the same vector."""
    rng = np.random.default_rng(2)
    rows = np.repeat(rng.standard_normal((100, 32)), 60, axis=0) + 0.1 * rng.standard_normal((6000, 32))
    rows[::3] = rows[0]
    rows = rows.astype(np.float32)
    return rows.astype(float), spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")


@pytest.mark.parametrize("values", [1_280_000, 3_200])
def test_top_k_of_clusters_matches_brute_force(clustered, monkeypatch, values):
    monkeypatch.setattr(topk_search, "DATA_VALUES", values)
    monkeypatch.setattr(topk_search, "QUERY_VALUES", values)
    matrix, data = clustered
    whole = np.floor(256 * matrix).astype(np.int64)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk_search.top_k(data, data.where("vec_id % 50 = 0")).collect()}
    want = {}
    for q in range(0, len(whole), 50):
        score = whole @ whole[q]
        best = [j for j in np.lexsort((np.arange(len(whole)), -score))[:6] if j != q][:5]
        want |= {(q, n + 1): (j, score[j]) for n, j in enumerate(best)}
    assert got == want


def test_bounds_leave_few_rows_of_clusters(clustered):
    matrix, data = clustered
    placed, cells = topk_search.cells_of(data.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), 5, 256)
    assert placed.count() == cells.rows.sum() == len(matrix)
    query = np.floor(256 * matrix[1::50])
    need = cells.above(query) >= cells.sure(query)[:, None]
    own = np.isin(np.arange(len(matrix))[1::50] % 3, [1, 2])  # those that are no copy of the common vector
    assert (need[own] @ cells.rows).mean() < 0.1 * len(matrix)


@pytest.mark.parametrize("size", [48, 64, 200])
def test_almost_near_vectors_form_no_large_groups(spark, size):
    """1500 vectors with cosines about 0.88 to each other, of which 300 have a partner at 0.951."""
    rng = np.random.default_rng(size)
    unit = vector_dedup.unit
    across = lambda noise, v: unit(noise - (noise * v).sum(axis=1, keepdims=True) * v)
    centre = np.tile(unit(rng.standard_normal((1, size))), (1500, 1))
    rows = np.sqrt(0.88) * centre + np.sqrt(0.12) * across(rng.standard_normal(centre.shape), centre)
    partners = 0.951 * rows[:300] + np.sqrt(1 - 0.951**2) * across(rng.standard_normal((300, size)), rows[:300])
    data = [(i, v.tolist()) for i, v in enumerate([*rows, *partners])]
    groups = vector_dedup.candidate_groups(spark.createDataFrame(data, "id long, vector array<float>"), 0.95, 0.99)
    found = {r.id: r.component for r in groups.collect()}
    assert sum(found.get(i, -1) == found.get(1500 + i, -2) for i in range(300)) >= 294
    if size <= vector_dedup.LINES:
        assert max(Counter(found.values()).values()) < 200
