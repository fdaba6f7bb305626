"""Top-k search against all scores."""

import random

import numpy as np
import pytest

from metrolens.llm import topk
from metrolens.llm.topk import scaled, slice_scores, top_k, whole_scores

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def table(spark, n=400, size=12):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-40, 40) / 64 for _ in range(size)], None, None) for i in range(n)]
    rows += [(n + i, rows[i][1], None, None) for i in range(20)]
    nan, inf = float("nan"), float("inf")
    rows += [(1000, None, None, None), (1100, [nan] * size, None, None), (1200, [None] * size, None, None), (1300, [inf] * size, None, None), (None, [1.0] * size, None, None)]
    rows += [(2000, [0.5] * 5, None, None), (2001, [0.25] * 5, None, None), (2100, [], None, None)]
    return rows, spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("slices, block, k", [(1, 2048, 10), (2, 2048, 10), (5, 3, 3), (3, 2, 1000)])
def test_matches_all_scores(spark, monkeypatch, slices, block, k):
    monkeypatch.setattr(topk, "QUERY_BLOCK", block)
    rows, df = table(spark)
    every = scaled(df, "vec_id", "embedding", 1024)
    got = top_k(every, every.where("id % 100 = 0"), k, slices)
    whole = {i: [int(1024 * x // 1) for x in v] for i, v, *_ in rows if i is not None and v and all(x is not None and abs(x) < 1e9 for x in v)}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)}
    assert {tuple(r) for r in got.collect()} == expected


def test_few_vectors_need_a_whole_score():
    rng = np.random.default_rng(2)
    v = np.floor(1024 * rng.normal(size=(5000, 64)))
    ids, q = np.arange(5000), v[:50]
    scores = q @ v.T
    scores[np.arange(50), np.arange(50)] = -np.inf
    bound = np.sort(scores, axis=1)[:, -10:][:, :1]
    passes = np.zeros((50, 5000), bool)
    for part in slice_scores(ids[:50], q, ids, v, 2):
        passes |= part >= bound / 2
    assert (scores[~passes] < np.broadcast_to(bound, scores.shape)[~passes]).all()
    assert passes.mean() < 0.2
    at, row = np.nonzero(passes)
    assert (whole_scores(q, v, at, row) == (q @ v.T)[at, row]).all()


def test_no_queries_or_rows(spark):
    every = scaled(table(spark)[1], "vec_id", "embedding", 1024)
    assert top_k(every, every.limit(0)).count() == 0
    assert top_k(every.limit(0), every.where("id = 100")).count() == 0
