"""Mixing: the weights keep the limits, and the blocks keep the weights."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from metrolens.llm import mixing
from metrolens.llm.mixing import lay_out, source_weights, word_count
from tests.llm.rows import ODD, documents, words

SIZES = {"big": 600, "mid": 150, "low": 60, None: 20, "": 15}


def corpus(spark):
    rng = random.Random(1)
    sources = [s for s, n in SIZES.items() for _ in range(n)]
    return documents(spark, [words(rng, rng.randint(1, 40)) for _ in sources], sources=sources).withColumn("block", F.lit("own"))


def test_every_document_is_there_and_none_too_often(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 50)
    docs, tokens = corpus(spark), word_count(F.col("text"))
    mix = source_weights(docs, tokens, repetitions=3.0)
    rows = {r["source"]: r for r in mix.sources.collect()}
    assert set(rows) == set(SIZES)
    assert math.isclose(sum(r["weight"] for r in rows.values()), 1)
    assert math.isclose(rows["big"]["epochs"], 1, rel_tol=1e-6)
    assert 2.9 < max(r["epochs"] for r in rows.values()) <= 3 + 1e-6
    got = lay_out(docs, mix, tokens, block_tokens=1000).withColumn("n", tokens).collect()
    times = Counter(r["doc_id"] for r in got)
    assert set(times) == set(range(845)) and max(times.values()) <= 3
    per_block, spent = defaultdict(Counter), Counter()
    for r in got:
        per_block[r["block"]][r["source"]] += r["n"]
        spent[r["source"]] += r["n"]
    for source, r in rows.items():
        assert abs(spent[source] - r["weight"] * mix.budget) <= 40
        # A block is off by a document at either end at most.
        assert all(abs(per_block[b][source] - 1000 * r["weight"]) <= 80 for b in range(int(mix.budget / 1000)))


def test_entropy_and_budget_decide_the_exponent(spark):
    docs, tokens = corpus(spark), word_count(F.col("text"))
    mix = source_weights(docs, tokens, repetitions=1e9, entropy=0.8, budget=5000)
    weights = [r["weight"] for r in mix.sources.collect()]
    assert math.isclose(-sum(w * math.log(w) for w in weights) / math.log(5), 0.8, abs_tol=1e-3)
    assert 4800 < lay_out(docs, mix, tokens).agg(F.sum(tokens)).first()[0] < 5300
    assert source_weights(docs, tokens, repetitions=1e9).exponent == 0
    assert source_weights(docs, tokens, repetitions=1.0).exponent == pytest.approx(1, abs=1e-4)


def test_odd_rows_and_one_source(spark):
    docs = documents(spark, ODD + ODD, ids=[None, *range(2 * len(ODD) - 1)])
    tokens = word_count(F.col("text"))
    assert lay_out(docs, source_weights(docs, tokens), tokens).count() == 2 * len(ODD)
    none = docs.limit(0)
    assert lay_out(none, source_weights(none, tokens), tokens).count() == 0
