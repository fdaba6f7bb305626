"""Repeated passages against a search of every passage."""

import random
from collections import Counter

import numpy as np
import pytest

from metrolens.llm import repeats, suffix_array
from metrolens.llm.repeats import remove_repeats
from tests.llm.rows import ODD, documents, words


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        hit = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                hit[i : i + length] = True
        edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(int))).reshape(-1, 2)
        out.append(([tuple(map(int, e)) for e in edge], bytes(np.frombuffer(d, np.uint8)[~hit])))
    return out


def texts_with_copies(seed):
    rng = random.Random(seed)
    common = [words(rng, 60), words(rng, 9), "é漢" * 60]
    texts = [words(rng, rng.randint(0, 120)) for _ in range(40)]
    for i in range(0, 40, 3):
        cut = rng.randint(0, len(texts[i]))
        texts[i] = texts[i][:cut] + rng.choice(common) + texts[i][cut:]
    texts += texts[:5] + [texts[7][:150] + "!" + texts[7][150:], "ab" * 300, common[0] * 2]
    return texts + ODD


@pytest.mark.parametrize("length, crowd, chunk", [(50, 4000, 1 << 20), (200, 4000, 1 << 20), (50, 2, 1 << 20), (20, 4000, 100), (64, 1, 300)])
def test_matches_a_search_of_every_passage(spark, monkeypatch, length, crowd, chunk):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = texts_with_copies(length)
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    docs = documents(spark, texts)
    found = remove_repeats(docs, length)
    assert found.columns == [*docs.columns, "removed", "kept"]
    got = {r["doc_id"]: ([tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in found.collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts, length)


def test_repeated_rows_and_null_ids_are_occurrences(spark):
    text = words(random.Random(3), 50)
    rows = remove_repeats(documents(spark, [text, text, text + "x", None], ids=[1, 1, None, None])).collect()
    assert sorted(bytes(r["kept"]) for r in rows) == [b"", b"", b"", b"x"]


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


@pytest.mark.parametrize("alphabet", [0, 300])
def test_suffix_array_sorts_all_suffixes(monkeypatch, alphabet):
    monkeypatch.setattr(suffix_array, "SMALL_ALPHABET", alphabet)
    rng = random.Random(5)
    for _ in range(500):
        s = [rng.randrange(rng.choice([1, 2, 3, 200])) for _ in range(rng.randint(0, 40))]
        assert suffix_array.suffix_array(np.array(s, np.int64)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def test_common_prefixes_end_at_the_stop():
    rng = random.Random(6)
    for _ in range(500):
        s = np.array([rng.choice([255, 97, 97, 98, 98]) for _ in range(rng.randint(1, 60))], np.uint8)
        before, common = suffix_array.common_prefixes(s, suffix_array.suffix_array(s.astype(np.int64)), 255)
        for i, j in enumerate(before):
            n = 0
            while j >= 0 and max(i, j) + n < len(s) and s[i + n] == s[j + n] != 255:
                n += 1
            assert common[i] == n
