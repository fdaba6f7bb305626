"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from metrolens.llm import phrases
from metrolens.llm.phrases import collocations, frequent, positions
from tests.llm.rows import ODD, documents, words


def by_hand(docs, least, most, contained):
    f, n, out = Counter(), Counter(), []
    for text, lang in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^ \t]+", piece)
            n[lang] += len(own)
            f.update((lang, tuple(own[i : i + k])) for k in (1, 2, 3, 4) for i in range(len(own) - k + 1))
    phrases = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, p), a in phrases.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                longer[lang, p[i : i + k]] = max(a, longer[lang, p[i : i + k]])
    for (lang, p), a in phrases.items():
        if 100 * longer[lang, p] < contained * a or not longer[lang, p]:
            score, _, left, right = min((2000000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
            out.append((lang, -score, -a, " ".join(p).encode(), left, right))
    ranks, rows = Counter(), set()
    for lang, score, a, p, left, right in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= most:
            rows.add((lang, ranks[lang], p.decode(), -a, left, right, n[lang], -score))
    return rows


@pytest.mark.parametrize("route, held, share", [(1 << 19, 1 << 21, 1000), (50, 40, 20), (500, 1 << 21, 3)])
def test_matches_a_plain_count(spark, monkeypatch, route, held, share):
    for name, value in {"ROUTE": route, "HELD": held, "SHARE": share}.items():
        monkeypatch.setattr(phrases, name, value)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "B", "c d", "é", "x y", "the end.", "漢字", "z\t\tz", "a\nb", "a,b", "q?"]) for _ in range(rng.randint(0, 80))) for _ in range(80)]
    texts += ["same same " * 500, "w" * 5000, "of the " + words(rng, 5)] * 3 + ODD
    langs = [rng.choice(["en", "de", None, "und"]) for _ in texts]
    got = collocations(documents(spark, texts, langs=langs), least=5, most=40, contained=80)
    assert {tuple(r) for r in got.collect()} == by_hand(zip(texts, langs), 5, 40, 80)


def test_quicksort_counts_all_prefixes():
    rows = np.random.default_rng(1).integers(0, 4, (3000, 4)).astype(np.int32)
    for k in range(1, 4):
        rows[rows[:, k - 1] == 0, k] = 0
    rows, counts = rows[rows[:, 0] > 0], np.arange((rows[:, 0] > 0).sum()) % 3 + 1
    expected = Counter()
    for r, c in zip(rows.tolist(), counts.tolist()):
        for k in (2, 3, 4):
            if r[k - 1]:
                expected[tuple(r[:k])] += c
    for least, whole in ((1, 1), (60, 1), (60, 3), (60, 5)):
        got = {tuple(rows[i, :k].tolist()): t for at, total, k in frequent(rows, counts, least, whole) for i, t in zip(at, total.tolist())}
        assert got == {p: t for p, t in expected.items() if t >= least or len(p) < whole}


def test_long_texts_are_read_in_parts(monkeypatch):
    rng = random.Random(6)
    texts = ["", " ".join(rng.choices("a bb c. dd\n eee,f".split(" "), k=500)), "w" * 300 + " x", "a b c", " \t ", "b" * 100, "end of text "]

    def read(chunk):
        monkeypatch.setattr(phrases, "CHUNK", chunk)
        batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
        return [[names[i - 1].as_py() if i else None for i in row] for _, names, rows in positions(iter([batch])) for row in rows]

    whole = read(1 << 22)
    assert len(whole) == sum(len(re.findall(r"[^ .,\n\t]+", t)) for t in texts)
    for chunk in (1, 7, 40, 400):
        assert read(chunk) == whole


def test_nothing_frequent(spark):
    assert collocations(documents(spark, [])).count() == 0
    assert collocations(documents(spark, ["a b", None])).count() == 0
    assert list(positions(iter([]))) == []
