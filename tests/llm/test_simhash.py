"""SimHash groups against all pairs of fingerprints."""

import random
import re

import pytest
import xxhash

from metrolens.llm import simhash as module
from metrolens.llm.components import components
from metrolens.llm.simhash import keep_first, near_duplicates, simhash
from tests.llm.rows import ODD, documents, words


def plain(text, shingle=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(found[i : i + shingle]) for i in range(max(1, len(found) - shingle + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, distance):
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if bin(prints[i] ^ prints[j]).count("1") <= distance:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in prints}


def near_texts():
    rng = random.Random(2)
    base = words(rng, 400).split()
    texts = [words(rng, rng.randint(1, 60)) for _ in range(60)]
    for _ in range(60):
        own = base.copy()
        for _ in range(rng.randint(0, 6)):
            own[rng.randrange(len(own))] = words(rng, 1)
        texts.append(" ".join(own))
    return texts + texts[:4] + ODD + ["ÀB c D e", "one two", "one", "One\x0bTWO"]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in near_texts():
        assert simhash(text) == plain(text)


@pytest.mark.parametrize("tile, square, distance", [(50_000, 2048, 2), (3, 2, 2), (50_000, 7, 5), (5, 2048, 0)])
def test_groups_match_all_pairs(spark, monkeypatch, tile, square, distance):
    monkeypatch.setattr(module, "TILE", tile)
    monkeypatch.setattr(module, "SQUARE", square)
    texts = near_texts()
    got = near_duplicates(documents(spark, texts), distance=distance).collect()
    assert {r["doc_id"]: r["fp"] % (1 << 64) for r in got} == {i: plain(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["component_id"] for r in got} == grouped({i: plain(t) for i, t in enumerate(texts)}, distance)


def test_one_document_of_each_group_stays(spark):
    text = words(random.Random(4), 50)
    docs = documents(spark, [text, text, "other words here", None, None, text, "alone", "alone"], ids=[4, 2, 7, 8, None, None, None, None])
    kept = keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(2, text), (7, "other words here"), (8, None), (None, "alone")], key=str)


def test_rows_sharing_an_id_are_in_one_group_but_each_text_stays(spark):
    docs = documents(spark, ["a b c d", "e f g h", "e f g h"], ids=[1, 1, 5])
    assert {r["component_id"] for r in near_duplicates(docs).collect()} == {1}
    assert {(r["doc_id"], r["text"]) for r in keep_first(docs).collect()} == {(1, "a b c d"), (1, "e f g h")}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(30, 70)] + [(100, i) for i in range(101, 140)] + [(5, 5), (139, 99)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 30) for i in range(31, 71)} | {(i, 99) for i in range(100, 140)}


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    assert keep_first(documents(spark, [])).count() == 0
