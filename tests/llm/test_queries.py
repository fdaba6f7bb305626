"""The operators applied to a folder of tables, against plain Python on small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from metrolens.llm import queries
from metrolens.llm.packing import token_ids
from tests.llm.rows import ODD, documents, words
from tests.llm.test_phrases import by_hand
from tests.llm.test_simhash import grouped, plain

LANGS = {"aa": "abcde", "bb": "vwxyz"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """The texts by doc_id, the vectors by vec_id, and the folder that holds both and labels."""
    rng, folder = random.Random(11), str(tmp_path_factory.mktemp("tables"))
    langs = [rng.choice(list(LANGS)) for _ in range(240)]
    toxic = [i % 4 == 0 for i in range(240)]
    texts = [words(rng, 60, LANGS[lang]) + " you idiot scum" * 3 * bad for lang, bad in zip(langs, toxic)]
    passage = words(rng, 60)
    texts += [words(rng, 20) + passage + words(rng, 20), passage + "é", texts[0], texts[1].upper(), *ODD]
    ids = [7 * i + 3 for i in range(len(texts))]
    docs = documents(spark, texts, ids=ids, sources=[f"s{i % 7 // 5}" for i in ids], langs=(langs + [None] * len(texts))[: len(texts)])
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(ids[i], int(not toxic[i]), int(toxic[i])) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = {i: [rng.gauss(0, 0.2) for _ in range(6)] for i in range(0, 1500, 10)}
    odd = [(5, None), (15, [None] * 6), (25, [float("nan")] * 6)]
    spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    return dict(zip(ids, texts)), vectors, folder


def by_doc(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_fingerprints_of_documents_and_their_edited_copies(spark, tables):
    texts, _, folder = tables
    got = by_doc(queries.document_fingerprints(spark, folder))
    ids = sorted(texts)
    assert set(got) == set(ids)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, other = texts[i] or "", texts[following] or ""
        cut = len(text) // 2
        edited = text[: len(text) - cut] + other[:cut]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
        assert (got[i]["fingerprint"] == got[i]["edited_fingerprint"]) >= (text == edited)
        assert got[following]["fingerprint"] != got[i]["fingerprint"] or text == other or not (text + other).strip()


def test_bytes_of_repeated_passages(spark, tables):
    texts, _, folder = tables
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[k : k + 200] for d in data.values() for k in range(len(d) - 199))
    got = by_doc(queries.repeated_passages(spark, folder))
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                gone[k : k + 200] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert tuple(got[i]) == (i, len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    assert sum(r["n_removed"] > 0 for r in got.values()) >= 4


def test_near_duplicate_groups(spark, tables):
    texts, _, folder = tables
    prints = {i: plain(t) for i, t in texts.items()}
    root = grouped(prints, 2)
    got = queries.near_duplicate_groups(spark, folder).collect()
    assert {tuple(r) for r in got} == {(i, f"{prints[i]:016x}", root[i]) for i in texts}


def test_nearest_and_whitened_vectors(spark, tables):
    _, vectors, folder = tables
    x = {i: [int(1024 * c // 1) for c in v] for i, v in vectors.items()}
    expected = set()
    for q in (i for i in x if i % 100 == 0):
        best = sorted((-sum(a * b for a, b in zip(x[q], v)), i) for i, v in x.items() if i != q)[:10]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == expected
    rows = queries.whitened_vectors(spark, folder).collect()
    assert {(r["vec_id"], r["component"]) for r in rows} == {(i, c) for i in vectors for c in range(1, 7)}
    assert sum(r["explained"] for r in rows if r["vec_id"] == 0) == pytest.approx(1)


def test_classifiers_leave_held_out_labels_alone(spark, tables):
    texts, _, folder = tables
    found = [by_doc(q(spark, folder)) for q in (queries.document_toxicity, queries.document_quality, queries.document_languages)]
    for rows in found:
        assert {i: r["held_out"] for i, r in rows.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    toxicity, quality, language = found
    own = sorted(texts)[:240]
    assert all(r["predicted"] == (r["score"] >= 0.7) and 0 <= r["score"] <= 1 for r in toxicity.values())
    assert sum(toxicity[i]["predicted"] == (k % 4 == 0) for k, i in enumerate(own)) > 225
    assert np.mean([quality[i]["expected_grade"] for i in own[::4]]) < np.mean([quality[i]["expected_grade"] for i in own[1::4]]) - 0.5
    assert all(language[i]["lang_pred"] == ("aa" if texts[i][0] in "abcde" else "bb") for i in own)
    assert {language[i]["lang_pred"] for i, t in texts.items() if not any(map(str.isalpha, t or ""))} == {"und"}


def test_packed_sequences_and_source_mix(spark, tables):
    texts, _, folder = tables
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    got = queries.packed_sequences(spark, folder).collect()
    ids = {i: [*token_ids(t, ranks), 2] for i, t in texts.items()}
    for r in got:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
    assert sum(r["length"] for r in got) == sum(map(len, ids.values()))
    times = Counter(r["doc_id"] for r in queries.source_mix(spark, folder).collect())
    assert set(times) == set(texts) and max(times.values()) <= 2


def test_collocations(spark, tables):
    texts, _, folder = tables
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {tuple(r) for r in queries.collocations(spark, folder).collect()}
    assert got == by_hand([(t, langs[i]) for i, t in texts.items()], 30, 2000, 80) and got
