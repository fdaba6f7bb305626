"""The pipeline's stages on made-up documents."""

import random
import zlib

import numpy as np

from corpus_pipeline import STAGES, drop_near_duplicates, mix_sources, pack_sequences
from metrolens.llm.queries import source_mix
from tests.llm.rows import MORE, ODD, documents, words


def test_stages_keep_columns_and_clean_documents(spark):
    rng = random.Random(1)
    clean = [words(rng, 80) for _ in range(30)]
    passage = words(rng, 60)
    texts = clean + [clean[0], clean[1].upper()] + [words(rng, 60) + passage + words(rng, 60) for _ in range(3)] + ODD
    docs = documents(spark, texts, sources=[None if i % 9 == 0 else f"s{i % 3}" for i in range(len(texts))], langs=["aa"] * len(texts))
    columns = docs.columns
    for name, stage in STAGES:
        docs = stage(spark, docs, "")
        rows = docs.collect()
        if name != "packing":
            assert docs.columns == columns
            assert {r["text"] for r in rows} >= set(clean)
            assert all(r[c] == c for r in rows for c in MORE)
        docs = spark.createDataFrame(rows, docs.schema)
        if name == "language_id":
            assert None not in {r["text"] for r in rows} and "123" not in {r["text"] for r in rows}
        if name == "near_dedup":
            assert not {r["doc_id"] for r in rows} & {30, 31}
        if name == "repeated_passages":
            assert not any(passage in r["text"] for r in rows) and all(r["n_chars"] == len(r["text"]) for r in rows)
    assert {r["doc_id"] for r in rows} >= set(range(30))
    assert all(len(r["ids"]) == r["length"] and zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)
    assert docs.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0


def test_sources_without_spaces_count_by_their_tokens(spark, scratch_dir):
    rng = random.Random(2)
    unspaced = ["".join(rng.choices("漢字仮名交文章車駅", k=2000)) for _ in range(20)]
    docs = documents(spark, unspaced + [words(rng, 50) for _ in range(20)], sources=["unspaced"] * 20 + ["spaced"] * 20)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for stream in (mix_sources(spark, docs, ""), source_mix(spark, scratch_dir)):
        times = {r["source"]: r["count"] for r in stream.groupBy("source").count().collect()}
        assert times == {"unspaced": 20, "spaced": 40}


def test_copies_go_to_different_sequences(spark):
    rng = random.Random(3)
    # Of one length, so that about fifty fill a sequence.
    texts = [" ".join(rng.choices("abcdefghij", k=20)) for _ in range(600)]
    docs = mix_sources(spark, documents(spark, texts, sources=["small"] * 200 + ["large"] * 400), "")
    pieces = [(r["doc_id"], r["sequence_id"]) for r in pack_sequences(spark, docs, "").collect()]
    assert abs(len(pieces) - 800) < 5 and len(pieces) - len(set(pieces)) < 40


def test_documents_that_share_an_id_stay(spark):
    rng = random.Random(4)
    texts = [words(rng, 80) for _ in range(6)]
    docs = documents(spark, [*texts, texts[0], texts[1].upper()], ids=[1, 1, 1, None, None, 2, 1, 3])
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
    assert mix_sources(spark, docs, "").count() == 8


def test_empty_table(spark):
    for _, stage in STAGES:
        assert stage(spark, documents(spark, []), "").count() == 0
