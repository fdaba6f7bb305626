"""Packing: the tokens come back whole, and few sequences are needed."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from metrolens.llm import packing
from metrolens.llm.packing import place, plan_packing, shuffled, token_ids, token_pieces
from tests.llm.rows import ODD, documents, words

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def packed(docs, capacity, **more):
    return place(token_pieces(docs, RANKS, capacity, 2, **more), capacity)


@pytest.mark.parametrize("capacity", [16, 64, 1024])
def test_sequences_hold_every_token_once(spark, capacity):
    rng = random.Random(capacity)
    texts = ODD + [words(rng, rng.randint(1, 300)) for _ in range(60)] + ["ends <|endoftext|> here", "same", "same"]
    rows = packed(documents(spark, texts), capacity, with_ids=True).collect()
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = [x for r in own for x in r["ids"]]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert all(r["length"] == capacity for r in own[1:])
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in own)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        assert sum(n for _, n in own) <= capacity


def test_long_white_space_is_split_as_the_pattern_does(spark, monkeypatch):
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    long = ["a" + " " * 1_200_000 + "b", "\n" * 1_200_000]
    for text, row in zip(long, token_pieces(documents(spark, long), RANKS, 1 << 21, 2, with_ids=True).orderBy("doc_id").collect(), strict=True):
        assert row["ids"] == [*plain.encode(text, add_special_tokens=False).ids, 2]
    with open(RANKS, "rb") as f:
        ranks = f.read()
    monkeypatch.setattr(packing, "LONG_RUN", 2)
    rng = random.Random(5)
    parts = [" ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\u3000", "\x85", "\x1c", "\x1f", "a", "é", "7", ".", "'s", "漢", "<|endoftext|>"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert token_ids(text, ranks) == plain.encode(text, add_special_tokens=False).ids


def test_repeated_rows_and_null_ids_are_packed_each(spark):
    rows = packed(documents(spark, ["a b", "a b", "c", None], ids=[1, 1, None, None]), 8).collect()
    assert len(rows) == 4 and len({(r["sequence_id"], r["offset"]) for r in rows}) == 4


def test_pieces_numbered_in_slices(spark, monkeypatch):
    monkeypatch.setattr(packing, "SLICE_ROWS", 7)
    rows = packed(documents(spark, ["a b c"] * 100 + ["d"] * 50), 16).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 150


def test_a_seed_mixes_long_and_short_pieces(spark):
    for n in (1, 2, 3, 16, 1000, 4097):
        order = shuffled(np.arange(n), n, 3)
        assert sorted(order) == list(range(n)) and (n < 16 or list(order) != list(range(n)))
    pieces = token_pieces(documents(spark, ["a " * 14] * 200 + ["b"] * 1600), RANKS, 16, 2)
    plain, mixed = ({(r["doc_id"], r["piece"]): r for r in place(pieces, 16, seed=s).collect()} for s in (None, 0))
    assert {r["sequence_id"] for r in plain.values()} == {r["sequence_id"] for r in mixed.values()}
    assert len({(r["sequence_id"], r["offset"]) for r in mixed.values()}) == len(mixed)
    last = max(r["sequence_id"] for r in mixed.values())
    early = sum(r["sequence_id"] <= last / 2 for r in mixed.values() if r["length"] > 8)
    assert 0.35 < early / sum(r["length"] > 8 for r in mixed.values()) < 0.65


def test_empty_table(spark):
    assert packed(documents(spark, []), 8).count() == 0


def test_plan_needs_few_sequences():
    rng = random.Random(0)
    counts = {n: rng.randint(1, 200) for n in range(1, 1025)}
    runs = plan_packing(counts, 1024)
    used = 1 + max(r.sequence for r in runs)
    # Pieces of over half a sequence need one each, whatever the method.
    least = max(sum(n * c for n, c in counts.items()) / 1024, sum(c for n, c in counts.items() if n > 512))
    assert used <= 1.02 * least
    assert len(runs) < 20_000
