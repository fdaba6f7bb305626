"""Fingerprints follow the multiset of paragraphs."""

import random

from pyspark.sql import functions as F

from metrolens.llm import fingerprints as fp
from metrolens.llm.neighbours import in_order
from tests.llm.rows import ODD, documents, words


def prints(spark, texts):
    rows = fp.fingerprints(documents(spark, texts), ["doc_id"])
    return {r["doc_id"]: r["fingerprint"] for r in rows.collect()}


def test_equal_for_the_same_paragraphs_only(spark):
    rng = random.Random(1)
    lines = [words(rng, 20) for _ in range(6)]
    texts = ["\n".join(lines), "\n".join(lines[::-1]), "\n".join(lines[:5]), "\n".join([*lines, lines[0]]), " ".join(lines), "\n".join([*lines, ""])]
    found = prints(spark, texts)
    assert found[0] == found[1]
    assert len({tuple(v) for v in found.values()}) == 5
    odd = prints(spark, ODD)
    assert odd[0] == odd[1] and len({tuple(v) for v in odd.values()}) == len(ODD) - 1


def test_paragraphs_can_be_added_and_removed(spark, monkeypatch):
    rng = random.Random(2)
    a, b = "\n".join(words(rng, 30) for _ in range(3)), words(rng, 50)
    found = prints(spark, [a, b, a + "\n" + b])
    row = spark.createDataFrame([(found[0], found[1], found[2])], "a array<long>, b array<long>, both array<long>")
    assert row.where("true").select(fp.added("a", "b") == F.col("both"), fp.removed("both", "b") == F.col("a")).first() == (True, True)
    # Long paragraphs are summed in parts.
    monkeypatch.setattr(fp, "_PART_BITS", 2)
    assert prints(spark, [a, b, a + "\n" + b]) == found


def test_likeness_follows_the_shared_text(spark):
    rng = random.Random(3)
    a, b = words(rng, 400), words(rng, 400)
    found = prints(spark, [a, b, a[: len(a) // 2] + b[: len(b) // 2]])
    row = spark.createDataFrame([(found[0], found[1], found[2])], "a array<long>, b array<long>, half array<long>")
    same, other, half = row.select(fp.likeness(F.col("a"), F.col("a")), fp.likeness(F.col("a"), F.col("b")), fp.likeness(F.col("a"), F.col("half"))).first()
    assert same == 1 and other < 0.3 and 0.25 < half < 0.75


def test_likeness_of_long_repetitive_texts(spark):
    line = words(random.Random(5), 10) + "\n"
    found = prints(spark, [line * 50_000, line * 25_000])
    row = spark.createDataFrame([(found[0], found[1])], "whole array<long>, half array<long>")
    assert row.select(fp.likeness(F.col("whole"), F.col("half"))).first()[0] > 0.99


def test_each_row_meets_the_next(spark):
    rng = random.Random(4)
    for n in (0, 1, 2, 500):
        ids = rng.sample(range(-(10**6), 10**6), n // 2) + rng.sample(range(1 << 60, 1 << 61), n - n // 2)
        rows = in_order(documents(spark, ["t"] * n, ids=ids), "doc_id", ["doc_id"]).orderBy("_range", "_place").collect()
        follows = {a["doc_id"]: b["doc_id"] for a, b in zip(rows, rows[1:], strict=False) if not a["_guest"]}
        ids.sort()
        assert follows == {a: b for a, b in zip(ids, ids[1:] + ids[:1], strict=True)}


def test_null_and_repeated_ids_come_in_order(spark):
    rows = in_order(documents(spark, ["b", "a", "c"], ids=[1, 1, None]), "doc_id", ["doc_id", "text"]).where("_guest = 0")
    assert [r["text"] for r in rows.orderBy("_range", "_place").collect()] == ["c", "a", "b"]


def test_empty_table(spark):
    assert prints(spark, []) == {}
