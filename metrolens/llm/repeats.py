"""Removing long passages that occur more than once, found with suffix arrays.

A passage of ``length`` bytes that occurs twice contains the same rarest-looking short
string (its anchor) at the same place both times. So the passages of all documents are
split into stretches that share an anchor, and only stretches whose anchor occurs
elsewhere can hold a repeat. Equal stretches are one text with a count. Where different
stretches share an anchor, they are put together in shards, whose suffix arrays and common
prefixes show which passages they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.functions.joins import broadcast_if_bounded
from metrolens.functions.reuse import read_twice
from metrolens.llm.suffix_array import common_prefixes, suffix_array

ANCHOR = 64
#: Bytes of a document looked at together, and of a shard.
CHUNK, SHARD = 1 << 17, 1 << 18
#: An anchor with more different stretches is compared passage by passage instead.
CROWD = 4000
#: Never part of UTF-8: stands between the texts of a shard.
STOP = 255

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_POWERS, _INVERSES = (np.cumprod(np.full(CHUNK + 4096, b, np.uint64)) for b in (_BASE, np.uint64(pow(int(_BASE), -1, 1 << 64))))
#: Two values for each byte, and so two independent hashes.
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, (2, 256)).astype(np.uint64)


class _Hashes:
    """Hashes of any stretch of some bytes, from running sums."""

    def __init__(self, data: np.ndarray, table: int = 0):
        self.sums = np.append(np.uint64(0), np.cumsum(_VALUES[table][data] * _POWERS[: len(data)]))

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[stop] - self.sums[start]) * _INVERSES[start]
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split the passages of ``data`` by anchor: first passage, number of passages, hash of
    the anchor and hash of the whole stretch, which ends with its last passage."""
    gram = min(ANCHOR, length)
    found = []
    for at in range(0, max(0, len(data) - length + 1), CHUNK):
        part = data[at : at + CHUNK + length - 1]
        hashes = _Hashes(part)
        n = len(part) - gram + 1
        grams = hashes.of(slice(0, n), slice(gram, gram + n))
        # The smallest hash in a passage, the leftmost of equals: the place is in the low bits.
        low = (grams >> np.uint64(24) << np.uint64(24)) | np.arange(n, dtype=np.uint64)
        width, size = length - gram + 1, 1
        while 2 * size <= width:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        if size < width:
            low = np.minimum(low[: len(low) - width + size], low[width - size :])
        anchor = (low & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.append(0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
        count = np.diff(np.append(first, len(anchor)))
        found.append((at + first, count, grams[anchor[first]], hashes.of(first, first + count - 1 + length)))
    if not found:
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def spans(marked: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of what the passages at the ascending positions ``marked`` cover."""
    if not len(marked):
        return marked, marked
    new = np.append(True, marked[1:] > marked[:-1] + length)
    return marked[new], np.append(marked[:-1][new[1:]], marked[-1]) + length


def shared_passages(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text the positions of its passages that also start elsewhere in ``texts``."""
    s = np.frombuffer(bytes([STOP]).join(texts), np.uint8)
    before, common = common_prefixes(s, suffix_array(s.astype(np.int64)), STOP)
    hit = common >= length
    hit[before[hit]] = True
    ends = np.cumsum([len(t) + 1 for t in texts])
    at = np.flatnonzero(hit)
    owner = np.searchsorted(ends, at, side="right")
    own = np.split(at, np.searchsorted(owner, np.arange(1, len(texts))))
    return [p - (end - len(t) - 1) for p, end, t in zip(own, ends, texts, strict=True)]


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)


def _batch(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """``_doc``, ``_hash`` and ``spans`` (start, stop in bytes; they may overlap) of what repeated
    passages of ``length`` bytes cover in ``texts`` (_doc, _hash, text), for the texts that
    have any. A passage counts as repeated if it starts anywhere else, the same text
    included. Rows with equal keys have equal texts, and each is an occurrence."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(_bytes(t), length) for t in batch.column(2)]
            sizes = [len(f[0]) for f in found]
            if sum(sizes):
                keys = [np.repeat(batch.column(i).to_numpy(), sizes) for i in (0, 1)]
                first, count, anchor, whole = (np.concatenate(x) for x in zip(*found, strict=True))
                yield _batch(["_doc", "_hash", "at", "anchor", "stretch"], [*keys, first << 20 | count, anchor, whole])

    here = texts.mapInArrow(split, "_doc long, _hash int, at long, anchor long, stretch long")
    often = here.groupBy("anchor").agg(F.count("*").alias("n"), F.min("stretch").alias("a"), F.max("stretch").alias("b")).where("n > 1")
    # Stored first: Spark splits a very frequent anchor in a join, but not below an aggregation.
    often = read_twice(often.select("anchor", F.expr("a = b").alias("alike")))
    here = read_twice(here.join(often, "anchor"))
    mixed = here.where("not alike")

    # One text stands for all equal stretches.
    own = mixed.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("_doc", "_hash", "at")).alias("first"))
    crowds = read_twice(own.groupBy("anchor").count().where(F.col("count") > CROWD).select("anchor", F.lit(True).alias("crowd")))
    own = own.join(broadcast_if_bounded(crowds), "anchor", "left")
    wanted = own.groupBy("first._doc", "first._hash").agg(F.collect_list(F.struct("first.at", "anchor", "stretch", F.expr("n > 1").alias("many"), F.coalesce("crowd", F.lit(False)).alias("crowd"))).alias("wanted"))
    once = texts.join(wanted, ["_doc", "_hash"]).dropDuplicates(["_doc", "_hash"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(*batch.columns, strict=True):
                data = _bytes(text).tobytes()
                rows = [(w["anchor"], w["stretch"], w["many"], data[w["at"] >> 20 : (w["at"] >> 20) + (w["at"] & 0xFFFFF) - 1 + length]) for w in wanted.as_py()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.bool_(), pa.binary()), strict=True)], ["anchor", "stretch", "many", "data"])

    def pick(crowd: bool) -> DataFrame:
        some = once.select("text", F.filter("wanted", lambda w: w["crowd"] == crowd).alias("wanted")).where(F.size("wanted") > 0)
        return some.mapInArrow(cut, "anchor long, stretch long, many boolean, data binary")

    out = "anchor long, stretch long, start int, stop int"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(rows: list[dict]) -> pa.RecordBatch:
            found = []
            for row, marked in zip(rows, shared_passages([r["data"] for r in rows], length), strict=True):
                whole = [(0, len(row["data"]))]
                found += [(row["anchor"], row["stretch"], int(a), int(b)) for a, b in (whole if row["many"] else zip(*spans(marked, length), strict=True))]
            return pa.RecordBatch.from_pylist([dict(zip(("anchor", "stretch", "start", "stop"), f, strict=True)) for f in found], pa.schema([("anchor", pa.int64()), ("stretch", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())]))

        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                # Stretches with the same anchor stay in one shard.
                if size >= SHARD and row["anchor"] != rows[-1]["anchor"]:
                    yield answer(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["data"])
        if rows:
            yield answer(rows)

    found = pick(False).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, out)
    if not crowds.isEmpty():

        def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    data = np.frombuffer(row["data"], np.uint8)
                    start = np.arange(len(data) - length + 1)
                    same = [np.full(len(start), row[c]) for c in ("anchor", "stretch", "many")]
                    yield _batch(["anchor", "stretch", "many", "start", "h1", "h2"], [*same, start.astype(np.int32), *(_Hashes(data, k).of(start, start + length) for k in (0, 1))])

        each = pick(True).mapInArrow(passages, "anchor long, stretch long, many boolean, start int, h1 long, h2 long")
        twice = each.groupBy("h1", "h2").agg((F.count("*") + F.max(F.col("many").cast("int"))).alias("n")).where("n > 1")
        found = found.union(each.join(twice, ["h1", "h2"], "left_semi").select("anchor", "stretch", "start", (F.col("start") + length).alias("stop")))

    at = F.shiftright("at", 20)
    alike = here.where("alike").select("_doc", "_hash", at.alias("start"), (at + F.col("at").bitwiseAND(F.lit(0xFFFFF)) - 1 + length).alias("stop"))
    shared = mixed.join(found, ["anchor", "stretch"]).select("_doc", "_hash", (at + F.col("start")).alias("start"), (at + F.col("stop")).alias("stop"))
    return alike.union(shared).groupBy("_doc", "_hash").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200, as_text: bool = False) -> DataFrame:
    """``docs`` with ``removed``, the spans (start, stop in bytes of the UTF-8 text) that repeated
    passages of ``length`` bytes cover, merged and in order, and ``kept``, the other bytes; with
    ``as_text`` as a string, without the rest of a character that a cut went through.

    All copies of a passage go, and what counts is the text as it came in. Null and short
    texts lose nothing; a null text counts as empty. Equal rows are copies of each other.
    Columns of these names are replaced."""
    columns = [c for c in docs.columns if c not in ("removed", "kept")]
    keyed = docs.select(*columns, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("_doc"), F.hash("text").alias("_hash"))
    found = repeated_spans(keyed.select("_doc", "_hash", "text"), length).withColumnRenamed("spans", "_spans")

    @F.arrow_udf("removed array<struct<start:long,stop:long>>, kept " + ("string" if as_text else "binary"))
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans, strict=True):
            data, merged, kept, at = _bytes(text).tobytes(), [], [], 0
            for start, stop in sorted((s["start"], s["stop"]) for s in own.as_py() or ()):
                if merged and start <= merged[-1]["stop"]:
                    merged[-1]["stop"] = max(stop, merged[-1]["stop"])
                else:
                    merged.append({"start": start, "stop": stop})
            for span in merged:
                kept.append(data[at : span["start"]])
                at = span["stop"]
            rest = b"".join([*kept, data[at:]])
            out.append({"removed": merged, "kept": rest.decode("utf-8", "ignore") if as_text else rest})
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        return pa.array(out, pa.struct([("removed", pa.list_(span)), ("kept", pa.string() if as_text else pa.binary())]))

    cuts = keyed.join(found, ["_doc", "_hash"], "left").withColumn("_cut", cut("text", "_spans"))
    return cuts.select(*columns, "_cut.removed", "_cut.kept")
