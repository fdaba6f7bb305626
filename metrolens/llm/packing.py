"""Packing tokenized documents into fixed-length training sequences.

How many pieces there are of each length decides everything, and there are at most as
many lengths as a sequence has tokens. So the packing is planned on those counts: pieces
of over a third of a sequence are matched greedily, at most two in each, and smaller
ones go where they leave the smallest gap. The plan says where the n-th piece of each
length goes, and the pieces are numbered and placed by Spark.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from metrolens.functions.reuse import read_twice

#: Splits text into words before the byte pairs are merged.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: The look-ahead in WORDS fails on about a million white-space characters in a row, so
#: runs of so many are split off beforehand.
LONG_RUN = 1 << 17
#: White space as WORDS has it; Python's own also counts four control characters.
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")
#: About so many pieces are numbered in one task.
SLICE_ROWS = 50_000
#: Pieces whose ids are held as numbers at once.
BATCH = 1000


def default_vocabulary() -> str:
    """byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, words: str = WORDS) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=words, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def token_ids(text: str | None, ranks: bytes) -> list[int]:
    """The tokens of a text, by the vocabulary file's content ``ranks``. Null counts as empty."""
    text, ids, done = text or "", [], 0
    encoding = _encoding(ranks)
    for run in _SPACES.finditer(text) if len(text) >= LONG_RUN else ():
        start, stop = run.span()
        if stop - start < LONG_RUN:
            continue
        # As WORDS has it, the last one belongs to what follows, unless the text ends there.
        if stop < len(text) and not text.startswith(END_OF_TEXT, stop):
            stop -= 1
        ids += encoding.encode(text[done:start], allowed_special="all")
        ids += _encoding(ranks, r"\s+").encode(text[start:stop])
        done = stop
    return ids + encoding.encode(text[done:], allowed_special="all")


def token_count(text: Column, ranks_file: str, spark: SparkSession) -> Column:
    """How many tokens a text takes in the sequences, its end included: 1 for a null or empty one."""
    with open(ranks_file, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array((len(token_ids(t.as_py(), ranks.value)) + 1 for t in texts), pa.int64())

    return count(text)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int, end_id: int, with_ids: bool = False, deflated: bool = False) -> DataFrame:
    """The tokens of each document of ``docs`` (doc_id, text) and ``end_id``, in pieces of at
    most ``capacity`` tokens, of which only a document's first is shorter.

    Returns doc_id, piece (from 0), start (tokens before it), length, ids_crc32 (of the ids
    as little-endian 32-bit numbers) and, with ``with_ids``, ids: numbers or, if
    ``deflated``, bytes that take less disk on the way; ``place`` turns them back. ``ranks_file`` lists a byte
    pair vocabulary, a base64 token and its id a line; it is read once, on the driver. A
    null text counts as empty, which leaves the end alone."""
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = [], []
            for doc_id, text in zip(*batch.columns, strict=True):
                own = np.array([*token_ids(text.as_py(), ranks.value), end_id], "<u4")
                first = len(own) % capacity or capacity
                for piece, stop in enumerate(range(min(first, len(own)), len(own) + 1, capacity)):
                    part = own[max(0, stop - (capacity if piece else first)) : stop]
                    rows.append((doc_id.as_py(), piece, stop - len(part), len(part), zlib.crc32(part.tobytes())))
                    if with_ids:
                        ids.append(zlib.compress(part.tobytes(), 1) if deflated else part.astype(np.int32))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)] if rows else []
            if rows:
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary() if deflated else pa.list_(pa.int32()))] if with_ids else columns, [*names, "ids"] if with_ids else names)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if deflated else ", ids array<int>") * with_ids)


class Run(NamedTuple):
    """Pieces ``first``, ``first`` + 1, ... of a length go to the sequences from ``sequence``
    on, ``each`` in a row in every one, the first of them at ``offset``."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where the pieces go, given how many there are of each length up to ``capacity``.

    The work and the number of runs depend on ``capacity`` alone, however many pieces
    there are."""
    left, taken, runs, used = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}

    def put(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        runs.append(Run(length, taken[length], sequence, each, offset))
        taken[length] += n
        left[length] -= n

    large = sorted((x for x in counts if 3 * x > capacity), reverse=True)
    for a in large:
        while left[a]:
            b = next((b for b in large if a + b <= capacity and left[b] > (a == b)), None)
            n = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
            put(a, n, used, 1, 0)
            if b is not None:
                put(b, n, used, 1, a)
            gaps.setdefault(capacity - a - (b or 0), []).append((used, n))
            used += n
    for a in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[a]:
            gap = min((g for g, own in gaps.items() if g >= a and own), default=None)
            if gap is None:
                gap, n = capacity, -(-left[a] // (capacity // a))
                gaps.setdefault(gap, []).append((used, n))
                used += n
            sequence, n = gaps[gap].pop()
            each = min(gap // a, left[a])
            filled = min(n, left[a] // each)
            put(a, filled * each, sequence, each, capacity - gap)
            gaps.setdefault(gap - each * a, []).append((sequence, filled))
            if filled < n:
                gaps[gap].append((sequence + filled, n - filled))
    return sorted(runs)


def shuffled(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where each of ``numbers``, from 0 to ``n`` - 1, comes in a random order of all ``n``.

    A Feistel network permutes the numbers of an even count of bits; one that leaves the
    range goes through it again. So no list of all ``n`` is needed."""
    half = np.uint64(max(1, (n.bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, left_out = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while left_out.any():
        a, b = out[left_out] >> half, out[left_out] & mask
        for key in np.random.default_rng(seed).integers(1 << 63, size=6, dtype=np.uint64):
            mixed = (b ^ key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            a, b = b, a ^ ((mixed >> np.uint64(32)) & mask)
        out[left_out] = (a << half) | b
        left_out = out >= n
    return out.astype(np.int64)


def place(pieces: DataFrame, capacity: int, seed: int | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; their ``length`` is 1 to ``capacity``.

    The pieces of a sequence fill it from offset 0 without gaps. Sequences are numbered from
    those with the longest pieces down, and pieces are dealt by doc_id. With a ``seed`` both are
    random, so copies of a document go to different sequences. Only the number of pieces
    of each length reaches the driver. All columns of ``pieces`` stay; deflated ids become
    numbers. Repeated rows are separate pieces."""
    pieces = read_twice(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(plan_packing(counts, capacity), np.int64).reshape(-1, len(Run._fields))
    # A run ends where the next of its length begins.
    ends = [b[1] if a[0] == b[0] else counts[a[0]] for a, b in zip(runs.tolist(), [*runs[1:].tolist(), [0, 0]], strict=False)]
    sequences = max((r[2] + (end - r[1] - 1) // r[3] + 1 for r, end in zip(runs.tolist(), ends, strict=True)), default=0)
    shared = pieces.sparkSession.sparkContext.broadcast(runs)
    slices = sum(counts.values()) // SLICE_ROWS + 1
    # The stored rows keep their numbers when a task runs again.
    key = ["doc_id", "piece"] if seed is None else [F.xxhash64(F.lit(seed), F.monotonically_increasing_id())]
    rows = pieces.withColumn("_key", F.xxhash64(*key)).withColumn("_slice", F.pmod("_key", F.lit(slices)))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("length", "_slice").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("length", "_slice").orderBy(*(["doc_id", "piece"] if seed is None else ["_key"]))
    rows = rows.withColumn("_at", F.row_number().over(within) - 1).join(starts, ["length", "_slice"])
    names, kinds = pieces.columns, dict(pieces.dtypes)
    deflated = kinds.get("ids") == "binary"

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for part in (batch.slice(i, BATCH) for batch in batches for i in range(0, len(batch), BATCH)):
            length, number = part.column(names.index("length")).to_numpy(), part.column(len(names)).to_numpy()
            # Runs are in order of length and first piece.
            run = table[np.searchsorted((table[:, 0] << 44) + table[:, 1], (length << 44) + number, side="right") - 1]
            at, each = number - run[:, 1], run[:, 3]
            sequence = run[:, 2] + at // each
            if seed is not None:
                sequence = shuffled(sequence, sequences, seed)
            columns = part.columns[: len(names)]
            if deflated:
                ids = [np.frombuffer(zlib.decompress(x.as_py()), "<i4") for x in part.column(names.index("ids"))]
                columns[names.index("ids")] = pa.array(ids, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(run[:, 4] + at % each * length)], [*names, "sequence_id", "offset"])

    fields = [StructField("ids", ArrayType(IntegerType())) if deflated and f.name == "ids" else f for f in pieces.schema]
    fields += [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return rows.select(*names, F.col("_start") + F.col("_at")).mapInArrow(put, StructType(fields))
