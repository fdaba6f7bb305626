"""Phrases whose words stand together more often than their parts suggest.

The positions in the texts are pointers to the words that follow them, up to the longest
phrase. They are routed by their leading words, so that all occurrences of a phrase meet in one
task. There a three-way quicksort goes through them word by word: the size of a partition
of equals is its phrase's count, and partitions too small for a frequent phrase are abandoned.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.reuse import read_twice

#: Words of the longest phrase.
LONGEST = 4
#: Bytes of text split at once.
CHUNK = 1 << 23
#: Positions routed together, and those held at once; a larger route is counted in parts.
ROUTE, HELD = 1 << 20, 1 << 21
#: Two or three leading words found at one in so many positions are spread by one word more.
SHARE = 1000
UNKNOWN = "und"
#: A-Z in lower case, tabs as spaces, and a line break for all that ends a piece.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def split_words(text: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words between spaces and line breaks, where each begins, and how many line breaks are before it."""
    data = np.frombuffer(text, np.uint8)
    inside = np.flatnonzero((data != 32) & (data != 10)).astype(np.int32)
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    offsets = np.append(first, len(inside)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    begins = inside[first]
    return words, begins, np.searchsorted(np.flatnonzero(data == 10), begins)


def follow(words: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """For each position the numbers (from 1) of its word and the next ones in the piece, else 0."""
    out = np.zeros((len(words), LONGEST), np.int32)
    for k in range(min(LONGEST, len(words))):
        out[: len(words) - k, k] = np.where(piece[k:] == piece[: len(words) - k], words[k:], 0)
    return out


def collapse(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal ``rows`` once, in order, with the sum of their ``counts``."""
    columns = rows.T.astype(np.int64)
    # Two columns make one key, which halves the sorting.
    pairs = [columns[k] << 32 | columns[k + 1] for k in range(0, len(columns) - 1, 2)]
    order = np.lexsort([*columns[2 * len(pairs) :], *pairs[::-1]])
    rows = rows[order]
    new = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)])
    return rows[new], np.add.reduceat(counts[order], new) if len(new) else counts[:0]


def frequent(rows: np.ndarray, counts: np.ndarray, least: int, whole: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Phrases of two words or more that begin the ``rows``, by three-way quicksort word by word.

    Yields a row that each phrase begins, its count and its number of words. Those of ``whole`` words
    or more are left out below ``least``; of shorter ones other rows may lie elsewhere, so all are given."""
    at = np.arange(len(rows))
    starts, depth = np.zeros(min(1, len(rows)), np.int64), np.zeros(min(1, len(rows)), np.int64)
    while len(starts):
        sizes = np.diff(np.append(starts, len(at)))
        part = np.repeat(np.arange(len(starts)), sizes)
        word = rows[at, depth[part]]
        side = np.sign(word - word[starts + sizes // 2][part]) + 1
        # Smaller words come first, then the pivot's equals, then larger ones.
        new = 3 * part + side
        order = np.argsort(new, kind="stable")
        at, new = at[order], new[order]
        starts = np.flatnonzero(np.append(True, new[1:] != new[:-1]))
        total = np.add.reduceat(counts[at], starts)
        depth, equal = depth[new[starts] // 3], new[starts] % 3 == 1
        some = equal & (rows[at[starts], depth] > 0)
        for words in range(2, LONGEST + 1):
            own = some & (depth == words - 1) & ((total >= least) | (words < whole))
            if own.any():
                yield at[starts[own]], total[own], words
        depth = depth + equal
        goes_on = (depth < LONGEST) & (some | ~equal) & ((total >= least) | (depth + 1 < whole))
        keep = np.repeat(goes_on, np.diff(np.append(starts, len(at))))
        starts = np.append(0, np.cumsum(np.diff(np.append(starts, len(at)))[goes_on]))[:-1]
        at, depth = at[keep], depth[goes_on]


def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Texts (lang, text) a few million bytes at a time: the language, the different words, and
    for each position the numbers of its word and of those that follow."""

    def read(texts: list[str]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        text, at, size = "\n".join(texts).encode("utf-8", "replace").translate(_PLAIN), 0, 2 * CHUNK
        while at < len(text):
            stop = text.find(b" ", at + size) if at + size < len(text) else -1
            words, begins, piece = split_words(text[at:] if stop < 0 else text[at:stop])
            # The last words of a part come again in the next, with what follows them.
            own = len(words) if stop < 0 else len(words) - LONGEST + 1
            if own <= 0 and stop >= 0:
                size *= 2
                continue
            if own > 0:
                coded = words.dictionary_encode()
                yield coded.dictionary, follow(coded.indices.to_numpy() + 1, piece)[:own]
            at = len(text) if stop < 0 else at + int(begins[own])

    held: dict[str, list[str]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= CHUNK:
                for name in list(held):
                    yield from ((name, *found) for found in read(held.pop(name)))
                size = 0
    for name, texts in held.items():
        yield from ((name, *found) for found in read(texts))


def _joined(words: list[bytes], row: np.ndarray) -> str:
    return b" ".join(words[i - 1] for i in row).decode()


def word_counts(texts: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the words found ``least`` times in ``texts`` (lang, text), of
    all words together (the phrase is empty), and at least in part of leading words that
    hold a large share of all positions."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, rows in positions(batches):
            names, n = pa.array([""], pa.binary()), np.bincount(rows[:, 0], minlength=len(words) + 1)
            n[0] = len(rows)
            phrases = pa.concat_arrays([names, words]).cast(pa.string())
            own, counts = collapse(rows[:, : LONGEST - 1], np.ones(len(rows), np.int64))
            often, plain = [], words.to_pylist()
            for k in range(2, LONGEST):
                new = np.flatnonzero(np.append(True, (own[1:, :k] != own[:-1, :k]).any(axis=1)))
                total = np.add.reduceat(counts, new)
                much = (total * SHARE >= len(rows)) & (own[new, k - 1] > 0)
                often += [(_joined(plain, own[i, :k]), t) for i, t in zip(new[much], total[much].tolist(), strict=True)]
            phrases = pa.concat_arrays([phrases, pa.array([p for p, _ in often], pa.string())])
            n = np.append(n, [t for _, t in often]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrases, pa.array(n)], ["lang", "phrase", "n"])

    found = texts.mapInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _hashes(words: pa.Array, rows: np.ndarray, lang: str) -> np.ndarray:
    """For each of the ``rows`` a hash of its first word, its first two, and so on."""
    own = np.array([0, *map(zlib.crc32, words.to_pylist())], np.uint64)[rows]
    out = np.empty(own.shape, np.uint64)
    last = np.uint64(zlib.crc32(lang.encode()))
    for k in range(rows.shape[1]):
        last = (last ^ own[:, k]) * np.uint64(0x9E3779B97F4A7C15)
        last ^= last >> np.uint64(32)
        out[:, k] = last
    return out


def phrase_counts(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, its count in ``texts`` (lang, text), for every phrase of two words
    or more found at least ``least`` times. ``words`` is what ``word_counts`` gives."""
    spark = texts.sparkSession
    total = words.where("phrase = ''").agg(F.sum("n")).first()[0] or 0
    # At most 2 * SHARE phrases of each number of words can hold so much.
    heavy = words.where(F.contains("phrase", F.lit(" ")) & (F.col("n") * (2 * SHARE) >= total)).select("lang", "phrase").collect()
    heavy = [_hashes(pa.array(p.encode().split(b" ")), np.arange(1, p.count(" ") + 2)[None, :], lang)[0, -1] for lang, p in heavy]
    shared = spark.sparkContext.broadcast(np.array(heavy, np.uint64))
    routes = total // ROUTE + 1

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, rows in positions(batches):
            rows, counts = collapse(rows[rows[:, 1] > 0], np.ones((rows[:, 1] > 0).sum(), np.int64))
            hashes = _hashes(words, rows, lang)
            whole = np.full(len(rows), 2)
            for k in range(2, LONGEST):
                whole[(whole == k) & np.isin(hashes[:, k - 1], shared.value)] = k + 1
            to = (hashes[np.arange(len(rows)), whole - 1] % np.uint64(routes)).astype(np.int64) * (LONGEST + 1) + whole
            order = np.argsort(to, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
                if len(own):
                    used, numbers = np.unique(rows[own], return_inverse=True)
                    has_end = int(used[0] == 0)
                    numbers = np.column_stack([numbers.reshape(-1, LONGEST) + 1 - has_end, counts[own]]).astype(np.int32)
                    part = b"\n".join(words.take(pa.array(used[has_end:] - 1)).to_pylist())
                    yield pa.RecordBatch.from_pylist([{"route": int(to[own[0]]), "lang": lang, "words": zstandard.compress(part, 1), "numbers": zstandard.compress(numbers.T.tobytes(), 1)}])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(lang: str, held: list, whole: int) -> pa.RecordBatch:
            coded = pa.chunked_array([w for w, _ in held]).combine_chunks().dictionary_encode()
            known, at, parts = coded.indices.to_numpy() + 1, 0, []
            for words, numbers in held:
                parts.append(np.append(0, known[at : at + len(words)]).astype(np.int32)[numbers[:LONGEST]].T)
                at += len(words)
            rows, counts = np.concatenate(parts), np.concatenate([n[LONGEST] for _, n in held]).astype(np.int64)
            names, found, totals = coded.dictionary.to_pylist(), [], []
            for first, total, length in frequent(rows, counts, least, whole):
                found += [_joined(names, r) for r in rows[first, :length]]
                totals.append(total)
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.string()), pa.array(np.concatenate([*totals, np.zeros(0, np.int64)]))], ["lang", "phrase", "a"])

        key, held, size, parted = None, [], 0, False
        for batch in batches:
            for i in range(len(batch)):
                new = (batch.column(0)[i].as_py(), batch.column(1)[i].as_py())
                if held and (new != key or size >= HELD):
                    parted = new == key or parted
                    yield answer(key[1], held, LONGEST + 1 if parted else key[0] % (LONGEST + 1))
                    held, size = [], 0
                if new != key:
                    key, parted = new, False
                words, numbers = (zstandard.decompress(batch.column(c)[i].as_py()) for c in (2, 3))
                numbers = np.frombuffer(numbers, np.int32).reshape(LONGEST + 1, -1)
                held.append((split_words(words)[0], numbers))
                size += numbers.shape[1]
        if held:
            yield answer(key[1], held, LONGEST + 1 if parted else key[0] % (LONGEST + 1))

    routed = texts.mapInArrow(route, "route long, lang string, words binary, numbers binary")
    routed = routed.repartition("route", "lang").sortWithinPartitions("route", "lang")
    return routed.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, contained: int = 80) -> DataFrame:
    """The ``most`` best phrases of two to LONGEST words in the texts of each language.

    Words stand between spaces and tabs, with A-Z in lower case; a phrase doesn't go over
    ``.,;:!?`` or a line break. Cut in two, a phrase found ``a`` times scores floor(2000000 * a / (l + r)),
    where its parts are found ``l`` and ``r`` times; the cut with the lowest score counts, the
    leftmost of equals. Phrases found less than ``least`` times are left out, and those within a
    longer one that is found at least ``contained`` percent as often.

    Takes ``text`` and ``lang`` of ``docs``; a null text is empty and a null language ``und``. Returns lang,
    rank (from 1), phrase, a, l, r, n (all words of the language) and score. Every repeated row
    counts."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = read_twice(word_counts(texts, least))
    phrases = read_twice(phrase_counts(texts, words, least))
    known = phrases.union(words.where("phrase <> ''").where(~F.contains("phrase", F.lit(" "))))
    length = F.size(F.split("phrase", " "))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), length - 1))).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)").cast("long")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.withColumn("w", F.split("phrase", " ")).withColumn("size", F.explode(F.sequence(F.lit(2), F.greatest(F.lit(2), length - 1)))).where(F.col("size") < length)
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), length - F.col("size") + 1)))
    inner = inner.groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.expr(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {contained}"))

    ranked = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)
    return best.join(words.where("phrase = ''").select("lang", "n"), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
