"""Hashed text features for the linear text classifiers.

Every distinct token of a text gives its word, the beginnings of the word and its
shape (``TO!!`` is ``A!!``); one more feature tells how repetitive the text is. A
model keeps the features that go along with the labels, and a text's vector holds
log(1 + tokens having the feature).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CAPITALS, _SMALL, _DIGITS = re.compile(r"[^\W\d_a-zß-öø-ÿ]+"), re.compile(r"[^\W\d_A]+"), re.compile(r"\d+")
#: Distinct tokens whose features a task remembers; others are worked out anew.
REMEMBERED = 200_000


def token_features(token: str) -> list[int]:
    """Hashes of a token's word, its beginnings of 4 to 7 letters and its shape."""
    word = token.strip("\"'.,;:!?()[]{}<>*#%&$|-_").lower()
    shape = _DIGITS.sub("0", _SMALL.sub("a", _CAPITALS.sub("A", token)))[:12]
    names = [f"w {word}", f"s {shape}", *(f"p {word[:k]}" for k in range(4, 8) if len(word) > k)]
    return [zlib.crc32(n.encode("utf-8", "replace")) for n in names]


def repetition(tokens: list[str], distinct: set[str]) -> int:
    """Hash of the share of distinct tokens, in tenths, among texts of a like length."""
    size = min(len(tokens).bit_length(), 12)
    return zlib.crc32(f"r {size} {10 * len(distinct) // max(1, len(tokens))}".encode())


class Features(dict):
    """Token to features; with ``kept``, to the positions of the kept features only."""

    def __init__(self, kept: dict[int, int] | None = None):
        self.kept = kept

    def __missing__(self, token: str) -> tuple[int, ...]:
        found = token_features(token)
        found = tuple(found if self.kept is None else (self.kept[f] for f in found if f in self.kept))
        if len(self) < REMEMBERED:
            self[token] = found
        return found

    def of(self, text: str | None, swap: Callable[[str], str] | None = None) -> list[int]:
        """Features of a text, as often as distinct tokens have them. Null counts as empty."""
        tokens = (text or "").split()
        distinct = set(map(swap, tokens) if swap else tokens)
        out = [f for t in distinct for f in self[t]]
        own = repetition(tokens, distinct)
        if self.kept is None:
            out.append(own)
        elif own in self.kept:
            out.append(self.kept[own])
        return out


def labelled_features(rows: DataFrame, swap: Callable[[str], str] | None = None) -> list[tuple[int, np.ndarray, np.ndarray | None]]:
    """(label, features, features after ``swap`` where it changes the text) of each row
    (text, label), collected: give it a bounded sample."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Features()
        for batch in batches:
            texts = [t.as_py() for t in batch.column(0)]
            swapped = [swap is not None and any(swap(x) != x for x in set((t or "").split())) for t in texts]
            own = [np.array(table.of(t), np.uint32).tobytes() for t in texts]
            other = [np.array(table.of(t, swap), np.uint32).tobytes() if s else None for t, s in zip(texts, swapped, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(own, pa.binary()), pa.array(other, pa.binary())], ["label", "own", "other"])

    found = rows.select("text", F.col("label").cast("int").alias("label")).mapInArrow(extract, "label int, own binary, other binary").collect()
    # Sorted, so that the same rows give the same model whatever task ends first.
    found.sort(key=lambda r: (r["label"], bytes(r["own"])))
    return [(r["label"], np.frombuffer(r["own"], np.uint32), None if r["other"] is None else np.frombuffer(r["other"], np.uint32)) for r in found]


def telling_features(labels: np.ndarray, features: list[np.ndarray], most: int) -> np.ndarray:
    """The features whose presence tells most about ``labels`` > 0, by the log
    likelihood ratio of their document counts. At least three documents have them."""
    distinct = [np.unique(f) for f in features]
    names, where = np.unique(np.concatenate([*distinct, np.zeros(0, np.uint32)]), return_inverse=True)
    high = np.repeat(labels > 0, [len(f) for f in distinct])
    a = np.bincount(where, high, len(names))
    n = np.bincount(where, minlength=len(names))
    total, positive = max(1, len(labels)), float((labels > 0).sum())

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))

    gain = part(a, n * positive / total) + part(n - a, n * (total - positive) / total)
    gain[n < 3] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return names[np.sort(best[gain[best] > 3])]


def vectors(features: list[np.ndarray], kept: np.ndarray) -> np.ndarray:
    """log(1 + count) of each kept feature, a row for each text."""
    out = np.zeros((len(features), len(kept)), np.float32)
    for row, own in zip(out, features, strict=True):
        at = np.searchsorted(kept, own)
        at = at[(at < len(kept)) & (kept[np.minimum(at, max(0, len(kept) - 1))] == own)] if len(kept) else at[:0]
        row += np.log1p(np.bincount(at, minlength=len(kept)))
    return out


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Gradient descent with running moments (Adam)."""
    x, m, v = start.astype(np.float64), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = gradient(x)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x = x - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return x


def linear_score(text: Column, kept: np.ndarray, weights: np.ndarray, spark) -> Column:
    """Weighted sum of a text's kept features, computed on whole texts. Null counts as empty."""
    # A worker unpickles the table once, so what it remembers serves all its tasks.
    shared = spark.sparkContext.broadcast((Features({int(f): i for i, f in enumerate(kept)}), weights))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table, w = shared.value
        out = []
        for t in texts:
            at, n = np.unique(np.array(table.of(t.as_py()), np.int64), return_counts=True)
            out.append(float(w[at] @ np.log1p(n)))
        return pa.array(out, pa.float64())

    return score(text)
