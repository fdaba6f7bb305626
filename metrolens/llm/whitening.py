"""Whitening of vectors by the eigenvectors of their covariance.

Entries are whole numbers, so their sums and the products of centred ones add up exactly
in any order. One distributed pass gives the covariance. Its eigenvectors are found in single
precision and corrected by matrix products in extended precision. Where eigenvalues lie too
close together for that, their vectors are turned within the space they span, by a small
problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.expressions import is_finite

#: Vectors multiplied at once.
BLOCK = 4096
#: Embeddings stay far below it; sums over all rows still fit a long.
LARGEST = 1e9


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the ``sums`` of their entries; their covariance's ``values``, largest
    first, with unit ``vectors`` in columns; and ``trace``, the sum of all variances."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def stepped(vectors: DataFrame, id_column: str, vector: str, steps: int, shift: int = 0) -> DataFrame:
    """``id`` and ``x``, each entry times ``steps``, rounded down, plus ``shift``. Vectors that
    are null, empty or hold a null or non-finite entry are left out. A step beyond LARGEST
    either way counts as LARGEST."""

    def step(c: Column) -> Column:
        held = F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * steps))
        return F.floor(F.when(is_finite(c.cast("double")), held)).cast("long") + shift

    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.transform(vector, step).alias("x"))
    return rows.where("size(x) > 0").where(F.forall("x", lambda c: c.isNotNull()))


def refined_eigenvectors(a: np.ndarray, most_turns: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors of a symmetric matrix, to double precision.

    Every turn measures how far the vectors are from being orthonormal and from making ``a``
    diagonal, and corrects both at once (Ogita and Aishima's iteration). Eigenvalues closer
    than the error form a group, which is solved apart."""
    scale = np.abs(a).max(initial=0) or 1.0
    a = a.astype(np.longdouble) / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    last = np.inf
    for turn in range(most_turns + 1):
        r, s = np.eye(len(a)) - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values, kind="stable")
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        error = float(np.sqrt(((s - np.diag(values)) ** 2).sum()) + np.sqrt((r**2).sum()))
        if turn == most_turns or last < 1e-15 * len(a) and error > last / 2:
            break
        last = error
        group = np.append(0, np.cumsum(values[:-1] - values[1:] > 2 * error))
        apart = group[:, None] != group[None, :]
        gap = np.where(apart, values[None, :] - values[:, None], 1)
        x = x + x @ np.where(apart, (s + r * values[None, :]) / gap, r / 2)
        for g in np.flatnonzero(np.bincount(group) > 1):
            own = x[:, group == g]
            # Without their common part, the small differences keep all their digits.
            inner = own.T @ (a @ own - values[group == g].mean() * own)
            inner = inner / (np.abs(inner).max() or 1)
            x[:, group == g] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1]
    return (values * scale).astype(float), x.astype(float)


def cross_products(rows: DataFrame, vector: str, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the entries less ``centre``, and of the products of each two of them, over all rows.

    Each task sends one number for each two entries. Whole numbers add up exactly while
    the sums stay below 2**53."""
    size = len(centre)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                y = batch.column(0).slice(i, BLOCK).flatten().to_numpy().reshape(-1, size) - centre
                total += y.T @ np.hstack([y, np.ones((len(y), 1))])
        i, j = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    total = np.zeros((size, size + 1))
    for i, j, v in rows.select(vector).mapInArrow(multiply, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        total[i, j] = v
    return total[:, size], total[:, :size]


def learn_whitening(rows: DataFrame) -> Whitening:
    """Covariance (divisor n) and eigenvectors of all vectors ``x`` in ``rows``, which have one length.

    Entries are centred on the whole number next to their mean before they are multiplied,
    and the rest of the mean is taken off the result. Only the covariance reaches the driver."""
    found = rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("*")).orderBy("pos").collect()
    n, sums = found[0][2], np.array([r[1] for r in found], np.int64)
    centre = (2 * sums + n) // (2 * n)
    rest, products = cross_products(rows, "x", centre)
    covariance = (products - np.outer(rest, rest) / n) / n
    values, vectors = refined_eigenvectors(covariance)
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)))


def whitened(x: Column, model: Whitening, components: int, spark) -> Column:
    """A struct for each vector: ``deviation``, the sum of (n * x - sums)**2 over its entries, exact,
    null beyond a long; and ``whitened``, its coordinates along the first ``components``
    eigenvectors in standard deviations. Directions without variance are left out, so equal
    vectors have no coordinates."""
    kept = model.values[:components] > len(model.values) * 1e-15 * model.values.max()
    shared = spark.sparkContext.broadcast((model.n, model.sums, model.vectors[:, :components][:, kept] / np.sqrt(model.values[:components][kept])))

    @F.arrow_udf("deviation long, whitened array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        n, sums, axes = shared.value
        off = vectors.flatten().to_numpy().reshape(len(vectors), len(sums)) * n - sums
        beyond = (off.astype(float) ** 2).sum(axis=1) >= 2.0**63
        along = (off / n) @ axes
        ends = pa.array(np.arange(len(along) + 1, dtype=np.int32) * axes.shape[1])
        lists = pa.ListArray.from_arrays(ends, pa.array(along.ravel()))
        return pa.StructArray.from_arrays([pa.array((off**2).sum(axis=1), mask=beyond), lists], ["deviation", "whitened"])

    return project(x)


def whiten(rows: DataFrame, components: int) -> DataFrame:
    """Whiten all vectors ``x`` of ``rows`` (id, x), as ``stepped`` returns them.

    Returns id, n, deviation and whitened (see ``whitened``), ``explained``, each component's
    share of all variance, and ``identity_error``, the largest entry by which the covariance
    of the whitened vectors, measured over all of them, differs from the identity matrix.
    Vectors of each length are whitened apart. Repeated rows all count."""
    spark, out = rows.sparkSession, []
    for (size,) in rows.select(F.size("x")).distinct().orderBy("size(x)").collect():
        own = rows.where(F.size("x") == size)
        model = learn_whitening(own)
        done = own.select("id", F.lit(model.n).cast("long").alias("n"), whitened(own["x"], model, components, spark).alias("w")).select("id", "n", "w.*")
        k = len(done.first()["whitened"])
        mean, products = (m / model.n for m in cross_products(done, "whitened", np.zeros(k))) if k else (np.zeros(0), np.zeros((0, 0)))
        error = float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max(initial=0))
        share = F.array(*(F.lit(float(e / model.trace)) for e in model.values[:k])).cast("array<double>")
        out.append(done.withColumns({"explained": share, "identity_error": F.lit(error)}))
    result = out[0] if out else rows.limit(0).selectExpr("id", "0L n", "0L deviation", "array(0D) whitened", "array(0D) explained", "0D identity_error")
    for more in out[1:]:
        result = result.union(more)
    return result
