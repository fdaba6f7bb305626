"""Exact top-k search by inner product, with one threshold for all parts of a score.

Vectors are cut into a few slices of components, and a score is the sum of its slices'
scores. First, every task lists the best vectors of each slice for each query, and works out
the whole scores of these few. The k-th best among all lists is a safe lower bound t of the k-th
best overall: a vector that reaches t has at least one slice that scores t / slices. Then the
bound goes to all tasks, which collect the vectors that pass in some slice. Only for
these is what remains of the score worked out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.reuse import read_twice

#: Queries sent to every task at once, and vectors scored at once.
QUERY_BLOCK, ROW_BLOCK = 2048, 1024
#: Pairs whose whole scores are worked out at once.
PAIR_BLOCK = 1 << 14


def scaled(vectors: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``, the components times ``scale`` rounded down. Rows without an id
    and vectors that are null, empty or hold a null or non-finite component are left out."""
    x = F.transform(F.col(vector), lambda c: c.cast("double"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), x.alias("v")).where("id is not null and size(v) > 0")
    rows = rows.where(F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    return rows.select("id", F.transform("v", lambda c: F.floor(c * scale).cast("double")).alias("v"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, at most ROW_BLOCK of one length at a time."""
    for batch in batches:
        ids, lists = batch.column(0).to_numpy(), batch.column(1)
        sizes = lists.value_lengths().to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for i in range(0, len(at), ROW_BLOCK):
                some = lists.take(pa.array(at[i : i + ROW_BLOCK]))
                yield ids[at[i : i + ROW_BLOCK]], some.flatten().to_numpy().reshape(-1, size)


def slice_scores(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, slices: int) -> Iterator[np.ndarray]:
    """Scores of each slice by query and row, minus infinity for a query's own row."""
    cuts = [v.shape[1] * s // slices for s in range(slices + 1)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        part = q[:, a:b] @ v[:, a:b].T
        part[q_ids[:, None] == ids[None, :]] = -np.inf
        yield part


def whole_scores(q: np.ndarray, v: np.ndarray, at: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Whole scores of the pairs ``q[at[i]]`` and ``v[row[i]]``."""
    steps = range(0, len(at), PAIR_BLOCK)
    return np.concatenate([np.zeros(0), *(np.einsum("nd,nd->n", q[at[i : i + PAIR_BLOCK]], v[row[i : i + PAIR_BLOCK]]) for i in steps)])


def _search(rows: DataFrame, queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int, slices: int) -> DataFrame:
    """The k best of ``rows`` for one block of queries, by vector length."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(queries)
    schema = "query_id long, vec_id long, score double"

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, np.ndarray] = {}
        for ids, v in _blocks(batches):
            if v.shape[1] not in shared.value:
                continue
            q_ids, q = shared.value[v.shape[1]]
            listed = np.zeros((len(q), len(v)), bool)
            for part in slice_scores(q_ids, q, ids, v, slices):
                np.put_along_axis(listed, np.argpartition(-part, min(k, len(ids)) - 1, axis=1)[:, :k], True, axis=1)
            held = np.full((len(q), k * slices), -np.inf)
            at, row = np.nonzero(listed & (q_ids[:, None] != ids[None, :]))
            place = np.arange(len(at)) - np.searchsorted(at, at)
            held[at, place] = whole_scores(q, v, at, row)
            held = np.concatenate([best.get(v.shape[1], held[:, :0]), held], axis=1)
            best[v.shape[1]] = -np.partition(-held, min(k, held.shape[1]) - 1, axis=1)[:, :k]
        for size, held in best.items():
            q, at = np.nonzero(np.isfinite(held))
            yield pa.RecordBatch.from_arrays([pa.array(shared.value[size][0][q]), pa.nulls(len(q), pa.int64()), pa.array(held[q, at])], ["query_id", "vec_id", "score"])

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"))
    lists = rows.mapInArrow(gather, schema).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k)
    found = {r["query_id"]: r["score"] for r in lists.select("query_id", "score").collect()}
    # A query with fewer than k candidates has no bound.
    bounds = {size: np.array([found.get(int(i), -np.inf) for i in ids]) for size, (ids, _) in queries.items()}
    limit = spark.sparkContext.broadcast(bounds)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, v in _blocks(batches):
            if v.shape[1] not in shared.value:
                continue
            q_ids, q = shared.value[v.shape[1]]
            bound = limit.value[v.shape[1]][:, None]
            passes = np.zeros((len(q), len(v)), bool)
            for part in slice_scores(q_ids, q, ids, v, slices):
                passes |= part >= bound / slices
            passes &= q_ids[:, None] != ids[None, :]
            at, row = np.nonzero(passes)
            whole = whole_scores(q, v, at, row)
            good = whole >= bound[at, 0]
            yield pa.RecordBatch.from_arrays([pa.array(q_ids[at[good]]), pa.array(ids[row[good]]), pa.array(whole[good])], ["query_id", "vec_id", "score"])

    return rows.mapInArrow(collect, schema)


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10, slices: int = 2) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` best of ``rows`` for
    each of ``queries``, both as ``scaled`` returns them.

    A query's own id and vectors of another length are no candidates; ties go to the
    smaller id, and there are fewer rows where there are fewer candidates. Scores are
    exact while they stay below 2**53. Repeated ids are separate candidates; of a
    repeated query one is answered. The queries are sent to the tasks in blocks of
    QUERY_BLOCK, so their number isn't bounded."""
    asked = queries.dropDuplicates(["id"]).repartitionByRange("id").sortWithinPartitions("id")
    out, block = [], []

    def answer() -> None:
        by_size: dict[int, list] = {}
        for r in block:
            by_size.setdefault(len(r["v"]), []).append(r)
        arrays = {size: (np.array([r["id"] for r in own], np.int64), np.array([r["v"] for r in own], np.float64)) for size, own in by_size.items()}
        ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        best = _search(rows, arrays, k, slices).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        out.append(read_twice(best.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))))
        block.clear()

    for row in read_twice(asked).toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            answer()
    if block or not out:
        answer()
    result = out[0]
    for more in out[1:]:
        result = result.union(more)
    return result
