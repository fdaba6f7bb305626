"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

A fingerprint holds the majority of each bit over the hashes of a text's word
shingles. Equal fingerprints are one node. Two that differ in at most r bits agree in
at least one of r + 1 bands of bits, so the bands' values split the fingerprints into
groups that miss no pair. Within a group, tiles of one bit count each are compared by
exclusive-or, each only with the tiles whose bit counts are within r.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.joins import broadcast_if_bounded
from metrolens.functions.reuse import read_twice
from metrolens.llm.components import components

BITS = 64
#: Fingerprints of a tile held in memory; a larger tile is split among tasks.
TILE = 50_000
#: Side of the square of pairs compared at once.
SQUARE = 2048
#: Shingles whose hashes are held at once.
SHINGLES = 1 << 14
#: Keys of documents without a doc_id start here.
NO_ID = 1 << 62


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text: A-Z in lower case, words between ASCII white space, and a
    bit set if it is in more than half of the shingles' XXH64. Fewer words than a
    shingle are one shingle; a text without words has the fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    stops = (ends[shingle - 1 :] - 1).tolist() or [len(line)]
    starts = [0, *ends.tolist()]
    digest, ones = xxhash.xxh64_digest, np.zeros(BITS, np.int64)
    for i in range(0, len(stops), SHINGLES):
        raw = b"".join([digest(line[a:b], seed) for a, b in zip(starts[i : i + SHINGLES], stops[i : i + SHINGLES], strict=False)])
        ones += np.unpackbits(np.frombuffer(raw, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(stops)).tobytes(), "big")


def simhash_of(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle, seed) for t in texts], np.uint64).view(np.int64))

    return fingerprint(text)


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links (rows of two) that join the same nodes as the links a[i]-b[i], one for each node at most."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if (low == root).all():
            break
        root = low
    own = np.flatnonzero(root != np.arange(len(nodes)))
    return np.stack([nodes[own], nodes[root[own]]], axis=1)


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> Iterator[np.ndarray]:
    """Links between the rows (fingerprint, node) of ``a`` and ``b`` within ``distance`` bits."""
    for i in range(0, len(a), SQUARE):
        for j in range(0, len(b), SQUARE):
            x, y = a[i : i + SQUARE], b[j : j + SQUARE]
            differing = (x[:, :1] ^ y[None, :, 0]).view(np.uint64)  # of negative numbers numpy counts other bits
            p, q = np.nonzero(np.bitwise_count(differing) <= distance)
            if len(p):
                yield _forest(x[p, 1], y[q, 1])


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the nodes of ``nodes`` (fp, node; distinct fingerprints) that
    connect all those within ``distance`` bits, directly or over others."""
    cuts = [BITS * k // (distance + 1) for k in range(distance + 2)]
    bands = F.array(*(F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1 if b - a < BITS else -1)) for a, b in zip(cuts, cuts[1:], strict=False)))
    ones = F.bit_count("fp").cast("int")
    rows = nodes.select("fp", "node", ones.alias("ones"), F.posexplode(bands).alias("band", "value"))
    full = rows.groupBy("band", "value", F.col("ones").alias("tile")).count().where(F.col("count") > TILE)
    full = read_twice(full.select("band", "value", "tile", F.ceil(F.col("count") / TILE).cast("int").alias("parts")))
    # Each tile meets its own fingerprints and those with up to ``distance`` bits more.
    rows = rows.withColumn("tile", F.explode(F.sequence(F.greatest(F.lit(0), F.col("ones") - distance), "ones")))
    rows = rows.join(broadcast_if_bounded(full), ["band", "value", "tile"], "left").fillna(1, ["parts"])
    # Of a split tile, each part holds its share and is met by all the others.
    own = F.when(F.col("tile") == F.col("ones"), F.pmod(F.xxhash64("node"), "parts").cast("int"))
    rows = rows.withColumn("own", own).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select(F.xxhash64("band", "value", "tile", "part").alias("group"), F.coalesce(F.col("own") != F.col("part"), F.lit(True)).alias("guest"), "fp", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, np.zeros((0, 2), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            g = batch.column(0).to_numpy()
            guest = batch.column(1).to_numpy(zero_copy_only=False)
            pairs = np.stack([batch.column(2).to_numpy(), batch.column(3).to_numpy()], axis=1)
            ends = np.append(np.flatnonzero(g[1:] != g[:-1]) + 1, len(g))
            starts = np.append(0, ends[:-1])
            # A group alone with itself has nothing to compare, unless it goes on in another batch.
            worth = (ends - starts > 1) & ~guest[starts]
            worth[[0, -1]] = True
            found = []
            for s, e in zip(starts[worth], ends[worth], strict=True):
                if g[s] != group:
                    group, held = g[s], pairs[:0]
                new = pairs[s:e][~guest[s:e]]
                if len(new):
                    found += _near(new, new, distance)
                    found += _near(held, new, distance)
                    held = np.concatenate([held, new])
                if len(held):
                    found += _near(held, pairs[s:e][guest[s:e]], distance)
            if found:
                links = np.concatenate(found)
                yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return rows.repartition("group").sortWithinPartitions("group", "guest").mapInArrow(compare, "a long, b long")


def _key() -> Column:
    """doc_id, or a number from NO_ID on by the text where there is none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID) + F.shiftrightunsigned(F.xxhash64("text"), 2))


def _grouped(docs: DataFrame, key: Column, shingle: int, distance: int) -> DataFrame:
    """doc_id, its ``key`` as ``node``, ``fp`` and ``root``, the smallest key in its group."""
    prints = read_twice(docs.select("doc_id", key.alias("node"), simhash_of(docs["text"], shingle).alias("fp")))
    nodes = read_twice(prints.groupBy("fp").agg(F.min("node").alias("node")))
    # Rows that share a key but not the fingerprint join their fingerprints.
    split = prints.groupBy("node").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).where("a <> b").select("node")
    shared = prints.join(split, "node", "left_semi").join(nodes.withColumnRenamed("node", "b"), "fp").select(F.col("node").alias("a"), "b")
    roots = components(near_links(nodes, distance).union(shared))
    found = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("root"))
    return prints.join(found, "fp")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fp`` (the fingerprint, signed) and ``component_id`` for each row of ``docs``
    (doc_id, text): the smallest doc_id that can be reached over fingerprints that
    differ in at most ``distance`` bits, the row's own included.

    Null and empty texts have the fingerprint 0 and are linked like any other. A row
    without a doc_id takes part and has its component's smallest id, null if there is
    none. Rows that share a doc_id are one document."""
    return _grouped(docs, _key(), shingle, distance).select("doc_id", "fp", F.when(F.col("root") < NO_ID, F.col("root")).alias("component_id"))


def keep_first(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest
    doc_id. All columns stay.

    Of repeated rows one stays; rows that share a doc_id but not the text are different
    documents. Documents without a doc_id come after all others."""
    key = F.xxhash64("doc_id", "text")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id").cast("long"), "node")
    first = _grouped(docs, key, shingle, distance).groupBy("root").agg(F.min(order).alias("first")).select(F.col("first.node").alias("_key"))
    return docs.withColumn("_key", key).join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
