"""Temperature mixing of sources into one training stream.

Each source's share of all tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are), and the results are normalised into weights. The
exponent is the smallest that keeps to a repetition limit and, if asked for, to an
entropy of the weights. The stream is laid out in blocks: each takes from every
source the tokens that its weight allows, in a shuffled order, and a source that
needs more tokens than it has starts over.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.joins import broadcast_if_bounded
from metrolens.functions.reuse import read_twice

#: About so many documents of a source are ordered in one task.
SLICE_ROWS = 5000


@dataclass(frozen=True)
class Mix:
    """``budget`` is the stream's length in tokens. The table ``sources`` holds source,
    tokens, documents, weight and epochs (weight * budget / tokens)."""

    exponent: float
    budget: float
    sources: DataFrame


def word_count(text: Column) -> Column:
    """Words between spaces, a quick measure for languages that write them: a text without
    spaces counts as one. ``packing.token_count`` gives the tokens of any text."""
    return F.size(F.split(F.coalesce(text, F.lit("")), " ")).cast("long")


def source_weights(docs: DataFrame, tokens: Column, repetitions: float = 2.0, entropy: float = 1.0, budget: float | None = None) -> Mix:
    """Weights for the sources of ``docs``, whose column ``source`` may be null (a source
    of its own).

    The stream holds no document more often than ``repetitions`` times, and the weights'
    entropy is at most ``entropy`` times the largest possible. ``budget`` is the
    stream's length; None takes the shortest stream that holds every document. If no
    exponent keeps both limits, it is 1. Only sums over all sources reach the driver."""
    own = read_twice(docs.groupBy("source").agg(F.sum(tokens).cast("double").alias("tokens"), F.count("*").alias("documents")))
    total, most, least, n = own.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"), F.count("*")).first()
    if not n:
        return Mix(1.0, 0.0, own.withColumns({"weight": F.lit(0.0), "epochs": F.lit(0.0)}))
    share = F.col("tokens") / F.lit(total)

    def length(exponent: float, norm: float) -> float:
        return budget or total * norm * (most / total) ** (1 - exponent)

    def keeps(exponents: list[float]) -> list[tuple[bool, float]]:
        sums = own.agg(*(x for a in exponents for x in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share))))).first()
        out = []
        for a, norm, logs in zip(exponents, sums[::2], sums[1::2], strict=True):
            evenness = (math.log(norm) - a * logs / norm) / math.log(n) if n > 1 else 0.0
            repeated = length(a, norm) / total * (least / total) ** (a - 1) / norm
            out.append((repeated <= repetitions + 1e-9 and evenness <= entropy + 1e-9, norm))
        return out

    low, high = 0.0, 1.0
    # Bisection, four halvings for each pass over the sources.
    for _ in range(5):
        steps = [low + (high - low) * i / 16 for i in range(17)]
        fitting = [i for i, (fits, _) in enumerate(keeps(steps)) if fits]
        at = min(fitting, default=16)
        low, high = steps[max(0, at - 1)], steps[at]
    norm = keeps([high])[0][1]
    sources = own.withColumn("weight", F.pow(share, F.lit(high)) / F.lit(norm))
    return Mix(high, length(high, norm), sources.withColumn("epochs", F.col("weight") * F.lit(length(high, norm)) / F.col("tokens")))


def lay_out(docs: DataFrame, mix: Mix, tokens: Column, block_tokens: int = 1 << 20, seed: int = 0) -> DataFrame:
    """The stream: ``docs``, each row as often as its source's epochs ask, with ``epoch``
    (from 1), ``block`` (from 0) and ``place``, a random number to order a block by.

    In every epoch a source's documents come in a new random order, and the last epoch
    ends where the source's budget does. A source is ordered in slices, so a large one
    is spread over many tasks. Repeated rows are separate documents. Columns of these
    three names are replaced; all others stay."""
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    known = mix.sources.select(key.alias("_source"), F.col("tokens").alias("_total"), *(F.col(c).alias(f"_{c}") for c in ("documents", "weight", "epochs")))
    rows = docs.drop("epoch", "block", "place").withColumns({"_source": key, "_tokens": tokens}).join(broadcast_if_bounded(known), "_source")
    rows = rows.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(F.col("_epochs") - 1e-9).cast("int")))))
    # Rows without an id are told apart by their text.
    own = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("_tokens", *(c for c in docs.columns if c == "text")))
    rows = rows.withColumn("place", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", own), 1))
    slices = F.ceil(F.col("_documents") / SLICE_ROWS)
    rows = rows.withColumn("_slice", F.floor(F.col("place") / F.lit(2.0**63) * slices))
    keys = ["_source", "epoch", "_slice"]
    before = Window.partitionBy("_source", "epoch").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.sum("_tokens").alias("_sum")).withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    within = Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    at = (F.col("epoch") - 1) * F.col("_total") + F.col("_start") + F.coalesce(F.sum("_tokens").over(within), F.lit(0))
    rows = rows.join(starts, keys).withColumn("_at", at).where(F.col("_at") < F.col("_weight") * F.lit(mix.budget))
    rows = rows.withColumn("block", F.floor(F.col("_at") / (F.col("_weight") * F.lit(float(block_tokens)))))
    return rows.select(*(c for c in docs.columns if c not in ("epoch", "block", "place")), "epoch", "block", "place")
