"""Language identification by multilingual mixture inference.

Each language is a distribution over hashed byte trigrams, counted from labelled
texts. A document is a mixture of languages: expectation-maximisation estimates
the proportions, and a language joins the document's set only while it raises the
likelihood by more than a penalty that grows with the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 13
#: Bytes of a text counted at once.
CHUNK = 1 << 17
#: The model is sent to every task: so many languages of BUCKETS floats.
LANGUAGES = 1000


def trigram_counts(text: str) -> np.ndarray:
    """How many byte trigrams of a lower-cased text, with a space on either side, are in each bucket."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for i in range(0, len(data) - 2, CHUNK):
        b = data[i : i + CHUNK + 2].astype(np.uint32)
        code = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(32 - 13), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """``log_p[i]`` holds the log probabilities of ``languages[i]`` over the buckets."""

    languages: tuple[str, ...]
    log_p: np.ndarray


@dataclass(frozen=True)
class Mixture:
    """Languages of one text with their proportions, largest first, and the
    probability that the first is the right one among all learned languages."""

    languages: tuple[str, ...]
    shares: tuple[float, ...]
    certainty: float


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", most: int = LANGUAGES) -> LanguageModel:
    """Count trigrams per language over all labelled texts.

    Rows with a null text or language are skipped; without any row the model knows
    no language. Every task sends at most BUCKETS counts per language. Of more than ``most``
    languages, those with the most labelled text are learned; texts in the others are judged
    by these."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for t, name in zip(*batch.columns, strict=True):
                own = totals.setdefault(name.as_py(), np.zeros(BUCKETS, np.int64))
                own += trigram_counts(t.as_py())
        for name, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(own[seen])], ["lang", "bucket", "n"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    per_language = counts.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts"), F.sum("n").alias("all"))
    found = per_language.orderBy(F.desc("all"), "lang").limit(most).collect()
    found.sort(key=lambda r: r["lang"])
    table = np.full((len(found), BUCKETS), 0.5)
    for own, row in zip(table, found, strict=True):
        pairs = np.array(row["counts"], np.int64)
        own[pairs[:, 0]] += pairs[:, 1]
    return LanguageModel(tuple(r["lang"] for r in found), np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def _proportions(p: np.ndarray, counts: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Expectation-maximisation of the mixture weights of the rows of ``p``; their log likelihood."""
    shares = np.full(len(p), 1 / len(p))
    for _ in range(rounds):
        mixed = shares @ p
        shares *= p @ (counts / mixed) / counts.sum()
    return shares, float(counts @ np.log(shares @ p))


def infer_mixture(text: str, model: LanguageModel, penalty: float = 4.0) -> Mixture:
    """The language set of one text by penalised likelihood, with its proportions.

    A further language costs ``penalty`` times the log of the number of trigrams.
    Ties go to the language whose name sorts first."""
    counts = trigram_counts(text)
    seen = np.flatnonzero(counts)
    counts = counts[seen].astype(np.float64)
    log_p = model.log_p[:, seen].astype(np.float64)
    alone = log_p @ counts
    best = int(np.argmax(alone))
    certainty = float(1 / np.exp(np.clip(alone - alone[best], -700, 0)).sum())
    price = penalty * np.log(counts.sum() + 1)
    chosen, shares, likelihood = [best], np.ones(1), float(alone[best])
    if len(alone) > 1:
        p = np.exp(log_p)
        full, most = _proportions(p, counts)
        # No set does better than all languages together: most texts need no more fits.
        for other in np.argsort(-full, kind="stable"):
            if most - likelihood <= price:
                break
            if other in chosen:
                continue
            own, gained = _proportions(p[[*chosen, other]], counts)
            if gained - likelihood <= price:
                break
            chosen, shares, likelihood = [*chosen, int(other)], own, gained
    order = np.argsort(-shares, kind="stable")
    return Mixture(tuple(model.languages[chosen[i]] for i in order), tuple(float(shares[i]) for i in order), certainty)


def language_of(text: Column, model: LanguageModel, spark) -> Column:
    """A struct per text: ``lang`` (the main language), ``score`` (its share of the
    text times its certainty, 0 to 1), ``langs`` and ``shares`` (the whole set).

    A text that is null or has no letter, or any text when nothing was learned, is
    ``und`` with score 0 and an empty set."""
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("langs", pa.list_(pa.string())), ("shares", pa.list_(pa.float64()))])

    def one(value: str | None) -> dict:
        if value is None or not shared.value.languages or not any(map(str.isalpha, value)):
            return {"lang": UNKNOWN, "score": 0.0, "langs": [], "shares": []}
        m = infer_mixture(value, shared.value)
        return {"lang": m.languages[0], "score": min(1.0, m.shares[0] * m.certainty), "langs": m.languages, "shares": m.shares}

    @F.arrow_udf("lang string, score double, langs array<string>, shares array<double>")
    def infer(texts: pa.Array) -> pa.Array:
        return pa.array((one(t.as_py()) for t in texts), kind)

    return infer(text)


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """The documents with a main language: it fills at least ``least_score`` of the text.

    Null, empty and letterless texts go. All columns stay as they are; repeated rows
    are judged alike."""
    return docs.where(language_of(docs["text"], model, docs.sparkSession)["score"] >= least_score)
