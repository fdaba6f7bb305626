"""Toxicity classifier that does not hold a group's name against a text.

A logistic regression on hashed text features. For every labelled text that names
a group of people, a second copy names another group instead, and training
penalises any difference between the two scores. Neutral mentions of a group then
add nothing to a score, while insults keep their weight.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.hashed_text import labelled_features, linear_score, minimise, telling_features, vectors

#: Terms that name groups of people; each is swapped for the next of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "atheists", "buddhists"),
    ("muslim", "christian", "jewish", "hindu", "atheist", "buddhist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    intercept: float


def swap_identity(token: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """The token with a group's name replaced by the next of its kind, else the token
    itself. Punctuation around the name and a leading capital stay."""
    word = token.strip("\"'.,;:!?()")
    for names in groups:
        if word.lower() in names:
            other = names[(names.index(word.lower()) + 1) % len(names)]
            return token.replace(word, other.capitalize() if word[0].isupper() else other)
    return token


def sample_labels(labels: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` labelled rows, one for each key, spread evenly by hash."""
    rows = labels.dropna().dropDuplicates([key])
    return rows.orderBy(F.xxhash64(key), key).limit(most)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 8000, features: int = 2000, fairness: float = 1.0, miss_cost: float = 3.0, ridge: float = 3e-4) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) mark 0 or 1.

    At most ``sample`` labelled documents are used. ``fairness`` weighs the squared
    score change between a text and its swapped copy, and a missed toxic text costs
    ``miss_cost`` times as much as a false alarm. Without labels of both kinds
    every text scores the share of toxic labels, or 0 without any label."""
    rows = docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels.select("doc_id", "toxic"), "doc_id", sample)), "doc_id")
    found = labelled_features(rows.select("text", F.col("toxic").alias("label")), swap_identity)
    y = np.array([min(1, max(0, label)) for label, _, _ in found], np.float64)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(np.zeros(0, np.uint32), np.zeros(0), -50.0 if not y.sum() else 50.0)
    own = [f for _, f, _ in found]
    pairs = [(f, g) for _, f, g in found if g is not None]
    kept = telling_features(y, own, features)
    x = vectors(own, kept)
    change = vectors([f for f, _ in pairs], kept) - vectors([g for _, g in pairs], kept)

    cost = np.where(y > 0, miss_cost, 1.0) / len(y)

    def gradient(w: np.ndarray) -> np.ndarray:
        z = np.clip(x @ w[:-1].astype(np.float32) + w[-1], -30, 30)
        off = (1 / (1 + np.exp(-z)) - y) * cost
        slope = off.astype(np.float32) @ x + ridge * w[:-1]
        if len(change):
            slope = slope + 2 * fairness / len(change) * ((change @ w[:-1]) @ change)
        return np.append(slope, off.sum())

    w = minimise(gradient, np.append(np.zeros(len(kept)), math.log(y.mean() / (1 - y.mean()))))
    return ToxicityModel(kept, w[:-1], float(w[-1]))


def toxicity_score(text: Column, model: ToxicityModel, spark) -> Column:
    """Probability, 0 to 1, that a text is toxic. Null and empty texts score as texts
    without any feature."""
    z = linear_score(text, model.features, model.weights, spark) + F.lit(model.intercept)
    return 1 / (1 + F.exp(-z))
