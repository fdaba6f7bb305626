"""Quality classifier: ordinal regression on graded ratings.

The grades 0, 1, 2, ... share one set of weights on hashed text features; ordered
thresholds cut the weighted sum into grades, so that
P(grade <= j) = sigmoid(threshold[j] - weights . text). A text gets its expected
grade and the probability of reaching the grade needed for selection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.hashed_text import labelled_features, linear_score, minimise, telling_features, vectors
from metrolens.llm.toxicity import sample_labels


@dataclass(frozen=True)
class QualityModel:
    """``thresholds`` ascend; there is one more grade than thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def learn_quality(docs: DataFrame, ratings: DataFrame, sample: int = 8000, features: int = 2000, ridge: float = 1e-3) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) rated in ``ratings`` (doc_id, grade), grades from 0.

    At most ``sample`` rated documents are used. With fewer than two grades among
    them there are no thresholds, and every text has the expected grade 0."""
    rows = docs.select("doc_id", "text").join(F.broadcast(sample_labels(ratings.select("doc_id", "grade"), "doc_id", sample)), "doc_id")
    found = labelled_features(rows.select("text", F.col("grade").alias("label")))
    y = np.array([max(0, label) for label, _, _ in found], np.int64)
    if len(np.unique(y)) < 2:
        return QualityModel(np.zeros(0, np.uint32), np.zeros(0), np.zeros(0))
    own, top = [f for _, f, _ in found], int(y.max())
    kept = np.unique(np.concatenate([telling_features((y > j).astype(int), own, features // top) for j in range(top)]))
    x, at = vectors(own, kept), np.arange(len(y))
    below = np.cumsum(np.bincount(y, minlength=top + 1))[:-1] / len(y)
    first = np.log((below + 1e-3) / (1 - below + 1e-3))

    # The gaps between thresholds are exponentials, which keeps them in order.
    def cuts(p: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(p[0], np.exp(p[1:])))

    def gradient(w: np.ndarray) -> np.ndarray:
        t = cuts(w[len(kept) :])
        z = x @ w[: len(kept)].astype(np.float32)
        ends = np.concatenate([[-np.inf], t, [np.inf]])
        upper, lower = _sigmoid(ends[y + 1] - z), _sigmoid(ends[y] - z)
        lower[y == 0], upper[y == top] = 0, 1
        p = np.maximum(upper - lower, 1e-9) * len(y)
        up, low = upper * (1 - upper) / p, lower * (1 - lower) / p
        on_cuts = np.zeros((len(y), top + 2))
        on_cuts[at, y + 1] -= up
        on_cuts[at, y] += low
        each = on_cuts[:, 1:-1].sum(axis=0)
        tail = each[::-1].cumsum()[::-1]
        return np.concatenate([(up - low).astype(np.float32) @ x + ridge * w[: len(kept)], [tail[0]], tail[1:] * np.exp(w[len(kept) + 1 :])])

    w = minimise(gradient, np.concatenate([np.zeros(len(kept)), first[:1], np.log(np.maximum(np.diff(first), 1e-2))]))
    return QualityModel(kept, w[: len(kept)], cuts(w[len(kept) :]))


def grade_documents(docs: DataFrame, model: QualityModel, grade: int = 1, least: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail_probability`` (that the grade is ``grade``
    or more) and ``selected`` (that probability is ``least`` or more).

    Null and empty texts are judged as texts without any feature; repeated rows are
    judged alike. Columns of these names are replaced."""
    z = linear_score(docs["text"], model.features, model.weights, docs.sparkSession)
    above = [1 / (1 + F.exp(F.lit(float(t)) - F.col("_score"))) for t in model.thresholds]
    expected = sum(above, F.lit(0.0))
    tail = F.lit(1.0) if grade <= 0 else above[grade - 1] if grade <= len(above) else F.lit(0.0)
    return (
        docs.withColumn("_score", z)
        .withColumns({"expected_grade": expected, "tail_probability": tail})
        .withColumn("selected", F.col("tail_probability") >= least)
        .drop("_score")
    )
