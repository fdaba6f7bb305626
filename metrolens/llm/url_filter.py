"""URL filters: explicit rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and path,
trained from a small labelled table of URLs. All of it runs in Spark's own
operators.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
BUCKETS = 1 << 15


class Rule(NamedTuple):
    """Holds for a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z in lower case) and ``path`` (from there
    up to ``?`` or ``#``). Both are empty for a null or an address without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    part = [F.regexp_extract(F.coalesce(rest, F.lit("")), r"^([^/?#]*)([^?#]*)", k) for k in (1, 2)]
    return urls.withColumns({"host": F.translate(part[0], string.ascii_uppercase, string.ascii_lowercase), "path": part[1]})


def fitting_rule(rules: Iterable[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct (verdict, rule), null if none fits."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule"))).otherwise(out)
    return out


def _ngrams(text: Column, mark: str, sizes: Iterable[int] = (3, 4, 5)) -> Column:
    """Character n-grams of a text with a border on either side, each with ``mark`` before it."""
    bordered = F.concat(F.lit("^"), text, F.lit("$"))

    def of(n: int) -> Column:
        starts = F.when(F.length(bordered) >= n, F.sequence(F.lit(1), F.length(bordered) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(bordered, i, F.lit(n))))

    return F.concat(*(of(n) for n in sizes))


def _with_ngrams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("_ngrams", F.array_distinct(F.concat(_ngrams(F.col("host"), "h"), _ngrams(F.col("path"), "p"))))


def learn_urls(labelled: DataFrame, ridge: float = 1e-3) -> PipelineModel | None:
    """Fit on ``labelled`` (url, blocked), ``blocked`` 1 for addresses to block and 0 for
    others. Rows with a null are skipped; None without rows of both kinds."""
    rows = _with_ngrams(with_host_and_path(labelled.select("url", F.col("blocked").cast("double").alias("label")).dropna()))
    if rows.select("label").distinct().limit(2).count() < 2:
        return None
    hashed = HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=BUCKETS, binary=True)
    model = LogisticRegression(featuresCol="_features", regParam=ridge, maxIter=50, standardization=False, probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_hit")
    return Pipeline(stages=[hashed, model]).fit(rows)


def judge_urls(urls: DataFrame, model: PipelineModel | None, rules: Iterable[Rule] = (), least: float = 0.5) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and
    ``block_probability``, the model's.

    A fitting rule decides; else the address is blocked if its probability is
    ``least`` or more. Without a model the probability is 0. Null and malformed
    addresses are judged by their empty host and path. Columns of these names are
    replaced; repeated rows are judged alike."""
    rows = with_host_and_path(urls).withColumn("_rule", fitting_rule(rules, F.col("host"), F.col("path")))
    rows = model.transform(_with_ngrams(rows)).withColumn("block_probability", vector_to_array("_p")[1]) if model else rows.withColumn("block_probability", F.lit(0.0))
    learned = F.when(F.col("block_probability") >= least, BLOCK).otherwise(ALLOW)
    return rows.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(F.col("_rule.verdict"), learned)}).drop("_rule", "_ngrams", "_features", "_raw", "_p", "_hit")
