"""Advert targeting over the strategy map: display cleaning, tiers recovered
from labels, share shortlists, mean shares and baseline comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.config import CATEGORIES, FIXED_BASELINE
from metrolens.functions.expressions import is_finite
from metrolens.functions.joins import broadcast_per_year
from metrolens.functions.reuse import read_twice

SHARES = {"residential": "residential_share", "business": "business_share", "leisure": "leisure_share"}


def valid_map_points(profiles: DataFrame) -> DataFrame:
    """Rows fit for display: a non-empty name and a finite location.

    NULL or NaN shares become 0 and a NULL strategy the empty string; the
    category is kept as it is.
    """
    zero = F.lit(0.0)
    return profiles.filter(_valid_row()).select(
        "year",
        "station_name",
        "lat",
        "lon",
        "category",
        F.coalesce(F.col("strategy"), F.lit("")).alias("strategy"),
        *[F.coalesce(F.nanvl(F.col(c), zero), zero).alias(c) for c in SHARES.values()],
    )


def _valid_row() -> Column:
    return (F.trim(F.col("station_name")) != F.lit("")) & is_finite(F.col("lat")) & is_finite(F.col("lon"))


def _flag_points(profiles: DataFrame) -> DataFrame:
    """Profiles with a valid-point flag and display shares (NULL or NaN as 0)."""
    zero = F.lit(0.0)
    return profiles.select(
        "year",
        "category",
        F.coalesce(_valid_row(), F.lit(False)).alias("_point"),
        *[F.coalesce(F.nanvl(F.col(c), zero), zero).alias(c) for c in SHARES.values()],
    )


def tier_from_label(points: DataFrame, focus_word: str = "focus", dominant_word: str = "dominant") -> DataFrame:
    """Recover the tier from the strategy text (case-sensitive substring test)."""
    s = F.col("strategy")
    return points.select(
        "year",
        "station_name",
        "strategy",
        F.when(s.contains(focus_word), F.lit("focus"))
        .when(s.contains(dominant_word), F.lit("dominant"))
        .otherwise(F.lit("mixed"))
        .alias("tier"),
    )


def share_shortlist(points: DataFrame, share: str, k: int = 5) -> DataFrame:
    """Top k stations by ``share`` per (year, category), numbered from 1.

    Ties go to the smaller station name. A NULL category is its own group.
    """
    if share not in SHARES.values():
        raise ValueError(f"share must be one of {list(SHARES.values())}")
    w = Window.partitionBy("year", "category").orderBy(F.col(share).desc(), F.col("station_name").asc())
    return (
        points.withColumn("position", F.row_number().over(w))
        .filter(F.col("position") <= F.lit(k))
        .select("year", "category", "position", "station_name", share)
    )


def mean_category_shares(profiles: DataFrame) -> DataFrame:
    """Plain mean of business and leisure shares of the valid map points per
    year and category.

    Every year present in the profiles gets all three categories; a group
    without points gets 0 stations and 0 means. One pass over the profiles:
    each row offers itself to the three categories of its year, counting
    only where it is a valid map point of that category, so the list of
    years needs no second scan.
    """
    flagged = _flag_points(profiles)
    cats = F.array(*[F.lit(c) for c in CATEGORIES])
    per_row = flagged.select(
        "year",
        F.explode(cats).alias("category"),
        F.col("category").alias("_own"),
        "_point",
        "business_share",
        "leisure_share",
    )
    hit = F.coalesce(F.col("_point") & (F.col("_own") == F.col("category")), F.lit(False))
    return per_row.groupBy("year", "category").agg(
        F.sum(hit.cast("int")).cast("bigint").alias("stations"),
        F.coalesce(F.avg(F.when(hit, F.col("business_share"))), F.lit(0.0)).alias("mean_business_share"),
        F.coalesce(F.avg(F.when(hit, F.col("leisure_share"))), F.lit(0.0)).alias("mean_leisure_share"),
    )


def _pct(c):
    return F.round(c * F.lit(100.0), 1)


def station_vs_baseline(points: DataFrame, baseline: dict[str, float] | None = None) -> DataFrame:
    """Three rows per station (residential, business, leisure): its share and
    a baseline share, both as percentages rounded to one decimal.

    Without ``baseline`` the baseline is the year's mean share over all
    points, computed per year and broadcast (one row per year). A dict of
    fixed shares uses those in every year.
    """
    if baseline is None:
        points = read_twice(points)
        means = points.groupBy("year").agg(*[F.avg(c).alias(f"_base_{k}") for k, c in SHARES.items()])
        joined = points.join(broadcast_per_year(means), "year")
    else:
        joined = points.select("*", *[F.lit(float(baseline[k])).alias(f"_base_{k}") for k in SHARES])
    kinds = F.array(
        *[
            F.struct(F.lit(k).alias("kind"), F.col(c).alias("share"), F.col(f"_base_{k}").alias("base"))
            for k, c in SHARES.items()
        ]
    )
    return joined.select("year", "station_name", F.explode(kinds).alias("_k")).select(
        "year",
        "station_name",
        F.col("_k.kind").alias("kind"),
        _pct(F.col("_k.share")).alias("station_pct"),
        _pct(F.col("_k.base")).alias("baseline_pct"),
    )


def station_vs_fixed_baseline(points: DataFrame) -> DataFrame:
    """As ``station_vs_baseline`` with the fixed averages printed on the map."""
    return station_vs_baseline(points, FIXED_BASELINE)
