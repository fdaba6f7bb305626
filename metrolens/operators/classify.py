"""Usage volumes, shares, base category and strategy tier of each station name.

Per year and station name, over the band summaries:

    R = weekday rush_am_board    + weekday rush_pm_alight      residential
    B = weekday rush_am_alight   + weekday rush_pm_board       business
    L = weekday afternoon_alight + off-day total_alight        leisure
    S = R + B + L, T = total_board + total_alight over all day types

Shares are R/S, B/S, L/S. The category is the largest share (ties go to
residential, then business, then leisure). The tier compares integer volumes
so that no floating-point rounding moves a station across a threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.config import OFF_DAY_TYPES
from metrolens.functions.expressions import safe_ratio
from metrolens.functions.joins import broadcast_if_bounded
from metrolens.operators.cleaning import located_stations


def volume_aggregates() -> list[Column]:
    """Aggregates of R, B, L and T over rows of a band summary (station or name level)."""
    weekday = F.col("day_type") == F.lit("weekday")
    offday = F.col("day_type").isin(*OFF_DAY_TYPES)
    zero = F.lit(0)
    return [
        F.sum(F.when(weekday, F.col("rush_am_board") + F.col("rush_pm_alight")).otherwise(zero))
        .cast("bigint")
        .alias("r_volume"),
        F.sum(F.when(weekday, F.col("rush_am_alight") + F.col("rush_pm_board")).otherwise(zero))
        .cast("bigint")
        .alias("b_volume"),
        F.sum(
            F.when(weekday, F.col("afternoon_alight")).when(offday, F.col("total_alight")).otherwise(zero)
        )
        .cast("bigint")
        .alias("l_volume"),
        F.sum(F.col("total_board") + F.col("total_alight")).cast("bigint").alias("total_volume"),
    ]


def usage_volumes(summary: DataFrame) -> DataFrame:
    """R, B, L and T per (year, station_name) of a band summary."""
    return summary.groupBy("year", "station_name").agg(*volume_aggregates())


def _s() -> Column:
    return F.col("r_volume") + F.col("b_volume") + F.col("l_volume")


def usage_indices(name_bands: DataFrame) -> DataFrame:
    """Residential, business and leisure volume, each over the total volume."""
    v = usage_volumes(name_bands)
    t = F.col("total_volume")
    return v.select(
        "year",
        "station_name",
        "r_volume",
        "b_volume",
        "l_volume",
        "total_volume",
        safe_ratio(F.col("r_volume"), t).alias("residential_index"),
        safe_ratio(F.col("b_volume"), t).alias("business_index"),
        safe_ratio(F.col("l_volume"), t).alias("leisure_index"),
    )


def share_columns() -> list[Column]:
    s = _s()
    return [
        safe_ratio(F.col("r_volume"), s).alias("residential_share"),
        safe_ratio(F.col("b_volume"), s).alias("business_share"),
        safe_ratio(F.col("l_volume"), s).alias("leisure_share"),
    ]


def category_column() -> Column:
    r, b, lv = F.col("r_volume"), F.col("b_volume"), F.col("l_volume")
    return (
        F.when(_s() == 0, F.lit(None).cast("string"))
        .when((r >= b) & (r >= lv), F.lit("residential"))
        .when(b >= lv, F.lit("business"))
        .otherwise(F.lit("leisure"))
    )


def tier_column() -> Column:
    r, b, lv = F.col("r_volume"), F.col("b_volume"), F.col("l_volume")
    s = _s()
    top = F.greatest(r, b, lv)
    second = s - top - F.least(r, b, lv)
    return (
        F.when(s == 0, F.lit(None).cast("string"))
        .when(F.lit(2) * top >= s, F.lit("focus"))
        .when(F.lit(20) * (top - second) >= s, F.lit("dominant"))
        .otherwise(F.lit("mixed"))
    )


def classified(volumes: DataFrame) -> DataFrame:
    """Add shares, category, top share, tier and strategy label to usage volumes."""
    s = _s()
    return volumes.select(
        "*",
        s.cast("bigint").alias("s_volume"),
        *share_columns(),
        category_column().alias("category"),
        safe_ratio(F.greatest("r_volume", "b_volume", "l_volume"), s).alias("top_share"),
        tier_column().alias("tier"),
    ).withColumn(
        # category and tier are NULL together (S = 0), and concat keeps that NULL.
        "strategy",
        F.concat(F.col("category"), F.lit(" "), F.col("tier")),
    )


def classify_volumes(volumes: DataFrame) -> DataFrame:
    return classified(volumes)


def usage_shares(name_bands: DataFrame) -> DataFrame:
    c = classify_volumes(usage_volumes(name_bands))
    return c.select(
        "year",
        "station_name",
        "r_volume",
        "b_volume",
        "l_volume",
        "s_volume",
        "residential_share",
        "business_share",
        "leisure_share",
    )


def station_category(name_bands: DataFrame) -> DataFrame:
    c = classify_volumes(usage_volumes(name_bands))
    return c.select("year", "station_name", "category", "top_share")


def strategy_tier(name_bands: DataFrame) -> DataFrame:
    c = classify_volumes(usage_volumes(name_bands))
    return c.select("year", "station_name", "category", "tier", "strategy")


PROFILE_COLUMNS = [
    "year",
    "rep_station_id",
    "station_name",
    "lat",
    "lon",
    "category",
    "strategy",
    "residential_share",
    "business_share",
    "leisure_share",
]


def station_profiles(station_bands: DataFrame, coords: DataFrame) -> DataFrame:
    """One located, classified row per (year, station_name).

    The representative station is the smallest station number carrying the
    name in the year. Volumes are summed straight from the station summary in
    the same aggregation (sums are associative, so this equals going through
    the name summary) and the coordinates, bounded by the number of stations,
    are broadcast after a size check.
    """
    per_name = station_bands.groupBy("year", "station_name").agg(
        F.min("station_id").alias("rep_station_id"), *volume_aggregates()
    )
    located = broadcast_if_bounded(located_stations(coords).withColumnRenamed("station_id", "rep_station_id"))
    return classify_volumes(per_name).join(located, "rep_station_id", "inner").select(*PROFILE_COLUMNS)
