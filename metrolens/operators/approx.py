"""Approximate aggregates: mergeable sketches computed with partial
aggregation, so a hot group costs one sketch per map task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.config import HOUR_COLUMNS
from metrolens.functions.expressions import hour_sum
from metrolens.operators.network import station_days

# HyperLogLog++ relative standard deviation: 0.5% keeps every group well inside 2%.
DISTINCT_RSD = 0.005
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations_by_line(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct station numbers per (year, line) of the raw table."""
    return raw.groupBy(
        F.coalesce(F.col("year"), F.year("service_date")).cast("int").alias("year"),
        F.trim("line").alias("line"),
    ).agg(F.approx_count_distinct("station_id", rsd).cast("bigint").alias("stations_est"))


def approx_daily_volume_quantiles(tagged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of station-day totals per year and day type."""
    days = station_days(tagged)
    return (
        days.groupBy("year", "day_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("days"),
            F.percentile_approx("total", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("year", "day_type", "days", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
    )


def approx_top_stations(clean: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest station names per year.

    Name totals are summed with partial aggregation, then each map task keeps
    only its own top k per year before the shuffle (a group limit), so no
    year's full ranking is ever built. The totals returned are exact, which
    is within any error allowance.
    """
    totals = clean.groupBy("year", "station_name").agg(F.sum(hour_sum(HOUR_COLUMNS)).cast("bigint").alias("riders_est"))
    w = Window.partitionBy("year").orderBy(F.col("riders_est").desc(), F.col("station_name").asc())
    return totals.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= F.lit(k)).drop("_rn")
