"""Forecast of daily riders per station and direction, with a test on the latest days."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.config import DAY_TYPES, HOUR_COLUMNS
from metrolens.functions.expressions import hour_sum, safe_ratio
from metrolens.functions.joins import broadcast_if_bounded
from metrolens.functions.reuse import read_twice

SERIES = ["station_id", "direction"]
COLUMNS = ["kind", "station_id", "service_date", "direction", "actual_riders", "predicted_riders"]
#: Days that a forecast learns from, and the days that a day type's typical share counts for.
RECENT_DAYS, PRIOR_DAYS = 365, 3


def with_day_type(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``day_type``: the calendar's, else weekend or weekday by the date, as for future days."""
    days = broadcast_if_bounded(calendar.select("service_date", F.col("day_type").alias("_listed")))
    by_date = F.when(F.dayofweek("service_date").isin(1, 7), "weekend").otherwise("weekday")
    return rows.join(days, "service_date", "left").withColumn("day_type", F.coalesce("_listed", by_date)).drop("_listed")


def _history(until: datetime.date, prefix: str) -> list[Column]:
    """Sums and counts over the days up to ``until``: the recent ones and all."""
    known = F.col("service_date") <= F.lit(until)
    recent = known & (F.col("service_date") > F.lit(until - datetime.timedelta(days=RECENT_DAYS)))
    return [
        F.sum(F.when(when, value).otherwise(0)).alias(f"{prefix}_{name}")
        for name, when, value in (
            ("riders", recent, F.col("riders")),
            ("days", recent, F.lit(1)),
            ("all_riders", known, F.col("riders")),
            ("all_days", known, F.lit(1)),
        )
    ]


def expected_riders(history: DataFrame, prefix: str) -> DataFrame:
    """``predicted_riders`` for every station, direction and day type in ``history``'s series.

    The mean of the series' recent days of the type, drawn towards its usual level times
    the network's factor for the type where there are few. A series without recent days
    gets its mean of all days, and one without any day 0.
    """
    own = history.select(*SERIES, "day_type", *[F.col(f"{prefix}_{c}").alias(c) for c in ("riders", "days", "all_riders", "all_days")])
    series = own.groupBy(*SERIES).agg(*[F.sum(c).alias(f"_{c}") for c in ("riders", "days", "all_riders", "all_days")])
    typical = safe_ratio(F.sum("riders"), F.sum(F.col("days") * F.col("_riders") / F.col("_days")))
    # One row for each day type.
    factors = F.broadcast(own.join(series.filter("_days > 0"), SERIES).groupBy("day_type").agg(F.coalesce(typical, F.lit(1.0)).alias("_factor")))
    every_type = series.withColumn("day_type", F.explode(F.array(*map(F.lit, DAY_TYPES))))
    grid = every_type.join(own, [*SERIES, "day_type"], "left").join(factors, "day_type", "left").fillna({"riders": 0, "days": 0, "_factor": 1.0})
    levels = grid.groupBy(*SERIES).agg(safe_ratio(F.sum("riders"), F.sum(F.col("days") * F.col("_factor"))).alias("_level"))
    recent = (F.col("riders") + PRIOR_DAYS * F.col("_level") * F.col("_factor")) / (F.col("days") + PRIOR_DAYS)
    fallback = safe_ratio(F.col("_all_riders"), F.col("_all_days"))
    return grid.join(levels, SERIES).select(*SERIES, "day_type", F.greatest(F.lit(0.0), F.coalesce(recent, fallback, F.lit(0.0))).alias("predicted_riders"))


def station_demand_forecast(
    clean: DataFrame, calendar: DataFrame, days: int = 90, dates: DataFrame | None = None
) -> DataFrame:
    """Daily riders for the next ``days`` days, and a test on as many latest days.

    Rows of kind ``test`` pair the riders of the latest days with what the days before
    them predict; rows of kind ``forecast`` cover every series with a row in the last
    year. Only sums per station, direction and day type are learned from, in one
    aggregation for both. ``dates`` are any rows with the same latest ``service_date`` as
    ``clean`` that are cheaper to read, such as those that it was cleaned from.
    """
    rows = clean.select(*SERIES, "service_date", hour_sum(HOUR_COLUMNS).alias("riders"))
    last = (clean if dates is None else dates).agg(F.max("service_date")).first()[0]
    if last is None:
        return clean.select(F.lit("test").alias("kind"), "station_id", "service_date", "direction", F.lit(0).cast("bigint").alias("actual_riders"), F.lit(0.0).alias("predicted_riders"))
    before = last - datetime.timedelta(days=days)
    typed = with_day_type(rows, calendar)
    history = read_twice(typed.groupBy(*SERIES, "day_type").agg(*_history(before, "test"), *_history(last, "next")))

    latest = typed.filter(F.col("service_date") > F.lit(before))
    test = latest.join(expected_riders(history, "test"), [*SERIES, "day_type"]).select(
        F.lit("test").alias("kind"), "station_id", "service_date", "direction", F.col("riders").alias("actual_riders"), "predicted_riders"
    )
    active = history.groupBy(*SERIES).agg(F.sum("next_days").alias("_n")).filter("_n > 0").select(*SERIES)
    ahead = [F.lit(last + datetime.timedelta(days=n)) for n in (1, days)]
    future = with_day_type(active.withColumn("service_date", F.explode(F.sequence(*ahead))), calendar)
    coming = future.join(expected_riders(history, "next"), [*SERIES, "day_type"]).select(
        F.lit("forecast").alias("kind"), "station_id", "service_date", "direction", F.lit(None).cast("bigint").alias("actual_riders"), "predicted_riders"
    )
    return test.unionByName(coming).select(*COLUMNS)
