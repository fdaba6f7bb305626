"""The common stages every plan starts from, built lazily from the raw tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from metrolens.operators import bands, classify, cleaning
from metrolens.operators.targeting import valid_map_points
from metrolens.sources import tables


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_ridership(tables.ridership(spark, folder))


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned calendar: one row per day, read anew by each plan, so that a
    corrected file counts at once."""
    return cleaning.clean_day_calendar(tables.day_calendar(spark, folder))


def tagged(spark: SparkSession, folder: str, keep: Iterable[str] | None = None, clean: DataFrame | None = None) -> DataFrame:
    days = calendar(spark, folder)
    if clean is None:
        raw = tables.ridership(spark, folder)
        clean = cleaning.clean_ridership(raw if keep is None else cleaning.on_day_types(raw, days, keep))
    return cleaning.day_type_tagging(clean, days, keep)


def station_bands(
    spark: SparkSession, folder: str, clean: DataFrame | None = None, keep: Iterable[str] | None = None
) -> DataFrame:
    return bands.station_band_summary(tagged(spark, folder, keep, clean))


def name_bands(
    spark: SparkSession, folder: str, clean: DataFrame | None = None, keep: Iterable[str] | None = None
) -> DataFrame:
    return bands.name_band_summary(station_bands(spark, folder, clean, keep))


def profiles(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> DataFrame:
    return classify.station_profiles(station_bands(spark, folder, clean=clean), tables.station_coords(spark, folder))


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    return valid_map_points(profiles(spark, folder))
