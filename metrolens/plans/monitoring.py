"""Plans that monitor the loads: revisions, file quality, late rows, calendar
and coordinate gaps, spellings, stated years and missing hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.reuse import read_twice
from metrolens.operators import cleaning, quality
from metrolens.plans import inputs
from metrolens.sources import tables


def ridership_correction_log(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ridership_correction_log(tables.ridership(spark, folder))


def ridership_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ridership_quality_report(tables.ridership(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(tables.ridership(spark, folder))


def calendar_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.ridership(spark, folder)
    # Rows per date, once; its dates are also the dates the derived calendar covers.
    counts = read_twice(raw.groupBy("service_date").agg(F.count(F.lit(1)).alias("ridership_rows")))
    derived = cleaning.build_day_calendar(counts, tables.public_holidays(spark, folder))
    return quality.calendar_disagreements(inputs.calendar(spark, folder), derived, counts)


def stations_without_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stations_without_coordinates(
        tables.ridership(spark, folder), inputs.cleaned(spark, folder), tables.station_coords(spark, folder)
    )


def station_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.station_name_variants(tables.ridership(spark, folder))


def stated_year_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stated_year_check(tables.ridership(spark, folder))


def null_hour_rates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_hour_rates(inputs.cleaned(spark, folder))


def incomplete_file_loads(spark: SparkSession, folder: str) -> DataFrame:
    return quality.incomplete_file_loads(tables.ridership(spark, folder), tables.export_row_counts(spark, folder))


def reexport_requests(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reexport_requests(tables.ridership(spark, folder), tables.station_service_periods(spark, folder))


def annual_figures_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return quality.annual_figures_restatement(tables.ridership(spark, folder))
