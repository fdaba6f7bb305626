"""Plans for network analysis and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.operators import approx, bands, classify, forecast, network
from metrolens.functions.joins import broadcast_if_bounded
from metrolens.functions.reuse import read_twice
from metrolens.plans import inputs
from metrolens.sources import tables


def station_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return network.station_activity_span(inputs.cleaned(spark, folder))


def day_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return network.day_type_counts(inputs.calendar(spark, folder))


def line_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    # One pass over the ridership rows gives the summaries and the stations' lines. Days
    # that the calendar lacks count for the lines only.
    days = broadcast_if_bounded(inputs.calendar(spark, folder).select("service_date", "day_type"))
    tagged = inputs.cleaned(spark, folder).join(days, "service_date", "left")
    sums = read_twice(bands.band_sums(tagged, ["year", "station_id", "day_type", "station_name", "line"]))
    stations = bands.merge_spellings(sums.filter("day_type is not null"))
    return network.line_category_mix(stations, sums, classify.station_category(bands.name_band_summary(stations)))


def interchange_stations(spark: SparkSession, folder: str) -> DataFrame:
    return network.interchange_stations(inputs.cleaned(spark, folder))


def category_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return network.category_tier_counts(classify.strategy_tier(inputs.name_bands(spark, folder)))


def category_changes(spark: SparkSession, folder: str) -> DataFrame:
    return network.category_changes(classify.station_category(inputs.name_bands(spark, folder)))


def station_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return network.station_year_totals(inputs.cleaned(spark, folder))


def station_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return network.station_yoy_growth(inputs.cleaned(spark, folder))


def line_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return network.line_daily_totals(inputs.cleaned(spark, folder))


def line_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return network.line_monthly_totals(inputs.cleaned(spark, folder))


def hourly_profile_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return network.hourly_profile_by_line(inputs.tagged(spark, folder))


def peak_hour_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return network.peak_hour_by_station(inputs.tagged(spark, folder))


def rush_hour_share(spark: SparkSession, folder: str) -> DataFrame:
    return network.rush_hour_share(inputs.name_bands(spark, folder, keep=["weekday"]))


def net_flow_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return network.net_flow_by_station(inputs.station_bands(spark, folder))


def holiday_effect_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return network.holiday_effect_by_line(inputs.tagged(spark, folder))


def ridership_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return network.ridership_anomalies(inputs.tagged(spark, folder))


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return network.coverage_gaps(tables.ridership(spark, folder), inputs.calendar(spark, folder))


def approx_distinct_stations_by_line(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_stations_by_line(tables.ridership(spark, folder))


def approx_daily_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_volume_quantiles(inputs.tagged(spark, folder))


def approx_top_stations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_stations(inputs.cleaned(spark, folder))


def line_transfer_load(spark: SparkSession, folder: str) -> DataFrame:
    return network.line_transfer_load(inputs.cleaned(spark, folder), inputs.calendar(spark, folder))


def station_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    return network.station_day_profile(bands.band_totals(inputs.cleaned(spark, folder)))


def station_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.station_demand_forecast(
        inputs.cleaned(spark, folder), inputs.calendar(spark, folder), dates=tables.ridership(spark, folder)
    )


def station_offday_lift(spark: SparkSession, folder: str) -> DataFrame:
    return network.station_offday_lift(inputs.tagged(spark, folder))


def station_rank_movers(spark: SparkSession, folder: str) -> DataFrame:
    return network.station_rank_movers(inputs.cleaned(spark, folder))


def station_demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return network.station_demand_shifts(inputs.tagged(spark, folder, keep=["weekday"]))
