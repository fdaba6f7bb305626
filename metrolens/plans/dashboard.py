"""Plans behind the dashboard: cleaned tables, summaries, classification,
rankings, KPIs and the advert map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.operators import bands, classify, cleaning, dashboard, targeting
from metrolens.plans import inputs
from metrolens.session import work_path
from metrolens.sources import tables


def _stored_by_year(spark: SparkSession, df: DataFrame, path: str, rebalance: bool = True) -> DataFrame:
    """Write ``df`` partitioned by year (replacing earlier runs) and read it back.

    For the summaries the rebalance hint lets adaptive execution size the
    write tasks per year and split a busy year, instead of one small file per
    year from every task. Fact-sized tables skip it: a second full shuffle
    would cost more than the extra files.
    """
    out = df.hint("rebalance", "year") if rebalance else df
    # Static: years that the rows no longer have must go.
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def clean_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Store the deduplicated ridership table partitioned by year.

    Each write task sorts its rows by year and date (no extra shuffle), so
    every file covers a narrow date range and date filters on the stored
    table skip most row groups.
    """
    return _stored_by_year(
        spark,
        cleaning.sorted_to_store(cleaning.clean_ridership(tables.ridership(spark, folder), to_store=True)),
        work_path(spark, folder, "clean_ridership"),
        rebalance=False,
    )


def clean_day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.calendar(spark, folder)


def build_day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.build_day_calendar(tables.ridership(spark, folder), tables.public_holidays(spark, folder))


def clean_station_coords(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_station_coords(tables.station_coords(spark, folder))


def day_type_tagging(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs.tagged(spark, folder)
    return t.select("year", "service_date", "line", "station_id", "station_name", "direction", "day_type",
                    *[c for c in t.columns if c.startswith("h") and len(c) == 3])


def band_totals(spark: SparkSession, folder: str) -> DataFrame:
    return bands.band_totals(inputs.cleaned(spark, folder))


def station_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store the station band summary partitioned by year."""
    return _stored_by_year(spark, inputs.station_bands(spark, folder), work_path(spark, folder, "station_band_summary"))


def name_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Store the name band summary partitioned by year."""
    return _stored_by_year(spark, inputs.name_bands(spark, folder), work_path(spark, folder, "name_band_summary"))


def usage_indices(spark: SparkSession, folder: str) -> DataFrame:
    return classify.usage_indices(inputs.name_bands(spark, folder))


def usage_shares(spark: SparkSession, folder: str) -> DataFrame:
    return classify.usage_shares(inputs.name_bands(spark, folder))


def station_category(spark: SparkSession, folder: str) -> DataFrame:
    return classify.station_category(inputs.name_bands(spark, folder))


def strategy_tier(spark: SparkSession, folder: str) -> DataFrame:
    return classify.strategy_tier(inputs.name_bands(spark, folder))


def station_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store the classified station profiles partitioned by year."""
    return _stored_by_year(spark, inputs.profiles(spark, folder), work_path(spark, folder, "station_profiles"))


def station_locations(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.station_locations(inputs.station_bands(spark, folder), tables.station_coords(spark, folder))


def busiest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest weekday morning-rush boarding station name per year."""
    return dashboard.busiest_station(inputs.name_bands(spark, folder, keep=["weekday"]), "rush_am_board", ["weekday"], "rush_am_board")


def kpi_board(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_board(inputs.name_bands(spark, folder))


def kpi_board_merged_offdays(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_board(inputs.name_bands(spark, folder), merge_day_types=True)


def commuter_quadrant(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.commuter_quadrant(inputs.name_bands(spark, folder, keep=["weekday"]))


def top_offday_lines(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_offday_lines(inputs.tagged(spark, folder, keep=["weekend", "holiday"]))


def top_line_stations(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.top_line_stations(inputs.tagged(spark, folder, keep=["weekend", "holiday"]))


def line_pct_of_leader(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.line_pct_of_leader(top_offday_lines(spark, folder))


def line_station_offday_share(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.line_station_offday_share(inputs.tagged(spark, folder, keep=["weekend", "holiday"]))


def strategy_map(spark: SparkSession, folder: str) -> DataFrame:
    """All years, every category."""
    return dashboard.strategy_map(inputs.profiles(spark, folder))


def valid_map_points(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.map_points(spark, folder)


def tier_from_label(spark: SparkSession, folder: str) -> DataFrame:
    return targeting.tier_from_label(inputs.map_points(spark, folder))


def business_share_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    return targeting.share_shortlist(inputs.map_points(spark, folder), "business_share")


def leisure_share_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    return targeting.share_shortlist(inputs.map_points(spark, folder), "leisure_share")


def mean_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    return targeting.mean_category_shares(inputs.profiles(spark, folder))


def station_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return targeting.station_vs_baseline(inputs.map_points(spark, folder))


def station_vs_fixed_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return targeting.station_vs_fixed_baseline(inputs.map_points(spark, folder))

