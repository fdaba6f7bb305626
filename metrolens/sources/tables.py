"""Access to the raw input tables, one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "ridership_hourly",
    "day_calendar",
    "public_holidays",
    "station_coords",
    "export_lines",
    "export_column_maps",
    "station_service_periods",
    "export_row_counts",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table. Nothing is cached: Catalyst prunes columns and pushes
    filters into the Parquet scan for each query that uses it."""
    return spark.read.parquet(table_path(folder, name))


def ridership(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "ridership_hourly")


def day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "day_calendar")


def public_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "public_holidays")


def station_coords(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "station_coords")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "export_lines")


def station_service_periods(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "station_service_periods")


def export_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "export_row_counts")


def export_column_maps(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "export_column_maps")
