"""Plans that run the streaming jobs over a folder's tables until all
available input is processed, then return the stored result. Progress is
checkpointed under the shared folder, so a rerun resumes instead of
reprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens import __version__
from metrolens.plans import inputs
from metrolens.session import work_path
from metrolens.sources import tables
from metrolens.streaming import common
from metrolens.streaming import exports as export_stream
from metrolens.streaming import ridership as ridership_stream


def _root(spark: SparkSession, folder: str, job: str, table: str = "ridership_hourly") -> str:
    """Checkpoint and output folder of a stream over ``table``. The library version is
    part of it: a new version may keep its state differently, so it starts its own
    checkpoint instead of resuming an incompatible one. A replaced input file
    starts a new one as well."""
    base = work_path(spark, folder, "streams", f"{job}-{__version__}")
    return common.unchanged_run(spark, base, common.table_source(folder, table))


def _ridership_stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = tables.ridership(spark, folder).schema
    return common.read_stream(spark, common.table_source(folder, "ridership_hourly"), schema)


def stream_ridership_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return ridership_stream.dedup(_ridership_stream(spark, folder), _root(spark, folder, "dedup"))


def stream_line_daily_totals_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return ridership_stream.line_daily_totals(
        _ridership_stream(spark, folder), _root(spark, folder, "line_daily_totals")
    )


def stream_station_bands_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return ridership_stream.station_bands(
        _ridership_stream(spark, folder), inputs.calendar(spark, folder), _root(spark, folder, "station_bands")
    )


def stream_late_row_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return ridership_stream.late_alerts(_ridership_stream(spark, folder), _root(spark, folder, "late_alerts"))


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    schema = tables.export_lines(spark, folder).schema
    lines = common.read_stream(spark, common.table_source(folder, "export_lines"), schema)
    return export_stream.ingest_stream(
        lines, tables.export_column_maps(spark, folder), _root(spark, folder, "export_ingest", "export_lines")
    )
