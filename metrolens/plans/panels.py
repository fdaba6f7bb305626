"""The dashboard's ranking panels, answered for a year from stored tables.

``store_panel_tables`` merges the exports into ridership and stores the summaries that
the panels need by year. ``year_panels`` reads only those, one partition for one year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.reuse import read_twice
from metrolens.operators import bands, dashboard
from metrolens.plans import inputs, loading
from metrolens.plans.jobs import write_by_year
from metrolens.session import work_path

COLUMNS = ["year", "panel", "item", "line", "station_name", "rank", "value"]


def store_panel_tables(spark: SparkSession, folder: str) -> None:
    """Store the merged ridership, and from it the name summary and the off-day peaks."""
    merged = loading.merge_exports_into_ridership(spark, folder)
    root = work_path(spark, folder, "panels")
    tagged = inputs.tagged(spark, folder, clean=merged)
    write_by_year(bands.name_band_summary(bands.station_band_summary(tagged)), f"{root}/name_band_summary")
    offdays = inputs.tagged(spark, folder, keep=["weekend", "holiday"], clean=merged)
    write_by_year(dashboard.line_station_peaks(offdays), f"{root}/line_station_peaks")


def _panel(rows: DataFrame, panel: str, item: str | Column, value: str | Column, line: bool = False, station: bool = True, rank: bool = True) -> DataFrame:
    return rows.select(
        "year",
        F.lit(panel).alias("panel"),
        (F.lit(item) if isinstance(item, str) else item).alias("item"),
        (F.col("line") if line else F.lit("")).alias("line"),
        (F.col("station_name") if station else F.lit("")).alias("station_name"),
        (F.col("rank") if rank else F.lit(None)).cast("int").alias("rank"),
        (F.col(value) if isinstance(value, str) else value).cast("double").alias("value"),
    )


def year_panels(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """All panels of ``year`` (of every year when None) as stored by ``store_panel_tables``.

    Panels are ``kpi``, ``hub`` (four figures each), ``line`` and ``line_station``, the last
    for the lines in panel ``line`` only. A panel without rows is absent."""
    root = work_path(spark, folder, "panels")
    names, peaks = (spark.read.parquet(f"{root}/{t}") for t in ("name_band_summary", "line_station_peaks"))
    if year is not None:
        names, peaks = (t.filter(F.col("year") == F.lit(year)) for t in (names, peaks))
    hubs = dashboard.commuter_quadrant(names)
    figures = F.explode(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in ("x_value", "y_value", "avg_x", "avg_y")]))
    hubs = hubs.select("year", "station_name", figures.alias("_f"))
    lines = read_twice(dashboard.rank_lines(peaks))
    stations = dashboard.rank_line_stations(peaks.join(lines.select("year", "line"), ["year", "line"], "left_semi"))
    return (
        _panel(dashboard.kpi_board(names), "kpi", F.col("kpi"), "value", rank=False)
        .unionByName(_panel(hubs, "hub", F.col("_f.item"), F.col("_f.value"), rank=False))
        .unionByName(_panel(lines, "line", "peak_volume", "peak_volume", line=True, station=False))
        .unionByName(_panel(stations, "line_station", "peak_volume", "peak_volume", line=True))
        .select(*COLUMNS)
    )


def dashboard_year_panels(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Store the panel tables anew and answer ``year``, or every year, from them."""
    store_panel_tables(spark, folder)
    return year_panels(spark, folder, year)
