"""Dashboard queries: locations, busiest stations, KPIs, commuter hubs,
off-day line and station rankings, and the strategy map."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.config import CATEGORIES, OFF_DAY_TYPES, OFFDAY_KPIS, PEAK_BAND, SUMMARY_COLUMNS, WEEKDAY_KPIS
from metrolens.functions.expressions import band_sum, safe_ratio
from metrolens.functions.joins import broadcast_if_bounded, broadcast_per_year
from metrolens.functions.reuse import read_twice
from metrolens.operators.cleaning import located_stations


def station_locations(
    station_bands: DataFrame, coords: DataFrame, year: int | None = None, distinct: bool = False
) -> DataFrame:
    """Map location of every station summary row (one per day type) of a year,
    or of all years when ``year`` is None."""
    sb = station_bands if year is None else station_bands.filter(F.col("year") == F.lit(year))
    out = sb.join(broadcast_if_bounded(located_stations(coords)), "station_id", "inner").select(
        "year", "station_name", "lat", "lon"
    )
    return out.distinct() if distinct else out


def _top1(df: DataFrame, partition: list[str], value: str) -> DataFrame:
    """Highest ``value`` per partition, ties to the least station name.

    ``row_number() == 1`` becomes a partial group limit before the shuffle, so
    each map task forwards one row per partition key.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc(), F.col("station_name").asc(), F.col("day_type").asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def busiest_station(
    name_bands: DataFrame, metric: str, day_types: Iterable[str], label: str
) -> DataFrame:
    """The single highest name-summary row for ``metric`` per year among ``day_types``.

    Rows of different day types compete separately; they are not added.
    """
    if metric not in SUMMARY_COLUMNS:
        raise ValueError(f"metric must be one of {SUMMARY_COLUMNS}, got {metric!r}")
    rows = name_bands.filter(F.col("day_type").isin(*list(day_types)))
    return _top1(rows, ["year"], metric).select(
        "year", F.lit(label).alias("kpi"), "station_name", F.col(metric).cast("bigint").alias("value")
    )


def kpi_board(name_bands: DataFrame, merge_day_types: bool = False) -> DataFrame:
    """The eight busiest-station KPIs per year.

    Weekday rows compete for the four rush KPIs and off-day rows for the four
    morning and afternoon KPIs. With ``merge_day_types`` a name's weekend and
    holiday rows are added first. One pass over the summary: every row
    offers its KPI candidates plus a placeholder ('-', 0) for each of the
    eight KPIs of its year, and one window keyed by (year, kpi) keeps the
    best, a real row beating the placeholder on equal values. So every year
    present gets all eight rows without a second scan to list the years.
    """
    rows = name_bands
    if merge_day_types:
        day_class = F.when(F.col("day_type") == "weekday", F.lit("weekday")).otherwise(F.lit("offday"))
        rows = rows.groupBy("year", "station_name", day_class.alias("day_type")).agg(
            *[F.sum(k).cast("bigint").alias(k) for k in WEEKDAY_KPIS + OFFDAY_KPIS]
        )

    def offer(kpi: str, real: bool):
        return F.struct(
            F.lit(kpi).alias("kpi"),
            (F.col(kpi) if real else F.lit(0)).cast("bigint").alias("value"),
            F.lit(0 if real else 1).alias("placeholder"),
            (F.col("station_name") if real else F.lit("-")).alias("station_name"),
            (F.col("day_type") if real else F.lit("")).alias("day_type"),
        )

    placeholders = [offer(k, False) for k in WEEKDAY_KPIS + OFFDAY_KPIS]
    weekday_offers = F.array(*[offer(k, True) for k in WEEKDAY_KPIS], *placeholders)
    offday_offers = F.array(*[offer(k, True) for k in OFFDAY_KPIS], *placeholders)
    offers = (
        F.when(F.col("day_type") == "weekday", weekday_offers)
        .when(F.col("day_type").isin(*OFF_DAY_TYPES, "offday"), offday_offers)
        .otherwise(F.array(*placeholders))
    )
    candidates = rows.select("year", F.explode(offers).alias("_o")).select("year", "_o.*")
    w = Window.partitionBy("year", "kpi").orderBy(
        F.col("value").desc(), F.col("placeholder").asc(), F.col("station_name").asc(), F.col("day_type").asc()
    )
    return (
        candidates.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("year", "kpi", "station_name", "value")
    )


def commuter_quadrant(name_bands: DataFrame) -> DataFrame:
    """Weekday station names strictly above the yearly means of morning-rush
    alighting (x) and evening-rush boarding (y), by year then score."""
    wd = read_twice(
        name_bands.filter(F.col("day_type") == "weekday").select(
            "year",
            "station_name",
            F.col("rush_am_alight").alias("x_value"),
            F.col("rush_pm_board").alias("y_value"),
        )
    )
    means = wd.groupBy("year").agg(F.avg("x_value").alias("avg_x"), F.avg("y_value").alias("avg_y"))
    return (
        wd.join(broadcast_per_year(means), "year")
        .filter((F.col("x_value") > F.col("avg_x")) & (F.col("y_value") > F.col("avg_y")))
        .select(
            "year",
            "station_name",
            "x_value",
            "y_value",
            (F.col("x_value") + F.col("y_value")).cast("bigint").alias("score"),
            "avg_x",
            "avg_y",
        )
        .orderBy(F.col("year").asc(), F.col("score").desc(), F.col("station_name").asc())
    )


def offday_peak_rows(tagged: DataFrame) -> DataFrame:
    """Off-day rows with their afternoon peak volume, both directions."""
    return tagged.filter(F.col("day_type").isin(*OFF_DAY_TYPES)).select(
        "year", "line", "station_name", band_sum(*PEAK_BAND).alias("peak")
    )


def _ranked(df: DataFrame, partition: list[str], k: int) -> DataFrame:
    """Competition rank by peak_volume descending, keeping rank <= k with ties."""
    w = Window.partitionBy(*partition).orderBy(F.col("peak_volume").desc())
    return df.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= F.lit(k))


def line_station_peaks(tagged: DataFrame) -> DataFrame:
    """Off-day afternoon peak volume per year, line and station name."""
    rows = offday_peak_rows(tagged)
    return rows.groupBy("year", "line", "station_name").agg(F.sum("peak").cast("bigint").alias("peak_volume"))


def rank_lines(volumes: DataFrame, k: int = 3) -> DataFrame:
    """Lines ranked per year by the sum of their ``peak_volume``, top k with ties."""
    per_line = volumes.groupBy("year", "line").agg(F.sum("peak_volume").cast("bigint").alias("peak_volume"))
    return _ranked(per_line, ["year"], k).select("year", "line", "peak_volume", "rank")


def rank_line_stations(peaks: DataFrame, k: int = 5) -> DataFrame:
    """Station names of ``line_station_peaks`` ranked within their year and line, top k with ties."""
    return _ranked(peaks, ["year", "line"], k).select("year", "line", "station_name", "peak_volume", "rank")


def top_offday_lines(tagged: DataFrame, k: int = 3) -> DataFrame:
    """Lines ranked per year by off-day afternoon peak volume, top k with ties."""
    return rank_lines(offday_peak_rows(tagged).withColumnRenamed("peak", "peak_volume"), k)


def top_line_stations(tagged: DataFrame, k: int = 5, line: str | None = None) -> DataFrame:
    """Station names ranked within each (year, line) by off-day afternoon peak
    volume, counting only that line's rows; top k with ties."""
    return rank_line_stations(line_station_peaks(tagged if line is None else tagged.filter(F.col("line") == F.lit(line))), k)


def line_pct_of_leader(top_lines: DataFrame) -> DataFrame:
    """Each ranked line's volume as a percentage of the year's leader.

    The input is already cut to the top k per year, so the per-year window
    holds a handful of rows.
    """
    leader = F.max("peak_volume").over(Window.partitionBy("year"))
    divisor = F.coalesce(F.when(leader != 0, leader), F.lit(1))
    return top_lines.withColumn("pct_of_leader", F.col("peak_volume").cast("double") / divisor * F.lit(100.0))


def line_station_offday_share(tagged: DataFrame) -> DataFrame:
    """Each station's share of its line's off-day afternoon peak volume."""
    per_station = read_twice(line_station_peaks(tagged))
    per_line = per_station.groupBy("year", "line").agg(F.sum("peak_volume").cast("bigint").alias("line_volume"))
    return per_station.join(per_line, ["year", "line"]).select(
        "year",
        "line",
        "station_name",
        "peak_volume",
        "line_volume",
        safe_ratio(F.col("peak_volume"), F.col("line_volume")).alias("share"),
    )


def strategy_map(profiles: DataFrame, year: int | None = None, category: str | None = None) -> DataFrame:
    """Profiles of a year (all years when None) ordered by station name.

    The category filter applies only when the value is one of the three known
    categories; any other value keeps every row, NULL categories included.
    """
    out = profiles if year is None else profiles.filter(F.col("year") == F.lit(year))
    if category in CATEGORIES:
        out = out.filter(F.trim(F.col("category")) == F.lit(category))
    return out.orderBy("station_name", "year")
