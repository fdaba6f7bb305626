"""Network analysis: station history, interchanges, yearly and daily totals,
hourly profiles, peaks, flows, holiday effects, anomalies and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.config import HOUR_COLUMNS, HOURS, SUMMARY_BANDS
from metrolens.functions.expressions import hour_sum, safe_ratio
from metrolens.functions.joins import broadcast_if_bounded
from metrolens.functions.reuse import read_twice



def all_hours():
    """Riders over every hour of a row, NULL as 0."""
    return hour_sum(HOUR_COLUMNS)


def _riders(direction: str | None = None):
    if direction is None:
        return all_hours()
    return F.when(F.col("direction") == direction, all_hours()).otherwise(F.lit(0))


def station_activity_span(clean: DataFrame) -> DataFrame:
    """First and last service date, active days, line and name per station number."""
    # One row per station, date and spelling (a hash aggregation that also
    # merges the two directions), then the station-level figures over those.
    days = clean.select("station_id", "service_date", "station_name", "line").distinct()
    return days.groupBy("station_id").agg(
        F.min("line").alias("line"),
        F.min("station_name").alias("station_name"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
        F.count_distinct("service_date").cast("bigint").alias("active_days"),
    )


def day_type_counts(calendar: DataFrame) -> DataFrame:
    """Days per year and day type in a cleaned calendar."""
    return calendar.groupBy("year", "day_type").agg(F.count(F.lit(1)).cast("bigint").alias("days"))


def line_category_mix(station_bands: DataFrame, station_lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Stations per (year, line, category); a station's line is the least in ``station_lines``."""
    lines = station_lines.select("station_id", "line").distinct().groupBy("station_id").agg(F.min("line").alias("line"))
    stations = station_bands.select("year", "station_id", "station_name").distinct()
    return (
        stations.join(lines, "station_id")
        .join(categories.select("year", "station_name", "category"), ["year", "station_name"], "left")
        .groupBy("year", "line", "category")
        .agg(F.count_distinct("station_id").cast("bigint").alias("stations"))
    )


def interchange_stations(clean: DataFrame) -> DataFrame:
    """Names served by two or more station numbers in a year."""
    # One row per station number and line first (a hash aggregation with
    # map-side sums); the distinct counts then run over those few rows instead
    # of expanding every fact row once per distinct aggregate.
    per_station = clean.groupBy("year", "station_name", "station_id", "line").agg(
        F.sum(all_hours()).alias("_riders")
    )
    return (
        per_station.groupBy("year", "station_name")
        .agg(
            F.count_distinct("station_id").cast("bigint").alias("station_count"),
            F.count_distinct("line").cast("bigint").alias("line_count"),
            F.sort_array(F.collect_set("line")).alias("lines"),
            F.sum("_riders").cast("bigint").alias("total_riders"),
        )
        .filter(F.col("station_count") >= 2)
    )


def line_transfer_load(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Riders at interchanges by line and day type, with each line's share.

    A name is an interchange by all its rows, also those on dates the calendar lacks,
    while riders count only on listed dates. One aggregation of the fact rows serves both.
    """
    days = broadcast_if_bounded(calendar.select("service_date", "day_type"))
    sums = read_twice(
        clean.join(days, "service_date", "left")
        .groupBy("year", "station_name", "station_id", "line", "day_type")
        .agg(F.sum(all_hours()).alias("_riders"))
    )
    names = ["year", "station_name"]
    interchanges = sums.groupBy(*names).agg(F.count_distinct("station_id").alias("_n")).filter(F.col("_n") >= 2)
    # One row per line of a name and day type.
    all_lines = Window.partitionBy(*names, "day_type")
    return (
        sums.filter(F.col("day_type").isNotNull())
        .join(interchanges.select(*names), names, "left_semi")
        .groupBy(*names, "line", "day_type")
        .agg(F.sum("_riders").cast("bigint").alias("riders"))
        .withColumn("line_share", safe_ratio(F.col("riders"), F.sum("riders").over(all_lines)))
    )


def station_day_profile(banded: DataFrame) -> DataFrame:
    """Riders per station, date and hour band over both directions, a row per band.

    ``banded`` holds band totals per ridership row. Bands overlap, so only ``total``
    counts every rider once.
    """
    per_day = banded.groupBy("station_id", "service_date").agg(
        F.min("station_name").alias("station_name"),
        F.min("line").alias("line"),
        *[F.sum(b).cast("bigint").alias(b) for b in SUMMARY_BANDS],
    )
    each = F.explode(F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("riders")) for b in SUMMARY_BANDS]))
    return per_day.select("station_id", "station_name", "line", "service_date", each.alias("_b")).select(
        "station_id", "station_name", "line", "service_date", "_b.band", "_b.riders"
    )


def category_tier_counts(tiers: DataFrame) -> DataFrame:
    return tiers.groupBy("year", "category", "tier").agg(F.count(F.lit(1)).cast("bigint").alias("stations"))


def category_changes(categories: DataFrame) -> DataFrame:
    """Names whose category differs from the year before (NULL is a value)."""
    categories = read_twice(categories.select("station_name", "year", "category"))
    cur = categories
    prev = categories.select(
        "station_name", (F.col("year") + 1).alias("year"), F.col("category").alias("previous_category")
    )
    return (
        cur.join(prev, ["station_name", "year"])
        .filter(~F.col("category").eqNullSafe(F.col("previous_category")))
        .select("station_name", "year", "previous_category", "category")
    )


def station_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("year", "station_name").agg(
        F.sum(_riders("board")).cast("bigint").alias("boardings"),
        F.sum(_riders("alight")).cast("bigint").alias("alightings"),
    ).withColumn("total_riders", (F.col("boardings") + F.col("alightings")).cast("bigint"))


def rank_desc(df: DataFrame, partition: list[str], value: str, buckets: int = 64) -> DataFrame:
    """Competition rank of ``value`` (descending) within ``partition``.

    A plain window would hold every row of a partition key in one task. Here
    rows are cut into value ranges at per-key approximate quantiles: each
    row's rank is one plus the number of rows in higher ranges (a small
    per-range count table) plus its rank inside its own range, so the window
    runs per (key, range) and the work spreads over ``buckets`` times more
    tasks. The result is exact; the quantiles only balance the split.
    """
    df = read_twice(df)
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.groupBy(*partition).agg(F.percentile_approx(value, probs, 1000).alias("_cuts"))
    cut_value = F.col(value).cast("double")
    # One row of cut points per partition key; ranks are taken per year here,
    # so the table is bounded by the years of service.
    bucketed = df.join(F.broadcast(cuts), partition, "left").withColumn(
        "_b",
        F.size(F.filter(F.coalesce(F.col("_cuts"), F.array()), lambda c: c.cast("double") < cut_value)),
    )
    # Rows equal to a cut value may fall on either side only if the cut repeats;
    # filter(c < v) puts all equal values in the same bucket, keeping ties together.
    sizes = bucketed.groupBy(*partition, "_b").agg(F.count(F.lit(1)).alias("_n"))
    above = sizes.withColumn(
        "_above",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*partition).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(*partition, "_b", "_above")
    within = Window.partitionBy(*partition, "_b").orderBy(F.col(value).desc())
    return (
        bucketed.withColumn("_r", F.rank().over(within))
        .join(F.broadcast(above), [*partition, "_b"])
        .withColumn("rank", (F.col("_r") + F.col("_above")).cast("int"))
        .drop("_cuts", "_b", "_r", "_above")
    )


def station_year_totals(clean: DataFrame) -> DataFrame:
    """Boardings, alightings and total per (year, name), ranked within the year."""
    return rank_desc(station_totals(clean), ["year"], "total_riders").select(
        "year", "station_name", "boardings", "alightings", "total_riders", "rank"
    )


def station_yoy_growth(clean: DataFrame) -> DataFrame:
    """Change in total riders per name against the year before."""
    t = read_twice(station_totals(clean).select("station_name", "year", "total_riders"))
    prev = t.select("station_name", (F.col("year") + 1).alias("year"), F.col("total_riders").alias("previous_total"))
    return t.join(prev, ["station_name", "year"]).select(
        "station_name",
        "year",
        "total_riders",
        "previous_total",
        safe_ratio(F.col("total_riders") - F.col("previous_total"), F.col("previous_total")).alias("growth"),
    )


def line_daily_totals(clean: DataFrame) -> DataFrame:
    """Boardings, alightings and reporting stations per line and day; the
    per-station sums come first, so counting stations needs no distinct."""
    per_station = clean.groupBy("line", "service_date", "station_id").agg(
        F.sum(_riders("board")).alias("_b"), F.sum(_riders("alight")).alias("_a")
    )
    return per_station.groupBy("line", "service_date").agg(
        F.sum("_b").cast("bigint").alias("boardings"),
        F.sum("_a").cast("bigint").alias("alightings"),
        F.count(F.lit(1)).cast("bigint").alias("stations"),
    )


def line_monthly_totals(clean: DataFrame) -> DataFrame:
    """Riders, reporting stations and service days per line and month; the
    distinct counts run over per-station-day sums, not over fact rows."""
    month = F.month("service_date").cast("int").alias("month")
    per_day = clean.groupBy("line", "year", month, "station_id", "service_date").agg(
        F.sum(all_hours()).alias("_riders")
    )
    return per_day.groupBy("line", "year", "month").agg(
        F.sum("_riders").cast("bigint").alias("riders"),
        F.count_distinct("station_id").cast("bigint").alias("stations"),
        F.count_distinct("service_date").cast("bigint").alias("service_days"),
    )


def hourly_profile_by_line(tagged: DataFrame) -> DataFrame:
    """Riders and reported cells per hour, line, year, day type and direction.

    One wide aggregation over the fact rows; only the aggregated rows are
    turned into one row per hour.
    """
    agg = tagged.groupBy("year", "line", "day_type", "direction").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"s{c}") for c in HOUR_COLUMNS],
        *[F.count(F.col(c)).alias(f"n{c}") for c in HOUR_COLUMNS],
    )
    per_hour = F.explode(
        F.array(
            *[
                F.struct(F.lit(h).alias("hour"), F.col(f"sh{h:02d}").alias("riders"), F.col(f"nh{h:02d}").alias("n"))
                for h in HOURS
            ]
        )
    )
    return agg.select("year", "line", "day_type", "direction", per_hour.alias("_h")).select(
        "year",
        "line",
        "day_type",
        "direction",
        F.col("_h.hour").alias("hour"),
        F.col("_h.riders").cast("bigint").alias("riders"),
        F.col("_h.n").cast("bigint").alias("reported_cells"),
    )


def peak_hour_by_station(tagged: DataFrame) -> DataFrame:
    """Busiest hour per (year, station, day type, direction); earliest hour wins ties."""
    keys = ["year", "station_id", "day_type", "direction"]
    by_name = tagged.groupBy(*keys, "station_name").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in HOUR_COLUMNS]
    )
    # Hash-aggregate the hours with the name as a key, then take the least name
    # over the few variants per group.
    agg = by_name.groupBy(*keys).agg(
        F.min("station_name").alias("station_name"), *[F.sum(c).alias(c) for c in HOUR_COLUMNS]
    )
    sums = F.array(*[F.col(c) for c in HOUR_COLUMNS])
    peak = F.array_max(sums)
    return agg.select(
        "year",
        "station_id",
        "station_name",
        "day_type",
        "direction",
        F.when(peak > 0, (F.array_position(sums, peak) + F.lit(HOURS[0] - 1)).cast("int")).alias("peak_hour"),
        peak.cast("bigint").alias("peak_riders"),
    )


def rush_hour_share(name_bands: DataFrame) -> DataFrame:
    wd = name_bands.filter(F.col("day_type") == "weekday")
    rush = F.col("rush_am_board") + F.col("rush_am_alight") + F.col("rush_pm_board") + F.col("rush_pm_alight")
    day = F.col("total_board") + F.col("total_alight")
    return wd.select(
        "year",
        "station_name",
        rush.cast("bigint").alias("rush_riders"),
        day.cast("bigint").alias("weekday_riders"),
        safe_ratio(rush, day).alias("rush_share"),
    )


def net_flow_by_station(station_bands: DataFrame) -> DataFrame:
    return station_bands.select(
        "year",
        "station_id",
        "station_name",
        "day_type",
        (F.col("total_alight") - F.col("total_board")).cast("bigint").alias("net_total"),
        (F.col("rush_am_alight") - F.col("rush_am_board")).cast("bigint").alias("net_rush_am"),
    )


def holiday_effect_by_line(tagged: DataFrame) -> DataFrame:
    """Average daily riders of each line on weekdays, weekends and holidays."""
    daily = tagged.groupBy("year", "line", "service_date", "day_type").agg(F.sum(all_hours()).alias("_t"))
    out = daily.groupBy("year", "line").agg(
        *[F.avg(F.when(F.col("day_type") == t, F.col("_t"))).alias(f"{t}_avg") for t in ("weekday", "weekend", "holiday")]
    )
    return out.withColumn("holiday_ratio", safe_ratio(F.col("holiday_avg"), F.col("weekday_avg")))


def station_days(tagged: DataFrame) -> DataFrame:
    """Total riders per station and date over both directions."""
    return tagged.groupBy("station_id", "service_date", "day_type").agg(
        F.min("year").alias("year"), F.sum(all_hours()).cast("bigint").alias("total")
    )


def ridership_anomalies(tagged: DataFrame, min_days: int = 5, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Station days far from the median station day of the same station, year and day type.

    A group holds at most one row per day of a year, so the window that finds
    the lower median is bounded regardless of data volume.
    """
    days = station_days(tagged)
    g = Window.partitionBy("station_id", "year", "day_type")
    ordered = g.orderBy("total", "service_date")
    mid = F.ceil(F.col("_n") / F.lit(2))
    with_median = (
        days.withColumn("_n", F.count(F.lit(1)).over(g))
        .withColumn("_rn", F.row_number().over(ordered))
        .withColumn("baseline", F.max(F.when(F.col("_rn") == mid, F.col("total"))).over(g))
    )
    return with_median.filter(
        (F.col("_n") >= F.lit(min_days))
        & ((F.col("total") < F.lit(low) * F.col("baseline")) | (F.col("total") > F.lit(high) * F.col("baseline")))
    ).select(
        "station_id",
        "service_date",
        "day_type",
        "total",
        F.col("baseline").cast("bigint").alias("baseline"),
        safe_ratio(F.col("total"), F.col("baseline")).alias("ratio"),
    )


def coverage_gaps(ridership: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar days without a row, per station and year, after the station first appears.

    Only stations, dates and whether there is a row matter, so any ridership rows will do,
    cleaned or not. Years are those of the dates. Rows on dates that the calendar lacks count only in
    finding a station's first date; a year with no other rows is left out."""
    cal = calendar.select("service_date", F.year("service_date").alias("year"))
    listed = broadcast_if_bounded(calendar.select("service_date", F.lit(True).alias("_listed")))
    # One row per station and year of service, read twice below.
    years = read_twice(
        ridership.select("station_id", "service_date").distinct()
        .join(listed, "service_date", "left")
        .groupBy("station_id", F.year("service_date").alias("year"))
        .agg(F.min("service_date").alias("_first"), F.count("_listed").alias("days_with_rows"))
    )
    first = years.groupBy("station_id").agg(F.min("_first").alias("_first"))
    groups = years.filter("days_with_rows > 0").drop("_first").join(first, "station_id")
    # Expected days depend on the year and the first date alone: as many pairs as there are dates and years.
    starts = groups.select("year", "_first").distinct()
    expected = (
        starts.join(broadcast_if_bounded(cal), "year")
        .filter(F.col("service_date") >= F.col("_first"))
        .groupBy("year", "_first")
        .agg(F.count(F.lit(1)).alias("expected_days"))
    )
    return groups.join(expected, ["year", "_first"]).select(
        "station_id",
        "year",
        "expected_days",
        "days_with_rows",
        (F.col("expected_days") - F.col("days_with_rows")).alias("missing_days"),
    )


def station_demand_shifts(tagged: DataFrame, least_days: int = 20) -> DataFrame:
    """The day from which each station's riders on weekdays settled at a new level.

    Every split of a station's days in two parts of ``least_days`` or more is weighed: the best
    leaves the least squared difference between the days and the mean of their part. That is the
    one whose means lie furthest apart for the parts' sizes, so running sums are enough. They are
    whole numbers, and equal splits go to the earliest day. Only days with both directions count.
    A station has at most one row per calendar day, which bounds the window."""
    days = (
        tagged.filter(F.col("day_type") == "weekday")
        .groupBy("station_id", "service_date")
        .agg(F.sum(_riders()).alias("total"), F.count_distinct("direction").alias("_directions"))
        .filter(F.col("_directions") == 2)
    )
    station = Window.partitionBy("station_id")
    before = station.orderBy("service_date").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select(
        "station_id",
        "service_date",
        F.count(F.lit(1)).over(before).alias("_n1"),
        F.coalesce(F.sum("total").over(before), F.lit(0)).alias("_s1"),
        F.count(F.lit(1)).over(station).alias("_n"),
        F.sum("total").over(station).alias("_s"),
    ).withColumns({"_n2": F.col("_n") - F.col("_n1"), "_s2": F.col("_s") - F.col("_s1")})
    apart = (F.col("_s1") * F.col("_n2") - F.col("_s2") * F.col("_n1")).cast("decimal(19,0)")
    gain = apart * apart / (F.col("_n1") * F.col("_n2")).cast("decimal(19,0)")
    best = (
        sums.filter((F.col("_n1") >= least_days) & (F.col("_n2") >= least_days))
        .groupBy("station_id")
        .agg(F.max_by(F.struct("service_date", "_n1", "_n2", "_s1", "_s2"), F.struct(gain, -F.unix_date("service_date"))).alias("b"))
    )
    return best.select(
        "station_id",
        F.col("b.service_date").alias("shift_date"),
        F.col("b._n1").alias("days_before"),
        F.col("b._n2").alias("days_after"),
        (F.col("b._s1") / F.col("b._n1")).alias("mean_before"),
        (F.col("b._s2") / F.col("b._n2")).alias("mean_after"),
    )


def station_offday_lift(tagged: DataFrame) -> DataFrame:
    """Average daily riders of each station name on off-days against weekdays.

    A lift well above 1 marks a leisure destination whose off-day crowds are
    worth a separate weekend campaign. Daily totals are per name and date
    (both directions, all lines of an interchange); averages count only days
    with rows.
    """
    daily = tagged.groupBy("year", "station_name", "service_date", "day_type").agg(
        F.sum(all_hours()).alias("_t")
    )
    weekday = F.col("day_type") == "weekday"
    out = daily.groupBy("year", "station_name").agg(
        F.sum(weekday.cast("int")).cast("bigint").alias("weekday_days"),
        F.sum((~weekday).cast("int")).cast("bigint").alias("offday_days"),
        F.avg(F.when(weekday, F.col("_t"))).alias("weekday_avg"),
        F.avg(F.when(~weekday, F.col("_t"))).alias("offday_avg"),
    )
    return out.withColumn("offday_lift", safe_ratio(F.col("offday_avg"), F.col("weekday_avg")))


def station_rank_movers(clean: DataFrame) -> DataFrame:
    """Change of each station name's yearly ridership rank against the year before.

    rank_change is the previous rank minus the current one, so a station
    climbing from 7th to 3rd has +4.
    """
    ranked = read_twice(station_year_totals(clean).select("station_name", "year", "rank"))
    prev = ranked.select("station_name", (F.col("year") + 1).alias("year"), F.col("rank").alias("previous_rank"))
    return ranked.join(prev, ["station_name", "year"]).select(
        "station_name",
        "year",
        "rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("rank_change"),
    )
