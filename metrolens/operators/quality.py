"""Load monitoring: revisions, per-file quality, late rows, calendar checks,
missing coordinates, name spellings, stated years and missing hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.config import HOUR_COLUMNS, HOURS, RIDERSHIP_COLUMNS
from metrolens.functions.expressions import hour_sum, utc_date
from metrolens.functions.joins import broadcast_if_bounded
from metrolens.functions.reuse import read_twice
from metrolens.operators.cleaning import (
    RIDERSHIP_KEY,
    clean_station_coords,
    keyed_ridership,
    pack_hours,
    reported_hours,
    split_by_repeats,
    version_order,
    winning_versions,
)
from metrolens.operators.network import rank_desc


def ridership_correction_log(raw: DataFrame) -> DataFrame:
    """Keys whose hour values were revised by a later load.

    A version is a distinct combination of the 19 hour values (NULL counts as
    a value). Two partial aggregations: the first collapses copies of one
    version map-side, the second counts versions per key; neither ever
    gathers a key's rows in one place.
    """
    rows = keyed_ridership(raw).withColumn("_sum", hour_sum(HOUR_COLUMNS))
    order_key = F.struct("loaded_at", "source_file", "_sum")
    versions = rows.groupBy(*RIDERSHIP_KEY, *HOUR_COLUMNS).agg(
        F.min("loaded_at").alias("_lo"),
        F.max("loaded_at").alias("_hi"),
        F.min(order_key).alias("_first"),
        F.max(order_key).alias("_last"),
    )
    return (
        versions.groupBy(*RIDERSHIP_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("_lo").alias("first_loaded_at"),
            F.max("_hi").alias("last_loaded_at"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
        .filter(F.col("versions") >= 2)
        .select(
            *RIDERSHIP_KEY,
            "versions",
            "first_loaded_at",
            "last_loaded_at",
            F.col("_first._sum").cast("bigint").alias("first_total"),
            F.col("_last._sum").cast("bigint").alias("current_total"),
        )
    )


def ridership_quality_report(raw: DataFrame) -> DataFrame:
    """Per source file: rows, repeats, superseded rows and missing values.

    Only rows that share their key can be repeated or superseded. Among them, exact copies
    are collapsed first with a partial aggregation that keeps their multiplicity; the winner
    of each key is then chosen among distinct rows only, so a heavily repeated key costs one
    row per map task.
    """
    alone, several = split_by_repeats(raw.select(*RIDERSHIP_COLUMNS))
    rows = pack_hours(several)
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_mult"))
    w = Window.partitionBy("service_date", "station_id", F.trim("direction")).orderBy(*version_order())
    ranked = distinct_rows.withColumn("_winner", F.row_number().over(w) == 1)
    single = alone.select("*", reported_hours().alias("_reported"), F.lit(1).cast("long").alias("_mult"), F.lit(True).alias("_winner"))
    used = ["source_file", "service_date", "loaded_at", "year", "_reported", "_mult", "_winner"]
    null_cells = len(HOUR_COLUMNS) - F.col("_reported")
    return single.select(*used).unionByName(ranked.select(*used)).groupBy("source_file").agg(
        F.sum("_mult").cast("bigint").alias("row_count"),
        (F.sum("_mult") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.sum(F.when(~F.col("_winner"), F.col("_mult")).otherwise(F.lit(0))).cast("bigint").alias("superseded_rows"),
        F.sum(null_cells * F.col("_mult")).cast("bigint").alias("null_hour_cells"),
        F.sum(F.when(F.col("year").isNull(), F.col("_mult")).otherwise(F.lit(0))).cast("bigint").alias("null_years"),
        F.min("service_date").alias("first_service_date"),
        F.max("service_date").alias("last_service_date"),
        F.min("loaded_at").alias("min_loaded_at"),
    )


def late_arrivals(raw: DataFrame, max_lag_days: int = 45) -> DataFrame:
    """Raw rows (repeats included) loaded more than ``max_lag_days`` after their service date."""
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col("service_date"))
    return raw.select(
        "service_date", "station_id", "direction", "source_file", "loaded_at", lag.cast("int").alias("lag_days")
    ).filter(F.col("lag_days") > F.lit(max_lag_days))


def calendar_disagreements(supplied: DataFrame, derived: DataFrame, counts: DataFrame) -> DataFrame:
    """Dates where the supplied and derived day types differ or one side lacks the date.

    ``counts`` holds the ridership rows per date. Both calendars hold one row
    per date, so they are bounded by the span of dates.
    """
    s = supplied.select("service_date", F.col("day_type").alias("supplied_type"))
    d = derived.select("service_date", F.col("day_type").alias("derived_type"))
    diff = s.join(d, "service_date", "full_outer").filter(~F.col("supplied_type").eqNullSafe(F.col("derived_type")))
    return diff.join(counts, "service_date", "left").select(
        "service_date",
        "supplied_type",
        "derived_type",
        F.coalesce(F.col("ridership_rows"), F.lit(0)).cast("bigint").alias("ridership_rows"),
    )


def stations_without_coordinates(raw: DataFrame, clean: DataFrame, coords: DataFrame) -> DataFrame:
    """Stations with ridership but no usable location, and why."""
    counts = raw.groupBy("station_id").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    usable = clean_station_coords(coords).select("station_id")
    listed = coords.select("station_id").distinct().withColumn("_listed", F.lit(True))
    # Distinct spellings first (a hash aggregation), then the least of the few per station.
    names = (
        clean.select("station_id", "station_name", "line")
        .distinct()
        .groupBy("station_id")
        .agg(F.min("station_name").alias("station_name"), F.min("line").alias("line"))
    )
    missing = counts.join(broadcast_if_bounded(usable), "station_id", "left_anti")
    return (
        missing.join(broadcast_if_bounded(listed), "station_id", "left")
        .join(names, "station_id", "left")
        .select(
            "station_id",
            "station_name",
            "line",
            "row_count",
            F.when(F.col("_listed"), F.lit("bad_coordinates")).otherwise(F.lit("no_row")).alias("reason"),
        )
    )


def station_name_variants(raw: DataFrame) -> DataFrame:
    """Station numbers whose raw name is spelled in more than one way."""
    spellings = raw.select("station_id", "station_name").distinct()
    return (
        spellings.groupBy("station_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("raw_variants"),
            F.count_distinct(F.trim("station_name")).cast("bigint").alias("trimmed_variants"),
            F.sort_array(F.collect_set(F.trim("station_name"))).alias("names"),
        )
        .filter(F.col("raw_variants") >= 2)
    )


def stated_year_check(raw: DataFrame) -> DataFrame:
    """Per source file, rows whose stated year is missing or disagrees with the date."""
    year = F.col("year")
    return (
        raw.groupBy("source_file")
        .agg(
            F.sum(year.isNull().cast("int")).cast("bigint").alias("null_year"),
            F.sum((year.isNotNull() & (year != F.year("service_date"))).cast("int")).cast("bigint").alias("wrong_year"),
        )
        .filter((F.col("null_year") > 0) | (F.col("wrong_year") > 0))
    )


def null_hour_rates(clean: DataFrame) -> DataFrame:
    """How often each hour is missing per line and year.

    Counts are taken per (year, line) in one wide aggregation and only the
    small result is turned into one row per hour.
    """
    agg = clean.groupBy("year", "line").agg(
        F.count(F.lit(1)).alias("cells"),
        *[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in HOUR_COLUMNS],
    )
    per_hour = F.explode(
        F.array(*[F.struct(F.lit(h).alias("hour"), F.col(f"h{h:02d}").alias("null_cells")) for h in HOURS])
    )
    return agg.select("year", "line", "cells", per_hour.alias("_h")).select(
        "year",
        "line",
        F.col("_h.hour").alias("hour"),
        F.col("cells").cast("bigint").alias("cells"),
        F.col("_h.null_cells").cast("bigint").alias("null_cells"),
        (F.col("_h.null_cells") / F.col("cells")).alias("null_rate"),
    )


def incomplete_file_loads(raw: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows loaded from each export file against the number the operator wrote.

    Rows equal in every column count once. Copies share their ridership key, so within a
    key one hash tells the other columns apart, and only keys and hashes are shuffled.
    """
    rest = [c for c in RIDERSHIP_COLUMNS if c not in ("source_file", *RIDERSHIP_KEY)]
    # The hash skips NULLs, so a mark says which columns have them.
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rest])
    rows = raw.select("source_file", *RIDERSHIP_KEY, F.xxhash64(*rest, missing).alias("_rest")).distinct()
    loaded = rows.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("loaded_rows"))
    expected = listed.groupBy("file_name").agg(F.max("expected_rows").alias("expected_rows"))
    n, want = F.col("loaded_rows"), F.col("expected_rows")
    status = (
        F.when(want.isNull(), "unlisted").when(n == want, "complete").when(n > want, "surplus").when(n == 0, "missing").otherwise("partial")
    )
    return (
        expected.join(loaded, "file_name", "full")
        .withColumn("loaded_rows", F.coalesce("loaded_rows", F.lit(0)).cast("bigint"))
        .select("file_name", status.alias("status"), "expected_rows", "loaded_rows", (want - n).alias("missing_rows"))
    )


def reexport_requests(raw: DataFrame, periods: DataFrame) -> DataFrame:
    """Unbroken date ranges on which a station was in service but has no ridership.

    Only dates within the span of the whole ridership table count. Gaps are found between
    the reported days of a period in service, so days without rows are never listed one by one.
    """
    first, last = raw.agg(F.min("service_date"), F.max("service_date")).first()
    start = F.greatest("active_from", F.lit(first).cast("date"))
    stop = F.least(F.coalesce("active_to", F.lit(last).cast("date")), F.lit(last).cast("date"))
    spans = periods.select("station_id", start.alias("_start"), stop.alias("_stop")).distinct().filter("_start <= _stop")
    if first is None:
        spans = spans.limit(0)
    # Overlapping and adjoining periods are one: a new one begins after a day out of service.
    earlier = Window.partitionBy("station_id").orderBy("_start", "_stop")
    before = F.max("_stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("_start") > F.date_add(before, 1), F.lit(True)).cast("int")
    service = (
        spans.withColumn("_begins", begins)
        .withColumn("_period", F.sum("_begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("station_id", "_period")
        .agg(F.min("_start").alias("_start"), F.max("_stop").alias("_stop"))
    )
    days = raw.select(F.col("station_id").alias("_station"), "service_date").distinct()
    reported = service.join(
        days, (F.col("station_id") == F.col("_station")) & F.col("service_date").between(F.col("_start"), F.col("_stop")), "left"
    )
    # Each reported day ends one gap, and the last one also begins the gap up to the period's end.
    in_order = Window.partitionBy("station_id", "_period").orderBy("service_date")
    since = F.coalesce(F.date_add(F.lag("service_date").over(in_order), 1), F.col("_start"))
    gaps = reported.select(
        "station_id",
        "_stop",
        "service_date",
        since.alias("_since"),
        F.lead("service_date").over(in_order).isNull().alias("_last"),
    )
    ended = F.struct(F.col("_since").alias("gap_start"), F.date_sub("service_date", 1).alias("gap_end"))
    rest = F.struct(
        F.when(F.col("_last"), F.coalesce(F.date_add("service_date", 1), F.col("_since"))).alias("gap_start"), F.col("_stop").alias("gap_end")
    )
    return (
        gaps.filter(F.col("_last") | (F.col("_since") < F.col("service_date")))
        .select("station_id", F.inline(F.array(ended, rest)))
        .filter("gap_start <= gap_end")
        .withColumn("missing_days", (F.datediff("gap_end", "gap_start") + 1).cast("bigint"))
    )


def annual_figures_restatement(raw: DataFrame) -> DataFrame:
    """Yearly riders per station name as known when the year was closed, against today's.

    A year closes on 1 February (UTC) of the next. Rows that are alone with their ridership
    key are today's. Of the others, those loaded before and after are deduplicated apart in
    one shuffle, which leaves at most two rows per key: the later one, if there is one, is today's.
    """
    closes = F.make_timestamp(F.year("service_date") + 1, F.lit(2), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late = F.col("loaded_at") >= closes
    alone, several = split_by_repeats(keyed_ridership(raw).withColumn("_late", late))
    revised = F.max("_late").over(Window.partitionBy(*RIDERSHIP_KEY))
    kept = winning_versions(several, "_late").withColumn("_today", F.col("_late") | ~revised)
    sides = alone.withColumn("_today", F.col("_late").isNotNull()).unionByName(kept).select(
        "_late",
        "_today",
        F.coalesce("year", F.year("service_date")).cast("int").alias("year"),
        F.trim("station_name").alias("station_name"),
        hour_sum(HOUR_COLUMNS).alias("_riders"),
    )
    totals = read_twice(
        sides.groupBy("year", "station_name").agg(
            F.sum(F.when(~F.col("_late"), F.col("_riders"))).alias("closing_riders"),
            F.sum(F.when(F.col("_today"), F.col("_riders"))).alias("current_riders"),
        )
    )

    def ranked(side: str) -> DataFrame:
        own = totals.filter(F.col(f"{side}_riders").isNotNull()).select("year", "station_name", f"{side}_riders")
        return rank_desc(own, ["year"], f"{side}_riders").withColumnRenamed("rank", f"{side}_rank")

    closing, current = (F.coalesce(f"{side}_riders", F.lit(0)).cast("bigint") for side in ("closing", "current"))
    return ranked("closing").join(ranked("current"), ["year", "station_name"], "full").select(
        "year",
        "station_name",
        closing.alias("closing_riders"),
        current.alias("current_riders"),
        (current - closing).alias("difference"),
        "closing_rank",
        "current_rank",
    )
