"""Cleaning of the raw inputs: ridership versions, calendars and coordinates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.config import DAY_TYPES, HOUR_COLUMNS, OFF_DAY_TYPES
from metrolens.functions.expressions import hour_sum, is_finite
from metrolens.functions.joins import broadcast_if_bounded

RIDERSHIP_KEY = ("service_date", "station_id", "direction")

# Day types in rising precedence: a date listed with several valid types takes the highest.
DAY_TYPE_PRECEDENCE = {"weekday": 1, "weekend": 2, "holiday": 3}


#: Between these counts, both left out, an hour fits into two bytes.
SMALLEST, LARGEST = -(2**15), 2**15 - 1


def reported_hours() -> Column:
    """Number of non-NULL hour cells in a row."""
    total = F.lit(0)
    for c in HOUR_COLUMNS:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def pack_hours(rows: DataFrame) -> DataFrame:
    """Replace the hour columns by their ``_sum``, the number ``_reported``, and ``_small``
    and ``_large``, which sort like the hours.

    ``_small`` holds every hour in two bytes instead of eight, so that fact rows take less
    room in sorts and shuffles. Where an hour doesn't fit, ``_small`` ends with it at the
    nearest limit, and ``_large`` has all hours whole.
    """
    # Whole arrays, not hour by hour: that code would be too long to be compiled.
    hours = F.array(*HOUR_COLUMNS)
    fits = (F.coalesce(F.array_max(hours), F.lit(0)) < LARGEST) & (F.coalesce(F.array_min(hours), F.lit(0)) > SMALLEST)
    nearest = F.transform(hours, lambda h: F.when(h >= LARGEST, LARGEST).when(h <= SMALLEST, SMALLEST).otherwise(h))
    first = F.array_position(F.transform(nearest, lambda h: F.coalesce(h.isin(SMALLEST, LARGEST), F.lit(False))), True)
    return rows.select(
        *[c for c in rows.columns if c not in HOUR_COLUMNS],
        hour_sum(HOUR_COLUMNS).alias("_sum"),
        reported_hours().alias("_reported"),
        F.when(fits, hours).otherwise(F.slice(nearest, F.lit(1), first.cast("int"))).try_cast("array<smallint>").alias("_small"),
        F.when(~fits, hours).alias("_large"),
    )


def unpack_hours(packed: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` from rows that ``pack_hours`` packed."""
    kinds = {f.name: f.dataType for f in like.schema.fields}
    hours = {
        c: F.when(F.col("_large").isNull(), F.get("_small", F.lit(i))).otherwise(F.get("_large", F.lit(i))).cast(kinds[c])
        for i, c in enumerate(HOUR_COLUMNS)
    }
    return packed.select(*[hours[c].alias(c) if c in hours else c for c in like.columns])


def sorted_to_store(rows: DataFrame) -> DataFrame:
    """Ridership rows in the order of tables stored by year: by year and date within each task.

    A task sorts all rows of its input split, here with their hours packed, as whole rows may
    not fit into its memory.
    """
    return unpack_hours(pack_hours(rows).sortWithinPartitions("year", "service_date"), rows)


def version_order() -> list[Column]:
    """Order of the versions of one ridership key, winner first, over rows with packed hours.

    Latest ``loaded_at`` wins, then the greatest ``source_file``, then the
    largest hour sum (NULL as 0). The remaining keys only make the choice
    deterministic between versions that tie on all three: more reported
    hours first, then the larger count hour by hour (NULL lowest), then the
    larger name, line and stated year.
    """
    return [
        F.col("loaded_at").desc(),
        F.col("source_file").desc(),
        F.col("_sum").desc(),
        F.col("_reported").desc(),
        F.col("_small").desc(),
        F.col("_large").desc_nulls_last(),
        F.col("station_name").desc(),
        F.col("line").desc(),
        F.col("year").desc_nulls_last(),
    ]


def keyed_ridership(raw: DataFrame) -> DataFrame:
    """Raw rows with the key's direction trimmed, so spacing never splits a key."""
    return raw.withColumn("direction", F.trim("direction"))


#: Rows in a list of marked keys, with 64 marks each: below 100 MB, however large the table is.
MARK_ROWS = 2**20

#: The lowest of each four bits of a long.
LOWEST = 0x1111111111111111


def days_of_keys() -> dict[str, Column]:
    """What stands for a ridership key in short: a hash ``_span`` of its station, direction and
    span of 64 days, the quarter of the span, and a bit for the date, four bits from the next."""
    day = F.coalesce(F.unix_date("service_date"), F.lit(0))
    slot = day.bitwiseAND(F.lit(15)) * 4
    return {
        "_span": F.xxhash64("station_id", F.trim("direction"), F.shiftright(day, 6)),
        "_quarter": F.shiftright(day, 4).bitwiseAND(F.lit(3)),
        "_day": F.call_function("shiftleft", F.lit(1).cast("long"), slot),
    }


def split_by_marks(rows: DataFrame, marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ridership key is surely not in ``marked``, and all others.

    ``marked`` has the columns of ``days_of_keys``, where ``_day`` may hold several days. They
    go into a list of bounded size. Keys that share a mark there land among the others.
    """
    place = F.col("_span").bitwiseAND(F.lit(MARK_ROWS - 1)).alias("_place")
    mark = F.call_function("shiftleft", F.col("_day"), F.col("_quarter"))
    marks = F.broadcast(marked.groupBy(place).agg(F.bit_or(mark).alias("_marks")))
    found = rows.withColumns(days_of_keys()).select("*", place).join(marks, "_place", "left")
    shared = F.coalesce(F.col("_marks").bitwiseAND(mark) != 0, F.lit(False))
    return found.filter(~shared).select(*rows.columns), found.filter(shared).select(*rows.columns)


def repeated_days(rows: DataFrame) -> DataFrame:
    """16 days of a station and direction in one row, in the columns of ``days_of_keys``, with
    ``_day`` holding those that several rows have. Where there are none, it is 0.

    The rows of each day are counted in four bits. Where a count outgrows them, the sum of
    all counts isn't the number of rows, and all 16 days are taken for repeated.
    """
    days = rows.select(*[c.alias(name) for name, c in days_of_keys().items()])
    counts = days.groupBy("_span", "_quarter").agg(F.try_sum("_day").alias("_counts"), F.count(F.lit(1)).alias("_n"))
    ones, twos, fours, eights = (F.shiftright("_counts", i).bitwiseAND(F.lit(LOWEST)) for i in range(4))
    total = F.bit_count(ones) + 2 * F.bit_count(twos) + 4 * F.bit_count(fours) + 8 * F.bit_count(eights)
    repeated = F.when(total == F.col("_n"), twos.bitwiseOR(fours).bitwiseOR(eights)).otherwise(F.lit(LOWEST))
    return counts.select("_span", "_quarter", repeated.alias("_day"))


def split_by_repeats(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that are alone with their ridership key, and all others.

    Only the others have versions to compare, so that most fact rows need no sort and no
    shuffle. Some rows that are alone may land among them, which costs time but changes no
    result.
    """
    return split_by_marks(rows, repeated_days(rows).filter("_day != 0"))


def winning_versions(several: DataFrame, *within: str, to_store: bool = False) -> DataFrame:
    """``current_versions`` of rows that mostly share their keys: all of them are compared.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so exact repeats and superseded versions collapse map-side and a
    key with many copies never lands whole in one task.
    """
    w = Window.partitionBy(*RIDERSHIP_KEY, *within).orderBy(*version_order())
    kept = pack_hours(several).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    if to_store:
        kept = kept.withColumn("_year", F.year("service_date")).hint("rebalance", "_year")
    return unpack_hours(kept, several)


def current_versions(raw: DataFrame, *within: str, to_store: bool = False) -> DataFrame:
    """The winning raw row of every (service_date, station_id, direction), and of every
    value of the columns ``within`` if there are any.

    ``to_store`` is for tables written by year: it gathers the winners among several
    versions by year. Each task would otherwise write a tiny file for every year, and
    readers that deal out files by size would get very uneven shares of the rows.
    """
    alone, several = split_by_repeats(keyed_ridership(raw))
    return alone.unionByName(winning_versions(several, *within, to_store=to_store))


def clean_ridership(raw: DataFrame, to_store: bool = False) -> DataFrame:
    """One current row per (service_date, station_id, direction).

    The year falls back to the service date's year; names, lines and
    directions lose surrounding spaces; hour columns keep their NULLs.
    ``to_store`` is as in ``current_versions``.
    """
    return clean_columns(current_versions(raw, to_store=to_store))


def clean_columns(kept: DataFrame) -> DataFrame:
    """Current raw rows in the cleaned table's shape."""
    return kept.select(
        F.coalesce(F.col("year"), F.year("service_date")).cast("int").alias("year"),
        "service_date",
        F.trim("line").alias("line"),
        "station_id",
        F.trim("station_name").alias("station_name"),
        "direction",
        *HOUR_COLUMNS,
        "source_file",
        "loaded_at",
    )


def clean_day_calendar(calendar: DataFrame) -> DataFrame:
    """Exactly one day type per date of a supplied calendar.

    Types are trimmed and lower-cased; unknown types are ignored; holiday
    beats weekend beats weekday. Grouping by date is a partial aggregation,
    so repeated rows cost nothing extra.
    """
    precedence = F.create_map(*[x for k, v in DAY_TYPE_PRECEDENCE.items() for x in (F.lit(k), F.lit(v))])
    typed = calendar.select(
        "service_date",
        precedence[F.lower(F.trim("day_type"))].alias("_p"),
    ).filter(F.col("_p").isNotNull())
    by_rank = F.create_map(*[x for k, v in DAY_TYPE_PRECEDENCE.items() for x in (F.lit(v), F.lit(k))])
    return (
        typed.groupBy("service_date")
        .agg(F.max("_p").alias("_p"))
        .select(
            "service_date",
            by_rank[F.col("_p")].alias("day_type"),
            F.year("service_date").cast("int").alias("year"),
            (F.col("_p") >= F.lit(DAY_TYPE_PRECEDENCE["weekend"])).alias("is_offday"),
        )
    )


def build_day_calendar(raw_ridership: DataFrame, holidays: DataFrame) -> DataFrame:
    """Derive a day type for every ridership date from the weekday and the
    declared holidays (substitute days included)."""
    dates = raw_ridership.select("service_date").distinct()
    holiday_dates = broadcast_if_bounded(
        holidays.select(F.col("holiday_date").alias("service_date")).distinct().withColumn("_holiday", F.lit(True))
    )
    return dates.join(holiday_dates, "service_date", "left").select(
        "service_date",
        F.when(F.col("_holiday"), F.lit("holiday"))
        .when(F.dayofweek("service_date").isin(1, 7), F.lit("weekend"))
        .otherwise(F.lit("weekday"))
        .alias("day_type"),
    )


def clean_station_coords(coords: DataFrame) -> DataFrame:
    """One usable location per station number: both coordinates present and finite."""
    return (
        coords.filter(is_finite(F.col("lat")) & is_finite(F.col("lon")))
        .dropDuplicates(["station_id"])
        .select("station_id", F.trim("station_name").alias("station_name"), "line", "lat", "lon")
    )


def located_stations(coords: DataFrame) -> DataFrame:
    """Stored coordinates per station number, repeats collapsed, NULL or NaN kept."""
    return coords.dropDuplicates(["station_id"]).select("station_id", "lat", "lon")


def _days_of_type(calendar: DataFrame, keep: Iterable[str] | None) -> DataFrame:
    """The calendar's dates with their day type, restricted to the types in ``keep``."""
    cal = calendar.select("service_date", "day_type")
    if keep is None:
        return cal
    keep = list(keep)
    unknown = set(keep) - set(DAY_TYPES)
    if unknown:
        raise ValueError(f"unknown day types: {sorted(unknown)}")
    return cal.filter(F.col("day_type").isin(keep))


def on_day_types(raw: DataFrame, calendar: DataFrame, keep: Iterable[str]) -> DataFrame:
    """Raw rows on days of the types in ``keep``.

    All versions of a ridership key share its date, so dropping the other days before
    the versions are compared gives the same winners and shuffles fewer rows.
    """
    days = _days_of_type(calendar, keep).select("service_date")
    return raw.join(broadcast_if_bounded(days), "service_date", "left_semi")


def day_type_tagging(
    clean: DataFrame,
    calendar: DataFrame,
    keep: Iterable[str] | None = None,
) -> DataFrame:
    """Attach the day type to cleaned ridership rows.

    ``calendar`` must hold one row per date (see ``clean_day_calendar``), so
    the join never multiplies rows. It has at most one row per day of the
    span, and is broadcast after a size check. Dates the calendar lacks drop
    out; ``keep`` restricts the day types.
    """
    return clean.join(broadcast_if_bounded(_days_of_type(calendar, keep)), "service_date", "inner")


def is_offday(day_type: Column) -> Column:
    return day_type.isin(*OFF_DAY_TYPES)
