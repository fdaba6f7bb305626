"""Hour-band totals and the station and name band summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.config import DEFAULT_BANDS, DIRECTIONS, SUMMARY_BANDS, SUMMARY_COLUMNS
from metrolens.functions.expressions import band_sum


def _check_bands(bands: dict[str, tuple[int, int]]) -> None:
    for name, (start, end) in bands.items():
        if not 0 <= start < end <= 24:
            raise ValueError(f"band {name} must be a half-open hour range, got [{start}, {end})")


def band_totals(clean: DataFrame, bands: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Add one row-wise total per band to cleaned ridership rows.

    Hours are summed inside the row (NULL as 0), never unpivoted, so the
    fact table keeps its width and its row count.
    """
    bands = dict(DEFAULT_BANDS if bands is None else bands)
    _check_bands(bands)
    return clean.select(
        "year",
        "service_date",
        "line",
        "station_id",
        "station_name",
        "direction",
        *[band_sum(s, e).alias(name) for name, (s, e) in bands.items()],
    )


def band_sums(tagged: DataFrame, keys: list[str], bands: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Riders per ``keys`` in every summary band and direction, summed over the rows."""
    bands = dict(DEFAULT_BANDS if bands is None else bands)
    missing = set(SUMMARY_BANDS) - set(bands)
    if missing:
        raise ValueError(f"bands missing: {sorted(missing)}")
    _check_bands(bands)
    withbands = tagged.select(*keys, "direction", *[band_sum(*bands[b]).alias(b) for b in SUMMARY_BANDS])
    sums = [
        F.sum(F.when(F.col("direction") == d, F.col(b)).otherwise(F.lit(0))).cast("bigint").alias(f"{b}_{d}")
        for b in SUMMARY_BANDS
        for d in DIRECTIONS
    ]
    return withbands.groupBy(*keys).agg(*sums)


def merge_spellings(sums: DataFrame) -> DataFrame:
    """One row per (year, station_id, day_type) from sums by a finer key: the least name
    stands for all spellings."""
    return sums.groupBy("year", "station_id", "day_type").agg(
        F.min("station_name").alias("station_name"),
        *[F.sum(c).cast("bigint").alias(c) for c in SUMMARY_COLUMNS],
    ).select("year", "station_id", "station_name", "day_type", *SUMMARY_COLUMNS)


def station_band_summary(tagged: DataFrame, bands: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Band sums per (year, station_id, day_type) and direction.

    ``tagged`` is day-type tagged, cleaned ridership. One aggregation with
    map-side partial sums; a busy station or year never concentrates raw rows
    in one task.
    """
    # The name is a grouping key first, so the bulk aggregation hashes fixed-width
    # sums (a string minimum would force a sort-based aggregation over every
    # row); the least name is then taken over the few name variants per group.
    return merge_spellings(band_sums(tagged, ["year", "station_id", "day_type", "station_name"], bands))


def name_band_summary(station_bands: DataFrame) -> DataFrame:
    """Merge station numbers sharing a trimmed name (interchanges) per year and day type."""
    return station_bands.groupBy("year", "station_name", "day_type").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in SUMMARY_COLUMNS]
    )
