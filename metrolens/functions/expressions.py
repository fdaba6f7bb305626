"""Reusable column expressions. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrolens.config import HOURS


def hour_columns(start: int, end: int) -> list[str]:
    """Hour column names for the half-open range [start, end)."""
    return [f"h{h:02d}" for h in HOURS if start <= h < end]


def hour_sum(columns: Iterable[str]) -> Column:
    """Row-wise sum of hour columns with NULL counted as 0."""
    parts = [F.coalesce(F.col(c), F.lit(0)) for c in columns]
    if not parts:
        return F.lit(0).cast("bigint")
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("bigint")


def band_sum(start: int, end: int) -> Column:
    """Row-wise sum of the hours in [start, end), NULL counted as 0."""
    return hour_sum(hour_columns(start, end))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def is_finite(c: Column) -> Column:
    """True for a non-NULL number that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def trimmed(name: str) -> Column:
    """Strip surrounding spaces only; case and Unicode form are kept."""
    return F.trim(F.col(name))
