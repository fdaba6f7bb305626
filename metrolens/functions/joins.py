"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that we are willing to ship to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    The check scans no further than ``max_rows + 1`` rows. Beyond the bound the
    frame is returned unmarked, and Spark plans a shuffle join (adaptive
    execution may still switch to a broadcast once it sees the real size).

    Use it for dimension tables read from storage (calendars, holidays,
    coordinates, manifests), whose check is a cheap scan. Small tables derived
    from the fact rows in the same plan are joined plainly instead: counting
    them would run the plan twice, while adaptive execution measures their
    real size after the shuffle and broadcasts them then.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_per_year(df: DataFrame) -> DataFrame:
    """Broadcast a table holding one row per calendar year (per-year means,
    cut points): its size is bounded by the years of service, not by the
    rows. Joining it by shuffling on the year alone would instead put a
    whole year's rows in one task."""
    return F.broadcast(df)
