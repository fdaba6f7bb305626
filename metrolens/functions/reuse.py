"""Materializing a derived table that one plan reads more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from metrolens.session import shared_folder


def read_twice(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the session's shared checkpoint folder.

    Use it for a small table derived from the fact rows that a plan joins
    with itself or reads in several branches: the branches prune columns
    differently, so Spark would otherwise run the whole upstream plan (scan,
    dedup shuffle, aggregation) once per branch. The checkpoint also cuts the
    lineage, so a lost executor recomputes from the stored copy.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
