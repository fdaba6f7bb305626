"""Reruns after the input changed or a job stopped give what the input holds now."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metrolens.operators.targeting import mean_category_shares
from metrolens.plans import dashboard, streams
from tests.conftest import data_root


@pytest.fixture
def folder(scratch_dir):
    """A copy of the tables that a test may change."""
    own = os.path.join(scratch_dir, "tables")
    shutil.copytree(os.path.join(data_root(), "sf0.001"), own)
    os.chmod(own, 0o755)
    return own


def replace(spark, folder, name, change):
    """Put the changed table in place of the old one, under the same path."""
    path = os.path.join(folder, f"{name}.parquet")
    changed = change(spark.read.parquet(path)).toArrow()
    os.chmod(path, 0o644)
    pq.write_table(changed, path)
    spark.catalog.refreshByPath(path)


def years(df):
    return {r["year"] for r in df.select("year").distinct().collect()}


def test_replaced_calendar_counts_at_once(spark, folder):
    days = dashboard.clean_day_calendar(spark, folder).count()
    replace(spark, folder, "day_calendar", lambda df: df.where("year(service_date) < 2015"))
    assert 0 < dashboard.clean_day_calendar(spark, folder).count() < days


def test_stream_starts_afresh_when_its_file_was_replaced(spark, folder):
    before = streams.stream_late_row_alerts(spark, folder).count()
    assert streams.stream_late_row_alerts(spark, folder).count() == before
    replace(spark, folder, "ridership_hourly", lambda df: df.where("year(service_date) >= 2015"))
    after = streams.stream_late_row_alerts(spark, folder)
    assert 0 < after.count() < before


def test_category_without_stations_counts_zero(spark):
    points = spark.createDataFrame([(2020, "Hall", None, 37.5, 127.0, 0.1, 0.2, 0.7)], "year int, station_name string, category string, lat double, lon double, business_share double, leisure_share double, residential_share double")
    rows = mean_category_shares(points).select(F.col("stations")).collect()
    assert [r["stations"] for r in rows] == [0, 0, 0]
