"""Laws the summaries obey on the generated tables."""

import os

import pytest
from pyspark.sql import functions as F

from metrolens.config import SUMMARY_COLUMNS
from metrolens.functions.expressions import band_sum
from metrolens.operators import classify, dashboard, targeting
from metrolens.plans import inputs
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_totals_are_conserved(spark, folder):
    tagged = inputs.tagged(spark, folder)
    rows_total = tagged.agg(F.sum(band_sum(5, 24))).first()[0]
    sbs = inputs.station_bands(spark, folder)
    assert sbs.agg(F.sum(F.col("total_board") + F.col("total_alight"))).first()[0] == rows_total
    nbs = inputs.name_bands(spark, folder)
    a = sbs.groupBy("year", "day_type").agg(*[F.sum(c).alias(c) for c in SUMMARY_COLUMNS])
    b = nbs.groupBy("year", "day_type").agg(*[F.sum(c).alias(c) for c in SUMMARY_COLUMNS])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_shares_add_up_and_labels_round_trip(spark, folder):
    nbs = inputs.name_bands(spark, folder)
    shares = classify.usage_shares(nbs).filter(F.col("residential_share").isNotNull())
    bad = shares.filter(
        F.abs(F.col("residential_share") + F.col("business_share") + F.col("leisure_share") - 1) > 1e-9
    )
    assert bad.count() == 0
    tiers = classify.strategy_tier(nbs).filter(F.col("tier").isNotNull()).select("year", "station_name", "tier")
    recovered = targeting.tier_from_label(inputs.map_points(spark, folder)).select(
        "year", "station_name", F.col("tier").alias("label_tier")
    )
    j = tiers.join(recovered, ["year", "station_name"])
    assert j.count() > 0 and j.filter(F.col("tier") != F.col("label_tier")).count() == 0


def test_unlimited_station_ranking_adds_up_to_lines(spark, folder):
    tagged = inputs.tagged(spark, folder, keep=["weekend", "holiday"])
    stations = dashboard.top_line_stations(tagged, k=10**9).groupBy("year", "line").agg(F.sum("peak_volume").alias("s"))
    lines = dashboard.top_offday_lines(tagged, k=10**9).select("year", "line", F.col("peak_volume").alias("s"))
    assert stations.exceptAll(lines).count() == 0 and lines.exceptAll(stations).count() == 0


def test_all_years_is_the_union_of_single_years(spark, folder):
    prof = inputs.profiles(spark, folder).checkpoint()
    years = [r["year"] for r in prof.select("year").distinct().collect()]
    union = []
    for y in years:
        union += rows_of_spark(dashboard.strategy_map(prof, y))
    assert_same_rows(union, rows_of_spark(dashboard.strategy_map(prof)))
