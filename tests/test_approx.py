"""Approximate queries stay within their stated error bounds of exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from metrolens.config import HOUR_COLUMNS
from metrolens.operators import network
from metrolens.plans import inputs
from metrolens.plans import network as plans
from metrolens.sources import tables
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    f = os.path.join(data_root(), request.param)
    if not os.path.isdir(f):
        pytest.skip(f"{f} not present")
    return f


def test_distinct_stations_within_bound(spark, folder):
    raw = tables.ridership(spark, folder)
    exact = {
        (r["year"], r["line"]): r["n"]
        for r in raw.groupBy(
            F.coalesce("year", F.year("service_date")).alias("year"), F.trim("line").alias("line")
        ).agg(F.count_distinct("station_id").alias("n")).collect()
    }
    est = {(r["year"], r["line"]): r["stations_est"] for r in plans.approx_distinct_stations_by_line(spark, folder).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_bound(spark, folder):
    days = network.station_days(inputs.tagged(spark, folder))
    exact = {}
    for r in days.groupBy("year", "day_type").agg(F.sort_array(F.collect_list("total")).alias("v")).collect():
        exact[(r["year"], r["day_type"])] = r["v"]
    for r in plans.approx_daily_volume_quantiles(spark, folder).collect():
        values = exact[(r["year"], r["day_type"])]
        n = len(values)
        assert r["days"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r["year"], r["day_type"], q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_stations_within_bound(spark, folder):
    clean = inputs.cleaned(spark, folder)
    total = sum(F.coalesce(F.col(c), F.lit(0)) for c in HOUR_COLUMNS)
    exact = {}
    for r in clean.groupBy("year", "station_name").agg(F.sum(total).alias("t")).collect():
        exact.setdefault(r["year"], {})[r["station_name"]] = r["t"]
    got = {}
    for r in plans.approx_top_stations(spark, folder).collect():
        got.setdefault(r["year"], []).append(r)
    for year, names in exact.items():
        year_total = sum(names.values())
        ordered = sorted(names.values(), reverse=True)
        twentieth = ordered[min(19, len(ordered) - 1)]
        rows = got.get(year, [])
        assert len(rows) == min(20, len(names))
        for r in rows:
            true = names[r["station_name"]]
            assert true >= twentieth - 0.001 * year_total
            assert abs(r["riders_est"] - true) <= 0.001 * year_total
