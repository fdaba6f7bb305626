"""The physical plans have the shape the operators are designed for: partial
group limits before shuffles, broadcast dimension joins, pruned scans and no
Python evaluation."""

import os

import pytest

from metrolens.operators import network as network_operators
from metrolens.plans import dashboard, inputs, monitoring, network
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_groups_before_the_shuffle(spark, folder):
    p = plan(inputs.cleaned(spark, folder))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_calendar_join_is_broadcast(spark, folder):
    assert "BroadcastHashJoin" in plan(inputs.tagged(spark, folder))


def test_top_k_uses_group_limit(spark, folder):
    assert "WindowGroupLimit" in plan(dashboard.top_offday_lines(spark, folder))


def test_scan_reads_only_needed_columns(spark, folder):
    p = plan(monitoring.late_arrivals(spark, folder))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line]
    assert scan and all("h05" not in line and "station_name" not in line for line in scan)


def test_year_filter_prunes_stored_partitions(spark, folder):
    stored = dashboard.clean_ridership(spark, folder)
    p = plan(stored.filter("year = 2015"))
    assert "PartitionFilters: [isnotnull(year" in p and "(year#" in p


@pytest.mark.parametrize(
    "build",
    [dashboard.kpi_board, dashboard.strategy_map, network.station_year_totals, network.ridership_anomalies],
)
def test_no_python_evaluation(spark, folder, build):
    p = plan(build(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in p


def test_stored_steps_grow_with_stations_not_days(spark, folder, monkeypatch):
    stored, keep = [], network.read_twice

    def recorded(df):
        stored.append(keep(df))
        return stored[-1]

    for module in (network, network_operators):
        monkeypatch.setattr(module, "read_twice", recorded)
    network.coverage_gaps(spark, folder)
    network.line_category_mix(spark, folder)
    gaps, mix = stored
    years = inputs.cleaned(spark, folder).selectExpr("station_id", "year(service_date)").distinct()
    assert gaps.count() == years.count()
    assert "service_date" not in mix.columns
