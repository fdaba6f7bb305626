"""Every plan with reference SQL returns the same rows as DuckDB running it,
on the regular tables and on the copy with nulls, repeats and odd keys."""

import os

import pytest

from metrolens.plans import dashboard as dash
from metrolens.plans import monitoring as mon
from metrolens.plans import network as net
from metrolens.plans import reference_sql as ref
from tests.compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_root

CASES = {
    "clean_ridership": (dash.clean_ridership, ref.CLEAN_RIDERSHIP_SQL),
    "clean_day_calendar": (dash.clean_day_calendar, ref.CLEAN_DAY_CALENDAR_SQL),
    "build_day_calendar": (dash.build_day_calendar, ref.BUILD_DAY_CALENDAR_SQL),
    "clean_station_coords": (dash.clean_station_coords, ref.CLEAN_STATION_COORDS_SQL),
    "day_type_tagging": (dash.day_type_tagging, ref.DAY_TYPE_TAGGING_SQL),
    "band_totals": (dash.band_totals, ref.BAND_TOTALS_SQL),
    "station_band_summary": (dash.station_band_summary, ref.STATION_BAND_SUMMARY_SQL),
    "name_band_summary": (dash.name_band_summary, ref.NAME_BAND_SUMMARY_SQL),
    "usage_indices": (dash.usage_indices, ref.USAGE_INDICES_SQL),
    "usage_shares": (dash.usage_shares, ref.USAGE_SHARES_SQL),
    "station_category": (dash.station_category, ref.STATION_CATEGORY_SQL),
    "strategy_tier": (dash.strategy_tier, ref.STRATEGY_TIER_SQL),
    "station_profiles": (dash.station_profiles, ref.STATION_PROFILES_SQL),
    "station_locations": (dash.station_locations, ref.STATION_LOCATIONS_SQL),
    "busiest_station": (dash.busiest_station, ref.BUSIEST_STATION_SQL),
    "kpi_board": (dash.kpi_board, ref.KPI_BOARD_SQL),
    "kpi_board_merged_offdays": (dash.kpi_board_merged_offdays, ref.KPI_BOARD_MERGED_OFFDAYS_SQL),
    "commuter_quadrant": (dash.commuter_quadrant, ref.COMMUTER_QUADRANT_SQL),
    "top_offday_lines": (dash.top_offday_lines, ref.TOP_OFFDAY_LINES_SQL),
    "top_line_stations": (dash.top_line_stations, ref.TOP_LINE_STATIONS_SQL),
    "line_pct_of_leader": (dash.line_pct_of_leader, ref.LINE_PCT_OF_LEADER_SQL),
    "line_station_offday_share": (dash.line_station_offday_share, ref.LINE_STATION_OFFDAY_SHARE_SQL),
    "strategy_map": (dash.strategy_map, ref.STRATEGY_MAP_SQL),
    "valid_map_points": (dash.valid_map_points, ref.VALID_MAP_POINTS_SQL),
    "tier_from_label": (dash.tier_from_label, ref.TIER_FROM_LABEL_SQL),
    "business_share_shortlist": (dash.business_share_shortlist, ref.BUSINESS_SHARE_SHORTLIST_SQL),
    "leisure_share_shortlist": (dash.leisure_share_shortlist, ref.LEISURE_SHARE_SHORTLIST_SQL),
    "mean_category_shares": (dash.mean_category_shares, ref.MEAN_CATEGORY_SHARES_SQL),
    "station_vs_baseline": (dash.station_vs_baseline, ref.STATION_VS_BASELINE_SQL),
    "station_vs_fixed_baseline": (dash.station_vs_fixed_baseline, ref.STATION_VS_FIXED_BASELINE_SQL),
    "ridership_correction_log": (mon.ridership_correction_log, ref.RIDERSHIP_CORRECTION_LOG_SQL),
    "ridership_quality_report": (mon.ridership_quality_report, ref.RIDERSHIP_QUALITY_REPORT_SQL),
    "late_arrivals": (mon.late_arrivals, ref.LATE_ARRIVALS_SQL),
    "calendar_disagreements": (mon.calendar_disagreements, ref.CALENDAR_DISAGREEMENTS_SQL),
    "stations_without_coordinates": (mon.stations_without_coordinates, ref.STATIONS_WITHOUT_COORDINATES_SQL),
    "station_name_variants": (mon.station_name_variants, ref.STATION_NAME_VARIANTS_SQL),
    "stated_year_check": (mon.stated_year_check, ref.STATED_YEAR_CHECK_SQL),
    "null_hour_rates": (mon.null_hour_rates, ref.NULL_HOUR_RATES_SQL),
    "station_activity_span": (net.station_activity_span, ref.STATION_ACTIVITY_SPAN_SQL),
    "day_type_counts": (net.day_type_counts, ref.DAY_TYPE_COUNTS_SQL),
    "line_category_mix": (net.line_category_mix, ref.LINE_CATEGORY_MIX_SQL),
    "interchange_stations": (net.interchange_stations, ref.INTERCHANGE_STATIONS_SQL),
    "category_tier_counts": (net.category_tier_counts, ref.CATEGORY_TIER_COUNTS_SQL),
    "category_changes": (net.category_changes, ref.CATEGORY_CHANGES_SQL),
    "station_year_totals": (net.station_year_totals, ref.STATION_YEAR_TOTALS_SQL),
    "station_yoy_growth": (net.station_yoy_growth, ref.STATION_YOY_GROWTH_SQL),
    "line_daily_totals": (net.line_daily_totals, ref.LINE_DAILY_TOTALS_SQL),
    "line_monthly_totals": (net.line_monthly_totals, ref.LINE_MONTHLY_TOTALS_SQL),
    "hourly_profile_by_line": (net.hourly_profile_by_line, ref.HOURLY_PROFILE_BY_LINE_SQL),
    "peak_hour_by_station": (net.peak_hour_by_station, ref.PEAK_HOUR_BY_STATION_SQL),
    "rush_hour_share": (net.rush_hour_share, ref.RUSH_HOUR_SHARE_SQL),
    "net_flow_by_station": (net.net_flow_by_station, ref.NET_FLOW_BY_STATION_SQL),
    "holiday_effect_by_line": (net.holiday_effect_by_line, ref.HOLIDAY_EFFECT_BY_LINE_SQL),
    "ridership_anomalies": (net.ridership_anomalies, ref.RIDERSHIP_ANOMALIES_SQL),
    "coverage_gaps": (net.coverage_gaps, ref.COVERAGE_GAPS_SQL),
    "station_demand_shifts": (net.station_demand_shifts, ref.STATION_DEMAND_SHIFTS_SQL),
    "station_offday_lift": (net.station_offday_lift, ref.STATION_OFFDAY_LIFT_SQL),
    "line_transfer_load": (net.line_transfer_load, ref.LINE_TRANSFER_LOAD_SQL),
    "station_day_profile": (net.station_day_profile, ref.STATION_DAY_PROFILE_SQL),
    "incomplete_file_loads": (mon.incomplete_file_loads, ref.INCOMPLETE_FILE_LOADS_SQL),
    "reexport_requests": (mon.reexport_requests, ref.REEXPORT_REQUESTS_SQL),
    "annual_figures_restatement": (mon.annual_figures_restatement, ref.ANNUAL_FIGURES_RESTATEMENT_SQL),
    "station_rank_movers": (net.station_rank_movers, ref.STATION_RANK_MOVERS_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def dataset(request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_plan_matches_sql(spark, dataset, name):
    folder, con = dataset
    plan, sql = CASES[name]
    assert_same_rows(rows_of_spark(plan(spark, folder)), rows_of_sql(con, sql))
