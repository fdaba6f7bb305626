"""Expected results on the hand-made network in tests/golden.py."""

import pytest
from pyspark.sql import functions as F

from metrolens.operators import bands, classify, cleaning, dashboard, targeting
from tests import golden


@pytest.fixture(scope="module")
def g(spark):
    raw = golden.ridership(spark)
    clean = cleaning.clean_ridership(raw)
    cal = cleaning.clean_day_calendar(golden.calendar(spark))
    tagged = cleaning.day_type_tagging(clean, cal)
    sbs = bands.station_band_summary(tagged)
    nbs = bands.name_band_summary(sbs)
    coords = golden.coords(spark)
    prof = classify.station_profiles(sbs, coords)
    return {"clean": clean, "cal": cal, "tagged": tagged, "sbs": sbs, "nbs": nbs, "coords": coords, "prof": prof}


def _by(df, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in df.collect()}


def test_classification(g):
    tiers = _by(classify.strategy_tier(g["nbs"]).filter("year = 2021"), "station_name")
    shares = _by(classify.usage_shares(g["nbs"]).filter("year = 2021"), "station_name")
    expect = {
        "Alder": (1000, 200, 50, "residential focus"),
        "Birch": (200, 1300, 0, "business focus"),
        "Cedar": (200, 200, 400, "leisure focus"),
        "Dogwood": (800, 700, 500, "residential dominant"),
        "Elm": (200, 200, 150, "residential mixed"),
        "Fir": (0, 0, 0, None),
    }
    for name, (r, b, lv, strategy) in expect.items():
        s = shares[name]
        assert (s["r_volume"], s["b_volume"], s["l_volume"]) == (r, b, lv), name
        assert tiers[name]["strategy"] == strategy, name
    assert shares["Fir"]["residential_share"] is None
    assert shares["Dogwood"]["business_share"] == pytest.approx(0.35)


def test_locations(g):
    rows = dashboard.station_locations(g["sbs"], g["coords"], year=2021)
    assert rows.count() == 13
    assert dashboard.station_locations(g["sbs"], g["coords"], year=2021, distinct=True).count() == 6
    assert rows.filter(F.col("station_name") == "Fir").count() == 0


def test_kpis(g):
    k = _by(dashboard.kpi_board(g["nbs"]), "year", "kpi")
    assert (k[(2021, "rush_am_board")]["station_name"], k[(2021, "rush_am_board")]["value"]) == ("Alder", 600)
    assert (k[(2021, "rush_am_alight")]["station_name"], k[(2021, "rush_am_alight")]["value"]) == ("Birch", 700)
    assert (k[(2021, "rush_pm_board")]["station_name"], k[(2021, "rush_pm_board")]["value"]) == ("Birch", 600)
    assert (k[(2021, "rush_pm_alight")]["station_name"], k[(2021, "rush_pm_alight")]["value"]) == ("Alder", 400)
    assert (k[(2021, "morning_board")]["station_name"], k[(2021, "morning_board")]["value"]) == ("Alder", 70)
    assert (k[(2021, "morning_alight")]["station_name"], k[(2021, "morning_alight")]["value"]) == ("Cedar", 80)
    assert (k[(2021, "afternoon_board")]["station_name"], k[(2021, "afternoon_board")]["value"]) == ("Alder", 350)
    assert (k[(2021, "afternoon_alight")]["station_name"], k[(2021, "afternoon_alight")]["value"]) == ("Cedar", 100)
    for kpi in ("morning_board", "morning_alight", "afternoon_board", "afternoon_alight"):
        assert (k[(2020, kpi)]["station_name"], k[(2020, kpi)]["value"]) == ("-", 0)
    assert len(k) == 16
    merged = _by(dashboard.kpi_board(g["nbs"], merge_day_types=True), "year", "kpi")
    assert (merged[(2021, "afternoon_board")]["station_name"], merged[(2021, "afternoon_board")]["value"]) == ("Cedar", 400)


def test_commuter_quadrant(g):
    rows = dashboard.commuter_quadrant(g["nbs"]).collect()
    got = [(r["year"], r["station_name"], r["score"]) for r in rows]
    assert got == [(2021, "Birch", 1300), (2021, "Dogwood", 700)]
    assert rows[0]["avg_x"] == pytest.approx(233.333333, abs=1e-5) and rows[0]["avg_y"] == pytest.approx(200)


def test_line_rankings(g):
    top = dashboard.top_offday_lines(g["tagged"])
    got = sorted((r["line"], r["peak_volume"], r["rank"]) for r in top.filter("year = 2021").collect())
    assert got == [("L1", 400, 2), ("L2", 625, 1), ("L3", 100, 3), ("L4", 100, 3)]
    pct = sorted(r["pct_of_leader"] for r in dashboard.line_pct_of_leader(top).filter("year = 2021").collect())
    assert pct == pytest.approx([16, 16, 64, 100])
    l2 = dashboard.top_line_stations(g["tagged"], line="L2").filter("year = 2021").collect()
    assert sorted((r["station_name"], r["peak_volume"]) for r in l2) == [("Birch", 125), ("Cedar", 500)]


def test_map_and_targeting(g):
    prof = g["prof"]
    birch = prof.filter("year = 2021 AND station_name = 'Birch'").first()
    assert birch["rep_station_id"] == 102
    res = dashboard.strategy_map(prof, 2021, "residential")
    assert [r["station_name"] for r in res.collect()] == ["Alder", "Dogwood", "Elm"]
    assert dashboard.strategy_map(prof, 2021).count() == 5
    assert dashboard.strategy_map(prof, 2021, "downtown").count() == 5
    points = targeting.valid_map_points(prof)
    assert points.filter("station_name = 'Elm'").count() == 0
    short = targeting.share_shortlist(points.filter("year = 2021"), "business_share")
    assert [r["station_name"] for r in short.filter("category = 'residential'").orderBy("position").collect()] == [
        "Dogwood",
        "Alder",
    ]
    means = _by(targeting.mean_category_shares(prof).filter("year = 2021"), "category")
    assert means["residential"]["mean_business_share"] == pytest.approx(0.255)
    assert means["residential"]["mean_leisure_share"] == pytest.approx(0.145)
    tiers = _by(targeting.tier_from_label(points), "year", "station_name")
    assert tiers[(2021, "Dogwood")]["tier"] == "dominant"
    fixed = _by(targeting.station_vs_fixed_baseline(points).filter("year = 2021"), "station_name", "kind")
    assert fixed[("Alder", "business")]["baseline_pct"] == 28.5
    assert fixed[("Alder", "business")]["station_pct"] == 16.0


def test_dates_outside_calendar_do_not_count(g):
    fir = g["sbs"].filter("station_name = 'Fir' AND year = 2021").agg(F.sum("afternoon_board")).first()[0]
    assert fir == 10
