"""Versions of a ridership key are compared in little room, and counts of any size stay exact."""

import pytest
from pyspark.sql import functions as F

from metrolens.config import HOUR_COLUMNS
from metrolens.operators import cleaning, quality
from metrolens.plans import dashboard, network
from metrolens.streaming import ridership


def _versions(spark, hours):
    """Versions of one key, made up for the test, that differ in their first three hours only."""
    rows = spark.createDataFrame(hours, "h05 long, h06 long, h07 long")
    rest = {c: F.lit(None).cast("long") for c in HOUR_COLUMNS[3:]}
    same = {"year": F.lit(2020), "service_date": F.lit("2020-01-01").cast("date"), "station_id": F.lit(1).cast("long")}
    names = {c: F.lit("a") for c in ("line", "station_name", "direction", "source_file")}
    return rows.withColumns(rest | same | names | {"loaded_at": F.lit("2020-02-01").cast("timestamp")})


def test_hours_decide_also_beyond_two_bytes(spark):
    for versions in (
        [(40_000, 9, 0), (40_001, 0, 8)],
        [(32_767, 0, 3), (32_766, 4, 0)],
        [(-40_001, 40_010, 0), (-40_000, 0, 40_009)],
        [(5, 9_000_000_000, 1), (6, 0, 9_000_000_000)],
    ):
        kept = cleaning.clean_ridership(_versions(spark, versions)).select("h05", "h06", "h07").collect()
        assert [tuple(r) for r in kept] == [max(versions, key=lambda v: (sum(v), v))]


def test_hours_are_packed_before_the_shuffle(spark):
    rows = _versions(spark, [(1, 2, 3)]).withColumn("station_id", F.col("h06"))
    plan = cleaning.clean_ridership(rows)._jdf.queryExecution().executedPlan().toString()
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert limits and all("_small" in line and "h05" not in line for line in limits)


@pytest.fixture
def compared(monkeypatch):
    """The tables of rows whose versions are compared during a test."""
    seen = []

    def recorded(rows, pack=cleaning.pack_hours):
        seen.append(rows)
        return pack(rows)

    for module in (cleaning, quality):
        monkeypatch.setattr(module, "pack_hours", recorded)
    return seen


def _days(spark, days):
    """Rows of one station on as many days, the first three loaded twice; made up for the test."""
    row = _versions(spark, [(1, 2, 3)]).drop("service_date")
    each = spark.range(days).select(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("service_date"))
    once = each.crossJoin(row)
    later = once.filter("service_date < '2020-01-04'").withColumns({"source_file": F.lit("b"), "h05": F.lit(7).cast("long")})
    return once.unionByName(later)


def test_only_repeated_keys_are_compared(spark, compared):
    clean = cleaning.clean_ridership(_days(spark, 500))
    assert [rows.count() for rows in compared] == [6]
    assert clean.count() == 500 and clean.filter("h05 = 7 and source_file = 'b'").count() == 3


def test_quality_report_compares_only_repeated_keys(spark, compared):
    report = quality.ridership_quality_report(_days(spark, 500).unionByName(_days(spark, 1)))
    assert [rows.count() for rows in compared] == [8]
    counts = report.select("source_file", "row_count", "repeated_rows", "superseded_rows").collect()
    assert sorted(map(tuple, counts)) == [("a", 501, 1, 4), ("b", 4, 1, 0)]


def test_stored_versions_make_one_file_a_year(spark, tmp_path):
    twice = _days(spark, 3).withColumn("service_date", F.explode(F.sequence(F.lit("2020-12-01").cast("date"), F.lit("2021-01-31").cast("date"))))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # as if the rows were too many for one task
    try:
        ridership.store_versions(twice, str(tmp_path), 0)
    finally:
        spark.conf.set(setting, before)
    files = [f for year in (2020, 2021) for f in tmp_path.glob(f"batch_id=0/service_year={year}/*.parquet")]
    assert len(files) == 2 and spark.read.parquet(str(tmp_path)).count() == 62


def test_day_profile_compares_only_repeated_keys(spark, compared, tmp_path):
    _days(spark, 500).write.parquet(f"{tmp_path}/ridership_hourly.parquet")
    profile = network.station_day_profile(spark, str(tmp_path))
    assert [rows.count() for rows in compared] == [6]
    assert profile.select("service_date").distinct().count() == 500


def test_every_repeated_key_is_found(spark):
    copies = {day: day % 19 + 1 for day in range(-40, 150)}
    dates = spark.createDataFrame([(d,) for d, n in copies.items() for _ in range(n)], "day int")
    rows = dates.select(F.date_from_unix_date("day").alias("service_date"), F.lit(1).alias("station_id"), F.lit("a").alias("direction"))
    undated = rows.limit(2).withColumn("service_date", F.lit(None).cast("date"))
    alone, several = cleaning.split_by_repeats(rows.unionByName(undated))
    assert alone.count() + several.count() == rows.count() + 2
    found = {r[0] for r in several.select(F.unix_date("service_date")).collect()}
    assert found >= {None} | {day for day, n in copies.items() if n > 1}


@pytest.fixture
def counted(monkeypatch):
    """The tables in which repeated days are counted during a test."""
    seen = []

    def recorded(rows, count=cleaning.repeated_days):
        seen.append(count(rows))
        return seen[-1]

    monkeypatch.setattr(cleaning, "repeated_days", recorded)
    return seen


@pytest.mark.parametrize(
    "plan",
    [
        dashboard.band_totals,
        network.station_day_profile,
        network.line_category_mix,
        dashboard.name_band_summary,
        dashboard.station_band_summary,
        network.station_activity_span,
        dashboard.kpi_board_merged_offdays,
        dashboard.kpi_board,
        network.interchange_stations,
        dashboard.day_type_tagging,
    ],
)
def test_repeats_are_counted_in_few_rows(spark, counted, tmp_path, plan):
    rows = _days(spark, 500)
    rows.write.parquet(f"{tmp_path}/ridership_hourly.parquet")
    calendar = rows.select("service_date", F.lit("weekday").alias("day_type")).distinct()
    calendar.write.parquet(f"{tmp_path}/day_calendar.parquet")
    coords = rows.select("station_id", "station_name", "line", F.lit(37.5).alias("lat"), F.lit(127.0).alias("lon")).distinct()
    coords.write.parquet(f"{tmp_path}/station_coords.parquet")
    plan(spark, str(tmp_path)).collect()
    assert [days.count() <= 500 / 16 + 1 for days in counted] == [True]


def test_restatement_compares_only_repeated_keys(spark, monkeypatch):
    stored, keep = [], quality.read_twice
    monkeypatch.setattr(quality, "read_twice", lambda df: stored.append(df) or keep(df))
    rows = quality.annual_figures_restatement(_days(spark, 500))
    assert rows.select(F.sum("current_riders")).first()[0] == 500 * 6 + 3 * 6
    plan = stored[0]._jdf.queryExecution().optimizedPlan().toString()
    # The window over the versions of a key lies below the union with the other rows.
    assert plan.index("Union") < plan.index("Window")
