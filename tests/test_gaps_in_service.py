"""Gaps in a station's ridership while it was in service."""

from metrolens.operators.quality import reexport_requests


def test_gaps_lie_between_reported_days_and_no_day_is_listed(spark):
    raw = spark.sql("select station_id, date(d) as service_date from values (1, '2020-01-01'), (1, '2020-01-04'), (1, '2020-01-04'), (2, '2020-01-10') as t(station_id, d)")
    periods = spark.sql(
        """select station_id, date(a) as active_from, date(b) as active_to from values (1, '2019-01-01', '2020-01-05'),
        (1, '2020-01-06', '2020-01-07'), (1, '2020-01-09', null), (3, '2020-01-02', '2020-01-03'), (2, '2020-01-10', '2020-01-09') as t(station_id, a, b)"""
    )
    found = reexport_requests(raw, periods)
    rows = sorted((r["station_id"], r["gap_start"].day, r["gap_end"].day, r["missing_days"]) for r in found.collect())
    assert rows == [(1, 2, 3, 2), (1, 5, 7, 3), (1, 9, 10, 2), (3, 2, 3, 2)]
    assert "sequence(" not in found._jdf.queryExecution().optimizedPlan().toString()
