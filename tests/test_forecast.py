"""The demand forecast: accuracy on the latest days, no look ahead, and odd series."""

import datetime
import os

from pyspark.sql import functions as F

from metrolens.config import HOUR_COLUMNS
from metrolens.operators.forecast import station_demand_forecast
from metrolens.plans import inputs, network
from tests.conftest import data_root


def test_beats_the_mean_of_each_series_and_covers_the_coming_days(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = network.station_demand_forecast(spark, folder).toPandas()
    rows = inputs.cleaned(spark, folder).select("station_id", "direction", "service_date", sum(F.coalesce(F.col(c), F.lit(0)) for c in HOUR_COLUMNS).alias("riders")).toPandas()
    last = rows["service_date"].max()
    before = rows[rows["service_date"] <= last - datetime.timedelta(days=90)]
    means = before.groupby(["station_id", "direction"])["riders"].mean().rename("mean").reset_index()
    test = found[found["kind"] == "test"].merge(means, how="left").fillna({"mean": 0})
    assert len(test) == len(rows) - len(before)
    assert (test["actual_riders"] - test["predicted_riders"]).abs().sum() <= 0.75 * (test["actual_riders"] - test["mean"]).abs().sum()
    coming = found[found["kind"] == "forecast"]
    recent = rows[rows["service_date"] > last - datetime.timedelta(days=365)]
    assert len(coming) == 90 * len(recent[["station_id", "direction"]].drop_duplicates())
    assert found["predicted_riders"].between(0, float("inf"), inclusive="left").all()
    assert not found.duplicated(["station_id", "service_date", "direction"]).any()


def _rows(spark, counts):
    """Ridership made up for the test: (days before 2021-06-30, station, riders in h08)."""
    day = datetime.date(2021, 6, 30)
    made = [(day - datetime.timedelta(days=ago), station, "board", riders) for ago, station, riders in counts]
    hours = [F.lit(None).cast("long").alias(c) for c in HOUR_COLUMNS if c != "h08"]
    return spark.createDataFrame(made, "service_date date, station_id long, direction string, h08 long").select("*", *hours)


def test_later_counts_change_no_test_prediction(spark):
    calendar = spark.createDataFrame([], "service_date date, day_type string")
    # Station 1 reports all along, 2 stopped long ago, 3 is new, 4 counts nothing.
    base = [*((ago, 1, 100) for ago in range(0, 400, 3)), (3000, 2, 50), (5, 2, 70), (4, 3, 10), (200, 4, 0), (1, 4, None)]

    def predicted(counts):
        return {tuple(r)[1:4]: r["predicted_riders"] for r in station_demand_forecast(_rows(spark, counts), calendar).filter("kind = 'test'").collect()}

    first = predicted(base)
    assert first == predicted([(ago, s, 9999 if ago < 90 else n) for ago, s, n in base])
    by_station = {k[0]: v for k, v in first.items()}
    assert abs(by_station[1] - 100) < 1e-6 and by_station[2] == 50 and by_station[3] == 0 and by_station[4] == 0


def test_no_rows(spark):
    calendar = spark.createDataFrame([], "service_date date, day_type string")
    assert station_demand_forecast(_rows(spark, []), calendar).collect() == []


def test_latest_day_comes_from_the_rows_given_for_it(spark):
    calendar = spark.createDataFrame([], "service_date date, day_type string")
    clean = _rows(spark, [(ago, 1, 100) for ago in range(1, 200)])
    found = station_demand_forecast(clean, calendar, dates=_rows(spark, [(0, 1, 0)]))
    assert found.filter("kind = 'forecast'").agg(F.min("service_date")).first()[0] == datetime.date(2021, 7, 1)
