"""A small hand-made network (all rows made up for the tests) that pins ties,
NULL hours, thresholds, interchanges and missing keys."""

import datetime

from metrolens.config import HOUR_COLUMNS

SHOWN = ["h08", "h11", "h12", "h13", "h17", "h18"]

# service_date, line, station_id, station_name, direction, h08, h11, h12, h13, h17, h18 (None = empty)
RIDERSHIP = [
    ("2021-03-02", "L1", 101, "Alder", "board", 600, 0, 0, 0, 0, 100),
    ("2021-03-02", "L1", 101, "Alder", "alight", 100, 0, 0, 50, 0, 400),
    ("2021-03-02", "L1", 102, "Birch", "board", 50, 0, 0, 0, 0, 300),
    ("2021-03-02", "L1", 102, "Birch", "alight", 400, 0, 0, 0, 0, 50),
    ("2021-03-02", "L2", 202, "Birch", "board", 50, 0, 0, 0, 0, 300),
    ("2021-03-02", "L2", 202, "Birch", "alight", 300, 0, 0, 0, 0, 50),
    ("2021-03-02", "L2", 201, "Cedar", "board", 100, 0, 0, 0, 0, 100),
    ("2021-03-02", "L2", 201, "Cedar", "alight", 100, 0, 0, 60, 40, 100),
    ("2021-03-02", "L3", 301, "Dogwood", "board", 600, 0, 0, 0, 0, 300),
    ("2021-03-02", "L3", 301, "Dogwood", "alight", 400, 0, 0, 400, 0, 200),
    ("2021-03-02", "L4", 401, "Elm", "board", 100, 0, 0, 0, 0, 100),
    ("2021-03-02", "L4", 401, "Elm", "alight", 100, 0, 0, 50, 0, 100),
    ("2021-03-02", "L5", 501, "Fir", "board", 0, 0, 10, 0, 0, 0),
    ("2021-03-06", "L1", 101, "Alder", "board", 0, 70, 0, 350, None, 0),
    ("2021-03-06", "L2", 201, "Cedar", "board", 0, 0, 0, 200, 0, 0),
    ("2021-03-06", "L2", 201, "Cedar", "alight", 0, 80, 20, 100, 0, 100),
    ("2021-03-06", "L1", 102, "Birch", "board", 0, 0, 0, 50, 0, 0),
    ("2021-03-06", "L2", 202, "Birch", "board", 0, 0, 0, 125, 0, 0),
    ("2021-03-06", "L3", 301, "Dogwood", "alight", 0, 0, 0, 0, 100, 0),
    ("2021-03-06", "L4", 401, "Elm", "alight", 0, 0, 0, 100, 0, 0),
    ("2021-03-06", "L5", 501, "Fir", "board", 0, 0, 0, 10, 0, 0),
    ("2021-03-01", "L2", 201, "Cedar", "board", 0, 0, 0, 0, 200, 0),
    ("2021-03-07", "L5", 501, "Fir", "board", 0, 0, 0, 9999, 0, 0),
    ("2020-03-03", "L1", 101, "Alder", "board", 5000, 0, 0, 0, 0, 0),
]

# 2021-03-07 is left out on purpose: its row must not count.
CALENDAR = [
    ("2020-03-03", "weekday"),
    ("2021-03-01", "holiday"),
    ("2021-03-02", "weekday"),
    ("2021-03-06", "weekend"),
]

# Elm has no latitude and Fir has no row.
COORDS = [
    (101, "Alder", "L1", 37.50, 127.00),
    (102, "Birch", "L1", 37.51, 127.01),
    (202, "Birch", "L2", 37.52, 127.02),
    (201, "Cedar", "L2", 37.53, 127.03),
    (301, "Dogwood", "L3", 37.54, 127.04),
    (401, "Elm", "L4", None, 127.05),
]

RIDERSHIP_SCHEMA = (
    "year int, service_date date, line string, station_id bigint, station_name string, direction string, "
    + ", ".join(f"{h} bigint" for h in HOUR_COLUMNS)
    + ", source_file string, loaded_at timestamp"
)


def ridership(spark):
    loaded = datetime.datetime(2021, 4, 1, 9, 0, 0)
    rows = []
    for d, line, sid, name, direction, *vals in RIDERSHIP:
        hours = dict(zip(SHOWN, vals))
        rows.append(
            (None, datetime.date.fromisoformat(d), line, sid, name, direction)
            + tuple(hours.get(h) for h in HOUR_COLUMNS)
            + ("golden.csv", loaded)
        )
    return spark.createDataFrame(rows, RIDERSHIP_SCHEMA)


def calendar(spark):
    return spark.createDataFrame(
        [(datetime.date.fromisoformat(d), t) for d, t in CALENDAR], "service_date date, day_type string"
    )


def coords(spark):
    return spark.createDataFrame(COORDS, "station_id bigint, station_name string, line string, lat double, lon double")
