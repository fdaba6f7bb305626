"""Properties of the version dedup on the odd-rows tables."""

import os

import pytest
from pyspark.sql import functions as F

from metrolens.operators import cleaning
from metrolens.sources import tables
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_root


@pytest.fixture(scope="module")
def raw(spark):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} not present")
    return tables.ridership(spark, folder)


def test_cleaning_is_idempotent(raw):
    once = cleaning.clean_ridership(raw)
    twice = cleaning.clean_ridership(once)
    assert_same_rows(rows_of_spark(twice), rows_of_spark(once))


def test_extra_copies_change_nothing(raw):
    # Every row of a sampled subset loaded three more times, in another order.
    copies = raw.sample(fraction=0.3, seed=7)
    piled = raw.unionByName(copies).unionByName(copies).unionByName(copies).repartition(5)
    assert_same_rows(rows_of_spark(cleaning.clean_ridership(piled)), rows_of_spark(cleaning.clean_ridership(raw)))


def test_one_row_per_key_and_winner_is_latest(raw):
    clean = cleaning.clean_ridership(raw)
    assert clean.groupBy(*cleaning.RIDERSHIP_KEY).count().filter("count > 1").count() == 0
    latest = cleaning.keyed_ridership(raw).groupBy(*cleaning.RIDERSHIP_KEY).agg(F.max("loaded_at").alias("m"))
    behind = clean.join(latest, list(cleaning.RIDERSHIP_KEY)).filter(F.col("loaded_at") != F.col("m"))
    assert behind.count() == 0
