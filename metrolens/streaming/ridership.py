"""Streaming jobs over arriving ridership rows.

* ``dedup``: keeps the current version of every key. Each batch stores its own
  current versions by service year under the batch id; years that several
  batches have are compared again when the table is read.
* ``line_daily_totals``: drops rows arriving more than a given number of days
  behind the newest service date seen in earlier loads, then totals riders
  per line and day over the on-time rows, cleaned among themselves.
* ``station_bands``: maintains the station band summary, recomputing only
  the (year, station) groups a batch touches, old versions included.
* ``late_alerts``: one alert per row loaded too long after its service date,
  written by the exactly-once Parquet file sink.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from metrolens.config import HOUR_COLUMNS, RIDERSHIP_COLUMNS
from metrolens.functions.expressions import hour_sum
from metrolens.functions.joins import broadcast_if_bounded
from metrolens.functions.reuse import read_twice
from metrolens.operators import bands, cleaning, quality
from metrolens.streaming.common import BATCH, read_batches, run_available, write_batch

log = logging.getLogger("metrolens.streaming")

KEY = list(cleaning.RIDERSHIP_KEY)
SERVICE_YEAR = "service_year"


def _years(df: DataFrame) -> list[int]:
    """Distinct values of column ``y``: at most one per year."""
    return sorted(r["y"] for r in df.distinct().collect() if r["y"] is not None)


def store_versions(batch: DataFrame, path: str, batch_id: int) -> None:
    """Store the current version of every key in the batch. All versions of a key share
    their service date, and so a partition."""
    kept = cleaning.current_versions(cleaning.keyed_ridership(batch), to_store=True)
    kept.withColumn(SERVICE_YEAR, F.year("service_date")).write.mode("overwrite").partitionBy(SERVICE_YEAR).parquet(f"{path}/{BATCH}={batch_id}")


def stored_versions(stored: DataFrame) -> DataFrame:
    """The current raw row of every key over all stored batches."""
    batches = stored.groupBy(SERVICE_YEAR).agg(F.count_distinct(BATCH).alias("n")).collect()  # a row per year
    several = [r[SERVICE_YEAR] for r in batches if r["n"] > 1]
    rows = stored.drop(BATCH, SERVICE_YEAR)
    if not several:
        return rows
    again = F.coalesce(F.col(SERVICE_YEAR).isin(several), F.lit(None in several))
    once, more = (stored.filter(part).drop(BATCH, SERVICE_YEAR) for part in (~again, again))
    merged = cleaning.current_versions(more)
    return merged if len(several) == len(batches) else once.unionByName(merged)


def _raw_schema(stream: DataFrame) -> StructType:
    return StructType([f for f in stream.schema.fields if f.name in RIDERSHIP_COLUMNS])


def _stored_schema(stream: DataFrame) -> StructType:
    return _raw_schema(stream).add(SERVICE_YEAR, IntegerType())


def dedup(stream: DataFrame, root: str) -> DataFrame:
    """Run the dedup stream into ``root`` and return the current cleaned rows."""
    spark = stream.sparkSession
    changes = f"{root}/changes"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store_versions(batch, changes, batch_id)

    run_available(stream.writeStream.foreachBatch(upsert), f"{root}/checkpoint")
    return cleaning.clean_columns(stored_versions(read_batches(spark, changes, _stored_schema(stream))))


def line_daily_totals(stream: DataFrame, root: str, max_behind_days: int = 31) -> DataFrame:
    """Run the watermarked line totals stream into ``root`` and return the totals."""
    spark = stream.sparkSession
    rows_root, marks_root, dropped_root = f"{root}/on_time", f"{root}/marks", f"{root}/dropped"
    marks_schema = StructType().add("max_service_date", DateType())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The newest service date of earlier batches: one value.
        prior = read_batches(spark, marks_root, marks_schema, before=batch_id).agg(F.max("max_service_date")).first()[0]
        # One row per load time in this batch (bounded by the loads per batch, not
        # by rows): the newest date among strictly earlier loads.
        per_load = batch.groupBy("loaded_at").agg(F.max("service_date").alias("_m"))
        running = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        horizon = per_load.select(
            "loaded_at",
            F.greatest(F.max("_m").over(running), F.lit(prior).cast("date")).alias("_newest"),
        )
        tagged = batch.join(broadcast_if_bounded(horizon), "loaded_at", "left")
        late = F.coalesce(F.datediff(F.col("_newest"), F.col("service_date")) > F.lit(max_behind_days), F.lit(False))
        write_batch(tagged.filter(~late).drop("_newest"), rows_root, batch_id)
        write_batch(tagged.filter(late).agg(F.count(F.lit(1)).alias("rows")), dropped_root, batch_id)
        write_batch(batch.agg(F.max("service_date").alias("max_service_date")), marks_root, batch_id)

    run_available(stream.writeStream.foreachBatch(on_batch), f"{root}/checkpoint")
    dropped = read_batches(spark, dropped_root, StructType().add("rows", LongType())).agg(F.sum("rows")).first()[0] or 0
    log.info("late rows dropped: %d", dropped)
    on_time = read_batches(spark, rows_root, _raw_schema(stream)).drop(BATCH)
    clean = cleaning.clean_ridership(on_time)
    return clean.groupBy("line", "service_date").agg(F.sum(hour_sum(HOUR_COLUMNS)).cast("bigint").alias("riders"))


def dropped_late_rows(spark: SparkSession, root: str) -> int:
    """Rows the line totals stream dropped as late."""
    d = read_batches(spark, f"{root}/dropped", StructType().add("rows", LongType()))
    return int(d.agg(F.sum("rows")).first()[0] or 0)


def station_bands(stream: DataFrame, calendar: DataFrame, root: str) -> DataFrame:
    """Run the incremental station band summary into ``root`` and return it.

    Each batch stores its current versions, then recomputes the summary for
    the (year, station) groups of both these and the earlier versions of
    their keys from the current rows of those groups only. A group left with
    no rows is logged as an empty marker, so it disappears from the table.
    """
    spark = stream.sparkSession
    changes, summary = f"{root}/changes", f"{root}/summary"
    schema = _stored_schema(stream)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store_versions(batch, changes, batch_id)
        logged = read_batches(spark, changes, schema, before=batch_id + 1)
        new, earlier = (logged.filter(part) for part in (F.col(BATCH) == batch_id, F.col(BATCH) < batch_id))
        group = [F.coalesce(F.col("year"), F.year("service_date")).cast("int").alias("year"), F.col("station_id")]
        touched = new.select(*group)
        again = earlier.filter(F.col(SERVICE_YEAR).isin(_years(new.select(F.col(SERVICE_YEAR).alias("y")))))
        if not again.isEmpty():
            touched = touched.unionByName(again.join(new.select(*KEY), KEY, "left_semi").select(*group))
        # One row per year and station: small beside the rows that it picks.
        touched = read_twice(touched.distinct())
        # Service years whose keys can land in a touched year (normally the same
        # years; a stated year may differ from the date's): only the year
        # columns of the log are read to find them.
        touched_years = _years(touched.select(F.col("year").alias("y")))
        source_years = _years(
            logged.filter(F.coalesce(F.col("year"), F.col(SERVICE_YEAR)).isin(touched_years)).select(
                F.col(SERVICE_YEAR).alias("y")
            )
        )
        picked = logged.filter(F.col(SERVICE_YEAR).isin(source_years)).join(
            broadcast_if_bounded(touched.select("station_id").distinct()), "station_id", "left_semi"
        )
        rows = cleaning.clean_columns(stored_versions(picked)).join(broadcast_if_bounded(touched), ["year", "station_id"], "left_semi")
        sbs = bands.station_band_summary(cleaning.day_type_tagging(rows, calendar))
        marker = touched.join(sbs.select("year", "station_id").distinct(), ["year", "station_id"], "left_anti")
        write_batch(sbs.unionByName(marker, allowMissingColumns=True), summary, batch_id)

    run_available(stream.writeStream.foreachBatch(on_batch), f"{root}/checkpoint")
    stored = read_batches(spark, summary, StructType().add("year", IntegerType()).add("station_id", LongType()).add("day_type", StringType()))
    newest = stored.groupBy("year", "station_id").agg(F.max(BATCH).alias(BATCH))
    return (
        stored.join(newest, ["year", "station_id", BATCH])
        .filter(F.col("day_type").isNotNull())
        .drop(BATCH)
        .select("year", "station_id", "station_name", "day_type", *bands.SUMMARY_COLUMNS)
    )


def late_alerts(stream: DataFrame, root: str, max_lag_days: int = 45) -> DataFrame:
    """Run the late-row alert stream into ``root`` and return all alerts."""
    spark = stream.sparkSession
    alerts = quality.late_arrivals(stream, max_lag_days)
    run_available(
        alerts.writeStream.format("parquet").option("path", f"{root}/alerts").outputMode("append"),
        f"{root}/checkpoint",
    )
    return spark.read.parquet(f"{root}/alerts")
