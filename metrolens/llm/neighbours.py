"""Rows in ascending order, each beside the one that follows, without one global sort."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOWEST = -(1 << 63)


def in_order(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``rows`` dealt into ranges of ``key`` so that each row's successor
    is in the same range: ``_range``, ``_place`` in it (from 1) and ``_guest``.

    The first row of a range is also a guest at the end of the range before it, and
    the first of all at the end of the last. Null keys come first; equal keys are
    ordered by the other columns. Only the ranges' bounds and first keys come to the
    driver, a few for each shuffle partition."""
    spark = rows.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = rows.select(*columns, F.coalesce(F.col(key).cast("long"), F.lit(_LOWEST)).alias("_key")).withColumn("_near", F.col("_key").cast("double"))
    cuts = sorted(set(keyed.approxQuantile("_near", [i / ranges for i in range(1, ranges)], 0.2 / ranges)))
    if cuts:
        keyed = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="_near", outputCol="_range").transform(keyed)
    else:
        keyed = keyed.withColumn("_range", F.lit(0))
    # A double would be normalised before each grouping, and that takes another shuffle.
    keyed = keyed.withColumn("_range", F.col("_range").cast("int"))
    firsts = sorted(keyed.groupBy("_range").agg(F.min("_key").alias("_key")).collect())
    visits = [(r["_key"], firsts[i - 1]["_range"]) for i, r in enumerate(firsts)]
    visits = spark.createDataFrame(visits, "_key long, _visit int")
    dealt = keyed.join(F.broadcast(visits), "_key", "left").select(
        *columns, "_key",
        F.explode(F.array_compact(F.array(F.struct(F.col("_range"), F.lit(0).alias("_guest")), F.when(F.col("_visit").isNotNull(), F.struct(F.col("_visit").alias("_range"), F.lit(1).alias("_guest")))))).alias("_to"),
    ).select(*columns, "_key", "_to._range", "_to._guest")
    order = Window.partitionBy("_range").orderBy("_guest", "_key", *(c for c in columns if c != key))
    return dealt.withColumn("_place", F.row_number().over(order)).drop("_key")
