"""Sources, per-batch logs and runners shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

BATCH = "batch_id"


def table_source(folder: str, name: str) -> str:
    """Streaming path of a table stored as one Parquet file or folder.

    A file stream source needs a folder or a glob; the one-letter character
    class turns the table's own path into a glob that matches only itself.
    """
    return f"{folder.rstrip('/')}/{name}.[p]arquet"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Files under ``path`` as a stream, oldest first, at most ``max_files`` per batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def unchanged_run(spark: SparkSession, base: str, source: str) -> str:
    """The newest run folder under ``base`` if the files it has read are as they were, else
    a new one: a stream skips every path that it has seen, even if the file was replaced.

    The files now at ``source`` are noted in the folder, for the next start."""
    files = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length")
    run = 0
    while True:
        root = f"{base}/run-{run}"
        seen = read_table(spark, f"{root}/inputs")
        if seen is None:
            break
        both = seen.alias("a").join(files.alias("b"), "path")
        if both.where("a.length <> b.length or a.modificationTime <> b.modificationTime").isEmpty():
            break
        run += 1
    files.write.mode("overwrite").parquet(f"{root}/inputs")
    return root


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, None if there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source
    allows, then stop. A rerun resumes from the checkpoint."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Store one micro-batch's output; a replay of the batch overwrites it."""
    if partition_by:
        # Adaptive execution sizes the output partitions by these columns and
        # splits a skewed one, so a busy year gives neither one huge task nor
        # thousands of tiny files.
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{root.rstrip('/')}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All stored batches (only those with a smaller id when ``before`` is given).

    An empty frame of ``schema`` when nothing was stored yet.
    """
    try:
        df = spark.read.parquet(root)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], StructType(list(schema.fields)).add(BATCH, LongType()))
        raise
    if before is not None:
        df = df.filter(F.col(BATCH) < F.lit(before))
    return df
