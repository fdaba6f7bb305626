"""Streaming load of export files as they land.

Whole files arrive together. Each batch skips files already recorded as
loaded by earlier batches, parses the rest through the manifest, and logs
the loaded rows, the quarantined lines and the file names under its batch
id, so neither a replayed batch nor a restart loads a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from metrolens.functions.joins import broadcast_if_bounded
from metrolens.operators import ingest
from metrolens.sources import exports
from metrolens.streaming.common import BATCH, read_batches, run_available, write_batch

FILES_SCHEMA = StructType().add("file_name", StringType())


def ingest_stream(lines: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Run the export stream into ``root`` and return every loaded row."""
    spark = lines.sparkSession
    rows_root, quarantine_root, files_root = f"{root}/rows", f"{root}/quarantine", f"{root}/files"
    listed = manifest.select("file_name").distinct()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, files_root, FILES_SCHEMA, before=batch_id).select("file_name")
        fresh = batch.join(broadcast_if_bounded(done), "file_name", "left_anti")
        data, positions, _ = exports.parsed_exports(fresh, manifest)
        ingest.check_columns(fresh, manifest, positions)
        write_batch(exports.typed_rows(data), rows_root, batch_id)
        write_batch(ingest.quarantined_lines(data), quarantine_root, batch_id)
        arrived = fresh.select("file_name").distinct().join(broadcast_if_bounded(listed), "file_name", "left_semi")
        write_batch(arrived, files_root, batch_id)

    run_available(lines.writeStream.foreachBatch(on_batch), f"{root}/checkpoint")
    rows = spark.read.parquet(rows_root).drop(BATCH)
    return rows


def loaded_files(spark, root: str) -> DataFrame:
    """Files the export stream has loaded, with the batch that loaded them."""
    return read_batches(spark, f"{root}/files", FILES_SCHEMA).select("file_name", F.col(BATCH))
