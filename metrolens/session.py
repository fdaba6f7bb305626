"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "metrolens", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI.

    On a cluster leave ``master`` None so the launcher decides; size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB), and
    adaptive execution coalesces small partitions and splits skewed ones.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Checkpoints go once nothing refers to them any more.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Streaming upsert state grows with the keys: keep it in RocksDB on local
        # disk (checkpointed to the shared folder) rather than on the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a fresh temporary folder (and the setting is then filled in);
    on a cluster the setting is required, because a machine-local folder is
    not visible to other executors.
    """
    d = spark.conf.get(CHECKPOINT_KEY, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        d = tempfile.mkdtemp(prefix="metrolens-")
        spark.conf.set(CHECKPOINT_KEY, d)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def work_path(spark: SparkSession, source_folder: str, *parts: str) -> str:
    """A folder under the shared folder for tables derived from ``source_folder``.

    Tables from different inputs never collide, and a rerun over the same
    input writes to the same place.
    """
    token = hashlib.sha1(source_folder.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_folder(spark), "metrolens", token, *parts])
