"""Session construction and the shared work folder used for job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime re-planning and
# skew splitting, wall-clock session zone so that no conversion shifts times.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoint files go when nothing refers to them; stream state lives on disk.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Rows of a table behind every task of a shuffle, and what a task reads of files or of a shuffle at a time.
ROWS_PER_TASK = 250_000
READ_PER_TASK = "16m"


def build_session(app_name: str = "spotcast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  Only a local session may
    run without one; it then gets a fresh private folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="spotcast-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base}/spotcast/{job}/{uuid.uuid4().hex}"


@contextmanager
def sized_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs and streams started inside use as many tasks as a table of ``rows`` rows needs.

    With a fixed number of tasks each of them sorts and aggregates more of a larger table,
    until it runs out of memory and spills. Only what runs inside is affected, so write
    results there rather than return them unread.
    """
    partitions = "spark.sql.shuffle.partitions"
    wanted = {partitions: str(max(int(spark.conf.get(partitions)), rows // ROWS_PER_TASK)),
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": READ_PER_TASK,
              "spark.sql.files.maxPartitionBytes": READ_PER_TASK}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
