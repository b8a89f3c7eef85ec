"""Shared plumbing of the streaming jobs.

Every streaming job reads its source with Structured Streaming and handles each
micro-batch in ``foreachBatch``.  A batch writes its output to a part named by
its batch id, replacing that part if the batch is retried, and the query's
checkpoint records which batches are committed.  A restart therefore resumes
after the last committed batch, and a retried batch overwrites rather than
duplicates its rows.  Late rows are simply handled in the batch they arrive
in.  Only the jobs that drop repeated input keep state: the keys they have seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spotcast.sources.tables import is_folder, read_table


# Files that one micro-batch takes at most.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``base_dir``: every Parquet file landing in the folder
    ``name.parquet``, or the single file of that name."""
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or FILES_PER_BATCH)
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def run_available(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle_batch).outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def batch_part(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def read_parts(spark: SparkSession, root: str) -> DataFrame | None:
    """All parts written under ``root`` so far, or None before the first one."""
    return spark.read.parquet(root) if is_folder(spark, root) else None


def parts_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Parts of batches committed before ``batch_id`` (a retried batch ignores its own)."""
    parts = read_parts(spark, root)
    return None if parts is None else parts.filter(parts["batch"] < batch_id)
