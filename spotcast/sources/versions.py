"""Tables that are replaced or extended as a whole, while others read them.

A target folder holds the data of every version in folders of its own, and one numbered
marker file per version that names them. A marker appears only once all data of its
version is written, and under a name that must not exist yet. So a reader gets a whole
version and never a mixture, and of two writers that start from the same version one
fails rather than undo the other's work. Nothing is removed: earlier versions stay
readable until their owner deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from spotcast.sources.sinks import write_table

# Spark passes over folders with such names when it reads the target itself.
_DATA, _MARKERS = "_data", "_versions"


class VersionConflict(RuntimeError):
    """Another writer published a version since the one that a change started from."""


@dataclass(frozen=True)
class Version:
    """A version of a target: its number, from 1, and the folders that hold its data."""

    number: int
    folders: tuple[str, ...]


def _markers(spark: SparkSession, target: str):
    """The markers' folder as a path, and a handle on its file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/{_MARKERS}")
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def find_version(spark: SparkSession, target: str, number: int | None = None) -> Version | None:
    """The newest version of ``target``, or the one with ``number``; None if there is none."""
    folder, files = _markers(spark, target)
    if not files.exists(folder):
        return None
    numbers = [int(s.getPath().getName()) for s in files.listStatus(folder) if s.getPath().getName().isdigit()]
    found = max(numbers, default=None) if number is None else number
    if found is None or found not in numbers:
        return None
    stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{found:010d}"))
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return Version(found, tuple(json.loads(text)))


def _publish(spark: SparkSession, target: str, version: Version) -> None:
    """Create the version's marker, complete from the start, or raise if the number is taken."""
    folder, files = _markers(spark, target)
    jvm = spark._jvm
    draft = jvm.org.apache.hadoop.fs.Path(folder, f".{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(json.dumps(version.folders).encode())
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(folder.toUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(draft, jvm.org.apache.hadoop.fs.Path(folder, f"{version.number:010d}"), no_options)
    except Py4JJavaError as error:
        files.delete(draft, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            raise VersionConflict(f"version {version.number} of {target} exists already") from error
        raise


def write_version(spark: SparkSession, target: str, write: Callable[[str], None], keep: bool = False,
                  start: Version | None = None) -> Version:
    """Publish what ``write`` writes to the new folder it is given as the next version of ``target``.

    With ``keep`` the new version also holds all data of ``start``. A version made from
    ``start`` is published only if that is still the newest one; ``VersionConflict`` is
    raised otherwise. Without ``start`` the result replaces whatever is there.
    """
    folder = f"{target.rstrip('/')}/{_DATA}/{uuid.uuid4().hex}"
    write(folder)
    kept = start.folders if keep and start else ()
    while True:
        newest = start or (None if keep else find_version(spark, target)) or Version(0, ())
        version = Version(newest.number + 1, (*kept, folder))
        try:
            _publish(spark, target, version)
            return version
        except VersionConflict:
            if start or keep:
                raise


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """The Parquet table that a version holds."""
    return spark.read.parquet(*version.folders)


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest version of a Parquet target, or None before the first one."""
    version = find_version(spark, target)
    return read_version(spark, version) if version else None


def replaced(spark: SparkSession, df: DataFrame, target: str, start: Version | None = None,
             partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new content of ``target`` and return it as written.

    ``df`` may read the content that it replaces.
    """
    version = write_version(spark, target, lambda path: write_table(df, path, partition_by=partition_by), start=start)
    return read_version(spark, version)


def extended(spark: SparkSession, df: DataFrame, target: str, start: Version | None) -> DataFrame:
    """Add the rows of ``df`` to ``start``, the newest version of ``target`` (None: there is none), and return all rows."""
    return read_version(spark, write_version(spark, target, lambda path: write_table(df, path), keep=True, start=start))
