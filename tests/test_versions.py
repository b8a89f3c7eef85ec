"""Targets that are replaced as a whole: newest version, earlier versions, conflicts and failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spotcast.session import work_dir
from spotcast.sources import versions


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_a_second_run_replaces_the_first(spark):
    target = work_dir(spark, "test_versions")
    assert versions.read_current(spark, target) is None
    first = versions.replaced(spark, spark.range(5), target)
    reader = versions.read_current(spark, target)
    second = versions.replaced(spark, reader.filter("id > 2"), target)  # made from what it replaces
    assert _ids(second) == _ids(versions.read_current(spark, target)) == [3, 4]
    assert _ids(first) == _ids(reader) == _ids(versions.read_version(spark, versions.find_version(spark, target, 1))) == [0, 1, 2, 3, 4]
    assert versions.find_version(spark, target, 7) is None


def test_a_failed_write_leaves_the_old_version(spark):
    target = work_dir(spark, "test_versions")
    versions.replaced(spark, spark.range(3), target)
    failing = spark.range(3).withColumn("id", F.when(F.col("id") > 1, F.raise_error(F.lit("stop"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stop"):
        versions.replaced(spark, failing, target)
    assert _ids(versions.read_current(spark, target)) == [0, 1, 2]
    assert versions.find_version(spark, target).number == 1


def test_changes_made_from_an_old_version_are_refused(spark):
    target = work_dir(spark, "test_versions")
    versions.extended(spark, spark.range(2), target, None)
    start = versions.find_version(spark, target)
    assert _ids(versions.extended(spark, spark.range(5, 6), target, start)) == [0, 1, 5]
    with pytest.raises(versions.VersionConflict):
        versions.extended(spark, spark.range(8, 9), target, start)
    with pytest.raises(versions.VersionConflict):
        versions.extended(spark, spark.range(8, 9), target, None)
    with pytest.raises(versions.VersionConflict):
        versions.replaced(spark, spark.range(8, 9), target, start)
    assert _ids(versions.read_current(spark, target)) == [0, 1, 5]
    versions.replaced(spark, spark.range(1), target)
    assert _ids(versions.read_current(spark, target)) == [0]
