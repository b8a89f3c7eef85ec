"""Work folders are fresh and shared, and larger tables get more tasks."""

from __future__ import annotations

import pytest

from spotcast import session
from spotcast.plans import enrichment, features, species_reports
from spotcast.session import ensure_checkpoint_dir, sized_tasks, work_dir
from spotcast.sources.tables import SIGHTINGS, read_table
from spotcast.streaming import jobs


def test_work_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{base}/spotcast/job/") and second.startswith(f"{base}/spotcast/job/")


def test_larger_tables_get_more_tasks_while_a_job_runs(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"]
    before = [spark.conf.get(name) for name in names]
    with pytest.raises(ValueError), sized_tasks(spark, 1000):
        assert spark.conf.get(names[0]) == "100"
        raise ValueError
    with sized_tasks(spark, 10):
        assert spark.conf.get(names[0]) == before[0]
    assert [spark.conf.get(name) for name in names] == before


@pytest.mark.parametrize("module, job", [
    (species_reports, "spawnpoint_activity"),
    (jobs, "stream_spawnpoint_sessions"),
    (jobs, "stream_enrich_sightings"),
    (enrichment, "enrich_sightings_weather"),
    (enrichment, "upsert_enriched_log"),
    (features, "prediction_features"),
])
def test_jobs_size_their_tasks_by_the_sightings(spark, small_dir, monkeypatch, module, job):
    class Sized(Exception):
        pass

    def stop(spark, rows):
        raise Sized(rows)

    monkeypatch.setattr(module, "sized_tasks", stop, raising=False)
    with pytest.raises(Sized) as sized:
        getattr(module, job)(spark, small_dir)
    assert sized.value.args == (read_table(spark, small_dir, SIGHTINGS).count(),)
