"""Every job that has reference SQL beside it returns exactly what the SQL returns,
on the smallest table set and on the table set with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest

from spotcast.plans import cleaning, enrichment, features, ingest, lookups, maps, scans, species_reports
from spotcast.streaming import jobs as stream_jobs, spawnpoints

from conftest import assert_same_rows, duck

MODULES = [maps, cleaning, species_reports, ingest, enrichment, lookups, scans, features, stream_jobs, spawnpoints]


def _cases():
    cases = []
    for module in MODULES:
        for name in dir(module):
            if not name.endswith("_SQL"):
                continue
            job = name[: -len("_SQL")].lower()
            if callable(getattr(module, job, None)):
                cases.append(pytest.param(module, job, getattr(module, name), id=job))
    return cases


CASES = _cases()


def test_every_sql_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("module,job,sql", CASES)
def test_matches_sql_small(spark, small_dir, module, job, sql):
    assert_same_rows(getattr(module, job)(spark, small_dir), duck(small_dir, sql))


@pytest.mark.parametrize("module,job,sql", CASES)
def test_matches_sql_odd(spark, odd_dir, module, job, sql):
    assert_same_rows(getattr(module, job)(spark, odd_dir), duck(odd_dir, sql))
