"""Physical plans: columns pruned at the scan, filters pushed into it, no cartesian or
nested-loop joins, and no Python evaluation in the jobs."""

from __future__ import annotations

import pytest

from spotcast.plans import cleaning, enrichment, ingest, lookups, maps, species_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cell_counts_reads_only_coordinates(spark, small_dir):
    plan = _plan(maps.cell_counts(spark, small_dir))
    assert "ReadSchema: struct<lat:double,lng:double>" in plan


def test_group_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(maps.overall_temperature(spark, small_dir))
    assert "PushedFilters: [In(species_id" in plan or "PushedFilters: [IsNotNull(species_id), In(species_id" in plan


def test_out_of_range_comparisons_reach_the_scan(spark, small_dir):
    plan = _plan(cleaning.invalid_coordinates(spark, small_dir))
    assert "Or(Or(Or(GreaterThan(lat,90.0)" in plan


@pytest.mark.parametrize("job", [enrichment.radius_pairs, enrichment.nearest_weather_match,
                                 enrichment.cache_stats, species_reports.species_co_occurrence,
                                 cleaning.duplicate_audit])
def test_no_cartesian_or_nested_loop_join(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_only_the_largest_squares_are_sent_to_every_task(spark, small_dir):
    assert _plan(enrichment.cache_misses(spark, small_dir)).count("BroadcastHashJoin") == 0
    assert _plan(lookups.nearest_weather_places(spark, small_dir)).count("BroadcastHashJoin") == 1


@pytest.mark.parametrize("job", [lookups.cache_reuse_error, enrichment.cache_stats, enrichment.enrichment_coverage])
def test_weather_of_keys_is_joined_by_shuffles_on_every_size(spark, small_dir, job):
    assert "BroadcastHashJoin" not in _plan(job(spark, small_dir))


@pytest.mark.parametrize("module", [maps, cleaning, species_reports, ingest, enrichment])
def test_no_python_evaluation(spark, small_dir, module):
    for name in dir(module):
        job = getattr(module, name)
        if name.endswith("_SQL") and callable(getattr(module, name[:-4].lower(), None)):
            plan = _plan(getattr(module, name[:-4].lower())(spark, small_dir))
            assert "EvalPython" not in plan and "PythonUDF" not in plan, name
