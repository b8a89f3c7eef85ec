"""The enrichment rules on small hand-built sightings, cache rows and service answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spotcast.plans import enrichment
from spotcast.session import work_dir

SIGHTING_SCHEMA = ("encounter_id string, spawnpoint_id string, species_id int, lat double, lng double, "
                   "ts timestamp_ntz, rainfall double, temp_f double")
CACHE_SCHEMA = "lat double, lng double, obs_day date, rainfall double, temp_f double"
RESPONSE_SCHEMA = ("response_id long, lat double, lng double, obs_day date, fetched_at timestamp_ntz, "
                   "body string")


def _ts(text):
    return dt.datetime.fromisoformat(text)


def _answer(rain, temp):
    # A made-up service answer for the test.
    return f'{{"history": {{"dailysummary": [{{"precipi": "{rain}", "maxtempi": "{temp}"}}]}}}}'


def _run(spark, sightings, cache, responses):
    run = enrichment.enrich(spark, spark.createDataFrame(sightings, SIGHTING_SCHEMA),
                            spark.createDataFrame(cache, CACHE_SCHEMA),
                            spark.createDataFrame(responses, RESPONSE_SCHEMA), work_dir(spark, "test_rules"))
    rows = {r.encounter_id: (r.rainfall, r.temp_f) for r in spark.read.parquet(run.sightings).collect()}
    return rows, spark.read.parquet(run.stats).first(), spark.read.parquet(run.fetched)


def test_day_boundary_null_measures_and_one_lookup_per_key(spark):
    day = dt.date(2016, 9, 8)
    sightings = [
        ("late", "s", 4, 10.0, 20.0, _ts("2016-09-08 23:59:59"), 9.0, 9.0),   # cache hit, same day
        ("next", "s", 4, 10.0, 20.0, _ts("2016-09-09 00:00:00"), 9.0, 9.0),   # next day: no cache row
        ("null", "s", 4, 30.0, 40.0, _ts("2016-09-08 12:00:00"), 9.0, 9.0),   # hit on a row with nulls
        ("miss1", "s", 4, 50.0, 60.0, _ts("2016-09-08 01:00:00"), None, None),
        ("miss2", "s", 4, 50.0004, 60.0, _ts("2016-09-08 02:00:00"), None, None),  # same snapped key
        ("nan", "s", 4, float("nan"), 60.0, _ts("2016-09-08 02:00:00"), 1.0, 1.0),
    ]
    cache = [(10.005, 20.0, day, 0.5, 80.0), (10.02, 20.0, day, 0.9, 99.0), (30.0, 40.0, day, None, None)]
    responses = [(1, 50.0, 60.0, day, _ts("2016-10-01 00:00:00"), _answer("0.25", "81")),
                 (2, 50.0, 60.0, day, _ts("2016-10-02 00:00:00"), _answer("T", "70")),
                 (3, 10.0, 20.0, dt.date(2016, 9, 9), _ts("2016-10-01 00:00:00"), _answer("0.1", "60"))]
    rows, stats, fetched = _run(spark, sightings, cache, responses)
    assert rows["late"] == (0.5, 80.0)
    assert rows["next"] == (0.1, 60.0)
    assert rows["null"] == (None, None)
    assert rows["miss1"] == rows["miss2"] == (0.0, 70.0)
    assert rows["nan"] == (None, None)
    assert len(rows) == len(sightings)
    assert (stats.n_keys, stats.n_matched, stats.n_lookups) == (4, 2, 2)
    assert fetched.filter((F.col("lat") == 50.0) & (F.col("obs_day") == F.lit(day))).count() == 1


def test_pending_rows_after_a_partial_run(spark):
    rows = [("a", "s", 16, 1.0, 2.0, _ts("2016-09-08 01:00:00"), None, None),
            ("b", "s", 16, 1.0, 2.0, _ts("2016-09-08 02:00:00"), None, None),
            ("c", "s", 7, 1.0, 2.0, _ts("2016-09-08 03:00:00"), None, None),
            ("d", "s", 99, 1.0, 2.0, _ts("2016-09-08 04:00:00"), None, None)]
    sightings = spark.createDataFrame(rows, SIGHTING_SCHEMA)
    done = spark.createDataFrame([rows[0]], SIGHTING_SCHEMA)
    pending = sorted(r.encounter_id for r in enrichment.pending_rows(sightings, done).collect())
    assert pending == ["b", "c"]


def test_enrichment_with_a_provider_function(spark):
    import pandas as pd

    body = _answer("0.2", "75")

    def fake_service(keys: pd.DataFrame) -> pd.DataFrame:
        # Made-up answers for the test: 0.2 inches and 75 °F everywhere.
        out = keys.copy()
        out["fetched_at"] = pd.Timestamp("2016-10-01")
        out["response_id"] = range(len(out))
        out["body"] = body
        return out

    sightings = [("m1", "s", 4, 50.0, 60.0, _ts("2016-09-08 01:00:00"), None, None),
                 ("m2", "s", 4, 50.0, 60.0, _ts("2016-09-08 05:00:00"), None, None)]
    run = enrichment.enrich(spark, spark.createDataFrame(sightings, SIGHTING_SCHEMA),
                            spark.createDataFrame([], CACHE_SCHEMA), None, work_dir(spark, "test_provider_run"),
                            fetch_batch=fake_service)
    rows = {r.encounter_id: (r.rainfall, r.temp_f) for r in spark.read.parquet(run.sightings).collect()}
    assert rows == {"m1": (0.2, 75.0), "m2": (0.2, 75.0)}
    assert spark.read.parquet(run.fetched).count() == 1
