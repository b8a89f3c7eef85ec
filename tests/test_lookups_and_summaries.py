"""Nearest places, shared requests, cache history and summaries, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spotcast.operators import cache_history, grid, places, summaries
from spotcast.operators.weather import update_cache
from spotcast.session import work_dir
from spotcast.sources.responses import latest_weather
from spotcast.sources.tables import SIGHTING_SCHEMA

DAYS = [dt.date(2016, 8, d) for d in (1, 2, 3)]
KEYS = "lat double, lng double, obs_day date"
PLACES = "obs_day date, w_lat double, w_lng double, temp_f double"


def test_nearest_places_equal_brute_force_at_any_distance(spark):
    rng = random.Random(9)

    def place(spread):
        return round(40 + rng.gauss(0, spread), 3), round(-70 + rng.gauss(0, spread), 3)

    keys = list({(*place(rng.choice([0.01, 1, 60])), rng.choice(DAYS)) for _ in range(250)})
    known = list({(DAYS[0], *place(rng.choice([0.01, 0.01, 3, 90]))) for _ in range(400)})
    known += [(DAYS[0], 1e18, -1e200), (DAYS[1], 5.0, 5.0), (DAYS[1], float("inf"), 5.0), (DAYS[1], 5.0, 6.0)]
    known += [(DAYS[0], 40.0 + a, -70.0 + b) for a in (-0.5, 0.5) for b in (-0.5, 0.5)]  # at one distance
    keys += [(40.0, -70.0, DAYS[0]), (float("-inf"), 0.0, DAYS[0]), (1e19, 0.0, DAYS[0])]
    got = places.nearest_places(spark.createDataFrame(keys, KEYS), spark.createDataFrame([(*p, None) for p in set(known)], PLACES))
    expected = []
    for lat, lng, day in keys:
        if abs(lat) < float("inf"):
            found = sorted(((lat - a) * (lat - a) + (lng - b) * (lng - b), a, b) for d, a, b in set(known) if d == day and abs(a) < float("inf"))
            expected += [(lat, lng, day, a, b, dist2, rank) for rank, (dist2, a, b) in enumerate(found[:3], 1)]
    columns = ["lat", "lng", "obs_day", "w_lat", "w_lng", "dist2", "rank"]
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(expected)


def test_few_requests_serve_all_places(spark):
    rng = random.Random(4)
    near = {(rng.randrange(60) / 1000, rng.randrange(60) / 1000, rng.choice(DAYS)) for _ in range(900)}
    keys = [*near, (float("inf"), 1.0, DAYS[0]), (80.0, 1.0, DAYS[0])]
    got = places.shared_requests(spark, spark.createDataFrame(keys, KEYS), work_dir(spark, "test_requests")).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(keys)
    asked, squares = defaultdict(set), defaultdict(set)
    for lat, lng, day, a, b in got:
        assert (lat, lng) == (a, b) or (lat - a) ** 2 + (lng - b) ** 2 <= 1e-4
        if lat < 1:
            asked[day].add((a, b))
            squares[day].add((round(lat * 1000) // 8, round(lng * 1000) // 8))
    assert all(len(asked[day]) < 0.8 * len(squares[day]) for day in DAYS)
    assert {(r.lat, r.lng, r.obs_day): (r.req_lat, r.req_lng) for r in got}[80.0, 1.0, DAYS[0]] == (80.0, 1.0)


def _responses(spark, *found):
    """Made-up answers of the weather service: (place, fetched on, id, temperature)."""
    body = '{"history": {"dailysummary": [{"precipi": "0.1", "maxtempi": "%s"}]}}'
    return spark.createDataFrame([(float(p), 0.0, DAYS[0], dt.datetime(2016, 10, day, hour), no, body % t if t else "")
                                  for p, (day, hour), no, t in found],
                                 "lat double, lng double, obs_day date, fetched_at timestamp_ntz, response_id long, body string")


def test_history_grows_by_the_new_runs_only(spark):
    cache = spark.createDataFrame([(1.0, 0.0, DAYS[0], 0.0, 50.0), (2.0, 0.0, DAYS[0], 0.0, 60.0)], KEYS + ", rainfall double, temp_f double")
    first = [(1, (1, 5), 1, 51), (1, (1, 9), 2, 52), (3, (1, 9), 3, None)]
    later = [(1, (4, 0), 4, 53), (3, (4, 0), 6, 70), (3, (4, 0), 5, 71)]
    target = work_dir(spark, "test_history")
    cache_history.extend_history(spark, target, cache, _responses(spark, *first))
    for _ in range(2):  # the second time there is nothing new
        saves = cache_history.extend_history(spark, target, cache, _responses(spark, *first, *later))
    history = cache_history.with_next_run(saves).orderBy("lat", "run").collect()
    assert [(r.lat, r.run, r.run_day and r.run_day.day, r.temp_f, r.next_run) for r in history] == [
        (1.0, 0, None, 50.0, 1), (1.0, 1, 1, 52.0, 2), (1.0, 2, 4, 53.0, None), (2.0, 0, None, 60.0, None),
        (3.0, 1, 1, None, 2), (3.0, 2, 4, 70.0, None)]
    assert {r.lat: r.temp_f for r in cache_history.cache_after(saves, 1).collect()} == {1.0: 52.0, 2.0: 60.0, 3.0: None}
    now = update_cache(cache, latest_weather(_responses(spark, *first, *later)))
    assert sorted(map(tuple, cache_history.cache_after(saves, 2).collect())) == sorted(map(tuple, now.collect()))


def test_subtotals_keep_null_keys_apart(spark):
    noon = dt.datetime(2016, 8, 1, 12)
    rows = [("e1", "s", 4, 1.0, 1.0, noon, None, None), ("e1", "s", 4, 1.0, 1.0, noon, None, None), ("e1", "s", 7, 1.0, 1.0, noon, None, None),
            ("e2", "s", 4, float("nan"), 1.0, noon, None, None), ("e3", "s", None, 1e300, 1.0, noon, None, None)]
    got = summaries.sighting_subtotals(spark.createDataFrame(rows, SIGHTING_SCHEMA)).collect()
    world = {(r.by_day, r.by_species, r.species_id): (r.n, r.n_encounters) for r in got if r.place == "world"}
    assert world[False, False, None] == (5, 3) and world[False, True, 4] == (3, 2) and world[False, True, None] == (1, 1)
    regions = {(r.region_x, r.region_y): (r.n, r.n_encounters) for r in got if r.place == "region" and not r.by_day and not r.by_species}
    assert regions == {(9, 18): (3, 1), (None, None): (2, 2)}
    totals = defaultdict(int)
    for r in got:
        totals[r.place, r.by_day, r.by_species] += r.n
    assert len(totals) == 12 and set(totals.values()) == {5}


def test_summaries_answer_for_any_period(spark):
    rows = [("e", f"s{i}", 4, 1.0, 1.0, dt.datetime(2016, 8, 1 + day), None, None) for day in range(0, 20, 2) for i in range(day * 40, day * 40 + 400)]
    daily = summaries.daily_spawnpoints(spark.createDataFrame(rows, SIGHTING_SCHEMA))
    lately = {r.obs_day.day: (r.n_days, r.n_spawnpoints_approx) for r in summaries.active_lately(daily).collect()}
    assert lately[1] == (1, pytest.approx(400, rel=0.05))
    assert lately[7] == (4, pytest.approx(640, rel=0.05)) and lately[19] == (4, pytest.approx(640, rel=0.05))
    period = summaries.active_in_period(daily, dt.date(2016, 8, 3), dt.date(2016, 8, 6)).first()
    assert period.n_spawnpoints_approx == pytest.approx(480, rel=0.05)


def test_week_before_counts_the_cell_and_its_neighbours(spark):
    days = [(5, 5, 1, 10), (5, 5, 8, 1), (5, 5, 9, 2), (6, 6, 2, 7), (7, 5, 2, 100), (4, 5, 8, 3), (5, 5, 30, 4)]
    table = spark.createDataFrame([(x, y, dt.date(2016, 8, d), n) for x, y, d, n in days], "x int, y int, obs_day date, n bigint")
    got = {(r.x, r.y, r.obs_day.day): (r.n, r.prev_7, r.near_prev_7, r.days_since) for r in grid.with_week_before(table).collect()}
    assert got == {(5, 5, 1): (10, 0, 0, None), (5, 5, 8): (1, 10, 7, 7), (5, 5, 9): (2, 1, 10, 1), (6, 6, 2): (7, 0, 10, None),
                   (7, 5, 2): (100, 0, 0, None), (4, 5, 8): (3, 0, 10, None), (5, 5, 30): (4, 0, 0, 21)}


def test_encounters_of_one_group_are_counted_before_any_subtotal(spark):
    noon = dt.datetime(2016, 8, 1, 12)
    rows = [(f"e{i}", "s", 4, 1.0, 1.0, noon, None, None) for i in range(50)] + [("e0", "s", 5, 1.0, 1.0, noon, None, None)]
    cells = grid.with_cell(spark.createDataFrame(rows, SIGHTING_SCHEMA)).withColumn("obs_day", F.to_date("ts"))
    got = summaries.count_encounters(cells).collect()
    assert sorted((r.species_id, r._n, r._alone, r.encounter_id or "") for r in got) == [(4, 1, 0, "e0"), (4, 49, 49, ""), (5, 1, 0, "e0")]
