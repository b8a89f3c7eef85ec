"""Jobs whose result is not a single SQL answer: checked against brute force, exact
round trips, stated tolerances or held-out quality, on small built rows and the
smallest table set."""

from __future__ import annotations

import math
import uuid
from collections import Counter

from pyspark.sql import Window, functions as F

from spotcast.operators import grid, proximity, weather
from spotcast.operators.joins import salted_join
from spotcast.plans import cleaning, enrichment, maps, species_reports
from spotcast.session import work_dir
from spotcast.sources import sighting_text
from spotcast.sources.tables import SIGHTINGS, read_table
from spotcast.streaming import jobs as stream_jobs


def _pairs_brute(keys, cache, r=0.01):
    out = set()
    for lat, lng, day in keys:
        for w_lat, w_lng, w_day in cache:
            dlat, dlng = lat - w_lat, lng - w_lng
            if day == w_day and abs(dlat) <= r and abs(dlng) <= r and dlat * dlat + dlng * dlng <= r * r:
                out.add((lat, lng, day, w_lat, w_lng))
    return out


def test_radius_pairs_edge_cases(spark):
    keys = [(0.0, 0.0, 1), (37.5, 0.0, 1), (37.51, 0.0, 1), (0.0, 179.999, 1)]
    cache = [(0.01, 0.0, 1), (-0.007, -0.007, 1), (0.008, 0.008, 1), (37.51, 0.0, 1), (37.52, 0.0, 1),
             (0.0, -179.999, 1), (0.0, 0.0, 2)]
    left = spark.createDataFrame(keys, "lat double, lng double, obs_day int")
    right = spark.createDataFrame(cache, "w_lat double, w_lng double, obs_day int")
    got = {(r.lat, r.lng, r.obs_day, r.w_lat, r.w_lng) for r in proximity.radius_pairs(left, right).collect()}
    assert got == {(0.0, 0.0, 1, 0.01, 0.0), (0.0, 0.0, 1, -0.007, -0.007), (37.5, 0.0, 1, 37.51, 0.0),
                   (37.51, 0.0, 1, 37.51, 0.0)}


def test_radius_pairs_equal_brute_force(spark):
    import random
    rng = random.Random(3)
    keys = {(round(rng.uniform(10, 10.08), 3), round(rng.uniform(20, 20.08), 3), rng.randint(1, 2))
            for _ in range(400)}
    cache = {(round(rng.uniform(10, 10.08), 3), round(rng.uniform(20, 20.08), 3), rng.randint(1, 2))
             for _ in range(300)}
    left = spark.createDataFrame(sorted(keys), "lat double, lng double, obs_day int")
    right = spark.createDataFrame(sorted(cache), "w_lat double, w_lng double, obs_day int")
    got = {(r.lat, r.lng, r.obs_day, r.w_lat, r.w_lng) for r in proximity.radius_pairs(left, right).collect()}
    assert got == _pairs_brute(keys, cache)
    plan = proximity.radius_pairs(left, right)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_nearest_match_tie_break(spark):
    pairs = spark.createDataFrame(
        [(0.0, 0.0, 1, 0.005, 0.0, 1.0, 1.0), (0.0, 0.0, 1, -0.005, 0.0, 2.0, 2.0),
         (0.0, 0.0, 1, 0.0, -0.005, 3.0, 3.0), (0.0, 0.0, 1, 0.0, 0.009, None, None)],
        "lat double, lng double, obs_day int, w_lat double, w_lng double, rainfall double, temp_f double")
    pairs = pairs.withColumn("dist2", (F.col("lat") - F.col("w_lat")) ** 2 + (F.col("lng") - F.col("w_lng")) ** 2)
    row = proximity.nearest_match(pairs).first()
    assert (row.w_lat, row.w_lng, row.rainfall) == (-0.005, 0.0, 2.0)


def test_nearest_within_equals_the_nearest_pair(spark):
    import random
    rng = random.Random(8)
    keys = {(rng.randint(-50, 50) / 1000, rng.randint(-50, 50) / 1000, 1) for _ in range(300)}
    cache = {(rng.randint(-50, 50) / 1000, rng.randint(-50, 50) / 1000, 1) for _ in range(200)}
    left = spark.createDataFrame(sorted(keys), "lat double, lng double, obs_day int")
    right = (spark.createDataFrame(sorted(cache), "w_lat double, w_lng double, obs_day int")
             .withColumns({"rainfall": F.col("w_lat"), "temp_f": F.lit(None).cast("double")}))
    expected = sorted(map(str, proximity.nearest_match(proximity.radius_pairs(left, right)).collect()))
    for few_keys in (False, True):
        assert sorted(map(str, proximity.nearest_within(left, right, few_keys=few_keys).collect())) == expected
    copies = proximity.in_buckets(right, ("w_lat", "w_lng"), 0.01, repeat=True)
    assert copies.count() < 4 * len(cache)


def test_salted_join_equals_plain_join(spark):
    rows = spark.createDataFrame([(k % 3, i) for i, k in enumerate([0] * 50 + [1] * 5 + [2])], "k int, i int")
    lookup = spark.createDataFrame([(0, "a"), (1, "b")], "k int, v string")
    counts = rows.groupBy("k").agg(F.count(F.lit(1)).alias("n_sightings"))
    salted = salted_join(rows, lookup, ["k"], counts, rows_per_split=4)
    plain = rows.join(lookup, ["k"], "left")
    assert sorted(salted.select("k", "i", "v").collect()) == sorted(plain.select("k", "i", "v").collect())


def test_enrichment_keeps_rows_and_rerun_needs_no_lookups(spark, small_dir):
    out = work_dir(spark, "test_enrichment")
    sightings = read_table(spark, small_dir, SIGHTINGS)
    cache = enrichment.merge_weather_cache(spark, small_dir)
    responses = read_table(spark, small_dir, "weather_responses")
    run = enrichment.enrich(spark, sightings, cache, responses, out)
    assert spark.read.parquet(run.sightings).count() == sightings.count()
    first = spark.read.parquet(run.stats).first()
    assert first.n_lookups > 0
    updated = spark.read.parquet(run.cache)
    keys = weather.space_time_keys(sightings)
    again = weather.cache_stats(updated, keys, weather.nearest_weather(keys, updated)).first()
    assert again.n_lookups == 0 and again.n_keys == first.n_keys


def test_resume_twice_appends_nothing_and_resumed_equals_full(spark, small_dir):
    sightings = read_table(spark, small_dir, SIGHTINGS)
    responses = read_table(spark, small_dir, "weather_responses")
    empty_log = sightings.limit(0)
    full = enrichment.resume(spark, sightings, empty_log, responses, work_dir(spark, "test_resume_full"))
    full_rows = Counter(full.collect())
    out = work_dir(spark, "test_resume")
    interrupted = full.limit(max(1, len(full_rows) // 3))
    written = spark.createDataFrame(interrupted.collect(), full.schema)
    resumed = enrichment.resume(spark, sightings, written, responses, out)
    assert Counter(written.collect()) + Counter(resumed.collect()) == full_rows
    assert enrichment.resume(spark, sightings, written, responses, out).count() == 0


def test_write_sightings_text_reads_back(spark, small_dir):
    lines = cleaning.write_sightings_text(spark, small_dir)
    numbered = lines.select(F.lit("f").alias("file_name"),
                            F.monotonically_increasing_id().cast("int").alias("line_no"), "line")
    classified = sighting_text.classify_lines(numbered)
    assert sighting_text.rejected_lines(classified).count() == 0
    back = sighting_text.accepted_lines(classified).drop("file_name", "line_no")
    original = read_table(spark, small_dir, SIGHTINGS).fillna(0.0, ["rainfall", "temp_f"])
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_empty_raster_is_the_axes_and_overall_mean_is_by_sighting(spark):
    empty = spark.createDataFrame([], "x int, y int, n bigint, mean_temp double")
    assert grid.raster(spark, empty).count() == 5399
    rows = spark.createDataFrame([(4, 0.01, 0.01, 60.0), (4, 0.02, 0.02, 70.0), (5, 5.0, 5.0, 95.0)],
                                 "species_id int, lat double, lng double, temp_f double")
    assert grid.overall_temperature(rows, [4, 5]).first().mean_temp == 75.0


def test_approximate_summaries_within_tolerance(spark, small_dir):
    sightings = read_table(spark, small_dir, SIGHTINGS)
    exact = {(r.x, r.y): r.n for r in grid.with_cell(sightings).groupBy("x", "y")
             .agg(F.count_distinct("spawnpoint_id").alias("n")).collect()}
    approx = {(r.x, r.y): r.n_spawnpoints_approx
              for r in maps.approx_distinct_spawnpoints_per_cell(spark, small_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= max(0.15 * n, 2) for k, n in exact.items())

    day_counts = (sightings.groupBy(F.to_date("ts").alias("d"), "species_id").count()
                  .withColumn("total", F.sum("count").over(Window.partitionBy("d"))).collect())
    listed = {(r.obs_day, r.species_id): r.n_approx
              for r in species_reports.approx_species_heavy_hitters(spark, small_dir).collect()}
    for r in day_counts:
        share = r["count"] / r.total
        if share >= 0.06:
            assert abs(listed[(r.d, r.species_id)] - r["count"]) <= 0.01 * r.total
        if share < 0.04:
            assert (r.d, r.species_id) not in listed


def test_quantiles_within_rank_tolerance(spark, small_dir):
    temps: dict[int, list[float]] = {}
    for r in read_table(spark, small_dir, SIGHTINGS).select("species_id", "temp_f").collect():
        if r.temp_f is not None and not math.isnan(r.temp_f):
            temps.setdefault(r.species_id, []).append(r.temp_f)
    for r in species_reports.approx_temperature_quantiles(spark, small_dir).collect():
        values = sorted(temps[r.species_id])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo <= target + 0.01 * n + 1 and hi >= target - 0.01 * n - 1


def test_stratified_sample_bounds(spark, odd_dir):
    sightings = read_table(spark, odd_dir, SIGHTINGS)
    per_species = Counter(r.species_id for r in sightings.select("species_id").collect())
    sample = species_reports.stratified_species_sample(spark, odd_dir).collect()
    drawn = Counter(r.species_id for r in sample)
    assert drawn.keys() == per_species.keys()
    for sid, n in per_species.items():
        assert abs(drawn[sid] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    source = Counter(sightings.collect())
    assert all(source[row] >= k for row, k in Counter(sample).items())


def test_clusters_equal_union_find(spark, small_dir):
    result = enrichment.proximity_clusters(spark, small_dir).collect()
    keys = [(r.lat, r.lng, r.obs_day) for r in result]
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    by_day: dict = {}
    for k in keys:
        by_day.setdefault(k[2], []).append(k)
    for day_keys in by_day.values():
        for i, a in enumerate(day_keys):
            for b in day_keys[i + 1:]:
                dlat, dlng = a[0] - b[0], a[1] - b[1]
                if abs(dlat) <= 0.01 and abs(dlng) <= 0.01 and dlat * dlat + dlng * dlng <= 0.0001:
                    parent[find(a)] = find(b)
    groups: dict = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    for r in result:
        members = groups[find((r.lat, r.lng, r.obs_day))]
        assert r.comp_size == len(members)
        assert (r.comp_lat, r.comp_lng) == min((m[0], m[1]) for m in members)


def test_stream_restart_does_not_double_count(spark, small_dir):
    out = work_dir(spark, f"test_stream_{uuid.uuid4().hex}")
    first = sorted(stream_jobs.stream_cell_counts_hourly(spark, small_dir, out).collect())
    again = sorted(stream_jobs.stream_cell_counts_hourly(spark, small_dir, out).collect())
    assert first == again and sum(r.n for r in first) > 0


def test_sampler_meets_quota_exactly_with_many_buckets(spark):
    from spotcast.operators.sampling import stratified_sample
    rows = spark.range(20000).select((F.col("id") % 3).cast("int").alias("g"), "id")
    rows = rows.unionByName(spark.createDataFrame([(7, 1), (7, 1)], "g int, id long"))
    sample = stratified_sample(rows, "g", 0.01, seed=3, rows_per_bucket=500).collect()
    drawn = Counter(r.g for r in sample)
    assert drawn == {0: 67, 1: 67, 2: 67, 7: 1}
    assert len({(r.g, r.id) for r in sample if r.g != 7}) == 201


def test_weather_text_round_trip(spark, small_dir):
    from spotcast.sources.weather_cache import accepted_cache, classify_cache, read_weather_text
    written = enrichment.write_weather_text(spark, small_dir)
    folder = work_dir(spark, "test_weather_text")
    written.select("line").write.text(folder)
    back = accepted_cache(classify_cache(read_weather_text(spark, folder))).drop("seq")
    merged = enrichment.merge_weather_cache(spark, small_dir).fillna(0.0, ["rainfall", "temp_f"])
    assert back.exceptAll(merged).count() == 0 and merged.exceptAll(back).count() == 0


def test_provider_is_called_once_per_distinct_key(spark):
    import pandas as pd
    from spotcast.sources.responses import latest_weather

    def fake_service(keys: pd.DataFrame) -> pd.DataFrame:
        # Made-up service answers for the test: rain 0.1, maximum 70 + latitude.
        out = keys.copy()
        out["fetched_at"] = pd.Timestamp("2016-10-01")
        out["response_id"] = range(len(out))
        out["body"] = [f'{{"history": {{"dailysummary": [{{"precipi": "0.1", "maxtempi": "{70 + lat}"}}]}}}}'
                       for lat in out["lat"]]
        return out

    misses = spark.createDataFrame([(1.0, 2.0, "2016-09-01"), (1.0, 2.0, "2016-09-01"), (3.0, 4.0, "2016-09-02")],
                                   "lat double, lng double, obs_day string").withColumn("obs_day", F.to_date("obs_day"))
    answers = weather.call_provider(misses, fake_service, work_dir(spark, "test_provider"))
    assert answers.count() == 2
    got = {(r.lat, r.rainfall, r.temp_f) for r in latest_weather(answers).collect()}
    assert got == {(1.0, 0.1, 71.0), (3.0, 0.1, 73.0)}


def test_many_to_one_join_with_hot_keys_equals_plain_join(spark):
    from spotcast.operators.joins import many_to_one_join
    many = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 40 + [2] * 3 + [3])], "k int, i int")
    one = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    for how in ("left", "inner"):
        got = many_to_one_join(many, one, ["k"], how, rows_per_split=5).select("k", "i", "v").collect()
        assert sorted(got, key=str) == sorted(many.join(one, ["k"], how).select("k", "i", "v").collect(), key=str)


def test_streamed_cache_upsert_over_many_batches_keeps_latest_fetch(spark, small_dir, monkeypatch):
    monkeypatch.setattr("spotcast.streaming.common.FILES_PER_BATCH", 1)
    from spotcast.sources.responses import latest_weather
    responses = read_table(spark, small_dir, "weather_responses")
    landing = work_dir(spark, "test_landing")
    rows = responses.orderBy("response_id").collect()
    third = len(rows) // 3
    # The newest fetch of every key lands first and older fetches arrive in later files.
    ordered = sorted(rows, key=lambda r: r.fetched_at, reverse=True)
    for part in (ordered[:third], ordered[third:2 * third], ordered[2 * third:]):
        spark.createDataFrame(part, responses.schema).coalesce(1).write.mode("append").parquet(
            f"{landing}/weather_responses.parquet")
    for name in ("weather_cache", "enriched_log", "sightings"):
        read_table(spark, small_dir, name).write.parquet(f"{landing}/{name}.parquet")
    out = work_dir(spark, "test_stream_cache")
    got = stream_jobs.stream_weather_cache_upsert(spark, landing, out, compact_every=2)
    expected = weather.update_cache(enrichment.merge_weather_cache(spark, small_dir), latest_weather(responses))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert spark.read.parquet(f"{out}/base").select("batch").distinct().count() == 2


def _landing_in_three_files(spark, small_dir, name):
    """Copy the small tables to a landing folder; table ``name`` arrives as three files,
    the newest rows first, so older rows land late."""
    landing = work_dir(spark, "test_landing")
    table = read_table(spark, small_dir, name)
    order = "ts" if "ts" in table.columns else "despawn_time"
    rows = table.orderBy(F.col(order).desc()).collect()
    third = len(rows) // 3
    for part in (rows[:third], rows[third:2 * third], rows[2 * third:]):
        spark.createDataFrame(part, table.schema).coalesce(1).write.mode("append").parquet(
            f"{landing}/{name}.parquet")
    for other in ("weather_cache", "enriched_log", "weather_responses", "sightings", "scanner_feed", "species"):
        if other != name:
            read_table(spark, small_dir, other).write.parquet(f"{landing}/{other}.parquet")
    return landing


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sighting_streams_over_late_files_equal_batch_results(spark, small_dir, monkeypatch):
    monkeypatch.setattr("spotcast.streaming.common.FILES_PER_BATCH", 1)
    landing = _landing_in_three_files(spark, small_dir, "sightings")
    sightings = read_table(spark, small_dir, SIGHTINGS)
    assert _same(stream_jobs.stream_spawnpoint_sessions(spark, landing), species_reports.spawnpoint_sessions(spark, small_dir))
    hourly = stream_jobs.stream_cell_counts_hourly(spark, landing)
    expected = (grid.with_cell(sightings).groupBy(F.window("ts", "1 hour").start.alias("window_start"), "x", "y")
                .agg(F.count(F.lit(1)).alias("n")))
    assert _same(hourly, expected)
    out = work_dir(spark, "test_compacted_counts")
    compacted = stream_jobs.windowed_cell_counts(spark, landing, out, "1 hour", compact_every=2)
    assert _same(compacted, expected)
    assert spark.read.parquet(f"{out}/base").select("batch").distinct().count() == 1
    assert _same(stream_jobs.stream_enrich_sightings(spark, landing), enrichment.enrich_sightings_weather(spark, small_dir))


def test_scanner_stream_over_late_files_drops_repeated_scans(spark, small_dir):
    from spotcast.plans import ingest
    landing = _landing_in_three_files(spark, small_dir, "scanner_feed")
    got = stream_jobs.stream_scanner_ingest(spark, landing)
    assert _same(got, ingest.convert_scanner_feed(spark, small_dir).distinct())


def test_text_file_seen_again_is_not_parsed_twice(spark, small_dir):
    lines = read_table(spark, small_dir, "sighting_lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing = work_dir(spark, "test_landing")
    first = lines.filter(F.col("file_name") == names[0])
    for part in (first, lines.filter(F.col("file_name") != names[0]), first):
        part.coalesce(1).write.mode("append").parquet(f"{landing}/sighting_lines.parquet")
    got = stream_jobs.stream_parse_sighting_files(spark, landing)
    expected = sighting_text.accepted_lines(sighting_text.classify_lines(lines))
    assert _same(got, expected)


def test_scanner_stream_restart_adds_nothing(spark, small_dir):
    out = work_dir(spark, "test_scanner_restart")
    first = stream_jobs.stream_scanner_ingest(spark, small_dir, out).count()
    assert stream_jobs.stream_scanner_ingest(spark, small_dir, out).count() == first > 0
