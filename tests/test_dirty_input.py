"""Unusual but possible input, row by row with its expected value.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spotcast.functions.geo import cell_x, cell_y, snap_exact, snap_text
from spotcast.operators import activity
from spotcast.operators.proximity import proximity_clusters, radius_pairs
from spotcast.session import work_dir
from spotcast.sources import lookup_files, responses, scanner, sighting_text
from spotcast.sources.weather_cache import read_weather_text
from spotcast.streaming.jobs import stream_parse_sighting_files


def column(spark, kind, values, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, c {kind}")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("c"))).collect()]


def test_trailing_commas_before_a_carriage_return(spark):
    lines = spark.createDataFrame([("f", 1, "1,a,16,1.5,2.5,2016-08-01 10:00:00,,\r")], "file_name string, line_no int, line string")
    row = sighting_text.accepted_lines(sighting_text.classify_lines(lines)).first()
    assert (row.rainfall, row.temp_f) == (0.0, 0.0)


def test_only_valid_json_has_weather(spark):
    good = '{"history":{"dailysummary":[{"precipi":"0.5","maxtempi":"80"}]}}'
    bodies = [good, good + "x", good + "}", good.replace('"', "'"), good + "," + good, "", None,
              good + "]", good + "] x", good + "],[1]", good + ']}', good[:-1], "[" + good, "[" + good + "]", " " + good + " "]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "response_id int, body string")
    found = [(r.rainfall, r.temp_f) for r in responses.extract_weather(rows).orderBy("response_id").collect()]
    assert found == [(0.5, 80.0)] + [(None, None)] * 13 + [(0.5, 80.0)]


def test_very_long_times_are_out_of_range(spark):
    times = ["147000000", "+0147000000", "9" * 38, "-" + "9" * 40, "0" * 40, "x"]
    feed = spark.createDataFrame([("c", "e", "s", "1", "1", "1", t, t) for t in times], ", ".join(
        f"{c} string" for c in scanner.FEED_COLUMNS))
    reasons = {r.despawn_time: r.reason for r in scanner.classify_feed(feed).collect()}
    assert [reasons[t] for t in times] == [None, None, "time_out_of_range", "time_out_of_range", None, "bad_despawn_time"]


def test_huge_coordinates_fail_nothing(spark):
    assert column(spark, "string", ["1e40", "1.0005", "x"], snap_text) == [1e40, 1.001, None]
    assert column(spark, "double", [1e17, 2.0 ** 43, 1.2345], snap_exact) == [1e17, 2.0 ** 43, 1.234]
    assert column(spark, "double", [3e8, 1e300, 1.0], cell_x) == [None, None, 910]
    assert column(spark, "double", [3e8, 1e300, 1.0], cell_y) == [None, None, 1810]
    left = spark.createDataFrame([(1, 1e18, 1e18), (1, 1.0, 1.0)], "obs_day int, lat double, lng double")
    right = left.toDF("obs_day", "w_lat", "w_lng")
    assert {r.lat for r in radius_pairs(left, right).collect()} == {1e18, 1.0}


def test_unsettled_clusters_raise(spark):
    places = spark.createDataFrame([(1, round(i * 0.009, 3), 0.0) for i in range(60)], "obs_day int, lat double, lng double")
    assert proximity_clusters(spark, places, work_dir(spark, "t")).select("comp_lat").distinct().count() == 1
    with pytest.raises(RuntimeError):
        proximity_clusters(spark, places, work_dir(spark, "t"), max_rounds=1)


def test_later_files_of_a_list_win(spark, tmp_path):
    big, small = tmp_path / "a.txt", tmp_path / "b.txt"
    small.write_text("1,1,20160801,0,50\n")
    big.write_text("1,1,20160801,0,60\n" * 500)
    rows = read_weather_text(spark, [str(small), str(big)]).orderBy("seq").collect()
    assert [r.temp_f for r in rows] == ["50"] + ["60"] * 500


def test_a_file_in_several_parts_gives_every_line(spark, tmp_path):
    lines = [("f", i, f"{i},a,16,1.5,2.5,2016-08-01 10:00:00") for i in range(1, 10)]
    for start in (0, 3, 6, 2):  # the last part repeats lines
        (spark.createDataFrame(lines[start:start + 3], "file_name string, line_no int, line string").coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "sighting_lines.parquet")))
    assert sorted(r.line_no for r in stream_parse_sighting_files(spark, str(tmp_path)).collect()) == list(range(1, 10))


def test_session_species_are_counted_once(spark):
    rows = [("p", s, datetime(2016, 8, 1, 10, m)) for s, m in ((1, 0), (2, 0), (1, 5), (None, 6), (3, 50), (3, 50))]
    found = activity.spawnpoint_sessions(spark.createDataFrame(rows, "spawnpoint_id string, species_id int, ts timestamp_ntz"))
    assert sorted((r.n, r.n_species) for r in found.collect()) == [(2, 1), (4, 2)]


def test_lookup_files(spark):
    species = ["﻿1,ant,1,x, 7 \r", "", " 2,bee", "3", "1,Ant", "4,bee,1,2,3,4,5,6,7", "99999999999,fly"]
    rarity = ["bee,5", " ", "ant, 7 \r", "Ant,x", ",1", "cow"]
    lines = [spark.createDataFrame(list(enumerate(x, 1)), "line_no bigint, line string") for x in (species, rarity)]
    found = {r.species_id: (r.name, r.stage, r.height, r.weight) for r in lookup_files.read_species_lines(lines[0]).collect()}
    assert found == {1: ("Ant", None, None, None), 4: ("bee", 1, 2, 3)}
    ranked = [tuple(r) for r in lookup_files.read_rarity_lines(lines[1], lines[0]).orderBy("rarity_pos").collect()]
    assert ranked == [(1, "bee", 5, 4), (2, "ant", 7, 1), (3, "Ant", None, 1), (4, "", 1, -1), (5, "cow", None, -1)]


def test_a_busy_spawn_point_is_put_in_order_by_day(spark):
    rows = spark.sql("SELECT 's' AS spawnpoint_id, int(id % 3) AS species_id, timestamp_ntz'2016-08-01 12:00:00' + make_dt_interval(0, 0, id * 10) AS ts "
                     "FROM range(1000)")
    seconds = activity.per_second_activity(rows)
    assert activity.daily_bursts(seconds).count() == 8
    session = activity.sessions_from_seconds(seconds).collect()
    assert [(r.session_start, r.session_end, r.n, r.n_species) for r in session] == [
        (datetime(2016, 8, 1, 12), datetime(2016, 8, 8, 11), 1000, 3)]


def test_crowded_places_keep_few_links(spark):
    places = [(1, i / 1000, j / 1000) for i in range(30) for j in range(30)] + [(1, 1e18, 0.0), (1, 2e18, 0.0), (1, float("inf"), 0.0)]
    work = work_dir(spark, "t")
    found = proximity_clusters(spark, spark.createDataFrame(places, "obs_day int, lat double, lng double"), work)
    assert sorted({(r.comp_lat, r.comp_size) for r in found.collect()}) == [(0.0, 900), (1e18, 1), (2e18, 1), (float("inf"), 1)]
    assert spark.read.parquet(f"{work}/edges").count() < 900
