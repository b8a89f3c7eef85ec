"""Spawn-point streams over files that arrive bit by bit. All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from spotcast.session import work_dir
from spotcast.sources import scanner
from spotcast.sources.tables import SIGHTING_SCHEMA, is_folder
from spotcast.streaming.spawnpoints import stream_scanned_sightings, stream_silent_spawnpoints

START = datetime(2016, 8, 1)
FEED_SCHEMA = ", ".join(f"{c} string" for c in scanner.FEED_COLUMNS)


def _sighting(place, hours, encounter="e"):
    return (encounter, place, 1, 1.0, 2.0, START + timedelta(hours=hours), None, None)


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _silences(rows):
    latest = max(r[5] for r in rows)
    day, out = timedelta(hours=24), []
    for place in {r[1] for r in rows}:
        times = sorted({r[5] for r in rows if r[1] == place})
        for at, after in zip(times, [*times[1:], None]):
            if (after or latest) - at >= day:
                out.append((place, at, at + day, after))
    return sorted(out, key=str)


def test_silence_is_alerted_once_while_it_lasts(spark):
    base, output = work_dir(spark, "test_silence_in"), work_dir(spark, "test_silence")
    batches = [[("a", 0), ("b", 0), ("b", 3)], [("b", 23)], [("b", 26)],  # a falls silent at 24, told when the clock gets there
               [("a", 60), ("b", 61)], [("a", 20), ("a", 40)], [("c", 200)]]
    told = []
    rows = []
    for batch in batches:
        new = [_sighting(*r) for r in batch]
        rows += new
        _land(spark, new, SIGHTING_SCHEMA, f"{base}/sightings.parquet")
        got = stream_silent_spawnpoints(spark, base, output)
        assert sorted(map(tuple, got.collect()), key=str) == _silences(rows)
        alerts = spark.read.parquet(f"{output}/alerts").collect() if told or got.count() else []
        told.append(sorted((r.spawnpoint_id, int((r.last_ts - START).total_seconds() // 3600)) for r in alerts))
    assert told[:3] == [[], [], [("a", 0)]]
    assert told[3] == told[4] == [("a", 0), ("b", 26)]  # late rows ended the first silence; what was told stays told
    assert told[5] == [("a", 0), ("a", 60), ("b", 26), ("b", 61)]


def test_silences_of_rows_in_any_order(spark):
    rng = random.Random(5)
    base, output = work_dir(spark, "test_silence_in"), work_dir(spark, "test_silence")
    rows = [_sighting(rng.choice("abcdef"), rng.randrange(900)) for _ in range(150)]
    for part in range(3):
        _land(spark, rows[part * 50:part * 50 + 50] + rows[:5], SIGHTING_SCHEMA, f"{base}/sightings.parquet")
        got = stream_silent_spawnpoints(spark, base, output)
    assert sorted(map(tuple, got.collect()), key=str) == _silences(rows)
    assert stream_silent_spawnpoints(spark, base, output).count() == got.count()


def _scan(place, hours, encounter):
    units = int((START + timedelta(hours=hours) - datetime(1970, 1, 1)).total_seconds()) // 10
    return ("cell", encounter, place, None, None, None, None, f" {units}")


def test_matches_of_either_order_survive_restarts(spark):
    base, output = work_dir(spark, "test_scans_in"), work_dir(spark, "test_scans")
    steps = [([_sighting("a", 10, "s1")], [_scan("b", 1, "x")]), ([], [_scan("a", 9.5, "c1"), _scan("a", 10, "now"), _scan("a", 8.9, "old")]),
             ([_sighting("a", 10, "s2"), _sighting("a", 10, "s2"), _sighting("A", 10, "s3")], [_scan("a", 9, "c2")])]
    for sightings, scans in steps:
        for rows, schema, name in ((sightings, SIGHTING_SCHEMA, "sightings"), (scans, FEED_SCHEMA, "scanner_feed")):
            if rows:
                _land(spark, rows, schema, f"{base}/{name}.parquet")
        got = stream_scanned_sightings(spark, base, output)
    expected = sorted([(s, c) for s in ("s1", "s2", "s2") for c in ("c1", "c2")])
    assert sorted((r.encounter_id, r.scan_encounter_id) for r in got.collect()) == expected
    assert stream_scanned_sightings(spark, base, output).count() == len(expected)
    assert not is_folder(spark, f"{output}/_checkpoint/state")  # no row has to pass through a state store


def test_a_limit_on_lateness_lets_old_state_go(spark):
    base, output = work_dir(spark, "test_late_in"), work_dir(spark, "test_late")
    for hours in (10, 500, 1000):
        _land(spark, [_sighting("a", hours, f"s{hours}")], SIGHTING_SCHEMA, f"{base}/sightings.parquet")
        _land(spark, [_scan("a", hours - 0.5, f"c{hours}")], FEED_SCHEMA, f"{base}/scanner_feed.parquet")
        stream_scanned_sightings(spark, base, output, late="2 days")
    _land(spark, [_scan("a", 9.75, "too late"), _scan("a", 999.75, "late")], FEED_SCHEMA, f"{base}/scanner_feed.parquet")
    got = stream_scanned_sightings(spark, base, output, late="2 days")
    assert sorted(r.scan_encounter_id for r in got.collect()) == ["c10", "c1000", "c500", "late"]
