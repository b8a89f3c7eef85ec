"""Readers on hand-built raw rows, including malformed ones."""

from __future__ import annotations

import math

from spotcast.sources import responses, scanner, sighting_text, weather_cache

BASE = "e1,s1,4,37.5968974,-77.3552527,2016-09-08 13:32:44"


def _lines(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def test_optional_weather_fields(spark):
    suffixes = [("", None, None), (",0.25", 0.25, None), (",0.25,81", 0.25, 81.0), (",T,81", 0.0, 81.0),
                (",null,NULL", 0.0, 0.0), (",,70", 0.0, 70.0), (",0.25,", 0.25, None), (",,", None, None),
                (",0.25,81,9,9", 0.25, 81.0)]
    parsed = sighting_text.accepted_lines(sighting_text.classify_lines(
        _lines(spark, [BASE + s for s, _, _ in suffixes]))).orderBy("line_no").collect()
    assert [(r.rainfall, r.temp_f) for r in parsed] == [(r, t) for _, r, t in suffixes]
    first = parsed[0]
    assert (first.encounter_id, first.spawnpoint_id, first.species_id) == ("e1", "s1", 4)
    assert str(first.ts) == "2016-09-08 13:32:44"


def test_malformed_lines_are_quarantined_with_first_reason(spark):
    lines = ["encounter_id,spawnpoint_id,species_id,lat,lng,ts",
             "\ufeffencounter_id,spawnpoint_id,species_id,lat,lng,ts",
             "e1,s1,4,37.5,-77.3",
             "e1,s1,4.0,37.5,-77.3,2016-09-08 13:32:44",
             "e1,s1,4,abc,-77.3,2016-09-08 13:32:44",
             "e1,s1,4,37.5,x,2016-09-08 13:32:44",
             "e1,s1,4,37.5,-77.3,2016-09-31 13:32:44",
             "e1,s1,4,37.5,-77.3,2016-09-08T13:32:44",
             "", "\t", "   ",
             "e1,s1, 4 ,NaN,-77.3,2016-09-08 13:32:44\r"]
    classified = sighting_text.classify_lines(_lines(spark, lines))
    rejects = {r.line_no: r.reason for r in sighting_text.rejected_lines(classified).collect()}
    assert rejects == {1: "bad_species", 2: "bad_species", 3: "too_few_fields", 4: "bad_species",
                       5: "bad_lat", 6: "bad_lng", 7: "bad_ts", 8: "bad_ts"}
    good = sighting_text.accepted_lines(classified).collect()
    assert [r.line_no for r in good] == [12]
    assert good[0].species_id == 4 and math.isnan(good[0].lat)


def test_weather_cache_rows(spark):
    rows = [(1, "37.5968974", "-77.3552527", "20160908", "T", "81"),
            (2, "1.0005", " 2 ", "20160931", "1", "2"),
            (3, "abc", "2", "20160908", "1", "2"),
            (4, "1", "", "20160908", "1", "2"),
            (5, "1", "2", "2016-09-08", "1", "2"),
            (6, "1", "2", "201609", None, "null")]
    df = spark.createDataFrame(rows, "seq long, lat string, lng string, obs_day string, rainfall string, "
                                     "temp_f string")
    classified = weather_cache.classify_cache(df)
    good = weather_cache.accepted_cache(classified).collect()
    assert [(r.seq, r.lat, r.lng, str(r.obs_day), r.rainfall, r.temp_f) for r in good] == \
        [(1, 37.597, -77.355, "2016-09-08", 0.0, 81.0)]
    rejects = {r.seq: r.reason for r in weather_cache.rejected_cache(classified).collect()}
    assert rejects == {2: "bad_day", 3: "bad_lat", 4: "bad_lng", 5: "bad_day", 6: "bad_day"}


def test_scanner_conversion_in_utc(spark):
    rows = [("c9", "e1", "s1", "4", "37.50", "-77.35", "147334156", "147334100"),
            ("c9", "e2", "s1", "4", "37.50", "-77.35", " 147334156 ", ""),
            ("c9", "e3", "s1", "4", "37.50", "-77.35", "1473341560000", "1"),
            ("c9", "e4", "s1", "4", "37.50", "-77.35", "", "1"),
            ("c9", "e5", "s1", "4", "37.50", "-77.35", "12.5", "1")]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in scanner.FEED_COLUMNS))
    classified = scanner.classify_feed(feed)
    accepted = {r.encounter_id: str(r.ts) for r in scanner.accepted_feed(classified).collect()}
    assert accepted == {"e1": "2016-09-08 13:32:40", "e2": "2016-09-08 13:32:40"}
    rejects = {r.encounter_id: r.reason for r in scanner.rejected_feed(classified).collect()}
    assert rejects == {"e3": "time_out_of_range", "e4": "bad_despawn_time", "e5": "bad_despawn_time"}


def test_weather_extraction_cases(spark):
    # Service bodies below are made up for the test, including the broken ones.
    def body(p=None, m=None):
        fields = []
        if p is not None:
            fields.append(f'"precipi": "{p}"')
        if m is not None:
            fields.append(f'"maxtempi": "{m}"')
        return '{"history": {"dailysummary": [{' + ", ".join(fields) + '}]}}'

    cases = [(body("0.25", "81"), 0.25, 81.0, "ok"), (body("T", "81"), 0.0, 81.0, "trace"),
             (body("", "81"), 0.0, 81.0, "ok"), (body(None, "81"), None, None, "no_precipi"),
             (body("0.25", None), 0.25, 0.0, "no_maxtempi"), (body("0.25", ""), None, None, "empty_maxtempi"),
             (body("", ""), None, None, "empty_maxtempi"),
             ('{"response": {"error": {"type": "x"}}}', None, None, "no_summary"),
             ('{"history": {"dailysummary": [{"precipi": "0.2', None, None, "no_summary"),
             ('{"history": {"dailysummary": []}}', None, None, "no_summary"),
             ("<html>error</html>", None, None, "no_summary"), ("", None, None, "no_summary")]
    df = spark.createDataFrame([(i, 1.0, 2.0, b) for i, (b, *_rest) in enumerate(cases)],
                               "response_id long, lat double, lng double, body string")
    got = responses.extract_weather(df).orderBy("response_id").collect()
    assert [(r.rainfall, r.temp_f) for r in got] == [(c[1], c[2]) for c in cases]
    outcomes = responses.with_outcome(df).orderBy("response_id").collect()
    assert [r.outcome for r in outcomes] == [c[3] for c in cases]


def test_text_files_round_trip_and_fail_mode(spark, small_dir):
    import pytest
    from spotcast.plans.cleaning import write_sightings_text
    from spotcast.session import work_dir
    from spotcast.sources.tables import read_table
    from spotcast.sources.versions import find_version

    folder = work_dir(spark, "test_text_files")
    write_sightings_text(spark, small_dir, folder)
    folder = find_version(spark, folder).folders[0]
    back = sighting_text.read_sightings(spark, f"{folder}/*.txt", on_error="fail").drop("file_name", "line_no")
    original = read_table(spark, small_dir, "sightings").fillna(0.0, ["rainfall", "temp_f"])
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    numbered = sighting_text.read_sighting_text(spark, f"{folder}/*.txt")
    assert numbered.groupBy("file_name").agg({"line_no": "max"}).count() >= 1
    assert numbered.filter("line_no < 1").count() == 0

    broken = work_dir(spark, "test_broken_file")
    spark.createDataFrame([("e1,s1,4,1.0,2.0,2016-09-31 00:00:00",)], "value string").write.text(broken)
    with pytest.raises(ValueError, match="bad_ts"):
        sighting_text.read_sightings(spark, broken, on_error="fail")
