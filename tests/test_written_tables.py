"""Jobs that merge or write tables, on hand-built rows with their expected results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from spotcast.operators import weather
from spotcast.plans import cleaning, enrichment, ingest, maps
from spotcast.session import work_dir
from spotcast.sources import scanner, sighting_text, versions
from spotcast.sources.tables import SIGHTING_SCHEMA

NAN = float("nan")
NOON = dt.datetime(2016, 9, 8, 12)


def _tables(spark, **tables):
    folder = work_dir(spark, "test_tables")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_points_are_distinct_places_as_stored(spark):
    places = [(37.5968974, 90.0), (37.5968974, 90.0), (0.0005, -77.0), (NAN, 1.0), (NAN, 1.0), (95.5, 200.25)]
    base = _tables(spark, sightings=([("e", "s", 1, a, b, NOON, None, None) for a, b in places], SIGHTING_SCHEMA))
    assert sorted(r.line for r in maps.export_points(spark, base).collect()) == [
        "[37.5968974,90.0],", "[5.0E-4,-77.0],", "[95.5,200.25],", "[NaN,1.0],"]


def test_uncommon_sightings_drop_listed_species_and_repeats(spark):
    common, plain = 19, 25
    rows = [("a", "s", common, 1.5, 2.0, NOON, None, None), ("b", "s", plain, 1.5, 2.0, NOON, None, 70.0),
            ("b", "s", plain, 1.5, 2.0, NOON, None, 70.0), ("b", "s", plain, 1.5, 2.0, NOON, 0.0, 70.0),
            ("c", "s", 999, NAN, 2.0, NOON, None, None), ("c", "s", 999, NAN, 2.0, NOON, None, None)]
    lines = [("f", 1, f"b,s,{plain},1.50,2.0,2016-09-08 12:00:00,0,70"), ("f", 2, f"d,s,{common},1,2,2016-09-08 12:00:00"),
             ("f", 3, f"d,s,{plain},1,2,2016-09-08 12:00:00"), ("f", 4, "not a sighting")]
    base = _tables(spark, sightings=(rows, SIGHTING_SCHEMA),
                   sighting_lines=(lines, "file_name string, line_no int, line string"),
                   species=([(common, "Listed"), (plain, "listed")], "species_id int, name string"),
                   rarity=([(1, "Listed"), (2, "Unknown")], "rarity_pos int, name string"))
    got = cleaning.uncommon_sightings(spark, base).collect()
    assert sorted((r.encounter_id, r.species_id, str(r.rainfall), str(r.temp_f)) for r in got) == [
        ("b", plain, "0.0", "70.0"), ("b", plain, "None", "70.0"), ("c", 999, "None", "None"),
        ("d", plain, "None", "None")]


def test_request_paths_print_shortest_numbers(spark):
    keys = [(37.597, -77.355, NOON.date()), (90.0, 0.0005, dt.date(2016, 12, 1))]
    paths = weather.request_paths(spark.createDataFrame(keys, "lat double, lng double, obs_day date"))
    assert {r.request for r in paths.collect()} == {
        "history_20160908/q/37.597,-77.355.json", "history_20161201/q/90.0,5.0E-4.json"}


def test_upsert_keeps_one_row_per_key_and_the_source_wins(spark):
    def row(encounter, rain, temp, lat=1.0):
        return (encounter, None, 4, lat, 2.0, NOON, rain, temp)

    target = spark.createDataFrame([row("old", 0.1, 60.0), row("old", 0.3, 60.0), row("both", 0.5, 99.0),
                                    row("place", 0.5, 99.0, NAN)], SIGHTING_SCHEMA)
    source = spark.createDataFrame([row("both", None, None), row("new", 0.2, None), row("new", 0.1, 50.0),
                                    row("place", 0.0, 1.0, NAN)], SIGHTING_SCHEMA)
    merged = enrichment.upsert(target, source)
    expected = {"old": (0.3, 60.0), "both": (None, None), "new": (0.1, 50.0), "place": (0.0, 1.0)}
    rows = merged.collect()
    assert len(rows) == 4 and {r.encounter_id: (r.rainfall, r.temp_f) for r in rows} == expected
    assert enrichment.upsert(merged, source).exceptAll(merged).count() == 0


def test_merges_into_one_table_add_up_and_repeat_safely(spark):
    def rows(*found):
        return spark.createDataFrame([(e, "s", 4, 1.0, 2.0, NOON, r, t) for e, r, t in found], SIGHTING_SCHEMA)

    target = work_dir(spark, "test_upsert_into")
    enrichment.upsert_into(spark, target, rows(("a", 0.1, 60.0), ("b", 0.2, 70.0)), first=rows(("z", 0.0, 50.0)))
    for _ in range(2):
        merged = enrichment.upsert_into(spark, target, rows(("b", None, None), ("c", 0.3, 80.0)), first=rows(("y", 0.0, 1.0)))
        assert {r.encounter_id: r.temp_f for r in merged.collect()} == {"a": 60.0, "b": None, "c": 80.0, "z": 50.0}


def test_second_run_replaces_what_the_first_one_wrote(spark):
    feed = [("cell", "e1", None, "16", "1.5", None, "147334156", "147334100"), ("cell", "e,2", "s", "x", "NaN", "2", " +5 ", ""),
            ("cell", "e3", "s", "16", "1", "2", "soon", "")]
    schema = ", ".join(f"{c} string" for c in scanner.FEED_COLUMNS)
    output = work_dir(spark, "test_feed")
    for rows in (feed[:1], feed):
        got = ingest.convert_scanner_feed(spark, _tables(spark, scanner_feed=(rows, schema)), output)
    lines = spark.read.text(*versions.find_version(spark, f"{output}/lines").folders)
    assert sorted(r.value for r in lines.collect()) == [
        "e,2,s,x,NaN,2,1970-01-01 00:00:50", "e1,null,16,1.5,null,2016-09-08 13:32:40"]
    assert got.count() == 2
    everything = versions.read_current(spark, f"{output}/feed")
    assert [r.encounter_id for r in everything.filter("outcome = 'quarantine'").collect()] == ["e3"]


def test_text_ids_may_hold_commas(spark):
    base = _tables(spark, sightings=([("1,2", "s", 1, 1.0, 2.0, NOON, None, 70.0)], SIGHTING_SCHEMA))
    row = cleaning.write_sightings_text(spark, base).first()
    assert (row.encounter_id, row.line) == ("1,2", "1,2,s,1,1.0,2.0,2016-09-08 12:00:00,null,70.0")


def test_resumed_run_asks_the_provider_once_per_place_and_day(spark):
    def service(keys):
        # Made-up answers for the test; the place tells the temperature.
        return keys[["lat", "lng", "obs_day"]].assign(
            fetched_at=NOON, response_id=range(len(keys)),
            body=[f'{{"history": {{"dailysummary": [{{"precipi": "0.1", "maxtempi": "{t}"}}]}}}}' for t in keys["lat"]])

    rows = [(f"e{i}", "s", 4, 50.0 + i % 2, 60.0, NOON, None, None) for i in range(6)]
    sightings = spark.createDataFrame(rows, SIGHTING_SCHEMA)
    output = work_dir(spark, "test_resume_provider")
    args = (spark, sightings, sightings.filter("encounter_id = 'e0'"), None, output)
    got = enrichment.resume(*args, species_ids=[4], fetch_batch=service)
    assert {r.encounter_id: r.temp_f for r in got.collect()} == {f"e{i}": 50.0 + i % 2 for i in range(1, 6)}
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{output}/_answers").count() == 2
    assert enrichment.resume(*args, species_ids=[4], fetch_batch=service).count() == 0


def test_large_text_files_are_numbered_across_blocks(spark):
    folder = work_dir(spark, "test_blocks")
    for name, end in (("a", "\n"), ("b", "")):
        lines = [f"{name}{i}" + "x" * (i % 50) + ("\r" if i % 7 == 0 else "") if i % 5 else "" for i in range(1, 3000)]
        spark.createDataFrame([("\n".join(lines + ["last"]) + end,)], "value string").coalesce(1).write.option(
            "lineSep", " ").text(f"{folder}/{name}")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        got = sighting_text.read_sighting_text(spark, [f"{folder}/a", f"{folder}/b"])
        assert got.select(F.spark_partition_id()).distinct().count() > 4
        numbered = sorted((os.path.basename(os.path.dirname(r.file_name)), r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name in "ab":
        own = [(no, line) for file, no, line in numbered if file == name]
        assert [no for no, _ in own][:3000] == list(range(1, 3001)) and own[2999][1].strip() == "last"
        assert all(line.startswith(f"{name}{no}") if no % 5 else line == "" for no, line in own[:2999])
