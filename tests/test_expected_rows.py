"""Small tables made up for the tests, with the rows that each job must return for them, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from spotcast.plans import cleaning, ingest, maps, species_reports
from spotcast.session import work_dir
from spotcast.sources.tables import SIGHTING_SCHEMA

NAN, INF = float("nan"), float("inf")
NOON = dt.datetime(2016, 9, 8, 12)
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def base(spark):
    fire, plain, rare = 4, 16, 150
    sightings = [
        ("e1", "s", fire, 10.05, 20.05, NOON, None, 80.0), ("e1", "s", fire, 10.05, 20.05, NOON, None, 80.0),  # copied
        ("e1", "s", fire, 10.05, 20.05, NOON - DAY, 0.5, 90.0),  # the same encounter, earlier
        ("e2", "s", fire, 10.04, 20.01, NOON, None, NAN), ("e3", "s", fire, 10.0, 20.0, NOON, None, None),
        ("e4", "s", plain, -100.0, 45.0, NOON, None, 50.0),  # swapped
        ("e5", "s", plain, 45.0, -180.5, NOON, None, 50.0),  # swapping leaves it out of range
        ("e6", "s", fire, 90.0, 180.0, NOON, None, 0.0),  # in range, outside the grid
        ("e7", "s", rare, NAN, 200.0, NOON, None, 70.0), ("e8", "s", rare, INF, 0.0, NOON, None, 70.0),
        ("e9", "s", rare, -0.01, -0.01, NOON, None, 70.0), ("e10", "s", -1, 1e300, 5.0, NOON, None, None),
        ("e11", "s", 999, 0.0, 0.0, NOON, None, 60.0)]
    tables = {
        "sightings": (sightings, SIGHTING_SCHEMA),
        "species": ([(fire, "ember"), (plain, "pidge"), (rare, "mew")], "species_id int, name string"),
        "rarity": ([(1, "Mew", 1), (2, "mew", 5), (3, "ember", 2)], "rarity_pos int, name string, n bigint"),
        "sighting_lines": ([("a", 1, "x"), ("a", 2, " \t\r"), ("a", 3, ""), ("b", 1, ","), ("b", 2, " ")],
                           "file_name string, line_no int, line string")}
    folder = work_dir(spark, "test_expected_rows")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def same(got, expected):
    assert got == sorted(expected, key=str)


def test_coordinates_are_checked_and_swapped_once(spark, base):
    same(rows(cleaning.invalid_coordinates(spark, base), "encounter_id"), [("e4",), ("e5",), ("e7",), ("e8",), ("e10",)])
    fixed = {r.encounter_id: (r.lat, r.lng) for r in cleaning.repair_coordinates(spark, base).collect()}
    assert [fixed[e] for e in ("e1", "e4", "e5", "e6", "e8", "e10")] == [
        (10.05, 20.05), (45.0, -100.0), (-180.5, 45.0), (90.0, 180.0), (0.0, INF), (5.0, 1e300)]
    assert fixed["e7"][0] == 200.0 and fixed["e7"][1] != fixed["e7"][1]
    same(rows(cleaning.coordinate_audit(spark, base)), [(13, 5, 4)])


def test_one_sighting_per_encounter_is_the_earliest(spark, base):
    got = {r.encounter_id: (r.ts, r.rainfall, r.temp_f) for r in cleaning.distinct_encounters(spark, base).collect()}
    assert len(got) == 11 and got["e1"] == (NOON - DAY, 0.5, 90.0)


def test_cells_take_every_row_with_a_finite_place(spark, base):
    same(rows(maps.cell_counts(spark, base)), [(1000, 2000, 5), (-100, 2250, 1), (1350, -5, 1), (1800, 3600, 1), (899, 1799, 1),
                                               (None, None, 1), (900, 1800, 1)])
    cells = rows(maps.cell_temperature(spark, base))
    assert [c for c in cells if c[0] == 1000] == [(1000, 2000, 3, 250.0 / 3, 80.0, 90.0)] and len(cells) == 6
    same(rows(maps.out_of_grid_cells(spark, base)), [(1800, 3600, 1, 0.0)])


def test_rare_and_listed_species_go_by_exact_name(spark, base):
    same(rows(maps.rare_species_points(spark, base, 1)), [])  # "Mew" is no species
    same(rows(maps.rare_species_points(spark, base, 2)), [(899, 1799, 150)])
    assert maps.rare_species_points(spark, base, 99).count() == 7
    same(rows(species_reports.read_rarity(spark, base), "rarity_pos", "species_id"), [(1, -1), (2, 150), (3, 4)])
    same(rows(species_reports.species_names(spark, base)), [
        (4, "ember", 6), (16, "pidge", 2), (150, "mew", 3), (-1, "Not found!!!", 1), (999, "Not found!!!", 1)])
    assert [tuple(r) for r in species_reports.species_frequency(spark, base).orderBy("pos").collect()] == [
        (1, -1, "Not found!!!", 1), (2, 999, "Not found!!!", 1), (3, 16, "pidge", 2), (4, 150, "mew", 3), (5, 4, "ember", 6)]


def test_blank_lines_hold_only_characters_up_to_the_space(spark, base):
    same(rows(ingest.line_count(spark, base)), [("a", 3, 2), ("b", 2, 0)])
