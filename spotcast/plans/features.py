"""Jobs that go all the way from raw input: the map in one run, and the table to predict sightings from."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spotcast.functions.species import FIRE_GROUP
from spotcast.operators import cleaning, grid
from spotcast.plans import enrichment
from spotcast.plans.ingest import CONVERT_SCANNER_FEED_SQL, PARSE_SIGHTING_LINES_SQL, number_sql
from spotcast.plans.sql_terms import FIRE_IN, band, cell_x, cell_y, finite, has_temp, in_grid, out_of_range, strip
from spotcast.session import sized_tasks, work_dir
from spotcast.sources import scanner, sighting_text
from spotcast.sources.sinks import saved
from spotcast.sources.tables import (BASE_COLUMNS, SCANNER_FEED, SIGHTING_COLUMNS, SIGHTING_LINES, SIGHTINGS, WEATHER_RESPONSES,
                                     read_table)
from spotcast.sources.versions import replaced


def _enriched(spark: SparkSession, base_dir: str, sightings: DataFrame, output: str) -> DataFrame:
    """``sightings`` with coordinates repaired, one per encounter, with the day's weather; saved below ``output``."""
    with sized_tasks(spark, sightings.count()):
        first = saved(spark, cleaning.distinct_encounters(cleaning.repair_coordinates(sightings)), f"{output}/_first/{uuid.uuid4().hex}")
    run = enrichment.enrich(spark, first, enrichment.merge_weather_cache(spark, base_dir),
                            read_table(spark, base_dir, WEATHER_RESPONSES), output)
    return spark.read.parquet(run.sightings)


def _enriched_sql(rows: str) -> str:
    """The same of ``rows`` in SQL. The weather of a row is found as if it stood in the sightings table."""
    return f"""
WITH raw AS ({rows}), repaired AS (
  SELECT encounter_id, spawnpoint_id, species_id, CASE WHEN {out_of_range()} THEN lng ELSE lat END AS lat,
         CASE WHEN {out_of_range()} THEN lat ELSE lng END AS lng, ts FROM raw
), first AS (
  SELECT encounter_id, spawnpoint_id, species_id, lat, lng, min(ts) AS ts FROM repaired GROUP BY ALL
) {enrichment.ENRICH_SIGHTINGS_WEATHER_SQL.replace("WITH resolved AS", ", sightings AS (SELECT * FROM first), resolved AS", 1)}
"""


def raw_to_map(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """From raw sighting lines and the scanner export to the coloured temperature map, in one run.

    Both inputs are read once into ``output``/lines and ``output``/feed, where rows that
    can't be used stay with a reason. Their sightings are merged, repaired, reduced to
    one per encounter and enriched into ``output``/sightings, beside the updated
    ``output``/cache. The fire group's cells inside the grid are returned and kept in
    ``output``/map, those outside in ``output``/out_of_grid.
    """
    output = output or work_dir(spark, "raw_to_map")
    lines = replaced(spark, sighting_text.classify_lines(read_table(spark, base_dir, SIGHTING_LINES)), f"{output}/lines")
    feed = replaced(spark, scanner.typed_feed(read_table(spark, base_dir, SCANNER_FEED)), f"{output}/feed")
    merged = lines.filter("reason IS NULL").unionByName(feed.filter("reason IS NULL"), allowMissingColumns=True)
    sightings = _enriched(spark, base_dir, merged.select(*SIGHTING_COLUMNS), output)
    cells = grid.group_cell_means(sightings, FIRE_GROUP)
    replaced(spark, grid.out_of_grid(cells), f"{output}/out_of_grid")
    return replaced(spark, grid.banded_cells(cells).withColumnRenamed("band", "colour"), f"{output}/map")


_RAW_SIGHTINGS_SQL = f"""
SELECT encounter_id, spawnpoint_id, species_id, lat, lng, ts FROM ({PARSE_SIGHTING_LINES_SQL})
UNION ALL
SELECT * FROM (
  SELECT encounter_id, spawnpoint_id,
         CASE WHEN regexp_full_match({strip('species_id')}, '[+-]?[0-9]+') THEN TRY_CAST({strip('species_id')} AS INTEGER) END AS species_id,
         {number_sql(strip('lat'))} AS lat, {number_sql(strip('lng'))} AS lng, ts
  FROM ({CONVERT_SCANNER_FEED_SQL}))
WHERE species_id IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL
"""

RAW_TO_MAP_SQL = f"""
SELECT x, y, n, mean_temp, {band('mean_temp')} AS colour FROM (
  SELECT {cell_x()} AS x, {cell_y()} AS y, count(*) AS n, avg(temp_f) AS mean_temp FROM ({_enriched_sql(_RAW_SIGHTINGS_SQL)})
  WHERE species_id IN {FIRE_IN} AND {has_temp()} AND {finite('lat')} AND {finite('lng')} GROUP BY ALL)
WHERE {in_grid()}
"""


def prediction_features(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Per map cell and day: the weather, what was seen, and what was seen there and nearby the week before.

    Repaired sightings, one per encounter, are enriched below ``output``; the features
    replace ``output``/features.
    """
    output = output or work_dir(spark, "prediction_features")
    rows = _enriched(spark, base_dir, read_table(spark, base_dir, SIGHTINGS), output)
    placed = grid.with_cell(cleaning.valid_coordinates(rows)).withColumn("obs_day", F.to_date("ts"))
    mean = {c: F.avg(F.when(~F.isnan(c), F.col(c))).alias(c) for c in ("temp_f", "rainfall")}
    days = placed.groupBy("x", "y", "obs_day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(grid.in_group(FIRE_GROUP)).alias("n_fire"), *mean.values())
    with sized_tasks(spark, rows.count()):
        return replaced(spark, grid.with_week_before(days), f"{output}/features")


PREDICTION_FEATURES_SQL = f"""
WITH days AS (
  SELECT {cell_x()} AS x, {cell_y()} AS y, CAST(ts AS DATE) AS obs_day, count(*) AS n,
         count_if(species_id IN {FIRE_IN}) AS n_fire, avg(temp_f) FILTER ({has_temp()}) AS temp_f,
         avg(rainfall) FILTER ({has_temp('rainfall')}) AS rainfall
  FROM ({_enriched_sql(f"SELECT {', '.join(BASE_COLUMNS)} FROM main.sightings")})
  WHERE {finite('lat')} AND {finite('lng')} AND NOT {out_of_range()} GROUP BY ALL
)
SELECT *, CAST(coalesce((SELECT sum(n) FROM days p WHERE p.x = d.x AND p.y = d.y AND d.obs_day - p.obs_day BETWEEN 1 AND 7), 0) AS BIGINT) AS prev_7,
       CAST(coalesce((SELECT sum(n) FROM days p WHERE abs(p.x - d.x) <= 1 AND abs(p.y - d.y) <= 1 AND (p.x, p.y) <> (d.x, d.y)
                        AND d.obs_day - p.obs_day BETWEEN 1 AND 7), 0) AS BIGINT) AS near_prev_7,
       CAST(obs_day - lag(obs_day) OVER (PARTITION BY x, y ORDER BY obs_day) AS INTEGER) AS days_since
FROM days d
"""
