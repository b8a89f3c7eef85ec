"""Cleaning jobs: coordinate audit and repair, duplicate removal, quality report and
the merge of all sighting inputs without listed species."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotcast.operators import cleaning
from spotcast.operators.joins import checked_broadcast
from spotcast.operators.species import listed_species_ids
from spotcast.plans.sql_terms import is_nan, out_of_range
from spotcast.session import work_dir
from spotcast.sources import sighting_text
from spotcast.sources.sinks import sightings_text, write_lines
from spotcast.sources.tables import (RARITY, SIGHTING_COLUMNS, SIGHTING_LINES, SIGHTINGS, SPECIES,
                                     read_table)
from spotcast.sources.versions import replaced, write_version


def _sightings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SIGHTINGS)


def invalid_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sightings whose coordinates are out of range: the rows the repair job swaps."""
    return cleaning.invalid_coordinates(_sightings(spark, base_dir))


INVALID_COORDINATES_SQL = f"SELECT * FROM sightings WHERE {out_of_range()}"


def repair_coordinates(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Swap back latitude and longitude on out-of-range rows; the repaired table replaces ``output``."""
    output = output or work_dir(spark, "repair_coordinates")
    return replaced(spark, cleaning.repair_coordinates(_sightings(spark, base_dir)), output)


REPAIR_COORDINATES_SQL = f"""
SELECT encounter_id, spawnpoint_id, species_id,
       CASE WHEN {out_of_range()} THEN lng ELSE lat END AS lat,
       CASE WHEN {out_of_range()} THEN lat ELSE lng END AS lng,
       ts, rainfall, temp_f
FROM sightings
"""


def coordinate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, out-of-range rows, and rows still out of range after one repair."""
    return cleaning.coordinate_audit(_sightings(spark, base_dir))


COORDINATE_AUDIT_SQL = f"""
SELECT count(*) AS n_rows, count_if({out_of_range()}) AS n_invalid,
       count_if({out_of_range(
           f"CASE WHEN {out_of_range()} THEN lng ELSE lat END",
           f"CASE WHEN {out_of_range()} THEN lat ELSE lng END")}) AS n_invalid_after_repair
FROM sightings
"""


def distinct_sightings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sightings without exact duplicate rows."""
    return cleaning.distinct_sightings(_sightings(spark, base_dir))


DISTINCT_SIGHTINGS_SQL = "SELECT DISTINCT * FROM sightings"


def distinct_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sighting per encounter identity, the earliest."""
    return cleaning.distinct_encounters(_sightings(spark, base_dir))


DISTINCT_ENCOUNTERS_SQL = """
SELECT encounter_id, spawnpoint_id, species_id, lat, lng, ts, rainfall, temp_f FROM (
  SELECT *, row_number() OVER (PARTITION BY encounter_id, spawnpoint_id, species_id, lat, lng
                               ORDER BY ts, rainfall NULLS FIRST, temp_f NULLS FIRST) AS rn
  FROM sightings) WHERE rn = 1
"""


def duplicate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition at each level of identity."""
    return cleaning.duplicate_audit(_sightings(spark, base_dir))


DUPLICATE_AUDIT_SQL = """
SELECT (SELECT count(*) FROM sightings) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sightings)) AS n_distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT encounter_id, spawnpoint_id, species_id, lat, lng
                              FROM sightings)) AS n_distinct_encounters,
       (SELECT count(DISTINCT encounter_id) FROM sightings) AS n_encounter_ids
"""


def sighting_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many sightings fail each data-quality check."""
    return cleaning.quality_report(_sightings(spark, base_dir), read_table(spark, base_dir, SPECIES))


SIGHTING_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT count_if({is_nan('lat')} OR {is_nan('lng')}) AS nan_coordinate,
         count_if({out_of_range()}) AS out_of_range,
         count_if(species_id NOT IN (SELECT species_id FROM species)) AS unknown_species,
         count_if(rainfall IS NULL) AS missing_rainfall,
         count_if(temp_f IS NULL) AS missing_temperature,
         count_if(temp_f = 0.0) AS zero_temperature
  FROM sightings)
SELECT 'nan_coordinate' AS "check", nan_coordinate AS n FROM c
UNION ALL SELECT 'out_of_range', out_of_range FROM c
UNION ALL SELECT 'unknown_species', unknown_species FROM c
UNION ALL SELECT 'missing_rainfall', missing_rainfall FROM c
UNION ALL SELECT 'missing_temperature', missing_temperature FROM c
UNION ALL SELECT 'zero_temperature', zero_temperature FROM c
"""


def uncommon_sightings(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Merge sightings with the parsed sighting text files, drop every species on the
    rarity list and remove duplicate rows; the result replaces ``output``."""
    output = output or work_dir(spark, "uncommon_sightings")
    parsed = sighting_text.accepted_lines(
        sighting_text.classify_lines(read_table(spark, base_dir, SIGHTING_LINES)))
    merged = _sightings(spark, base_dir).select(*SIGHTING_COLUMNS).unionByName(parsed.select(*SIGHTING_COLUMNS))
    listed = checked_broadcast(listed_species_ids(read_table(spark, base_dir, RARITY),
                                                  read_table(spark, base_dir, SPECIES)))
    kept = merged.join(listed, "species_id", "left_anti").select(*SIGHTING_COLUMNS)
    return replaced(spark, cleaning.distinct_sightings(kept), output)


def write_sightings_text(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write sightings in the eight-column text layout, replacing ``output``; returns the written lines."""
    output = output or work_dir(spark, "write_sightings_text")
    lines = sightings_text(_sightings(spark, base_dir))
    write_version(spark, output, lambda path: write_lines(lines, path))
    return lines
