"""Jobs on the scanner's visits: how long a spawn point went unseen, and when most creatures were about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spotcast.operators.grid import with_cell
from spotcast.operators.moments import last_before, most_at_once
from spotcast.plans.ingest import CLASSIFIED_FEED_SQL, number_sql
from spotcast.plans.sql_terms import cell_x, cell_y, finite, strip
from spotcast.sources import scanner
from spotcast.sources.sighting_text import coordinate
from spotcast.sources.tables import SCANNER_FEED, SIGHTINGS, read_table


def last_scan_before_sighting(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each sighting, the latest scan of its spawn point before it, whatever that scan saw."""
    scans = scanner.scans(read_table(spark, base_dir, SCANNER_FEED)).select(
        F.col("spawn_id").alias("spawnpoint_id"), F.col("scan_ts").alias("last_scan"), F.col("encounter_id").alias("scan_encounter_id"))
    sightings = read_table(spark, base_dir, SIGHTINGS).select("encounter_id", "spawnpoint_id", "species_id", "ts")
    return (last_before(sightings, scans, "spawnpoint_id", "ts", "last_scan", "scan_encounter_id")
            .withColumn("since_s", F.timestamp_diff("SECOND", F.col("last_scan"), F.col("ts"))))


LAST_SCAN_BEFORE_SIGHTING_SQL = f"""
WITH scans AS (
  SELECT spawn_id, scan_ts, min(encounter_id) AS scan_encounter_id
  FROM ({CLASSIFIED_FEED_SQL}) WHERE scan_ts IS NOT NULL GROUP BY ALL
)
SELECT s.encounter_id, s.spawnpoint_id, s.species_id, s.ts, c.scan_ts AS last_scan, c.scan_encounter_id,
       CAST(epoch(s.ts) - epoch(c.scan_ts) AS BIGINT) AS since_s
FROM sightings s ASOF LEFT JOIN scans c ON s.spawnpoint_id = c.spawn_id AND s.ts > c.scan_ts
"""


def creatures_alive_peak(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most creatures alive at once in each map cell and day, from scan and despawn times."""
    seen = scanner.classify_feed(read_table(spark, base_dir, SCANNER_FEED)).filter("reason IS NULL AND scan_ts IS NOT NULL")
    placed = with_cell(seen.withColumns({c: coordinate(F.col(c)) for c in ("lat", "lng")})).filter("x IS NOT NULL")
    lives = placed.groupBy("x", "y", "encounter_id").agg(F.min("scan_ts").alias("born"), F.max("ts").alias("gone"))
    return most_at_once(lives, ["x", "y"], "born", "gone").withColumnRenamed("n_alive", "n_creatures")


CREATURES_ALIVE_PEAK_SQL = f"""
WITH feed AS (
  SELECT encounter_id, scan_ts, ts, {number_sql(strip('lat'))} AS lat, {number_sql(strip('lng'))} AS lng
  FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL AND scan_ts IS NOT NULL
), lives AS (
  SELECT {cell_x()} AS x, {cell_y()} AS y, encounter_id, min(scan_ts) AS born, max(ts) AS gone
  FROM feed WHERE {finite('lat')} AND {finite('lng')} GROUP BY ALL HAVING min(scan_ts) < max(ts)
), days AS (
  SELECT *, unnest(generate_series(CAST(born AS DATE), CAST(gone - INTERVAL 1 SECOND AS DATE), INTERVAL 1 DAY)) AS midnight FROM lives
), moments AS (
  SELECT DISTINCT x, y, midnight, greatest(born, midnight) AS moment FROM days
), alive AS (
  SELECT m.x, m.y, m.midnight, m.moment, count(*) AS n
  FROM moments m JOIN days d ON d.x = m.x AND d.y = m.y AND d.midnight = m.midnight AND d.born <= m.moment AND m.moment < d.gone
  GROUP BY ALL
)
SELECT x, y, CAST(midnight AS DATE) AS obs_day, c.n_creatures, max(n) AS peak, arg_min(moment, row(-n, moment)) AS peak_start
FROM alive JOIN (SELECT x, y, midnight, count(*) AS n_creatures FROM days GROUP BY ALL) c USING (x, y, midnight)
GROUP BY ALL
"""
