"""Weather enrichment jobs.

The main job gives every sighting the weather of its day from the nearest cached
place within 0.01 degrees, falling back to the weather service (here: its stored
responses) for keys the cache cannot serve, and saves the grown cache so a later
run needs no lookups.  The resumable job enriches chosen species straight from
the service and appends only the rows an earlier, interrupted run did not write.

Intermediate tables (keys, matches, fetched weather) are written to the run's
work folder: that cuts the lineage, lets both the sighting join and the cache
update reuse one materialised lookup result, and means a lost executor never
repeats a lookup.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from spotcast.functions.species import CHOSEN_SPECIES
from spotcast.operators import weather
from spotcast.operators.proximity import proximity_clusters as cluster_keys
from spotcast.plans.ingest import EXTRACTED_SQL
from spotcast.plans.sql_terms import (KEYS, LATEST_RESPONSES_TEMPLATE, MERGED_CACHE, NEAREST, PAIRS,
                                      snap_exact)
from spotcast.session import sized_tasks, work_dir
from spotcast.sources import responses as response_source
from spotcast.sources.sinks import saved, weather_text, write_lines, write_table
from spotcast.sources.tables import (BASE_COLUMNS, ENRICHED_LOG, KEY_COLUMNS, SIGHTING_COLUMNS, SIGHTINGS,
                                     WEATHER_CACHE, WEATHER_RESPONSES, read_table, is_folder,
                                     SIGHTING_SCHEMA)
from spotcast.sources.versions import Version, VersionConflict, find_version, read_version, replaced, write_version
from spotcast.sources.weather_cache import parse_weather_cache

MEASURES = ["rainfall", "temp_f"]


def _merged_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.merge_weather_cache(parse_weather_cache(read_table(spark, base_dir, WEATHER_CACHE)),
                                       read_table(spark, base_dir, ENRICHED_LOG))


def _keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.space_time_keys(read_table(spark, base_dir, SIGHTINGS))


def _matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather.nearest_weather(_keys(spark, base_dir), _merged_cache(spark, base_dir))


LATEST_RESPONSES_SQL = LATEST_RESPONSES_TEMPLATE.format(extracted=EXTRACTED_SQL)


# --- building blocks ---------------------------------------------------------------

def space_time_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct snapped places and days of the sightings, with their sighting counts."""
    return _keys(spark, base_dir)


SPACE_TIME_KEYS_SQL = KEYS


def merge_weather_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved cache merged with the weather carried by earlier enriched output."""
    return _merged_cache(spark, base_dir)


MERGE_WEATHER_CACHE_SQL = MERGED_CACHE


def radius_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every same-day pair of sighting key and cached place within 0.01 degrees."""
    return weather.cache_pairs(_keys(spark, base_dir), _merged_cache(spark, base_dir)).select(
        *KEY_COLUMNS, "w_lat", "w_lng", "dist2")


RADIUS_PAIRS_SQL = f"SELECT lat, lng, obs_day, w_lat, w_lng, dist2 FROM ({PAIRS})"


def nearest_weather_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each key, the nearest cached weather of the same day within 0.01 degrees."""
    return _matches(spark, base_dir)


NEAREST_WEATHER_MATCH_SQL = NEAREST


def cache_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys no cached weather serves: the lookups an enrichment run must make."""
    keys = _keys(spark, base_dir)
    return weather.cache_misses(keys, weather.nearest_weather(keys, _merged_cache(spark, base_dir)))


CACHE_MISSES_SQL = f"""
SELECT k.* FROM ({KEYS}) k ANTI JOIN ({NEAREST}) m USING (lat, lng, obs_day)
"""


def cache_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cache size, keys, matched keys and lookups needed."""
    keys = _keys(spark, base_dir)
    cache = _merged_cache(spark, base_dir)
    return weather.cache_stats(cache, keys, weather.nearest_weather(keys, cache))


CACHE_STATS_SQL = f"""
SELECT (SELECT count(*) FROM ({MERGED_CACHE})) AS cache_rows, count(*) AS n_keys,
       count(m.lat) AS n_matched, count(*) - count(m.lat) AS n_lookups
FROM ({KEYS}) k LEFT JOIN ({NEAREST}) m USING (lat, lng, obs_day)
"""


def enrichment_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the share of sighting keys the cache serves."""
    keys = _keys(spark, base_dir)
    return weather.enrichment_coverage(keys, weather.nearest_weather(keys, _merged_cache(spark, base_dir)))


ENRICHMENT_COVERAGE_SQL = f"""
SELECT obs_day, count(*) AS n_keys, count(m.w_lat) AS n_matched, sum(n_sightings) AS n_sightings,
       count(m.w_lat) / count(*) AS matched_share
FROM ({KEYS}) k LEFT JOIN ({NEAREST}) m USING (lat, lng, obs_day) GROUP BY obs_day
"""


def weather_request_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The service request path of every cache miss."""
    return weather.request_paths(cache_misses(spark, base_dir))


def _fetched(spark: SparkSession, base_dir: str, misses: DataFrame) -> DataFrame:
    latest = response_source.latest_weather(read_table(spark, base_dir, WEATHER_RESPONSES))
    return weather.fetch_missing(misses, latest)


def fetch_missing_weather(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Weather of every cache miss from the stored responses, failed lookups kept.

    The fetched rows are saved before anything reuses them.
    """
    output = output or work_dir(spark, "fetch_missing_weather")
    return saved(spark, _fetched(spark, base_dir, cache_misses(spark, base_dir)), output)


FETCH_MISSING_WEATHER_SQL = f"""
SELECT m.lat, m.lng, m.obs_day, r.rainfall, r.temp_f, r.lat IS NOT NULL AS found
FROM ({CACHE_MISSES_SQL}) m LEFT JOIN ({LATEST_RESPONSES_SQL}) r USING (lat, lng, obs_day)
"""


def update_weather_cache(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The merged cache with the latest stored response of every key upserted into it,
    written to a new location."""
    output = output or work_dir(spark, "update_weather_cache")
    latest = response_source.latest_weather(read_table(spark, base_dir, WEATHER_RESPONSES))
    return saved(spark, weather.update_cache(_merged_cache(spark, base_dir), latest), output)


UPDATE_WEATHER_CACHE_SQL = f"""
SELECT lat, lng, obs_day, rainfall, temp_f FROM ({LATEST_RESPONSES_SQL})
UNION ALL
SELECT c.* FROM ({MERGED_CACHE}) c ANTI JOIN ({LATEST_RESPONSES_SQL}) r USING (lat, lng, obs_day)
"""


def write_weather_text(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the merged cache in the five-column text layout to a new location."""
    output = output or work_dir(spark, "write_weather_text")
    write_lines(weather_text(_merged_cache(spark, base_dir)), output)
    parts = F.split(F.col("value"), ",")
    return spark.read.text(output).select(
        F.get(parts, 0).cast("double").alias("lat"), F.get(parts, 1).cast("double").alias("lng"),
        F.to_date(F.get(parts, 2), "yyyyMMdd").alias("obs_day"), F.col("value").alias("line"))


def proximity_clusters(spark: SparkSession, base_dir: str, work: str | None = None) -> DataFrame:
    """Each day's sighting keys grouped into chains of places linked by the proximity rule."""
    work = work or work_dir(spark, "proximity_clusters")
    return cluster_keys(spark, _keys(spark, base_dir), work)


# --- the enrichment job -----------------------------------------------------------------

@dataclass
class EnrichmentRun:
    """Where one enrichment run left its results."""

    sightings: str
    cache: str
    stats: str
    fetched: str


def enrich(spark: SparkSession, sightings: DataFrame, cache: DataFrame, responses: DataFrame | None,
           output: str, fetch_batch=None) -> EnrichmentRun:
    """Enrich ``sightings`` with the weather of their key and save the grown cache.

    Each key takes its nearest cached weather (even with null measures); each
    remaining key is looked up once among the stored ``responses`` or, when
    ``fetch_batch`` is given, asked of that provider once and saved first
    (``operators.weather.call_provider``).  Measures of
    every row are replaced, by nulls when nothing serves the key.  Hot keys are
    spread over several tasks when rows are joined to their weather.  The input
    cache is snapshotted once, since matching, the upsert and the counters all
    read it.  The saved cache holds the latest response of every key, looked up or not,
    and nulls for keys that nothing answers, so a rerun makes no lookups.

    Results are versions of ``output``/sightings and ``output``/cache, which replace those
    of an earlier run once they are complete.
    """
    work = f"{output}/_runs/{uuid.uuid4().hex}"
    with sized_tasks(spark, sightings.count()):
        cache = saved(spark, cache, f"{work}/cache_before")
        keys = saved(spark, weather.space_time_keys(sightings), f"{work}/keys")
        matches = saved(spark, weather.nearest_weather(keys, cache), f"{work}/matches")
        misses = weather.cache_misses(keys, matches)
        if fetch_batch is not None:
            responses = weather.call_provider(misses, fetch_batch, f"{work}/answers")
        latest = saved(spark, response_source.latest_weather(responses), f"{work}/latest")
        fetched = saved(spark, weather.fetch_missing(misses, latest), f"{work}/fetched")
        resolved = (matches.select(*KEY_COLUMNS, *MEASURES)
                    .unionByName(fetched.select(*KEY_COLUMNS, *MEASURES))
                    .withColumnRenamed("lat", "k_lat").withColumnRenamed("lng", "k_lng"))
        key_counts = keys.withColumnRenamed("lat", "k_lat").withColumnRenamed("lng", "k_lng")
        enriched = weather.attach(weather.with_key(sightings.select(*BASE_COLUMNS)), resolved, key_counts)
        unanswered = fetched.filter("NOT found")
        answers = latest.unionByName(unanswered.select(*latest.columns))
        updated = weather.update_cache(cache, answers.select(*KEY_COLUMNS, *MEASURES))
        weather.cache_stats(cache, keys, matches).write.mode("errorifexists").parquet(f"{work}/stats")
        written = {name: write_version(spark, f"{output}/{name}", lambda path, table=table: write_table(table, path)).folders[0]
                   for name, table in (("cache", updated), ("sightings", enriched))}
    return EnrichmentRun(written["sightings"], written["cache"], f"{work}/stats", f"{work}/fetched")


def enrich_sightings_weather(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The main enrichment job over the project's tables; returns the enriched sightings."""
    output = output or work_dir(spark, "enrich_sightings_weather")
    run = enrich(spark, read_table(spark, base_dir, SIGHTINGS), _merged_cache(spark, base_dir),
                 read_table(spark, base_dir, WEATHER_RESPONSES), output)
    return spark.read.parquet(run.sightings)


ENRICH_SIGHTINGS_WEATHER_SQL = f"""
WITH resolved AS (
  SELECT lat, lng, obs_day, rainfall, temp_f FROM ({NEAREST})
  UNION ALL
  SELECT lat, lng, obs_day, rainfall, temp_f FROM ({FETCH_MISSING_WEATHER_SQL})
)
SELECT s.encounter_id, s.spawnpoint_id, s.species_id, s.lat, s.lng, s.ts, r.rainfall, r.temp_f
FROM sightings s LEFT JOIN resolved r
  ON r.lat = {snap_exact('s.lat')} AND r.lng = {snap_exact('s.lng')} AND r.obs_day = CAST(s.ts AS DATE)
"""


# --- resumable enrichment of chosen species -----------------------------------------------

def _strip_quotes(df: DataFrame) -> DataFrame:
    """Remove ``"`` from the ids, as the enriched-output writer does."""
    return (df.withColumn("encounter_id", F.translate("encounter_id", '"', ""))
            .withColumn("spawnpoint_id", F.translate("spawnpoint_id", '"', "")))


def pending_rows(sightings: DataFrame, done: DataFrame, species_ids=CHOSEN_SPECIES) -> DataFrame:
    """Rows of the chosen species still to enrich: input minus output as multisets."""
    wanted = _strip_quotes(sightings.filter(F.col("species_id").isin(list(species_ids))).select(*BASE_COLUMNS))
    return wanted.exceptAll(_strip_quotes(done.select(*BASE_COLUMNS)))


def pending_sightings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows an interrupted enrichment of the chosen species still has to process."""
    return pending_rows(read_table(spark, base_dir, SIGHTINGS), read_table(spark, base_dir, ENRICHED_LOG))


PENDING_SIGHTINGS_SQL = f"""
SELECT replace(encounter_id, '"', '') AS encounter_id, replace(spawnpoint_id, '"', '') AS spawnpoint_id,
       species_id, lat, lng, ts
FROM sightings WHERE species_id IN {tuple(CHOSEN_SPECIES)}
EXCEPT ALL
SELECT replace(encounter_id, '"', ''), replace(spawnpoint_id, '"', ''), species_id, lat, lng, ts
FROM enriched_log
"""


def _appended_parts(spark: SparkSession, output: str) -> DataFrame | None:
    # The schema is given because a run that failed may have left a folder without parts.
    return spark.read.schema(SIGHTING_SCHEMA).parquet(output) if is_folder(spark, output) else None


def resume(spark: SparkSession, sightings: DataFrame, written: DataFrame, responses: DataFrame | None,
           output: str, species_ids=CHOSEN_SPECIES, fetch_batch=None) -> DataFrame:
    """Enrich the chosen species' rows not yet written and append them to ``output``.

    Rows already written are ``written`` (an earlier run's output) plus every
    part under ``output``.  Pending rows take the latest stored response of
    their exactly snapped place and day or, when ``fetch_batch`` is given, the answer
    of that provider, asked once per place and day.  Each run appends one new part, so
    nothing already written is rewritten, and a second run appends nothing.
    Returns the rows this run appended.
    """
    earlier = _appended_parts(spark, output)
    done = written.select(*BASE_COLUMNS)
    if earlier is not None:
        done = done.unionByName(earlier.select(*BASE_COLUMNS))
    run_id = uuid.uuid4().hex
    pending = saved(spark, pending_rows(sightings, done, species_ids), f"{output}/_pending/{run_id}")
    keyed = weather.with_key(pending)
    if fetch_batch is not None:
        responses = weather.call_provider(weather.space_time_keys(pending), fetch_batch, f"{output}/_answers/{run_id}")
    latest = (response_source.latest_weather(responses)
              .withColumnRenamed("lat", "k_lat").withColumnRenamed("lng", "k_lng"))
    key_counts = keyed.groupBy("k_lat", "k_lng", "obs_day").agg(F.count(F.lit(1)).alias("n_sightings"))
    enriched = weather.attach(keyed, latest, key_counts)
    part = f"{output}/part={run_id}"
    enriched.write.mode("errorifexists").parquet(part)
    return spark.read.parquet(part)


def resume_enrichment(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Restartable enrichment of the chosen species; returns the rows appended by this run."""
    output = output or work_dir(spark, "resume_enrichment")
    return resume(spark, read_table(spark, base_dir, SIGHTINGS), read_table(spark, base_dir, ENRICHED_LOG),
                  read_table(spark, base_dir, WEATHER_RESPONSES), output)


RESUME_ENRICHMENT_SQL = f"""
SELECT p.encounter_id, p.spawnpoint_id, p.species_id, p.lat, p.lng, p.ts, r.rainfall, r.temp_f
FROM ({PENDING_SIGHTINGS_SQL}) p LEFT JOIN ({LATEST_RESPONSES_SQL}) r
  ON r.lat = {snap_exact('p.lat')} AND r.lng = {snap_exact('p.lng')} AND r.obs_day = CAST(p.ts AS DATE)
"""


# --- upsert of the enriched output ------------------------------------------------------------

def upsert(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source`` rows into ``target`` by sighting key; the source wins, even with nulls.

    Within a side, the greatest temperature, then rainfall, stands for a key, nulls lowest.
    """
    both = (target.select(*SIGHTING_COLUMNS, F.lit(0).alias("_source"))
            .unionByName(source.select(*SIGHTING_COLUMNS, F.lit(1).alias("_source"))))
    return (both.groupBy(*BASE_COLUMNS).agg(F.max(F.struct("_source", "temp_f", "rainfall")).alias("_w"))
            .select(*BASE_COLUMNS, "_w.rainfall", "_w.temp_f"))


def upsert_into(spark: SparkSession, target: str, source: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Merge ``source`` into the newest version of ``target``, in place; returns the merged table.

    Readers see the table before or after the merge. A merge that another one overtakes
    is made again from the other's result. ``first`` is the table's content before its
    first version.
    """
    while True:
        start = find_version(spark, target)
        content = read_version(spark, start) if start else first if first is not None else source.limit(0)
        try:
            with sized_tasks(spark, content.count() + source.count()):
                return replaced(spark, upsert(content, source), target, start or Version(0, ()))
        except VersionConflict:
            continue


def upsert_enriched_log(spark: SparkSession, base_dir: str, output: str | None = None,
                        fresh: DataFrame | None = None) -> DataFrame:
    """Merge a fresh enrichment run into the enriched output table.

    The table lives below ``output``/table and starts from the stored enriched rows.
    ``fresh`` takes the rows of a run already made; by default the sightings are enriched now.
    """
    output = output or work_dir(spark, "upsert_enriched_log")
    fresh = fresh if fresh is not None else enrich_sightings_weather(spark, base_dir, f"{output}/run")
    return upsert_into(spark, f"{output}/table", fresh, read_table(spark, base_dir, ENRICHED_LOG))


UPSERT_ENRICHED_LOG_SQL = f"""
SELECT encounter_id, spawnpoint_id, species_id, lat, lng, ts, rainfall, temp_f FROM (
  SELECT *, row_number() OVER (PARTITION BY encounter_id, spawnpoint_id, species_id, lat, lng, ts
                               ORDER BY fresh DESC, temp_f DESC NULLS LAST, rainfall DESC NULLS LAST) AS rn
  FROM (SELECT *, 1 AS fresh FROM ({ENRICH_SIGHTINGS_WEATHER_SQL})
        UNION ALL BY NAME
        SELECT encounter_id, spawnpoint_id, species_id, lat, lng, ts, rainfall, temp_f, 0 AS fresh
        FROM enriched_log)) WHERE rn = 1
"""
