"""Jobs on the weather lookups themselves: what each run saved, how good reused weather is,
which places could stand in for a missing one, and how few requests would do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spotcast.functions.geo import is_finite
from spotcast.operators import places, weather
from spotcast.operators.cache_history import extend_history, with_next_run
from spotcast.operators.joins import shuffled
from spotcast.plans import enrichment
from spotcast.plans.ingest import EXTRACTED_SQL
from spotcast.plans.sql_terms import MERGED_CACHE, NEAREST, finite
from spotcast.session import work_dir
from spotcast.sources.responses import latest_weather
from spotcast.sources.sinks import saved
from spotcast.sources.tables import KEY_COLUMNS, WEATHER_RESPONSES, read_table


def weather_cache_versions(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """What each enrichment run saved for each place and day, and which run replaced it.

    ``output`` keeps the history; a later call adds only the runs that came since.
    ``operators.cache_history.cache_after`` reads back the cache of any run.
    """
    output = output or work_dir(spark, "weather_cache_versions")
    saves = extend_history(spark, output, enrichment.merge_weather_cache(spark, base_dir),
                           read_table(spark, base_dir, WEATHER_RESPONSES))
    return with_next_run(saves)


WEATHER_CACHE_VERSIONS_SQL = f"""
WITH fetched AS (
  SELECT *, CAST(fetched_at AS DATE) AS run_day,
         CAST(dense_rank() OVER (ORDER BY CAST(fetched_at AS DATE)) AS INTEGER) AS run
  FROM ({EXTRACTED_SQL})
), saves AS (
  SELECT lat, lng, obs_day, 0 AS run, CAST(NULL AS DATE) AS run_day, rainfall, temp_f FROM ({MERGED_CACHE})
  UNION ALL
  SELECT lat, lng, obs_day, run, run_day, rainfall, temp_f FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lng, obs_day, run ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM fetched) WHERE rn = 1
)
SELECT *, lead(run) OVER (PARTITION BY lat, lng, obs_day ORDER BY run) AS next_run FROM saves
"""


def cache_reuse_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far reused temperatures lie from the service's own answers, by distance in thousandths of a degree."""
    own = latest_weather(read_table(spark, base_dir, WEATHER_RESPONSES)).select(*KEY_COLUMNS, F.col("temp_f").alias("own_temp"))
    known = [is_finite(F.col(c)) & (F.col(c) != 0.0) for c in ("temp_f", "own_temp")]
    off = F.col("temp_f") - F.col("own_temp")
    return (enrichment.nearest_weather_match(spark, base_dir).join(shuffled(own), KEY_COLUMNS).filter(known[0] & known[1])
            .groupBy(F.round(F.sqrt("dist2") * 1000).cast("int").alias("distance"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(off).alias("mean_diff"), F.avg(F.abs(off)).alias("mean_abs_diff"),
                 F.max(F.abs(off)).alias("max_abs_diff")))


CACHE_REUSE_ERROR_SQL = f"""
SELECT CAST(round(sqrt(dist2) * 1000) AS INTEGER) AS distance, count(*) AS n, avg(diff) AS mean_diff,
       avg(abs(diff)) AS mean_abs_diff, max(abs(diff)) AS max_abs_diff
FROM (SELECT m.dist2, m.temp_f - r.temp_f AS diff
      FROM ({NEAREST}) m JOIN ({enrichment.LATEST_RESPONSES_SQL}) r USING (lat, lng, obs_day)
      WHERE {finite('m.temp_f')} AND {finite('r.temp_f')} AND m.temp_f <> 0 AND r.temp_f <> 0)
GROUP BY ALL
"""


def nearest_weather_places(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest cached places of the same day for every key that the cache can't serve."""
    work = work_dir(spark, "nearest_weather_places")
    cache = saved(spark, enrichment.merge_weather_cache(spark, base_dir), f"{work}/cache")
    keys = enrichment.space_time_keys(spark, base_dir)
    misses = saved(spark, weather.cache_misses(keys, weather.nearest_weather(keys, cache)), f"{work}/misses")
    return places.nearest_places(misses, weather.cache_as_right(cache), k).select(
        *KEY_COLUMNS, "rank", "w_lat", "w_lng", "rainfall", "temp_f", "dist2")


NEAREST_WEATHER_PLACES_SQL = f"""
SELECT lat, lng, obs_day, CAST(rn AS INTEGER) AS rank, w_lat, w_lng, rainfall, temp_f, dist2 FROM (
  SELECT *, row_number() OVER (PARTITION BY lat, lng, obs_day ORDER BY dist2, w_lat, w_lng) AS rn FROM (
    SELECT k.lat, k.lng, k.obs_day, c.lat AS w_lat, c.lng AS w_lng, c.rainfall, c.temp_f,
           (k.lat - c.lat) * (k.lat - c.lat) + (k.lng - c.lng) * (k.lng - c.lng) AS dist2
    FROM ({enrichment.CACHE_MISSES_SQL}) k JOIN ({MERGED_CACHE}) c USING (obs_day)
    WHERE {finite('k.lat')} AND {finite('k.lng')} AND {finite('c.lat')} AND {finite('c.lng')}))
WHERE rn <= 3
"""


def shared_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key that the cache can't serve, with the place of one request near enough to answer for it."""
    work = work_dir(spark, "shared_lookups")
    misses = saved(spark, enrichment.cache_misses(spark, base_dir), f"{work}/misses")
    return places.shared_requests(spark, misses, f"{work}/requests")
