"""Weather operators: place/day keys, the merged cache, matching, misses and updates.

A key is a sighting's place snapped to three decimals by its exact binary value,
plus the calendar day of its time.  The cache is a DataFrame of one weather row
per snapped place and day; merging and upserting are union-then-reduce
aggregates with an explicit priority, never driver-side maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from spotcast.functions.formatting import day_text, double_text
from spotcast.functions.geo import snap_exact
from spotcast.operators.joins import salted_join, shuffled
from spotcast.operators.proximity import DEFAULT_RADIUS, nearest_within, radius_pairs
from spotcast.sources.tables import KEY_COLUMNS, SIGHTING_COLUMNS

MEASURES = ["rainfall", "temp_f"]


def sightings_to_weather(sightings: DataFrame) -> DataFrame:
    """Weather rows of sightings: snapped place, calendar day and the measures as stored."""
    return sightings.select(snap_exact(F.col("lat")).alias("lat"), snap_exact(F.col("lng")).alias("lng"),
                            F.to_date("ts").alias("obs_day"), "rainfall", "temp_f")


def with_key(sightings: DataFrame) -> DataFrame:
    """Add the snapped key columns ``k_lat``, ``k_lng`` and ``obs_day`` to each sighting."""
    return (sightings.withColumn("k_lat", snap_exact(F.col("lat")))
            .withColumn("k_lng", snap_exact(F.col("lng")))
            .withColumn("obs_day", F.to_date("ts")))


def space_time_keys(sightings: DataFrame) -> DataFrame:
    """Distinct snapped places and days with the number of sightings each serves.

    Rows with a NaN coordinate form no key.
    """
    rows = sightings.select("lat", "lng", "ts").filter(~F.isnan("lat") & ~F.isnan("lng"))
    return (rows.select(snap_exact(F.col("lat")).alias("lat"), snap_exact(F.col("lng")).alias("lng"),
                        F.to_date("ts").alias("obs_day"))
            .groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n_sightings")))


def merge_weather_cache(parsed_cache: DataFrame, enriched_log: DataFrame) -> DataFrame:
    """One cache row per snapped place and day from the saved cache and earlier output.

    Any row carried by previously enriched sightings beats a saved cache row;
    among saved rows the highest ``seq`` wins; among enriched rows the greatest
    temperature, then rainfall, nulls lowest.  Rows with a NaN coordinate are
    dropped.
    """
    saved = parsed_cache.select(*KEY_COLUMNS, F.lit(0).alias("_src"), F.col("seq").alias("_seq"),
                                F.col("temp_f").alias("_t"), F.col("rainfall").alias("_r"), *MEASURES)
    carried = (sightings_to_weather(enriched_log.select("lat", "lng", "ts", *MEASURES))
               .select(*KEY_COLUMNS, F.lit(1).alias("_src"), F.lit(None).cast("bigint").alias("_seq"),
                       F.col("temp_f").alias("_t"), F.col("rainfall").alias("_r"), *MEASURES))
    both = saved.unionByName(carried).filter(~F.isnan("lat") & ~F.isnan("lng"))
    return (both.groupBy(*KEY_COLUMNS)
            .agg(F.max(F.struct("_src", "_seq", "_t", "_r", *MEASURES)).alias("_w"))
            .select(*KEY_COLUMNS, "_w.rainfall", "_w.temp_f"))


def cache_as_right(cache: DataFrame) -> DataFrame:
    return cache.select("obs_day", F.col("lat").alias("w_lat"), F.col("lng").alias("w_lng"), *MEASURES)


def cache_pairs(keys: DataFrame, cache: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Every same-day (key, cached place) pair within ``radius``."""
    return radius_pairs(keys.select(*KEY_COLUMNS), cache_as_right(cache), radius)


def nearest_weather(keys: DataFrame, cache: DataFrame, radius: float = DEFAULT_RADIUS,
                    few_keys: bool = False) -> DataFrame:
    """For each key, the nearest cached weather on the same day (null measures still match).

    ``few_keys`` tells that the keys are fewer than the cache's rows.
    """
    return nearest_within(keys, cache_as_right(cache), radius, few_keys)


def cache_misses(keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Keys that no cached weather serves: the lookups an enrichment run must make."""
    return keys.join(shuffled(matches.select(*KEY_COLUMNS)), KEY_COLUMNS, "left_anti")


def fetch_missing(misses: DataFrame, fetched: DataFrame) -> DataFrame:
    """Weather for each missing key from the latest stored response of exactly that key.

    ``found`` tells whether a response exists; failed lookups keep null measures.
    """
    answers = fetched.select(*KEY_COLUMNS, *MEASURES, F.lit(True).alias("found"))
    return (misses.select(*KEY_COLUMNS).join(shuffled(answers), KEY_COLUMNS, "left")
            .select(*KEY_COLUMNS, *MEASURES, F.coalesce(F.col("found"), F.lit(False)).alias("found")))


def update_cache(cache: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert fetched weather into the cache; a fetched key takes the fetched measures,
    nulls included, every other key keeps its cached values."""
    old = cache.select(*KEY_COLUMNS, F.lit(0).alias("_src"), *MEASURES)
    new = fetched.select(*KEY_COLUMNS, F.lit(1).alias("_src"), *MEASURES)
    return (old.unionByName(new).groupBy(*KEY_COLUMNS)
            .agg(F.max(F.struct("_src", *MEASURES)).alias("_w"))
            .select(*KEY_COLUMNS, "_w.rainfall", "_w.temp_f"))


def cache_stats(cache: DataFrame, keys: DataFrame, matches: DataFrame) -> DataFrame:
    """The enrichment counters: cache rows, keys, matched keys and lookups needed.

    Cache rows and keys are tagged and counted in one aggregate.
    """
    cached = cache.select(F.lit("cache").alias("_part"), F.lit(False).alias("_hit"))
    matched = (keys.select(*KEY_COLUMNS)
               .join(shuffled(matches.select(*KEY_COLUMNS, F.lit(True).alias("_hit"))), KEY_COLUMNS, "left")
               .select(F.lit("key").alias("_part"), F.coalesce(F.col("_hit"), F.lit(False)).alias("_hit")))
    return (cached.unionByName(matched)
            .agg(F.count_if(F.col("_part") == "cache").alias("cache_rows"),
                 F.count_if(F.col("_part") == "key").alias("n_keys"),
                 F.count_if((F.col("_part") == "key") & F.col("_hit")).alias("n_matched"))
            .withColumn("n_lookups", F.col("n_keys") - F.col("n_matched")))


def enrichment_coverage(keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Per day: keys, keys the cache serves, sightings behind them and the served share."""
    matched = keys.join(shuffled(matches.select(*KEY_COLUMNS, F.lit(1).alias("_hit"))), KEY_COLUMNS, "left")
    return (matched.groupBy("obs_day")
            .agg(F.count(F.lit(1)).alias("n_keys"), F.count("_hit").alias("n_matched"),
                 F.sum("n_sightings").alias("n_sightings"))
            .withColumn("matched_share", F.col("n_matched") / F.col("n_keys")))


def request_paths(misses: DataFrame) -> DataFrame:
    """The service request path of each missing key: history_<yyyyMMdd>/q/<lat>,<lng>.json."""
    path = F.concat(F.lit("history_"), day_text(F.col("obs_day")), F.lit("/q/"),
                    double_text(F.col("lat")), F.lit(","), double_text(F.col("lng")), F.lit(".json"))
    return misses.select(*KEY_COLUMNS, path.alias("request"))


RESPONSE_SCHEMA = "lat double, lng double, obs_day date, fetched_at timestamp_ntz, response_id long, body string"


def call_provider(misses: DataFrame, fetch_batch, output: str) -> DataFrame:
    """Ask a weather provider once for each missing key and save its raw answers.

    ``fetch_batch`` takes a pandas DataFrame of keys (lat, lng, obs_day) and
    returns one row per key with ``fetched_at``, ``response_id`` and ``body``
    added; it runs inside the tasks on Arrow batches.  Keys are made distinct
    first, and the answers are written to ``output`` before anything reads them,
    so a retried task or a second reader never repeats a call.  Extract the
    weather with ``sources.responses.latest_weather``.
    """
    keys = misses.select(*KEY_COLUMNS).distinct()
    keys.mapInPandas(lambda batches: (fetch_batch(b) for b in batches), RESPONSE_SCHEMA) \
        .write.mode("errorifexists").parquet(output)
    return misses.sparkSession.read.parquet(output)


def attach(rows: DataFrame, resolved: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Sightings with the weather of their key (``k_lat``, ``k_lng``, ``obs_day``), nulls if there is none.

    Rows with a NaN coordinate have no key: their null ``k_lng`` matches nothing, and a
    random ``k_lat`` keeps them from meeting in one task.
    """
    no_key = F.isnan("lat") | F.isnan("lng")
    spread = (rows.withColumn("k_lat", F.when(no_key, F.rand(7)).otherwise(F.col("k_lat")))
              .withColumn("k_lng", F.when(~no_key, F.col("k_lng"))))
    return salted_join(spread, resolved, ["k_lat", "k_lng", "obs_day"], key_counts).select(*SIGHTING_COLUMNS)
