"""Reader for the raw scanner export (eight text columns).

Times are integer counts of ten-second units since 1970-01-01 00:00:00 UTC and
become wall-clock timestamps.  A despawn time that is not an integer, or that
lands outside the years 1970 to 2100 (such as a value written in milliseconds),
sends the row to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from spotcast.functions.formatting import time_text
from spotcast.functions.text import is_integer_text, strip_padding
from spotcast.sources.sighting_text import coordinate, species_number

FEED_COLUMNS = ["cell_id", "encounter_id", "spawn_id", "species_id", "lat", "lng", "despawn_time",
                "scan_time"]
SIGHTING_TEXT_COLUMNS = ["encounter_id", "spawnpoint_id", "species_id", "lat", "lng", "ts"]

# Length of one time unit of the feed, in seconds.
SECONDS_PER_UNIT = 10
# Accepted times: from 1970-01-01 00:00:00 up to 2100-12-31 23:59:59, in epoch seconds.
FIRST_SECOND = 0
LAST_SECOND = 4133980799
# Longer counts lie far outside the accepted times.
MAX_DIGITS = 12


def _units(c: Column) -> Column:
    return strip_padding(c)


def unit_seconds(c: Column, seconds_per_unit: int = SECONDS_PER_UNIT) -> Column:
    """Epoch seconds of a unit count, null if the text is not an integer.

    Counts of more than ``MAX_DIGITS`` digits give a second outside the accepted range.
    """
    t = _units(c)
    digits = F.length(F.regexp_replace(t, r"^[+-]?0*", ""))
    return F.when(is_integer_text(t), F.when(digits > MAX_DIGITS, F.lit(LAST_SECOND + 1).cast("bigint"))
                  .otherwise(t.try_cast("bigint") * F.lit(seconds_per_unit)))


def _in_range(seconds: Column) -> Column:
    return (seconds >= FIRST_SECOND) & (seconds <= LAST_SECOND)


def unit_time(c: Column, seconds_per_unit: int = SECONDS_PER_UNIT) -> Column:
    """Wall-clock time of a unit count, null when unusable or out of range."""
    seconds = unit_seconds(c, seconds_per_unit)
    return F.when(F.coalesce(_in_range(seconds), F.lit(False)),
                  F.timestamp_add("SECOND", seconds.cast("bigint"),
                                 F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))


def classify_feed(feed: DataFrame, seconds_per_unit: int = SECONDS_PER_UNIT) -> DataFrame:
    """Every feed row with its converted times and a ``reason`` (null when accepted)."""
    seconds = unit_seconds(F.col("despawn_time"), seconds_per_unit)
    reason = (F.when(seconds.isNull(), F.lit("bad_despawn_time"))
              .when(~_in_range(seconds), F.lit("time_out_of_range")))
    return feed.select(*FEED_COLUMNS, reason.alias("reason"),
                       unit_time(F.col("despawn_time"), seconds_per_unit).alias("ts"),
                       unit_time(F.col("scan_time"), seconds_per_unit).alias("scan_ts"))


def scans(feed: DataFrame) -> DataFrame:
    """Feed rows with a usable ``scan_ts``, whatever their other fields hold."""
    return feed.withColumn("scan_ts", unit_time(F.col("scan_time"))).filter("scan_ts IS NOT NULL")


def typed_feed(feed: DataFrame) -> DataFrame:
    """Every feed row as a typed sighting, its fields read like those of sighting lines, with a ``reason`` if one fails."""
    typed = classify_feed(feed).select(
        "encounter_id", F.col("spawn_id").alias("spawnpoint_id"), species_number(F.col("species_id")).alias("species_id"),
        coordinate(F.col("lat")).alias("lat"), coordinate(F.col("lng")).alias("lng"), "ts",
        F.to_json(F.struct(*FEED_COLUMNS)).alias("row"), F.col("reason").alias("bad_time"))
    reason = (F.when(F.col("bad_time").isNotNull(), F.col("bad_time")).when(F.col("species_id").isNull(), F.lit("bad_species"))
              .when(F.col("lat").isNull(), F.lit("bad_lat")).when(F.col("lng").isNull(), F.lit("bad_lng")))
    return typed.withColumn("reason", reason).drop("bad_time")


def accepted_feed(classified: DataFrame) -> DataFrame:
    """Accepted rows in the six-column sighting layout; ids, species and places as text."""
    return classified.filter(F.col("reason").isNull()).select(
        "encounter_id", F.col("spawn_id").alias("spawnpoint_id"), "species_id", "lat", "lng", "ts")


def feed_lines(accepted: DataFrame) -> DataFrame:
    """The six-column text line of every converted row; a missing value prints ``null`` and keeps its place."""
    parts = [*SIGHTING_TEXT_COLUMNS[:5], time_text(F.col("ts"))]
    return accepted.select(F.concat_ws(",", *[F.coalesce(p, F.lit("null")) for p in parts]).alias("line"))


def rejected_feed(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def scanner_encounters(classified: DataFrame) -> DataFrame:
    """One record per encounter: scans, latest despawn, earliest usable scan, spawn ids."""
    return (classified.filter(F.col("reason").isNull())
            .groupBy("encounter_id")
            .agg(F.count(F.lit(1)).alias("n_scans"),
                 F.max("ts").alias("ts"),
                 F.min("scan_ts").alias("first_scan"),
                 F.count_distinct("spawn_id").alias("n_spawn_ids")))


def scan_latency(classified: DataFrame) -> DataFrame:
    """Per despawn day: how many seconds before despawn the scanners saw the creature."""
    lead = F.timestamp_diff("SECOND", F.col("scan_ts"), F.col("ts"))
    return (classified.filter(F.col("reason").isNull() & F.col("scan_ts").isNotNull())
            .select(F.to_date("ts").alias("obs_day"), lead.alias("lead_s"))
            .groupBy("obs_day")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("lead_s").alias("mean_lead_s"),
                 F.min("lead_s").alias("min_lead_s"), F.max("lead_s").alias("max_lead_s")))
