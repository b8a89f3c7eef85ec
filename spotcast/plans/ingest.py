"""Ingest jobs: raw sighting lines, the saved weather cache, the scanner export and
stored weather-service responses, each parsed once with a quarantine beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from spotcast.functions.geo import snap_exact
from spotcast.operators.weather import sightings_to_weather as project_weather
from spotcast.plans.sql_terms import DECIMAL_RE, PARSED_CACHE, clean, snap_exact as snap_exact_sql
from spotcast.plans.sql_terms import snap_text as snap_text_sql
from spotcast.plans.sql_terms import strip, text_day
from spotcast.session import work_dir
from spotcast.sources import lookup_files, responses, scanner, sighting_text, weather_cache
from spotcast.sources.sinks import saved, write_lines
from spotcast.sources.tables import (RARITY_LINES, SCANNER_FEED, SIGHTING_LINES, SIGHTINGS, SPECIES_LINES, WEATHER_CACHE,
                                     WEATHER_RESPONSES, read_table)
from spotcast.sources.versions import replaced, write_version

# --- sighting text lines -------------------------------------------------------------

_NUMBER_RE = f"[+-]?(NaN|Infinity|{DECIMAL_RE})"


def number_sql(t: str) -> str:
    return (f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '[+]?Infinity') THEN CAST('Infinity' AS DOUBLE) "
            f"WHEN {t} = '-Infinity' THEN CAST('-Infinity' AS DOUBLE) END)")


CLASSIFIED_LINES_SQL = f"""
WITH f AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '^\\x{{FEFF}}', ''), ',+$', ''), ',') AS fs
  FROM sighting_lines WHERE NOT regexp_full_match(line, '[\\x00-\\x20]*')
), t AS (
  SELECT *, len(fs) AS nf, {strip('fs[3]')} AS sp, {strip('fs[4]')} AS la, {strip('fs[5]')} AS lo,
         {strip('fs[6]')} AS tt
  FROM f
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(sp, '[+-]?[0-9]+') THEN TRY_CAST(sp AS INTEGER) END AS species_id,
    {number_sql('la')} AS lat, {number_sql('lo')} AS lng,
    CASE WHEN regexp_full_match(tt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(tt, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM t
)
SELECT file_name, line_no, line,
  CASE WHEN nf < 6 THEN 'too_few_fields' WHEN species_id IS NULL THEN 'bad_species'
       WHEN lat IS NULL THEN 'bad_lat' WHEN lng IS NULL THEN 'bad_lng'
       WHEN ts IS NULL THEN 'bad_ts' END AS reason,
  fs[1] AS encounter_id, fs[2] AS spawnpoint_id, species_id, lat, lng, ts,
  CASE WHEN nf >= 7 THEN {clean('fs[7]')} END AS rainfall,
  CASE WHEN nf >= 8 THEN {clean('fs[8]')} END AS temp_f
FROM p
"""


def _classified_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return sighting_text.classify_lines(read_table(spark, base_dir, SIGHTING_LINES))


def parse_sighting_lines(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Parse raw sighting lines into typed sightings, quarantining malformed lines.

    One pass over the lines writes a single table partitioned by outcome; the
    parsed sightings and the quarantine are its two partitions.
    """
    output = output or work_dir(spark, "parse_sighting_lines")
    classified = _classified_lines(spark, base_dir).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantine")))
    written = saved(spark, classified, output, partition_by=["outcome"])
    return written.filter(F.col("outcome") == "parsed").select(*sighting_text.PARSED_COLUMNS)


PARSE_SIGHTING_LINES_SQL = f"""
SELECT file_name, line_no, encounter_id, spawnpoint_id, species_id, lat, lng, ts, rainfall, temp_f
FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL
"""


def sighting_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-blank sighting lines that cannot be parsed, with the first failing check."""
    return sighting_text.rejected_lines(_classified_lines(spark, base_dir))


SIGHTING_LINE_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines per sighting file, blank lines included and counted separately."""
    return sighting_text.line_counts(read_table(spark, base_dir, SIGHTING_LINES))


LINE_COUNT_SQL = """
SELECT file_name, count(*) AS n_lines, count_if(regexp_full_match(line, '[\\x00-\\x20]*')) AS n_blank
FROM sighting_lines GROUP BY ALL
"""


# --- weather cache ---------------------------------------------------------------------

def _classified_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_cache.classify_cache(read_table(spark, base_dir, WEATHER_CACHE))


def parse_weather_cache(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Parse the saved weather cache into snapped, cleaned rows, quarantining bad rows."""
    output = output or work_dir(spark, "parse_weather_cache")
    classified = _classified_cache(spark, base_dir).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantine")))
    written = saved(spark, classified, output, partition_by=["outcome"])
    return written.filter(F.col("outcome") == "parsed").select(*weather_cache.PARSED_COLUMNS)


PARSE_WEATHER_CACHE_SQL = PARSED_CACHE


def weather_cache_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cache rows with an unusable place or day, with the first failing check."""
    return weather_cache.rejected_cache(_classified_cache(spark, base_dir))


WEATHER_CACHE_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT seq, lat, lng, obs_day,
    CASE WHEN NOT coalesce(regexp_full_match({strip('lat')}, '{DECIMAL_RE}'), false) THEN 'bad_lat'
         WHEN NOT coalesce(regexp_full_match({strip('lng')}, '{DECIMAL_RE}'), false) THEN 'bad_lng'
         WHEN {text_day('obs_day')} IS NULL THEN 'bad_day' END AS reason
  FROM weather_cache)
WHERE reason IS NOT NULL
"""


def snap_text_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cache coordinates rounded to three decimals from their written digits."""
    return weather_cache.snap_text_coordinates(read_table(spark, base_dir, WEATHER_CACHE))


SNAP_TEXT_COORDINATES_SQL = f"""
SELECT seq, {snap_text_sql('lat')} AS lat, {snap_text_sql('lng')} AS lng FROM weather_cache
WHERE regexp_full_match({strip('lat')}, '{DECIMAL_RE}') AND regexp_full_match({strip('lng')}, '{DECIMAL_RE}')
"""


def clean_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cache's text measures as numbers; never null."""
    return weather_cache.clean_cache_measures(read_table(spark, base_dir, WEATHER_CACHE))


CLEAN_MEASURES_SQL = f"""
SELECT seq, {clean('rainfall')} AS rainfall, {clean('temp_f')} AS temp_f FROM weather_cache
"""


def weather_cache_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places and days saved more than once with different measures, and the winning save."""
    return weather_cache.conflicts(weather_cache.parse_weather_cache(read_table(spark, base_dir, WEATHER_CACHE)))


WEATHER_CACHE_CONFLICTS_SQL = f"""
SELECT * FROM (
  SELECT lat, lng, obs_day, count(*) AS n_rows, count(DISTINCT (rainfall, temp_f)) AS n_variants,
         max(seq) AS winner_seq, min(temp_f) AS min_temp, max(temp_f) AS max_temp
  FROM ({PARSED_CACHE}) GROUP BY ALL)
WHERE n_variants >= 2
"""


# --- sighting places -------------------------------------------------------------------

def snap_exact_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sighting's place snapped to three decimals by its exact binary value."""
    return read_table(spark, base_dir, SIGHTINGS).select(
        "encounter_id", "lat", "lng", snap_exact(F.col("lat")).alias("snap_lat"),
        snap_exact(F.col("lng")).alias("snap_lng"))


SNAP_EXACT_COORDINATES_SQL = f"""
SELECT encounter_id, lat, lng, {snap_exact_sql('lat')} AS snap_lat, {snap_exact_sql('lng')} AS snap_lng
FROM sightings
"""


def sightings_to_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sightings projected to weather rows keyed by snapped place and day."""
    return project_weather(read_table(spark, base_dir, SIGHTINGS))


SIGHTINGS_TO_WEATHER_SQL = f"""
SELECT {snap_exact_sql('lat')} AS lat, {snap_exact_sql('lng')} AS lng, CAST(ts AS DATE) AS obs_day,
       rainfall, temp_f
FROM sightings
"""


# --- scanner feed ------------------------------------------------------------------------

def _classified_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return scanner.classify_feed(read_table(spark, base_dir, SCANNER_FEED))


def _unit_seconds_sql(c: str) -> str:
    t = strip(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS HUGEINT) * 10 END)"


def _unit_time_sql(c: str) -> str:
    s = _unit_seconds_sql(c)
    return (f"(CASE WHEN {s} BETWEEN 0 AND 4133980799 "
            f"THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST({s} AS BIGINT)) END)")


CLASSIFIED_FEED_SQL = f"""
SELECT *, CASE WHEN {_unit_seconds_sql('despawn_time')} IS NULL THEN 'bad_despawn_time'
               WHEN {_unit_time_sql('despawn_time')} IS NULL THEN 'time_out_of_range' END AS reason,
       {_unit_time_sql('despawn_time')} AS ts, {_unit_time_sql('scan_time')} AS scan_ts
FROM scanner_feed
"""


def convert_scanner_feed(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Convert the scanner export into the six-column sighting layout.

    One pass over the feed writes ``output``/feed, a table partitioned by outcome that
    holds the quarantine too; its accepted rows then become the text lines of
    ``output``/lines. Both replace what an earlier run left. The converted rows are returned.
    """
    output = output or work_dir(spark, "convert_scanner_feed")
    classified = _classified_feed(spark, base_dir).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine")))
    written = replaced(spark, classified, f"{output}/feed", partition_by=["outcome"])
    accepted = scanner.accepted_feed(written.filter(F.col("outcome") == "accepted"))
    write_version(spark, f"{output}/lines", lambda path: write_lines(scanner.feed_lines(accepted), path))
    return accepted


CONVERT_SCANNER_FEED_SQL = f"""
SELECT encounter_id, spawn_id AS spawnpoint_id, species_id, lat, lng, ts
FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL
"""


def scanner_feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scanner rows whose despawn time cannot be converted, with the reason."""
    return scanner.rejected_feed(_classified_feed(spark, base_dir))


SCANNER_FEED_REJECTS_SQL = f"""
SELECT cell_id, encounter_id, spawn_id, species_id, lat, lng, despawn_time, scan_time, reason
FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NOT NULL
"""


def scanner_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated scans collapsed to one record per encounter."""
    return scanner.scanner_encounters(_classified_feed(spark, base_dir))


SCANNER_ENCOUNTERS_SQL = f"""
SELECT encounter_id, count(*) AS n_scans, max(ts) AS ts, min(scan_ts) AS first_scan,
       count(DISTINCT spawn_id) AS n_spawn_ids
FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL GROUP BY ALL
"""


def scanner_scan_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how long before despawn the scanners saw creatures."""
    return scanner.scan_latency(_classified_feed(spark, base_dir))


SCANNER_SCAN_LATENCY_SQL = f"""
SELECT CAST(ts AS DATE) AS obs_day, count(*) AS n, avg(lead) AS mean_lead_s, min(lead) AS min_lead_s,
       max(lead) AS max_lead_s
FROM (SELECT ts, CAST(epoch(ts) - epoch(scan_ts) AS BIGINT) AS lead
      FROM ({CLASSIFIED_FEED_SQL}) WHERE reason IS NULL AND scan_ts IS NOT NULL)
GROUP BY ALL
"""


# --- weather-service responses -----------------------------------------------------------

def extract_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rainfall and maximum temperature from each stored response."""
    return responses.extract_weather(read_table(spark, base_dir, WEATHER_RESPONSES)).select(
        "response_id", "lat", "lng", "obs_day", "rainfall", "temp_f")


OUTCOMES_SQL = f"""
SELECT *, CASE WHEN s IS NULL THEN 'no_summary' WHEN p IS NULL THEN 'no_precipi'
               WHEN m IS NOT NULL AND {strip('m')} = '' THEN 'empty_maxtempi'
               WHEN m IS NULL THEN 'no_maxtempi' WHEN {strip('p')} = 'T' THEN 'trace' ELSE 'ok' END AS outcome
FROM (
  SELECT *, s ->> 'precipi' AS p, s ->> 'maxtempi' AS m FROM (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   THEN json_extract(body, '$.history.dailysummary[0]') END AS s
    FROM weather_responses))
"""

EXTRACTED_SQL = f"""
SELECT response_id, lat, lng, obs_day, fetched_at,
       CASE WHEN outcome IN ('trace', 'ok', 'no_maxtempi') THEN {clean('p')} END AS rainfall,
       CASE WHEN outcome IN ('trace', 'ok') THEN {clean('m')} WHEN outcome = 'no_maxtempi' THEN 0.0 END
         AS temp_f
FROM ({OUTCOMES_SQL})
"""

EXTRACT_WEATHER_SQL = f"SELECT response_id, lat, lng, obs_day, rainfall, temp_f FROM ({EXTRACTED_SQL})"


def response_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses classified by how usable they are."""
    return responses.response_audit(read_table(spark, base_dir, WEATHER_RESPONSES))


RESPONSE_AUDIT_SQL = f"""
SELECT outcome, count(*) AS n, count(DISTINCT (lat, lng, obs_day)) AS n_keys FROM ({OUTCOMES_SQL}) GROUP BY ALL
"""



# --- lookup files -----------------------------------------------------------------------------

def read_species_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The species table read from the lines of its raw file; bad lines are left out."""
    return lookup_files.read_species_lines(read_table(spark, base_dir, SPECIES_LINES))


def species_file_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the raw species file that give no species, with the first failing check."""
    return (lookup_files.classify_species_lines(read_table(spark, base_dir, SPECIES_LINES))
            .filter("reason IS NOT NULL").select("line_no", "line", "reason"))


def read_rarity_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rarity list in the order of its raw file, names resolved against the raw species file."""
    return lookup_files.read_rarity_lines(read_table(spark, base_dir, RARITY_LINES),
                                          read_table(spark, base_dir, SPECIES_LINES))
