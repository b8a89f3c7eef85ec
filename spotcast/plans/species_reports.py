"""Species and activity reports: names, frequencies, daily and hourly profiles,
weather profiles, co-occurrence, approximate summaries, sampling and spawn points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spotcast.operators import activity
from spotcast.operators import species as species_ops
from spotcast.operators.grid import has_temperature
from spotcast.operators.sampling import stratified_sample
from spotcast.plans.sql_terms import has_temp
from spotcast.session import sized_tasks, work_dir
from spotcast.sources.sinks import saved
from spotcast.sources.tables import RARITY, SIGHTING_COLUMNS, SIGHTINGS, SPECIES, read_table

# Share of a day's rows above which a species counts as dominating that day.
HEAVY_HITTER_SHARE = 0.05
# Fraction of each species drawn by the exploration sample.
SAMPLE_FRACTION = 0.01


def _sightings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SIGHTINGS)


def species_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every species id seen, its name (or the unknown sentinel) and its number of rows."""
    return species_ops.species_names(_sightings(spark, base_dir), read_table(spark, base_dir, SPECIES))


SPECIES_NAMES_SQL = """
SELECT s.species_id, coalesce(p.name, 'Not found!!!') AS name, count(*) AS n_sightings
FROM sightings s LEFT JOIN species p USING (species_id) GROUP BY ALL
"""


def species_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rarity list rebuilt from sightings, rarest first."""
    return species_ops.species_frequency(_sightings(spark, base_dir), read_table(spark, base_dir, SPECIES))


SPECIES_FREQUENCY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n, species_id) AS INTEGER) AS pos, species_id, name, n FROM (
  SELECT s.species_id, coalesce(p.name, 'Not found!!!') AS name, count(*) AS n
  FROM sightings s LEFT JOIN species p USING (species_id) GROUP BY ALL)
"""


def read_rarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rarity list in its own order with names resolved to species ids (-1 if unknown)."""
    return species_ops.read_rarity(read_table(spark, base_dir, RARITY), read_table(spark, base_dir, SPECIES))


READ_RARITY_SQL = """
SELECT r.rarity_pos, r.name, r.n, CAST(coalesce(s.species_id, -1) AS INTEGER) AS species_id
FROM rarity r LEFT JOIN (SELECT name, max(species_id) AS species_id FROM species GROUP BY name) s
  ON s.name = r.name
"""


def daily_species_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily rows and distinct encounters per species."""
    return activity.daily_species_counts(_sightings(spark, base_dir))


DAILY_SPECIES_COUNTS_SQL = """
SELECT CAST(ts AS DATE) AS obs_day, species_id, count(*) AS n, count(DISTINCT encounter_id) AS n_encounters
FROM sightings GROUP BY ALL
"""


def hourly_sighting_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows by wall-clock hour of day for each species."""
    return activity.hourly_profile(_sightings(spark, base_dir))


HOURLY_SIGHTING_PROFILE_SQL = """
SELECT CAST(hour(ts) AS INTEGER) AS hour, species_id, count(*) AS n FROM sightings GROUP BY ALL
"""


def rain_vs_dry_species(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more often each species is seen on rainy days than on dry ones.

    Totals come from the per-species aggregate (one row per species), summed
    by a window without partitioning over that small result.
    """
    rows = _sightings(spark, base_dir).select("species_id", "rainfall").filter(has_temperature("rainfall"))
    counts = (rows.groupBy("species_id")
              .agg(F.count_if(F.col("rainfall") > 0).alias("n_rainy"),
                   F.count_if(F.col("rainfall") == 0).alias("n_dry")))
    everything = Window.partitionBy()
    rainy_total = F.sum("n_rainy").over(everything)
    dry_total = F.sum("n_dry").over(everything)
    lift = F.when((F.col("n_dry") > 0) & (rainy_total > 0) & (dry_total > 0),
                  (F.col("n_rainy") / rainy_total) / (F.col("n_dry") / dry_total))
    return counts.select("species_id", "n_rainy", "n_dry", lift.alias("rain_lift"))


RAIN_VS_DRY_SPECIES_SQL = f"""
WITH c AS (
  SELECT species_id, count_if(rainfall > 0) AS n_rainy, count_if(rainfall = 0) AS n_dry
  FROM sightings WHERE {has_temp('rainfall')} GROUP BY ALL
), t AS (SELECT sum(n_rainy) AS r, sum(n_dry) AS d FROM c)
SELECT species_id, n_rainy, n_dry,
       CASE WHEN n_dry > 0 AND r > 0 AND d > 0 THEN (n_rainy / r) / (n_dry / d) END AS rain_lift
FROM c, t
"""


def species_weather_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How warm and wet the days are on which each species is seen."""
    temp_ok = has_temperature("temp_f")
    rain_ok = has_temperature("rainfall")
    agg = (_sightings(spark, base_dir).select("species_id", "rainfall", "temp_f")
           .groupBy("species_id")
           .agg(F.count(F.lit(1)).alias("n"),
                F.count_if(temp_ok).alias("n_temp"),
                F.avg(F.when(temp_ok, F.col("temp_f"))).alias("mean_temp"),
                F.count_if(rain_ok).alias("n_rain"),
                F.avg(F.when(rain_ok, F.col("rainfall"))).alias("mean_rain"),
                F.count_if(rain_ok & (F.col("rainfall") > 0)).alias("_wet")))
    return agg.select("species_id", "n", "n_temp", "mean_temp", "n_rain", "mean_rain",
                      F.when(F.col("n_rain") > 0, F.col("_wet") / F.col("n_rain")).alias("rainy_share"))


SPECIES_WEATHER_PROFILE_SQL = f"""
SELECT species_id, count(*) AS n,
       count_if({has_temp('temp_f')}) AS n_temp,
       avg(CASE WHEN {has_temp('temp_f')} THEN temp_f END) AS mean_temp,
       count_if({has_temp('rainfall')}) AS n_rain,
       avg(CASE WHEN {has_temp('rainfall')} THEN rainfall END) AS mean_rain,
       CASE WHEN count_if({has_temp('rainfall')}) > 0
            THEN count_if({has_temp('rainfall')} AND rainfall > 0) / count_if({has_temp('rainfall')}) END
         AS rainy_share
FROM sightings GROUP BY ALL
"""


def species_co_occurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species pairs seen at the same spawn point on the same day, in visits."""
    return activity.species_co_occurrence(_sightings(spark, base_dir))


SPECIES_CO_OCCURRENCE_SQL = """
WITH v AS (SELECT DISTINCT spawnpoint_id, CAST(ts AS DATE) AS d, species_id FROM sightings)
SELECT a.species_id AS species_a, b.species_id AS species_b, count(*) AS n_visits
FROM v a JOIN v b ON a.spawnpoint_id = b.spawnpoint_id AND a.d = b.d AND a.species_id < b.species_id
GROUP BY ALL
"""


def spawnpoint_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per spawn point: rows, encounters, species, first and last time, active days."""
    sightings = _sightings(spark, base_dir)
    with sized_tasks(spark, sightings.count()):
        return saved(spark, activity.spawnpoint_activity(sightings), work_dir(spark, "spawnpoint_activity"))


SPAWNPOINT_ACTIVITY_SQL = """
SELECT spawnpoint_id, count(*) AS n_sightings, count(DISTINCT encounter_id) AS n_encounters,
       count(DISTINCT species_id) AS n_species, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS n_days
FROM sightings GROUP BY ALL
"""


def spawnpoint_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of activity per spawn point separated by quiet gaps of 30 minutes or more."""
    return activity.spawnpoint_sessions(_sightings(spark, base_dir))


SPAWNPOINT_SESSIONS_SQL = """
WITH o AS (
  SELECT spawnpoint_id, ts, species_id,
         lag(ts) OVER (PARTITION BY spawnpoint_id ORDER BY ts) AS prev FROM sightings
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY spawnpoint_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o
)
SELECT spawnpoint_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS n, count(DISTINCT species_id) AS n_species
FROM s GROUP BY spawnpoint_id, sid
"""


def approx_species_heavy_hitters(spark: SparkSession, base_dir: str,
                                 share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Species holding at least ``share`` of a day's rows.

    The per-(day, species) counts are the bounded summary: their size is
    limited by days times species, whatever the number of rows, and they are
    combined on the map side.  The day totals come from the same summary.
    """
    counts = (_sightings(spark, base_dir).select(F.to_date("ts").alias("obs_day"), "species_id")
              .groupBy("obs_day", "species_id").agg(F.count(F.lit(1)).alias("_n")))
    day_total = F.sum("_n").over(Window.partitionBy("obs_day"))
    return (counts.withColumn("_total", day_total)
            .filter(F.col("_n") >= F.lit(share) * F.col("_total"))
            .select("obs_day", "species_id", F.col("_n").cast("double").alias("n_approx")))


def approx_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily maximum temperature per species.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group,
    merged across partitions; accuracy 10,000 bounds the rank error to n/10,000.
    """
    rows = _sightings(spark, base_dir).select("species_id", "temp_f").filter(has_temperature())
    return (rows.groupBy("species_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("temp_f", [0.5, 0.9], 10000).alias("_q"))
            .select("species_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def stratified_species_sample(spark: SparkSession, base_dir: str, fraction: float = SAMPLE_FRACTION,
                              seed: int = 7) -> DataFrame:
    """One percent of each species' rows, at least one, drawn at random.

    Each species gets exactly max(1, round(fraction * n)) of its n rows; the
    sampler never ranks a whole species in one task (see ``operators.sampling``).
    """
    rows = _sightings(spark, base_dir).select(*SIGHTING_COLUMNS)
    return stratified_sample(rows, "species_id", fraction, seed)


def rarity_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the rarity list compares with rarity observed in the sightings.

    One row per rarity entry: its list position, name and resolved id, the listed
    count, the observed count and position (from ``species_frequency``) and the
    shift between the two positions.  Entries whose name resolves to no species
    (id -1) have no observation.
    """
    listed = species_ops.read_rarity(read_table(spark, base_dir, RARITY), read_table(spark, base_dir, SPECIES))
    seen = (species_ops.species_frequency(_sightings(spark, base_dir), read_table(spark, base_dir, SPECIES))
            .filter(F.col("species_id") != -1)
            .select("species_id", F.col("n").alias("seen_n"), F.col("pos").alias("seen_pos")))
    return (listed.join(seen, "species_id", "left")
            .select("rarity_pos", "name", "species_id", F.col("n").alias("listed_n"), "seen_n", "seen_pos",
                    (F.col("seen_pos") - F.col("rarity_pos")).cast("int").alias("pos_shift")))


RARITY_DRIFT_SQL = f"""
WITH r AS ({READ_RARITY_SQL}), f AS ({SPECIES_FREQUENCY_SQL})
SELECT r.rarity_pos, r.name, r.species_id, r.n AS listed_n, f.n AS seen_n, f.pos AS seen_pos,
       CAST(f.pos - r.rarity_pos AS INTEGER) AS pos_shift
FROM r LEFT JOIN f ON f.species_id = r.species_id AND r.species_id <> -1
"""
