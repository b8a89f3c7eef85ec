"""Activity operators over time: spawn point summaries, sessions and daily profiles.

Busy spawn points can hold a large share of all rows, so nothing here sorts a
spawn point's raw rows in one task.  Rows are first reduced to one row per
(spawn point, second), which bounds a spawn point's rows by the length of the
observed period rather than by the data volume, and only then ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SESSION_GAP_MINUTES = 30


def spawnpoint_activity(sightings: DataFrame) -> DataFrame:
    """Per spawn point: rows, encounters, species, first and last time, active days."""
    return (sightings.select("spawnpoint_id", "encounter_id", "species_id", "ts")
            .groupBy("spawnpoint_id")
            .agg(F.count(F.lit(1)).alias("n_sightings"),
                 F.count_distinct("encounter_id").alias("n_encounters"),
                 F.count_distinct("species_id").alias("n_species"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.count_distinct(F.to_date("ts")).alias("n_days")))


def per_second_activity(sightings: DataFrame) -> DataFrame:
    """Rows and species per (spawn point, second): the reduced input of sessionization.

    Partial results (for example from successive stream batches) combine with
    :func:`merge_per_second`.
    """
    return (sightings.select("spawnpoint_id", "ts", "species_id")
            .groupBy("spawnpoint_id", "ts")
            .agg(F.count(F.lit(1)).alias("_n"), F.collect_set("species_id").alias("_species")))


def merge_per_second(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("spawnpoint_id", "ts")
            .agg(F.sum("_n").alias("_n"), F.array_distinct(F.flatten(F.collect_list("_species"))).alias("_species")))


def _joined_by_gap(rows: DataFrame, by: list[str], gap: Column) -> DataFrame:
    """Rows of ``first``, ``last``, ``n`` and ``species`` joined within ``by`` while less than ``gap`` lies between them."""
    order = Window.partitionBy(*by).orderBy("first")
    prev = F.lag("last").over(order)
    starts = rows.withColumn("_start", F.when(prev.isNull() | (F.col("first") >= prev + gap), F.lit(1)).otherwise(F.lit(0)))
    numbered = starts.withColumn("_session", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(*by, "_session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
                 F.array_distinct(F.flatten(F.collect_list("species"))).alias("species")).drop("_session"))


def daily_bursts(per_second: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """The sessions of each spawn point within each day: at most a few dozen rows, however busy it is."""
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    seconds = per_second.select("spawnpoint_id", F.to_date("ts").alias("_day"), F.col("ts").alias("first"), F.col("ts").alias("last"),
                                F.col("_n").alias("n"), F.col("_species").alias("species"))
    return _joined_by_gap(seconds, ["spawnpoint_id", "_day"], gap)


def sessions_from_seconds(per_second: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions from per-second activity: a new session starts after a gap of ``gap_minutes`` or more.

    Each day is cut into bursts by itself, and only the bursts of a spawn point are put in order over all days.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    return _joined_by_gap(daily_bursts(per_second, gap_minutes), ["spawnpoint_id"], gap).select(
        "spawnpoint_id", F.col("first").alias("session_start"), (F.col("last") + gap).alias("session_end"),
        F.col("n").cast("bigint").alias("n"), F.size("species").cast("bigint").alias("n_species"))


def spawnpoint_sessions(sightings: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Bursts of activity per spawn point separated by quiet gaps of ``gap_minutes`` or more.

    A row starts a new session when it comes ``gap_minutes`` or more after the
    previous row of its spawn point; equal times share a session.  The session
    end is the last time plus the gap.
    """
    return sessions_from_seconds(per_second_activity(sightings), gap_minutes)


def daily_species_counts(sightings: DataFrame) -> DataFrame:
    return (sightings.select(F.to_date("ts").alias("obs_day"), "species_id", "encounter_id")
            .groupBy("obs_day", "species_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("encounter_id").alias("n_encounters")))


def hourly_profile(sightings: DataFrame) -> DataFrame:
    return (sightings.select(F.hour("ts").alias("hour"), "species_id")
            .groupBy("hour", "species_id").agg(F.count(F.lit(1)).alias("n")))


def species_co_occurrence(sightings: DataFrame) -> DataFrame:
    """Species pairs seen at the same spawn point on the same day, counted in visits.

    A visit's species set is bounded by the number of species, and visits with
    the same set are counted together before any pair is formed, so pairs are
    generated once per distinct set rather than once per visit.
    """
    visits = (sightings.select("spawnpoint_id", F.to_date("ts").alias("obs_day"), "species_id")
              .distinct()
              .groupBy("spawnpoint_id", "obs_day")
              .agg(F.array_sort(F.collect_list("species_id")).alias("_set")))
    sets = visits.filter(F.size("_set") >= 2).groupBy("_set").agg(F.count(F.lit(1)).alias("_visits"))
    pairs = sets.select(
        "_visits",
        F.explode(F.expr(
            "flatten(transform(sequence(0, size(_set) - 2), i -> "
            "transform(slice(_set, i + 2, size(_set)), b -> named_struct('a', _set[i], 'b', b))))"
        )).alias("_p"))
    return (pairs.groupBy(F.col("_p.a").alias("species_a"), F.col("_p.b").alias("species_b"))
            .agg(F.sum("_visits").alias("n_visits")))
