"""Subtotals on several levels in one pass, and daily summaries that add up to any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from spotcast.functions.geo import is_finite
from spotcast.operators.grid import with_cell

# Cells along each side of a region.
REGION_CELLS = 100
# Sketches keep 2 ** 12 registers, which puts an estimate within 1.6 % as a rule.
SKETCH_BITS = 12
PLACES = {"world": [], "region": ["region_x", "region_y"], "cell": ["region_x", "region_y", "x", "y"]}


def count_encounters(rows: DataFrame) -> DataFrame:
    """Rows (``_n``) and encounters per cell, day and species.

    ``_alone`` counts the encounters that lie in one group only. Each of the others has a
    row of its own in every group, with its ``encounter_id``, which is null elsewhere.
    """
    group = ["x", "y", "obs_day", "species_id"]
    spans = rows.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("_n"), *[
        f(c).alias(f"_{name}_{c}") for c in group for name, f in (("least", F.min), ("most", F.max), ("known", F.count))])
    one_group = F.lit(True)
    for c in group:
        known = F.col(f"_known_{c}")
        one_group &= (known == 0) | ((known == F.col("_n")) & (F.col(f"_least_{c}") == F.col(f"_most_{c}")))
    alone = (spans.filter(one_group).groupBy(*[F.col(f"_least_{c}").alias(c) for c in group])
             .agg(F.sum("_n").alias("_n"), F.count("encounter_id").alias("_alone")))
    several = spans.filter(~one_group).select(F.col("encounter_id").alias("_several"))
    apart = (rows.join(several, F.col("encounter_id").eqNullSafe(F.col("_several")), "left_semi")
             .groupBy(*group, "encounter_id").agg(F.count(F.lit(1)).alias("_n")).withColumn("_alone", F.lit(0).cast("bigint")))
    return alone.unionByName(apart, allowMissingColumns=True)


def sighting_subtotals(sightings: DataFrame) -> DataFrame:
    """Sightings and distinct encounters by region, cell, day and species, with all subtotals.

    ``place`` ('world', 'region' or 'cell'), ``by_day`` and ``by_species`` tell which of the
    12 groupings a row belongs to; columns it does not group by are null. Sightings without a
    cell form groups with null region and cell. Only encounters that lie in several of the
    finest groups are told apart in every grouping; the others are numbers from the start.
    """
    placed = is_finite(F.col("lat")) & is_finite(F.col("lng"))
    rows = sightings.select("lat", "lng", "ts", "species_id", "encounter_id")
    cells = with_cell(rows).unionByName(rows.filter(~placed), allowMissingColumns=True)
    finest = ["region_x", "region_y", "x", "y", "obs_day", "species_id"]
    counted = count_encounters(cells.withColumn("obs_day", F.to_date("ts"))).withColumns(
        {"region_x": F.floor(F.col("x") / REGION_CELLS).cast("int"), "region_y": F.floor(F.col("y") / REGION_CELLS).cast("int")})
    sets = [[*place, *day, *species] for place in PLACES.values() for day in ([], ["obs_day"]) for species in ([], ["species_id"])]
    place = F.when(F.grouping("x") == 0, "cell").when(F.grouping("region_x") == 0, "region").otherwise("world")
    return (counted.groupingSets([[F.col(c) for c in s] for s in sets], *finest)
            .agg(place.alias("place"), (F.grouping("obs_day") == 0).alias("by_day"), (F.grouping("species_id") == 0).alias("by_species"),
                 F.sum("_n").alias("n"), (F.sum("_alone") + F.count_distinct("encounter_id")).alias("n_encounters"))
            .select("place", "by_day", "by_species", *finest, "n", "n_encounters"))


def daily_spawnpoints(sightings: DataFrame) -> DataFrame:
    """One summary per cell and day of the spawn points seen there: ``x``, ``y``, ``obs_day``, ``spawnpoints``."""
    rows = with_cell(sightings.select("lat", "lng", "ts", "spawnpoint_id")).filter("x IS NOT NULL")
    return (rows.groupBy("x", "y", F.to_date("ts").alias("obs_day"))
            .agg(F.hll_sketch_agg("spawnpoint_id", SKETCH_BITS).alias("spawnpoints")))


def active_in_period(summaries: DataFrame, first_day, last_day) -> DataFrame:
    """Estimated distinct spawn points per cell from ``first_day`` to ``last_day``, from the summaries alone."""
    return (summaries.filter(F.col("obs_day").between(F.lit(first_day), F.lit(last_day))).groupBy("x", "y")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("spawnpoints")).cast("double").alias("n_spawnpoints_approx")))


def active_lately(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For every summary, the distinct spawn points of its cell over the ``days`` days that end with it."""
    lately = Window.partitionBy("x", "y").orderBy(F.unix_date("obs_day")).rangeBetween(1 - days, 0)
    return summaries.select(
        "x", "y", "obs_day", F.count(F.lit(1)).over(lately).cast("int").alias("n_days"),
        F.hll_sketch_estimate(F.hll_union_agg("spawnpoints").over(lately)).cast("double").alias("n_spawnpoints_approx"))
