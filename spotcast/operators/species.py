"""Species lookups: names, the rarity list, listed and rarest species, frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from spotcast.functions.species import UNKNOWN_ID, UNKNOWN_NAME
from spotcast.operators.joins import checked_broadcast


def species_lookup(species: DataFrame) -> DataFrame:
    """(species_id, name); the species table is a fixed lookup of a few hundred rows."""
    return species.select("species_id", "name")


def name_to_id(species: DataFrame) -> DataFrame:
    """One id per exact name; if a name were repeated the later (higher) id wins."""
    return species.groupBy("name").agg(F.max("species_id").alias("species_id"))


def read_rarity(rarity: DataFrame, species: DataFrame) -> DataFrame:
    """The rarity list in its own order with each name resolved to an id, -1 when unknown.

    Names match exactly: case and spaces count.
    """
    ids = checked_broadcast(name_to_id(species))
    return (rarity.select("rarity_pos", "name", "n")
            .join(ids, "name", "left")
            .select("rarity_pos", "name", "n",
                    F.coalesce(F.col("species_id"), F.lit(UNKNOWN_ID)).cast("int").alias("species_id")))


def listed_species_ids(rarity: DataFrame, species: DataFrame, min_count: int | None = None) -> DataFrame:
    """Ids of the species named on the rarity list; names matching no species list nothing.

    With ``min_count`` only entries counted at least that often are listed, which
    narrows the list to the frequent species.
    """
    if min_count is not None:
        rarity = rarity.filter(F.col("n") >= min_count)
    names = rarity.select("name").distinct()
    return species.select("species_id", "name").join(names, "name", "left_semi").select("species_id").distinct()


def rarest_ids(rarity: DataFrame, species: DataFrame, n: int) -> DataFrame:
    """Ids of the first ``n`` rarity entries by list position (never re-sorted by count)."""
    if n < 0:
        raise ValueError("n must not be negative")
    return (read_rarity(rarity, species)
            .filter((F.col("rarity_pos") <= n) & (F.col("species_id") != UNKNOWN_ID))
            .select("species_id").distinct())


def with_species_name(df: DataFrame, species: DataFrame) -> DataFrame:
    """Add ``name`` for ``species_id``, or the project's sentinel for unknown ids."""
    names = checked_broadcast(species_lookup(species).groupBy("species_id").agg(F.max("name").alias("name")))
    return (df.join(names, "species_id", "left")
            .withColumn("name", F.coalesce(F.col("name"), F.lit(UNKNOWN_NAME))))


def species_counts(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("species_id").agg(F.count(F.lit(1)).alias("n"))


def species_names(sightings: DataFrame, species: DataFrame) -> DataFrame:
    """Every species id seen in sightings, its name and number of rows."""
    return (with_species_name(species_counts(sightings.select("species_id")), species)
            .select("species_id", "name", F.col("n").alias("n_sightings")))


def species_frequency(sightings: DataFrame, species: DataFrame) -> DataFrame:
    """The rarity list rebuilt from sightings: rarest first, ties by species id.

    The ranking window runs over one row per species, after the aggregate.
    """
    counts = with_species_name(species_counts(sightings.select("species_id")), species)
    order = Window.orderBy(F.col("n").asc(), F.col("species_id").asc())
    return counts.select(F.row_number().over(order).cast("int").alias("pos"), "species_id", "name", "n")
