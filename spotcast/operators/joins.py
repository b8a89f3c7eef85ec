"""Join helpers that keep broadcasts bounded and spread hot keys over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest lookup (in rows) that is shipped to every executor.
MAX_BROADCAST_ROWS = 200_000
# Rows of one key that a single join task should receive at most.
ROWS_PER_SPLIT = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; a larger side is left to a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is dealt out by key, never collected and sent to every task.

    For sides that grow with the data: Spark judges them by their compressed files, which can
    be a small part of what the driver would have to hold.
    """
    return df.hint("merge")


def salted_join(rows: DataFrame, lookup: DataFrame, on: list[str], key_counts: DataFrame,
                     count_col: str = "n_sightings", rows_per_split: int = ROWS_PER_SPLIT,
                     seed: int = 17, how: str = "left") -> DataFrame:
    """Join ``rows`` to ``lookup`` (one row per key) with hot keys split.

    ``key_counts`` gives the number of ``rows`` per key.  A key with more than
    ``rows_per_split`` rows is hot: its rows get a random salt in
    ``[0, splits)`` and its lookup row is repeated once per salt, so the key's
    rows spread over ``splits`` tasks.  Hot keys number at most
    total_rows / rows_per_split; their list is broadcast after a size check.
    """
    hot = (key_counts.filter(F.col(count_col) > rows_per_split)
           .select(*on, F.ceil(F.col(count_col) / F.lit(rows_per_split)).cast("int").alias("_splits")))
    if hot.limit(1).count() == 0:
        return rows.join(shuffled(lookup), on, how)
    hot = checked_broadcast(hot)
    salted_rows = (rows.join(hot, on, "left")
                   .withColumn("_salt", F.when(F.col("_splits").isNull(), F.lit(0))
                               .otherwise(F.floor(F.rand(seed) * F.col("_splits")).cast("int")))
                   .drop("_splits"))
    salted_lookup = (lookup.join(hot, on, "left")
                     .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)))
                     .drop("_splits"))
    return salted_rows.join(shuffled(salted_lookup), [*on, "_salt"], how).drop("_salt")


def many_to_one_join(many: DataFrame, one: DataFrame, on: list[str], how: str = "left",
                     rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Join ``many`` (several rows per key) to ``one`` (at most one row per key).

    Keys holding more than ``rows_per_split`` rows of ``many`` are split over several tasks.
    """
    counts = many.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    return salted_join(many, one, on, counts, "_rows", rows_per_split, how=how)
