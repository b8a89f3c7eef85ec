"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Point neighbours at the least node around them.

    The large step moves every larger neighbour of a node, the small step the
    node itself and its smaller neighbours; both keep components unchanged.
    """
    if small:
        sides = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        sides = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = sides.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    moved = sides.join(least, "u")
    if small:
        out = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        out = moved.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.filter("a != b").distinct()


def connected_components(spark: SparkSession, edges: DataFrame, work: str) -> DataFrame:
    """The least node reachable from every node of ``edges`` (columns ``a`` and ``b``, bigint).

    Returns ``node`` and ``root`` for every node that has a neighbour other than
    itself; an empty edge list gives no rows.  Alternates the two star steps until
    the edges no longer change.  Every round is written below ``work`` and read
    back, so a lost executor costs one round at most.
    """
    def written(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{work}/{name}")
        saved = spark.read.schema("a bigint, b bigint").parquet(f"{work}/{name}")
        return saved, tuple(saved.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    current, state = written(edges.select("a", "b").filter("a != b").distinct(), "edges")
    previous, round_no = None, 0
    while state != previous and state[0]:
        round_no += 1
        previous = state
        current, state = written(_stars(_stars(current, small=False), small=True), f"round_{round_no}")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
