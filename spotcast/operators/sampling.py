"""Stratified random sampling with an exact quota per stratum.

Each stratum of n rows gets m = max(1, round(fraction * n)) rows, chosen uniformly
at random.  Choosing "the m rows with the smallest random draw" naively sorts a
whole stratum in one task, which a stratum holding a third of the data cannot
afford.  Instead every row draws u in [0, 1); a stratum is cut into B buckets by
u (B grows with the stratum so a bucket stays near ``rows_per_bucket`` rows),
the quota is apportioned over the buckets by their counts (largest remainders
get the leftover rows), and within a bucket only rows whose draw lies below a
threshold that leaves a safe margin over the bucket's quota are ranked.  A
bucket whose margin falls short is ranked over all its rows, so the quota is
always met exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from spotcast.operators.joins import checked_broadcast

ROWS_PER_BUCKET = 1_000_000
MARGIN = 10.0


def stratified_sample(rows: DataFrame, stratum: str, fraction: float, seed: int,
                      rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    columns = rows.columns
    targets = (rows.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_m", F.greatest(F.lit(1), F.round(F.col("_n") * fraction)).cast("long"))
               .withColumn("_b", F.ceil(F.col("_n") / F.lit(rows_per_bucket)).cast("long")))
    targets = checked_broadcast(targets)
    tagged = (rows.withColumn("_u", F.rand(seed)).join(targets, stratum)
              .withColumn("_bucket", F.least(F.floor(F.col("_u") * F.col("_b")), F.col("_b") - 1)))
    counts = (tagged.groupBy(stratum, "_bucket")
              .agg(F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n"), F.first("_m").alias("_m"),
                   F.first("_b").alias("_b")))
    share = F.col("_m") * F.col("_c") / F.col("_n")
    by_remainder = Window.partitionBy(stratum).orderBy(F.col("_frac").desc(), F.col("_bucket"))
    quotas = (counts.withColumn("_k0", F.floor(share)).withColumn("_frac", share - F.col("_k0"))
              .withColumn("_left", F.col("_m") - F.sum("_k0").over(Window.partitionBy(stratum)))
              .withColumn("_k", F.col("_k0") + F.when(F.row_number().over(by_remainder) <= F.col("_left"), 1)
                          .otherwise(0))
              .filter(F.col("_k") > 0))
    width = F.lit(1.0) / F.col("_b")
    margin = (F.col("_k") + F.lit(MARGIN) * F.sqrt(F.col("_k")) + F.lit(MARGIN)) / F.col("_c")
    quotas = quotas.select(stratum, "_bucket", "_k",
                           (F.col("_bucket") * width + width * F.least(F.lit(1.0), margin)).alias("_t"))
    quotas = checked_broadcast(quotas)
    thin = tagged.join(quotas, [stratum, "_bucket"]).filter(F.col("_u") < F.col("_t"))
    short = (thin.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("_got"), F.first("_k").alias("_k"))
             .filter(F.col("_got") < F.col("_k")).select(stratum, "_bucket", F.lit(True).alias("_short")))
    if short.limit(1).count() > 0:
        quotas = (quotas.join(short, [stratum, "_bucket"], "left")
                  .withColumn("_t", F.when(F.col("_short"), F.lit(2.0)).otherwise(F.col("_t"))).drop("_short"))
        thin = tagged.join(checked_broadcast(quotas), [stratum, "_bucket"]).filter(F.col("_u") < F.col("_t"))
    rank = F.row_number().over(Window.partitionBy(stratum, "_bucket").orderBy("_u"))
    return thin.withColumn("_r", rank).filter(F.col("_r") <= F.col("_k")).select(*columns)
