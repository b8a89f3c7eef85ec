"""Bounded samples of labelled documents for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(labels: DataFrame, label: str, per_value: int) -> DataFrame:
    """At most ``per_value`` ids for every value of ``label``, the same ones each time.

    ``labels`` holds ``doc_id`` and ``label``, which has few distinct values.  Ids
    are chosen by hash, so the sample is spread over the whole table.
    """
    spark = labels.sparkSession
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    rows = []
    for (value,) in known.select(label).distinct().orderBy(label).collect():
        rows += known.filter(F.col(label) == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value).collect()
    return F.broadcast(spark.createDataFrame(rows, known.schema).dropDuplicates(["doc_id"]))


def remainder(divisor: int):
    """The remainder that puts a document into a fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor
