"""Exact copies of texts, found through an extendible-hash index on shared files.

A directory maps the leading bits of a text's 64-bit key to a bucket, so a bucket is a
range of keys. The directory doubles until no bucket holds more than ``bucket_bytes`` of
text, and buckets that are not overfull keep their depth. The owner of a bucket compares
the texts of its keys byte for byte and chains those that merely share a key. Its
entries, one for each different text, are the index: the key, the document that stays and the
number of copies. Keys that only one document has need no comparison and no entry.

A key with more text than a bucket may hold gets several pages, each with an owner of its
own; the few entries that these find are compared once more.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from spotcast.operators.joins import checked_broadcast
from spotcast.session import work_dir
from spotcast.sources.tables import read_table

BUCKET_BYTES = 64 << 20
_CHAIN = "key bigint, text string, group_size bigint, keep_id bigint, pages int, bucket int"
_ENTRY = "key bigint, text_sha256 string, group_size bigint, keep_id bigint, bucket int"


def directory(slot_sizes: dict[int, int], depth: int, bucket_size: int) -> list[tuple[int, int]]:
    """Bucket of every slot, for key prefixes of ``depth`` bits with the given sizes.

    Splits the one bucket that holds everything until none is overfull or the
    prefix is used up.  A bucket is named by its first slot.
    """
    open_buckets, slots = [(0, 1 << depth)], []
    while open_buckets:
        first, width = open_buckets.pop()
        held = sum(slot_sizes.get(s, 0) for s in range(first, first + width))
        if held > bucket_size and width > 1:
            open_buckets += [(first, width // 2), (first + width // 2, width // 2)]
        else:
            slots += [(s, first) for s in range(first, first + width)]
    return sorted(slots)


def _prefix(key: str, depth: int):
    return F.shiftrightunsigned(key, 64 - depth).cast("int") if depth else F.lit(0)


def key_buckets(keys: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``keys`` (``key``, ``bytes``) with their ``bucket`` and the number of ``pages`` that a large key needs."""
    pages = F.ceil(F.col("bytes") / bucket_bytes).cast("int")
    keys = keys.withColumn("pages", F.greatest(F.lit(1), pages))
    small = keys.filter("pages = 1")
    total, depth = small.agg(F.sum("bytes")).first()[0] or 0, 0
    while True:
        sizes = {r[0]: r[1] for r in small.groupBy(_prefix("key", depth).alias("slot")).agg(F.sum("bytes")).collect()}
        # Keys are spread evenly, so a slot stays overfull only while the directory is too small.
        if max(sizes.values(), default=0) <= bucket_bytes or 1 << depth > 8 * total / bucket_bytes:
            break
        depth = max(depth + 1, (total // bucket_bytes).bit_length())
    slots = keys.sparkSession.createDataFrame(directory(sizes, depth, bucket_bytes), "slot int, bucket int")
    return keys.withColumn("slot", _prefix("key", depth)).join(checked_broadcast(slots), "slot").select("key", "bucket", "pages")


def _compared(table: pa.Table) -> pa.Table:
    """The different texts of one page of a bucket, each with its copies counted and the document that stays."""
    chains = table.group_by(["key", "text", "pages", "bucket"]).aggregate([("n", "sum"), ("doc_id", "max")])
    return pa.table({"key": chains["key"], "text": chains["text"], "group_size": chains["n_sum"], "keep_id": chains["doc_id_max"],
                     "pages": chains["pages"], "bucket": pc.cast(chains["bucket"], pa.int32())})


def copy_groups(docs: DataFrame, key=None, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Which document stays for every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when all their bytes are; null counts as empty.  Of equal texts
    the one with the largest ``doc_id`` stays.  Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``, one row per row given; rows that
    repeat both ``doc_id`` and text each count in ``group_size`` and are marked alike.
    Other columns are ignored.  ``key`` replaces the hash of a text, a function from
    a text column to a bigint column.
    """
    spark, key = docs.sparkSession, key or F.xxhash64
    work = work_dir(spark, "exact_copies")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.withColumn("key", key(F.col("text")))
    (keyed.select("doc_id", "key", F.octet_length("text").alias("bytes"), F.sha2("text", 256).alias("text_sha256"))
     .write.parquet(f"{work}/documents"))
    hashed = spark.read.parquet(f"{work}/documents")

    shared = (hashed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes")).filter("n > 1")
              .select("key", "bytes"))
    key_buckets(shared, bucket_bytes).write.parquet(f"{work}/directory")
    placed = keyed.join(checked_broadcast(spark.read.parquet(f"{work}/directory")), "key")
    chains = (placed.withColumns({"page": F.pmod(F.xxhash64("doc_id"), "pages"), "n": F.lit(1).cast("bigint")})
              .groupBy("bucket", "page", F.when(F.col("pages") > 1, F.col("key")).alias("large")).applyInArrow(_compared, _CHAIN))
    # Entries of one text from several pages become one.
    entry = [F.sum("group_size").alias("group_size"), F.max("keep_id").alias("keep_id")]
    chains.write.parquet(f"{work}/chains")
    chains = spark.read.schema(_CHAIN).parquet(f"{work}/chains")
    whole = chains.filter("pages > 1").groupBy("key", "text", "bucket").agg(*entry)
    columns = ["key", F.sha2("text", 256).alias("text_sha256"), "group_size", "keep_id", "bucket"]
    chains.filter("pages = 1").select(*columns).unionByName(whole.select(*columns)).write.partitionBy("bucket").parquet(f"{work}/index")

    # The schema is given because an index of no documents has no files.
    index = spark.read.schema(_ENTRY).parquet(f"{work}/index").filter("group_size > 1").drop("bucket")
    return (hashed.join(index, ["key", "text_sha256"], "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                    (F.col("doc_id") == F.coalesce("keep_id", "doc_id")).alias("kept"), "text_sha256"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of equal texts in the whole documents table."""
    return copy_groups(read_table(spark, base_dir, "documents"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
