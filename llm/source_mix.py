"""Mixing document sources to target weights with a low-discrepancy schedule.

Every source is a shuffled stream of words, cut into blocks of equally many words.
A schedule of slots says which source gives the next block.  Each slot is a point of
the golden-ratio sequence, mapped to a source through the cumulative shares, so every
stretch of the schedule has nearly the target proportions.  The n-th slot of a source takes its n-th block; a source that is used up starts again.

The schedule has about ``slots`` entries whatever the size of the corpus; blocks
grow instead.  Small sources have smaller blocks, so that each has at least
``MIN_SLOTS`` slots and reaches its target too.  The schedule is the only part that
is made on the driver, beside one row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spotcast.operators.joins import checked_broadcast
from spotcast.session import work_dir
from spotcast.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_REPEATS = 2
SLOTS = 1 << 16
# Slots of a source with a small share, as far as it has words for them.
MIN_SLOTS = 256
DOCUMENTS_PER_CHUNK = 10_000
WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN = (5 ** 0.5 - 1) / 2


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, max_repeats: float) -> np.ndarray:
    """Share ``total`` by weight; what a source cannot give is reshared among the others."""
    limits = sizes * float(max_repeats)
    out, free = np.zeros(len(sizes)), limits > 0
    left = min(total, limits.sum())
    while free.any():
        share = np.where(free, weights, 0) * (left / weights[free].sum())
        over = free & (share >= limits)
        if not over.any():
            return np.where(free, share, out)
        out[over] = limits[over]
        left -= limits[over].sum()
        free &= ~over
    return out


def slot_counts(sizes: np.ndarray, goals: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in a block, blocks and slots of every source, so that its slots hold its goal to half a block."""
    wanted = np.maximum(goals / max(goals.sum(), 1) * slots, MIN_SLOTS)
    words = np.maximum(1, goals // wanted).astype(np.int64)
    blocks = -(-sizes // words).astype(np.int64)
    # The last block of a source may be short, so whole passes are counted apart.
    passes = np.floor(goals / np.maximum(sizes, 1) + 1e-9)
    rest = np.maximum(0, goals - passes * sizes)
    return words, blocks, (passes * blocks + np.minimum(blocks, np.round(rest / words))).astype(np.int64)


def schedule(shares: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Source and rank within its source of every slot, ``slots`` in all.

    The multiples of the golden ratio, taken modulo 1, are spread evenly over any
    stretch of them. Each is mapped through the cumulative shares to a source. Drawing
    goes on until every source has its slots; one that has them all is passed over.
    """
    ends = np.round(np.cumsum(shares) / max(shares.sum(), 1e-300) * slots).astype(np.int64)
    counts = np.diff(ends, prepend=0)
    drawn = total = int(counts.sum())
    while True:
        points = np.arange(1, drawn + 1) * _GOLDEN % 1.0
        source = np.searchsorted(ends, points * total, side="right")
        by_source = np.argsort(source, kind="stable")
        found = np.bincount(source, minlength=len(counts))
        rank = np.empty(drawn, np.int64)
        rank[by_source] = np.arange(drawn) - np.repeat(np.cumsum(found) - found, found)
        if (found >= counts).all():
            kept = rank < counts[source]
            return source[kept], rank[kept]
        drawn += drawn // 8 + 8


def _placed(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with words, each with its first word's position in its source's shuffled stream.

    Positions are sums within small chunks plus the chunk's own position, so a
    source of any size is spread over many tasks.
    """
    chunks = max(1, sized.count() // DOCUMENTS_PER_CHUNK)
    rows = (sized.filter("size > 0").join(checked_broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("shuffled", F.xxhash64("doc_id", F.lit("mix")))
            .withColumn("chunk", F.pmod(F.xxhash64("shuffled"), F.lit(chunks))))
    sums = rows.groupBy("source_no", "chunk").agg(F.sum("size").alias("chunk_size"))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "chunk", F.coalesce(F.sum("chunk_size").over(before), F.lit(0)).alias("base"))
    inside = (Window.partitionBy("source_no", "chunk").orderBy("shuffled", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("offset", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(sums, ["source_no", "chunk"])
            .withColumn("start", F.col("base") + F.col("offset"))
            .select("doc_id", "source_no", "source_size", "target", "block_words", "size", "start"))


class Mix:
    """A mix of ``docs`` (``doc_id``, ``text``, ``source``) whose sizes count words.

    Sources in code point order, null last, get ``weights`` in turn and together
    ``share`` times all words; no word is taken more than ``max_repeats`` times.
    ``schedule`` has one row per slot: ``slot``, ``source_no``, ``block`` and ``round``.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = MIX_SHARE,
                 max_repeats: int = MAX_REPEATS, slots: int = SLOTS) -> None:
        spark = docs.sparkSession
        work = work_dir(spark, "source_mix")
        (docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                     .cast("bigint").alias("size")).write.parquet(f"{work}/sizes"))
        self.sized = spark.read.parquet(f"{work}/sizes")
        found = self.sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
        found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
        sizes = np.array([r["size"] for r in found], float)
        goals = targets(sizes, np.resize(np.array(weights, float), len(sizes)), share * sizes.sum(), max_repeats)
        words, blocks, used = slot_counts(sizes, goals, slots)
        # The largest block of any source.
        self.block_words = int(words.max(initial=1))
        source, rank = schedule(used, int(used.sum()))
        self.schedule = spark.createDataFrame(pa.table({
            "slot": np.arange(len(source)), "source_no": source, "block": rank % blocks[source],
            "round": rank // blocks[source]}))
        self.sources = spark.createDataFrame(
            [(r["source"], i, r["size"], float(g), int(w)) for i, (r, g, w) in enumerate(zip(found, goals, words))],
            "name string, source_no bigint, source_size bigint, target double, block_words bigint")
        _placed(self.sized, self.sources).write.parquet(f"{work}/placed")
        self.placed = spark.read.parquet(f"{work}/placed")

    def pieces(self) -> DataFrame:
        """The part of every document that falls into each block: ``skip`` words, then ``words``."""
        size = F.col("block_words")
        end = F.col("start") + F.col("size")
        return (self.placed.withColumn("block", F.explode(F.sequence(
                    F.expr("start div block_words"), F.expr("(start + size - 1) div block_words"))))
                .withColumn("skip", F.greatest(F.lit(0), F.col("block") * size - F.col("start")))
                .withColumn("words", F.least(end, (F.col("block") + 1) * size) - F.col("start") - F.col("skip")))

    def sequence(self) -> DataFrame:
        """The mixed corpus: which words of which documents every slot takes."""
        return (self.pieces().join(self.schedule, ["source_no", "block"])
                .select("slot", "source_no", "block", "round", "doc_id", "skip", "words"))

    def taken(self) -> DataFrame:
        """Words taken of every document, repeats counted; documents without words have 0."""
        uses = self.schedule.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("uses"))
        counted = (self.pieces().join(uses, ["source_no", "block"], "left")
                   .groupBy("source_no", "start", "doc_id", "size", "source_size", "target")
                   .agg(F.sum(F.col("words") * F.coalesce("uses", F.lit(0))).alias("taken")))
        empty = (self.sized.filter("size = 0")
                 .join(checked_broadcast(self.sources), F.col("source").eqNullSafe(F.col("name")))
                 .withColumn("taken", F.lit(0).cast("bigint")))
        columns = ["doc_id", "size", "source_size", "target", "taken"]
        return counted.select(*columns).unionByName(empty.select(*columns))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once or repeatedly.

    A document comes as often as the block that holds its first word.  Documents
    without words add nothing to a mix and are left out.  Rows that repeat a
    ``doc_id`` count as one document.
    """
    mix = Mix(docs, **options)
    first = (mix.placed.withColumn("block", F.expr("start div block_words"))
             .join(mix.schedule, ["source_no", "block"]).groupBy("source_no", "start", "doc_id").count()
             .groupBy("doc_id").agg(F.max("count").alias("_uses")))
    return (docs.dropDuplicates(["doc_id"]).join(first, "doc_id")
            .withColumn("_use", F.explode(F.sequence(F.lit(1), F.col("_uses").cast("int"))))
            .select(*docs.columns))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document of the whole documents table."""
    return Mix(read_table(spark, base_dir, "documents")).taken()
