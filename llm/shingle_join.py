"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.8.  The join never looks at pairs that share nothing
rare, and finds every link between different sets:

1. Documents with equal shingle sets form a class; later steps see classes only.
2. Inverted lists: every shingle is sent to the part of the hash space that owns
   it, packed into large binary rows.  The owner finds in how many classes the
   shingle occurs and drops the shingles of a single class.
3. Back at its class, a class with too few shared shingles cannot have a partner.
   The others order their shingles from rare to common; two similar sets must
   share one of the first ``n - ceil(0.8 n) + 1``.  The least class on such a
   shingle's list names the group in which both sides meet, so copies of one
   original meet in very few groups.
4. Each group solves a T-occurrence problem per member: the shortest inverted
   lists are heap-merged, the long ones are probed by binary search (DivideSkip).
   For components, members already connected are not compared again;
   ``similar_sets`` returns every link.
5. The links' connected components give each document its component.

A shingle of very many sets has no owner, as its list would not fit in a task: a
sample of the texts tells which these are, and each set keeps its own.

Groups above ``group_limit`` members are searched in blocks; then the members
outside the group's main component are searched against all other blocks, in
portions that are no larger than a block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import merge
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from llm.components import connected_components
from llm.text_arrays import BATCH_BYTES, distinct_per_text, mix, shingle_hashes, small_batches, word_hashes
from spotcast.session import work_dir
from spotcast.sources.tables import read_table

WORDS_PER_SHINGLE = 5
SIMILARITY_PERCENT = 80
# Shingles that one task sorts at a time.
SHINGLES_PER_PART = 1_000_000
# Members that one task searches at a time.
GROUP_LIMIT = 5_000
# Sets on the inverted list of one shingle that a task holds; more in a very large corpus, so that at most
# COMMON_SHINGLES have longer lists.
COMMON_SETS, COMMON_SHINGLES = 1_000_000, 1_000_000
# Sampled sets in which a shingle of COMMON_SETS sets is expected; half of them make it common.
SAMPLE_HITS = 200


_SHARED = "part bigint, sets binary, sizes binary, counts binary, shingles binary, spread binary, leaders binary"


def _needed(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` must share with any partner."""
    return -(-size * percent // 100)


def _set_ids(hashes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """A 64-bit identity for every shingle set; 0 for the empty set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(0x5DEECE66D)))])
    sizes = np.diff(limits).astype(np.uint64)
    ids = mix(sums[limits[1:]] - sums[limits[:-1]] + mix(sizes))
    return np.where(sizes > 0, ids | np.uint64(1), np.uint64(0)).view(np.int64)


def _sets(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_text(*shingle_hashes(*word_hashes(text), width))


def shingle_sets(docs: DataFrame, width: int = WORDS_PER_SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id``, which equal sets share, per document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, limits = _sets(batch["text"], width)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(limits)), pa.array(_set_ids(hashes, limits))],
                names=["doc_id", "n_shingles", "set_id"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id bigint, n_shingles bigint, set_id bigint")


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal values."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return starts, np.diff(np.append(starts, len(values)))


def _part(values: np.ndarray, bits: int) -> np.ndarray:
    return (values.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)


def _packed(part: np.ndarray, sets: np.ndarray, sizes: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """One row per part, with the values of all its sets packed into binary columns.

    Rows come sorted by part and set; each set is stored once per part, with its
    number of values.
    """
    starts, lengths = _runs(part)
    first = np.concatenate([[True], (part[1:] != part[:-1]) | (sets[1:] != sets[:-1])])
    firsts = np.flatnonzero(first)
    counts = np.diff(np.append(firsts, len(part))).astype(np.uint32)
    cut = np.append(np.searchsorted(firsts, starts), len(firsts))
    pack = lambda column, at: pa.array([column[x:y].tobytes() for x, y in zip(at[:-1], at[1:])], pa.binary())
    ends = np.append(starts, len(part))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[starts]), pack(sets[firsts], cut), pack(sizes[firsts].astype(np.uint32), cut), pack(counts, cut),
         *(pack(v, ends) for v in values.values())],
        names=["part", "sets", "sizes", "counts", *values])


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(v.as_buffer(), kind) for v in column)])


def _by_set(table: pa.Table, *names: tuple[str, type]) -> tuple[np.ndarray, ...]:
    """Set, size and the named values of every packed entry, ordered by set."""
    sets, sizes, counts = (_unpacked(table[c], k) for c, k in
                           (("sets", np.int64), ("sizes", np.uint32), ("counts", np.uint32)))
    counts = counts.astype(np.int64)
    starts = np.cumsum(counts) - counts
    order = np.argsort(sets, kind="stable")
    counts = counts[order]
    at = np.arange(counts.sum()) + np.repeat(starts[order] - (np.cumsum(counts) - counts), counts)
    return (np.repeat(sets[order], counts), np.repeat(sizes[order], counts),
            *(_unpacked(table[c], k)[at] for c, k in names))


def common_shingles(docs: DataFrame, sets: int, shingles: int, width: int, common_sets: int = COMMON_SETS) -> np.ndarray:
    """Shingles that come in about ``common_sets`` different texts or more, sorted.

    ``sets`` and ``shingles`` are the numbers of texts and of their shingles.  A shingle
    of fewer texts may be among them, which changes no result.
    """
    limit = max(common_sets, 2 * shingles // COMMON_SHINGLES)
    if sets < limit:
        return np.zeros(0, np.uint64)
    share = min(1.0, SAMPLE_HITS / limit)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(_sets(batch["text"], width)[0].view(np.int64))], names=["shingle"])

    sample = (docs.select("text", F.xxhash64("text").alias("text_hash"))
              .filter(F.pmod("text_hash", F.lit(1 << 30)) < int(share * (1 << 30))).dropDuplicates(["text_hash"]))
    found = (sample.select("text").mapInArrow(spread, "shingle bigint").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") >= share * limit / 2).select("shingle").toArrow()["shingle"])
    return np.sort(found.to_numpy().view(np.uint64))


def _inverted_lists(docs: DataFrame, bits: int, width: int, common: np.ndarray) -> DataFrame:
    """Shingles by the part of the hash space that owns them, once per set and batch; none of the ``common`` ones."""
    shipped = docs.sparkSession.sparkContext.broadcast(common)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2 * BATCH_BYTES):
            hashes, limits = _sets(batch["text"], width)
            ids, sizes = _set_ids(hashes, limits), np.diff(limits)
            use = np.zeros(len(ids), bool)
            use[np.unique(ids, return_index=True)[1]] = True
            use &= sizes > 0
            if not use.any():
                continue
            hashes = hashes[np.repeat(use, sizes)]
            owner = np.repeat(np.flatnonzero(use), sizes[use])
            if len(shipped.value):
                owned = ~np.isin(hashes, shipped.value)
                hashes, owner = hashes[owned], owner[owned]
            part = _part(hashes, bits)
            order = np.argsort(part.astype(np.int32), kind="stable")
            owner = owner[order]
            yield _packed(part[order], ids[owner], sizes[owner], shingles=hashes[order])

    return docs.select("text").mapInArrow(post, "part bigint, sets binary, sizes binary, counts binary, shingles binary")


def _common_lists(docs: DataFrame, bits: int, width: int, common: np.ndarray) -> DataFrame:
    """The ``common`` shingles of every set, sent straight to the part that owns the set."""
    shipped = docs.sparkSession.sparkContext.broadcast(common)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, limits = _sets(batch["text"], width)
            ids, sizes = _set_ids(hashes, limits), np.diff(limits)
            owner = np.repeat(np.arange(len(ids)), sizes)
            held = np.isin(hashes, shipped.value)
            hashes, owner = hashes[held], owner[held]
            if not len(hashes):
                continue
            part = _part(ids[owner], bits)
            order = np.lexsort((ids[owner], part))
            hashes, owner = hashes[order], owner[order]
            yield _packed(part[order], ids[owner], sizes[owner], shingles=hashes,
                          spread=np.full(len(hashes), 65535, np.uint16), leaders=mix(hashes).view(np.int64))

    return docs.select("text").mapInArrow(post, _SHARED)


def _shared_shingles(lists: DataFrame, bits: int) -> DataFrame:
    """Shingles of two or more sets, sent to the part that owns each set."""
    def count(table: pa.Table) -> pa.Table:
        sets, sizes, shingles = _by_set(table, ("shingles", np.uint64))
        order = np.argsort(shingles, kind="stable")
        sets, sizes, shingles = sets[order], sizes[order], shingles[order]
        new = np.ones(len(sets), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])
        sets, sizes, shingles = sets[new], sizes[new], shingles[new]
        starts, lengths = _runs(shingles)
        several = np.repeat(lengths > 1, lengths)
        starts, lengths = starts[lengths > 1], lengths[lengths > 1]
        spread, leaders = np.repeat(lengths, lengths), np.repeat(sets[starts], lengths)
        sets, sizes, shingles = sets[several], sizes[several], shingles[several]
        part = _part(sets, bits)
        order = np.lexsort((sets, part))
        if not len(order):
            return pa.table({c: pa.array([], t) for c, t in (("part", pa.int64()), *((c, pa.binary()) for c in (
                "sets", "sizes", "counts", "shingles", "spread", "leaders")))})
        return pa.Table.from_batches([_packed(part[order], sets[order], sizes[order], shingles=shingles[order],
                                              spread=np.minimum(spread[order], 65535).astype(np.uint16),
                                              leaders=leaders[order])])

    return lists.groupBy("part").applyInArrow(count, _SHARED)


def _group_members(shared: DataFrame, percent: int) -> DataFrame:
    """The groups in which each set that can have a partner meets its candidates."""
    def choose(table: pa.Table) -> pa.Table:
        sets, sizes, shingles, spread, leaders = _by_set(
            table, ("shingles", np.uint64), ("spread", np.uint16), ("leaders", np.int64))
        rows = []
        for start, held in zip(*(x.tolist() for x in _runs(sets))):
            size = int(sizes[start])
            needed = _needed(size, percent)
            if held < needed:
                continue
            # Texts with equal sets may each have sent a common shingle.
            own, first = np.unique(shingles[start:start + held], return_index=True)
            if len(own) < needed:
                continue
            rare = first[np.argsort(spread[start + first], kind="stable")[:len(own) - needed + 1]]
            packed = own.tobytes()
            rows += [(int(g), int(sets[start]), size, packed) for g in np.unique(leaders[start + rare])]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["grp", "set_id", "size", "shingles"])

    return shared.groupBy("part").applyInArrow(choose, "grp bigint, set_id bigint, size bigint, shingles binary")


def search_group(sets: list[int], sizes: list[int], shingles: list[np.ndarray], roots: list[int],
                 asks: list[bool], percent: int, every: bool = False) -> list[tuple[int, int]]:
    """Links that connect the members of one group; pairs already connected give none.

    With ``every``, links connect nothing, so all are returned but those of equal ``roots``.

    ``shingles`` may leave out shingles that no other set has, ``sizes`` counts them
    all.  Members with equal ``roots`` are connected from the start.  Of two members
    at least one must ask.
    """
    parent = {r: r for r in roots}

    def root(i: int) -> int:
        r = roots[i]
        while parent[r] != r:
            parent[r] = r = parent[parent[r]]
        return r

    links: list[tuple[int, int]] = []
    lists: dict[int, list[int]] = {}
    reach = 0
    order = sorted(range(len(sets)), key=lambda i: (sizes[i], sets[i]))
    for at, i in enumerate(order):
        needed, own = _needed(sizes[i], percent), shingles[i].tolist()
        found = sorted((lists[s] for s in own if s in lists), key=len) if percent * sizes[i] <= reach else []
        if len(found) >= needed:
            short, long = found[:len(found) - needed + 1], found[len(found) - needed + 1:]
            for other, hits in groupby(merge(*short)):
                j = order[other]
                if not (asks[i] or asks[j]) or sizes[j] * 100 < sizes[i] * percent or root(i) == root(j):
                    continue
                total, left = sum(1 for _ in hits), len(long)
                for probed in reversed(long):
                    if total + left < needed:
                        break
                    k = bisect_left(probed, other)
                    total += k < len(probed) and probed[k] == other
                    left -= 1
                if 100 * total >= percent * (sizes[i] + sizes[j] - total):
                    links.append((sets[i], sets[j]))
                    if not every:
                        parent[root(i)] = root(j)
        for s in own:
            lists.setdefault(s, []).append(at)
        # Shingles that no other set has count against every link, so this is the largest partner it can have.
        reach = max(reach, (100 + percent) * len(own) - percent * sizes[i])
    return links


def _search(members: DataFrame, percent: int, every: bool = False) -> DataFrame:
    """Links within every (``grp``, ``block``, ``portion``)."""
    def search(table: pa.Table) -> pa.Table:
        columns = [table[c].to_pylist() for c in ("set_id", "size", "root", "asks")]
        shingles = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["shingles"]]
        links = search_group(columns[0], columns[1], shingles, columns[2], columns[3], percent, every)
        a, b = zip(*links) if links else ([], [])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return members.groupBy("grp", "block", "portion").applyInArrow(search, "a bigint, b bigint")


def split_members(placed: DataFrame, roots: DataFrame, percent: int, group_limit: int) -> DataFrame:
    """What is left to search in groups of several blocks: every block beside portions of the others' members.

    Only members outside the group's largest component ask.  A portion has about
    ``group_limit`` of them at most, so a task holds no more than two blocks.
    Members that are too large for any partner in their group are left out.
    """
    split = (placed.filter("blocks > 1").join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("root", F.coalesce("root", "set_id")))
    reach = (100 + percent) * F.length("shingles") / 8 - percent * F.col("size")
    main = (split.groupBy("grp", "root").agg(F.count(F.lit(1)).alias("n"), F.max(reach).alias("reach")).groupBy("grp")
            .agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("reach").alias("reach")))
    split = split.join(main, "grp").filter(percent * F.col("size") <= F.col("reach"))
    outside = split.filter("root != main")
    portions = outside.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / group_limit).cast("int").alias("portions"))
    columns = ["grp", "block", "portion", "set_id", "size", "shingles", "root"]
    held = split.join(portions, "grp").withColumn("portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
    asking = (outside.join(portions, "grp").withColumn("home", F.col("block"))
              .withColumn("portion", F.pmod(F.xxhash64("set_id"), F.col("portions")).cast("int"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("block != home"))
    return (held.select(*columns, F.lit(False).alias("asks"))
            .unionByName(asking.select(*columns, F.lit(True).alias("asks"))))


def _in_blocks(members: DataFrame, group_limit: int) -> tuple[DataFrame, DataFrame]:
    """Members of groups of two or more with their ``block``, and the number of ``blocks`` of each group."""
    counts = members.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = counts.select("grp", F.ceil(F.col("n") / group_limit).cast("int").alias("blocks"))
    return (members.join(blocks, "grp")
            .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))), blocks


def _links(spark: SparkSession, members: DataFrame, work: str, percent: int, group_limit: int) -> DataFrame:
    """Links that connect all similar sets of all groups."""
    placed, blocks = _in_blocks(members, group_limit)
    alone = placed.withColumns({"root": F.col("set_id"), "asks": F.lit(True), "portion": F.lit(0)})
    _search(alone, percent).write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    if not blocks.filter("blocks > 1").limit(1).count():
        return links
    roots = connected_components(spark, links, f"{work}/blocks")
    asked = split_members(placed, roots, percent, group_limit)
    _search(asked, percent).write.parquet(f"{work}/more_links")
    return links.unionByName(spark.read.parquet(f"{work}/more_links"))


def _candidates(docs: DataFrame, sets: DataFrame, work: str, width: int, percent: int, shingles_per_part: int,
                common_sets: int) -> DataFrame:
    """The groups in which similar sets of ``docs`` meet, written below ``work``."""
    texts, total = sets.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    bits = max(4, (total // shingles_per_part).bit_length())
    common = common_shingles(docs, texts, total, width, common_sets)
    shared = _shared_shingles(_inverted_lists(docs, bits, width, common), bits)
    if len(common):
        shared = shared.unionByName(_common_lists(docs, bits, width, common))
    _group_members(shared, percent).write.parquet(f"{work}/members")
    return docs.sparkSession.read.parquet(f"{work}/members")


def similar_sets(docs: DataFrame, width: int = WORDS_PER_SHINGLE, percent: int = SIMILARITY_PERCENT,
                 group_limit: int = GROUP_LIMIT, shingles_per_part: int = SHINGLES_PER_PART,
                 common_sets: int = COMMON_SETS) -> DataFrame:
    """Every link between different shingle sets of ``docs``, once: ``a`` and ``b``, with ``a < b``.

    ``shingle_sets`` tells which documents have a set; those of one set are copies and
    have no row here.  Texts are read as in ``near_duplicates``.  The result grows with
    the square of a group of edited copies, so ask for it only where links are needed.
    """
    work = work_dir(docs.sparkSession, "similar_sets")
    shingle_sets(docs, width).write.parquet(f"{work}/sets")
    sets = docs.sparkSession.read.parquet(f"{work}/sets")
    placed, _ = _in_blocks(_candidates(docs, sets, work, width, percent, shingles_per_part, common_sets), group_limit)
    # Each pair of blocks has a task. Where two different blocks meet, members of one block have one root.
    paired = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("root", F.when(F.col("other") == F.col("block"), F.col("set_id")).otherwise(F.col("block")))
              .withColumns({"portion": F.greatest("block", "other"), "block": F.least("block", "other"), "asks": F.lit(True)}))
    return _search(paired, percent, every=True).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = WORDS_PER_SHINGLE, percent: int = SIMILARITY_PERCENT,
                    group_limit: int = GROUP_LIMIT, shingles_per_part: int = SHINGLES_PER_PART,
                    common_sets: int = COMMON_SETS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    A-Z count as a-z; words are separated by ASCII white space.  A text with fewer
    than ``width`` words has its word sequence as its only shingle.  Null and empty
    texts have no shingle and link with nothing.  ``component_id`` is the least
    ``doc_id`` that links reach, the document's own included.  Rows that repeat a
    ``doc_id`` are returned as often as given; other columns are ignored.
    """
    spark = docs.sparkSession
    work = work_dir(spark, "shingle_join")
    shingle_sets(docs, width).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    members = _candidates(docs, sets, work, width, percent, shingles_per_part, common_sets)
    links = _links(spark, members, work, percent, group_limit)
    roots = connected_components(spark, links, f"{work}/components")

    classes = (sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
               .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    linked = classes.join(roots.select("root").distinct(), "root", "left_semi")
    merged = linked.groupBy("root").agg(F.min("least").alias("reached"))
    named = (classes.join(merged, "root", "left")
             .select("set_id", F.coalesce("reached", "least").alias("component_id")))
    return (sets.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def shingle_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the whole documents table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def representatives(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of every component the least ``doc_id`` stays, once."""
    others = near_duplicates(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(*docs.columns)
