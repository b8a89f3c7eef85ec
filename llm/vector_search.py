"""Nearest vectors by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample and splits it by k-means until the leaves are
small.  Every vector goes to one leaf.  A query visits leaves best bin first: a
priority queue holds the branches passed by, ordered by how near the query is to
their centres.  How many leaves a query visits is calibrated on sampled queries,
widened until they find enough of their true neighbours.

Queries and vectors of a leaf meet in blocks, so a leaf of any size is spread over
tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from spotcast.session import work_dir
from spotcast.sources.tables import read_table

NEIGHBOURS = 20
# Vectors that the tree is fitted on, and queries that the visits are calibrated on.
SAMPLE_VECTORS, SAMPLE_QUERIES = 20_000, 200
BRANCHES, LEAF_VECTORS = 8, 1_000
TARGET_RECALL = 0.95
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _kmeans(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        own = (x @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(np.bincount(own, minlength=k)[:, None] > 0, _unit(sums), centres)
    return centres


class Tree:
    """Directions of the centres of every inner node, and the leaves below them."""

    def __init__(self, x: np.ndarray, branches: int = BRANCHES, leaf_vectors: int = LEAF_VECTORS) -> None:
        rng = np.random.default_rng(5)
        self.centres: list[np.ndarray] = []
        self.below: list[list[int]] = []  # node numbers; leaves are -1 - leaf
        self.leaves = 0
        self._grow(_unit(x), branches, leaf_vectors, rng)

    def _grow(self, x: np.ndarray, branches: int, leaf_vectors: int, rng: np.random.Generator) -> int:
        own = np.zeros(0, int)
        if len(x) > leaf_vectors:
            centres = _kmeans(x, branches, rng)
            own = (x @ centres.T).argmax(1)
        if len(np.unique(own)) < 2:  # small, or all alike
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres)
        self.below.append([])
        self.below[node] = [self._grow(x[own == b], branches, leaf_vectors, rng) for b in range(branches)]
        return node

    def leaf(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        x, at = _unit(x), np.zeros(len(x), int)
        if not self.centres:
            return at
        while (inner := at >= 0).any():
            for node in np.unique(at[inner]):
                own = np.flatnonzero(at == node)
                at[own] = np.array(self.below[node])[(x[own] @ self.centres[node].T).argmax(1)]
        return -1 - at

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The ``most`` leaves to look into, best first."""
        if not self.centres:
            return [0]
        query = _unit(query[None])[0]
        queue, out = [(0.0, 0)], []
        while queue and len(out) < most:
            _, node = heappop(queue)
            if node < 0:
                out.append(-1 - node)
                continue
            for far, child in zip(-(self.centres[node] @ query), self.below[node]):
                heappush(queue, (float(far), child))
        return out


def calibrate(tree: Tree, x: np.ndarray, queries: np.ndarray, k: int, target: float) -> int:
    """Leaves that a query must visit so that ``queries``, rows of ``x``, find ``target`` of their neighbours."""
    leaf, needed = tree.leaf(x), []
    for q in queries:
        near = x @ x[q]
        near[q] = -np.inf
        order = {leaf_no: i for i, leaf_no in enumerate(tree.visits(x[q], tree.leaves))}
        needed += [order[leaf[i]] + 1 for i in np.argsort(-near, kind="stable")[:min(k, len(x) - 1)]]
    return int(np.quantile(needed, target, method="higher")) if needed else 1


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, asked, k: int = NEIGHBOURS, target: float = TARGET_RECALL) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``asked`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one length.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first, ties to the
    smaller ``vec_id``; a row is no neighbour of itself.  Vectors that are null, zero
    or of another length than most, or that hold null or non-finite components take
    no part.  Of rows that repeat a ``vec_id`` one is used.  Queries that find fewer
    than ``k`` rows in the leaves they visit are searched against all rows.
    """
    spark = vectors.sparkSession
    work = work_dir(spark, "vector_search")
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
              .filter(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda c: c != 0))
              .groupBy("vec_id").agg(F.min("v").alias("v")))
    usable.write.parquet(f"{work}/usable")
    usable = spark.read.parquet(f"{work}/usable")
    length = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if length is None:
        return spark.createDataFrame([], schema)
    usable = usable.filter(F.size("v") == length[0])

    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("v").toArrow()["v"]
    x = _matrix(sample.combine_chunks())
    tree = Tree(x)
    most = calibrate(tree, x, np.arange(min(SAMPLE_QUERIES, len(x))), k, target)
    shipped = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["v"])
            own = [[leaf] for leaf in shipped.value.leaf(x).tolist()]
            visits = [shipped.value.visits(v, most) if a else [] for v, a in zip(x, batch["asks"].to_pylist())]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(own, kind), pa.array(visits, kind)],
                                             names=["vec_id", "v", "own", "visits"])

    (usable.withColumn("asks", asked(F.col("vec_id")))
     .mapInArrow(place, "vec_id bigint, v array<double>, own array<int>, visits array<int>").write.parquet(f"{work}/placed"))
    placed = spark.read.parquet(f"{work}/placed")
    members = placed.select("vec_id", "v", F.explode("own").alias("leaf"))
    queries = placed.select("vec_id", "v", F.explode("visits").alias("leaf"))
    _search(members, queries, k).write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")

    total = usable.count() - 1
    enough = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min(k, total))
    short = (placed.filter(F.size("visits") > 0)
             .join(enough, F.col("vec_id") == F.col("query_id"), "left_anti").select("vec_id", "v"))
    if total > 0 and short.limit(1).count():
        spread = max(1, total // BLOCK_VECTORS + 1)
        everything = usable.withColumn("leaf", F.pmod(F.xxhash64("vec_id"), F.lit(spread)).cast("int"))
        everywhere = short.withColumn("leaf", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
        found = (found.join(enough, "query_id", "left_semi")
                 .unionByName(_search(everything.select("vec_id", "v", "leaf"), everywhere, k)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best members for every query, per leaf and block."""
    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    counts = blocks(members, BLOCK_VECTORS, "m").join(blocks(queries, BLOCK_QUERIES, "q"), "leaf")

    def dealt(rows: DataFrame, own: str, other: str, query: bool) -> DataFrame:
        return (rows.join(counts, "leaf")
                .withColumn(f"{own}_no", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                .withColumn(f"{other}_no", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("leaf", "m_no", "q_no", "vec_id", "v", F.lit(query).alias("query")))

    def compare(table: pa.Table) -> pa.Table:
        ids, x = table["vec_id"].to_numpy(), _matrix(table["v"].combine_chunks())
        asks = table["query"].to_numpy()
        order = np.argsort(ids[~asks])
        ids_m, x_m = ids[~asks][order], x[~asks][order]
        out: list[tuple[np.ndarray, ...]] = []
        for q, v in zip(ids[asks], x[asks]):
            score = (x_m * v).sum(1)
            score[ids_m == q] = -np.inf
            best = np.argsort(-score, kind="stable")[:k]
            best = best[score[best] > -np.inf]
            out.append((np.full(len(best), q), ids_m[best], score[best]))
        q, m, s = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(m, pa.int64()), "score": pa.array(s)})

    both = dealt(members, "m", "q", False).unionByName(dealt(queries, "q", "m", True))
    return both.groupBy("leaf", "m_no", "q_no").applyInArrow(compare, "query_id bigint, vec_id bigint, score double")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest embeddings of every twentieth vector, searched among the whole embeddings table."""
    return nearest(read_table(spark, base_dir, "embeddings"), lambda vec_id: vec_id % 20 == 0)
