"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are dealt into shelves of bounded size. A shelf keeps an inverted multi-index:
two codebooks, one for each half of the space, whose pairs of codes form cells. For an
anchor, each code bounds the half scores of its members by its centre and radius, and a
heap walks the cells by falling sum of the two bounds. The walk stops once no unseen
cell can change the rows found in any of the anchor's score windows, so what a shelf
returns is exact, and the best over all shelves is the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from llm.vectors import as_matrix, of_usual_length, whole
from spotcast.session import work_dir

POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of the positive's score.
LOWEST, HIGHEST = 30, 90
SHELF_VECTORS, BLOCK_ANCHORS = 20_000, 5_000
CODES, FIT_VECTORS, FIT_ROUNDS = 16, 4_000, 6
# Rows of visited cells that are scored at once.
SCORED_ROWS = 4_000
_LEAST, _MOST = -2 ** 63, 2 ** 63 - 1


def _codebook(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres, their radii, and the code of every row."""
    def code(rows: np.ndarray) -> np.ndarray:
        return (rows @ centres.T - np.square(centres).sum(1) / 2).argmax(1)

    fit = x[np.linspace(0, len(x) - 1, min(len(x), FIT_VECTORS)).astype(int)]
    centres = fit[np.linspace(0, len(fit) - 1, min(len(fit), CODES)).astype(int)]
    for _ in range(FIT_ROUNDS):
        own, sums = code(fit), np.zeros_like(centres)
        np.add.at(sums, own, fit)
        sizes = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    own, radius = code(x), np.zeros(len(centres))
    np.maximum.at(radius, own, np.linalg.norm(x - centres[own], axis=1))
    return centres, radius, own


class Cells:
    """The inverted multi-index of one shelf."""

    def __init__(self, x: np.ndarray) -> None:
        half = x.shape[1] // 2
        self._halves = []
        codes = []
        for part in (slice(0, half), slice(half, None)):
            centres, radius, own = _codebook(x[:, part].astype(float))
            self._halves.append((part, centres, radius))
            codes.append(own)
        self._width = len(self._halves[1][1])
        cell = codes[0] * self._width + codes[1]
        self._rows = np.argsort(cell, kind="stable")
        self._starts = np.searchsorted(cell[self._rows], np.arange(len(self._halves[0][1]) * self._width + 1))

    def visits(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """The rows of every cell that has any, by falling bound of their scores, and the bound."""
        bounds = [centres @ anchor[part] + np.linalg.norm(anchor[part]) * radius
                  for part, centres, radius in self._halves]
        order = [np.argsort(-b) for b in bounds]
        first, second = (b[o].tolist() for b, o in zip(bounds, order))
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            cell = order[0][i] * self._width + order[1][j]
            if (rows := self._rows[self._starts[cell]:self._starts[cell + 1]]).size:
                yield -bound, rows
            if j + 1 < len(second):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


def _first_in_windows(cells: Cells, x: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray,
                      windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the first ``k`` allowed rows of every score window: highest score, then least id."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    waiting: list[np.ndarray] = []

    def score() -> None:
        rows = np.concatenate(waiting)
        rows = rows[allowed[rows]]
        scores, waiting[:] = x[rows] @ anchor, []
        for w, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            names = np.concatenate([found[w][0], ids[rows[inside]]])
            values = np.concatenate([found[w][1], scores[inside]])
            best = np.lexsort((names, -values))[:k]
            found[w] = names[best], values[best]

    size = 0
    for bound, rows in cells.visits(anchor.astype(float)):
        if size >= SCORED_ROWS:
            score()
            size = 0
            limit = bound + 1e-9 * abs(bound) + 1e-3  # above what rounding may have taken from the bound
            if all(limit < low or (len(v) == k and v[-1] > limit) for (low, _), (_, v) in zip(windows, found)):
                return found
        waiting.append(rows)
        size += len(rows)
    if waiting:
        score()
    return found


def _search(items: DataFrame, asks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of ``items`` in every window of ``asks``, over all shelves.

    ``asks`` has ``vec_id``, ``label``, ``x`` and ``windows`` (``name``, ``low``, ``high``).
    """
    shelves = max(1, -(-items.count() // SHELF_VECTORS))
    blocks = max(1, -(-asks.count() // BLOCK_ANCHORS))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .groupBy("shelf", "block"))

    def look(members: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(members) and len(anchors):
            ids, x, labels = members["vec_id"].to_numpy(), as_matrix(members["x"]), members["label"].to_numpy()
            cells = Cells(x)
            for a, label, v, windows in zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "x", "windows"))):
                allowed = ((labels == label) == same_label) & (ids != a)
                found = _first_in_windows(cells, x, ids, allowed, np.array(v), [(w["low"], w["high"]) for w in windows], k)
                out += [(np.full(len(i), a), np.full(len(i), w["name"]), i, s) for w, (i, s) in zip(windows, found)]
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(["anchor_id", "name", "vec_id", "score"], map(pa.array, columns))))

    found = (dealt(items, "shelf", shelves, "block", blocks)
             .cogroup(dealt(asks, "block", blocks, "shelf", shelves))
             .applyInArrow(look, "anchor_id bigint, name bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def hard_negatives(items: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """The hardest negatives of every anchor and positive, exactly.

    ``items`` has ``vec_id`` (unique), ``label`` and ``x``, an array of integers. A row's score is its
    inner product with the anchor, which must fit 64 bits; higher scores come first,
    ties by smaller ``vec_id``. The positives of an anchor, a row for which
    ``is_anchor`` holds, are its first ``positives`` other rows of the same label. For
    each of them come the first ``negatives`` rows of other labels with a score of
    ``lowest`` to ``highest`` percent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null label, or with a vector that is null, empty, of another length than
    most or holds a null take no part. A positive whose score is negative has no
    negatives, as its window is empty. Other columns are ignored.
    """
    spark = items.sparkSession
    work = work_dir(spark, "hard_negatives")
    (items.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole(F.col("x")))
     .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
             F.col("x").cast("array<bigint>").alias("x"), is_anchor.alias("asks"))
     .write.parquet(f"{work}/items"))
    rows = of_usual_length(spark.read.parquet(f"{work}/items"), "x")
    anchors, rows = rows.filter("asks").drop("asks"), rows.drop("asks")
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("name"), F.lit(_LEAST).alias("low"), F.lit(_MOST).alias("high")))
    (_search(rows, anchors.withColumn("windows", everything), True, positives)
     .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
     .write.parquet(f"{work}/positives"))
    found = spark.read.parquet(f"{work}/positives")
    window = F.struct(F.col("positive_id").alias("name"), F.expr(f"-((-{lowest} * positive_score) div 100)").alias("low"),
                      F.expr(f"({highest} * positive_score) div 100").alias("high"))
    windows = (found.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.sort_array(F.collect_list(window)).alias("windows")))
    anchors.join(windows, "vec_id").write.parquet(f"{work}/windows")
    mined = _search(rows, spark.read.parquet(f"{work}/windows"), False, negatives).withColumnRenamed("name", "positive_id")
    return (mined.join(found, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
