"""Document quality: a text classifier combined with what is known about its site.

A logistic classifier judges the text alone.  Its chances, summed over all
documents of a path, a host and the corpus, give hierarchical posteriors: a host's
rate is shrunk toward the corpus rate and a path's rate toward its host's, the more
the fewer documents there are.  How strongly is estimated from how much the rates
really differ (empirical Bayes).  The path's posterior then shifts the odds that
the text alone gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from llm.samples import labelled_sample
from llm.text_arrays import small_batches, text_bytes, word_hashes
from spotcast.operators.joins import checked_broadcast
from spotcast.session import work_dir
from spotcast.sources.tables import read_table

TEXTS_PER_CLASS = 3_000
THRESHOLD = 0.5
# Documents' worth of evidence by which sites are shrunk at least and at most.
LEAST_STRENGTH, MOST_STRENGTH = 20.0, 1e6
_SYMBOLS, _UPPER, _DIGITS, _SPACES = (np.isin(np.arange(256), list(s)) for s in (
    b"#$%&*|!<>{}[]\\^~=+@_", bytes(range(65, 91)), b"0123456789", b" \t\n\r\x0b\x0c"))
FEATURES = ("symbols", "capitals", "digits", "spaces", "repeated words", "known words", "length")


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: shares of its bytes and words, and its logarithmic length."""
    data, offsets = text_bytes(column)
    sizes = np.maximum(np.diff(offsets), 1)
    out = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets]) / sizes
           for kind in (_SYMBOLS, _UPPER, _DIGITS, _SPACES)]
    words, limits = word_hashes(column)
    again = np.zeros(len(words) + 1)
    again[2:] = np.cumsum(words[1:] == words[:-1])
    counts = np.maximum(np.diff(limits), 1)
    first = np.minimum(limits[:-1] + 1, limits[1:])
    out.append((again[limits[1:]] - again[first]) / counts)
    distinct = [len(np.unique(words[a:b])) for a, b in zip(limits[:-1], limits[1:])]
    out.append(np.array(distinct, float) / counts ** 0.8)
    out.append(np.log1p(np.diff(limits)) / 10)
    return np.stack(out, 1)


def _spread(x: np.ndarray) -> np.ndarray:
    """Features with their square roots, so that small shares of junk show."""
    return np.hstack([x, np.sqrt(np.abs(x)), np.ones((len(x), 1))])


def fit(x: np.ndarray, good: np.ndarray, prior: float, rounds: int = 25) -> np.ndarray:
    """Logistic regression weights by Newton's method, for a corpus with a share ``prior`` of good texts."""
    x = _spread(x)
    weights = np.zeros(x.shape[1])
    prior_odds = np.log((prior + 1e-3) / (1 - prior + 1e-3))
    if not 0 < good.sum() < len(good):
        weights[-1] = prior_odds
        return weights
    ridge = np.full(x.shape[1], 0.01)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - good) + ridge * weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(ridge)
        weights = weights - np.clip(np.linalg.solve(curve, slope), -20, 20)
    weights[-1] += prior_odds - np.log(good.mean() / (1 - good.mean()))
    return weights


def _strength(rates: DataFrame, rate: str, parent: str) -> float:
    """Evidence in documents that a parent's rate is worth, by the method of moments."""
    p = F.col(parent)
    row = rates.agg(F.sum(F.col("n") * (F.col(rate) - p) ** 2), F.sum(p * (1 - p)), F.sum("n"),
                    F.count(F.lit(1))).first()
    if not row[2]:
        return MOST_STRENGTH
    noise = row[1] / row[3]
    between = (row[0] - row[1]) / row[2]
    return float(np.clip(noise / between - 1, LEAST_STRENGTH, MOST_STRENGTH)) if between > 0 else MOST_STRENGTH


def quality_scores(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                   threshold: float = THRESHOLD, per_class: int = TEXTS_PER_CLASS) -> DataFrame:
    """Quality of every row of ``docs`` (``doc_id``, ``text`` and the columns ``host`` and ``path``).

    Returns ``doc_id``, ``text_score`` (the text alone), ``host_rate``, ``path_rate``,
    ``score`` and ``keep`` (``score`` of ``threshold`` or more).  ``labels`` (``doc_id``,
    ``quality`` 1 or 0) names the texts to learn from, at most ``per_class`` of each class.
    Null hosts and paths form sites of their own.  Null texts count as empty.  If a
    class has no labels, texts differ by site only.  Repeated rows are judged one by
    one; other columns are ignored.
    """
    spark = docs.sparkSession
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality IN (0, 1)")
    prior = known.agg(F.avg("quality")).first()[0]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = pa.array(text_features(batch["text"]).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["quality"], rows], names=["quality", "features"])

    sample = (docs.select("doc_id", "text").join(labelled_sample(known, "quality", per_class), "doc_id")
              .mapInArrow(describe, "quality int, features array<double>").toArrow())
    x = np.array(sample["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    weights = fit(x, np.array(sample["quality"].to_pylist(), float), 0.5 if prior is None else prior)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            odds = np.clip(_spread(text_features(batch["text"])) @ weights, -30, 30)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], batch["path"], pa.array(odds)],
                                             names=["doc_id", "host", "path", "odds"])

    work = work_dir(spark, "quality")
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(host).cast("string").alias("host"),
                 F.col(path).cast("string").alias("path"), "text")
     .mapInArrow(judge, "doc_id bigint, host string, path string, odds double").write.parquet(f"{work}/texts"))
    judged = spark.read.parquet(f"{work}/texts").withColumn("text_score", 1 / (1 + F.exp(-F.col("odds"))))

    judged.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("text_score").alias("good")
                                       ).write.parquet(f"{work}/paths")
    paths = spark.read.parquet(f"{work}/paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = hosts.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    hosts = hosts.withColumns({"own": F.col("good") / F.col("n"), "all": F.lit(overall)})
    strength = _strength(hosts, "own", "all")
    hosts = hosts.select(F.col("host").alias("of"), ((F.col("good") + strength * overall) / (F.col("n") + strength))
                         .alias("host_rate"))
    paths = (paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("own", F.col("good") / F.col("n")))
    strength = _strength(paths, "own", "host_rate")
    paths = paths.select(F.col("host").alias("h"), F.col("path").alias("p"), "host_rate",
                         ((F.col("good") + strength * F.col("host_rate")) / (F.col("n") + strength)).alias("path_rate"))

    def logit(c):
        return F.log(c / (1 - c))

    bounded = F.least(F.greatest("path_rate", F.lit(1e-6)), F.lit(1 - 1e-6))
    overall_odds = logit(F.lit(min(max(overall, 1e-6), 1 - 1e-6)))
    return (judged.join(checked_broadcast(paths), F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
            .withColumn("score", 1 / (1 + F.exp(-(F.col("odds") + logit(bounded) - overall_odds))))
            .select("doc_id", "text_score", "host_rate", "path_rate", "score", (F.col("score") >= threshold).alias("keep")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of the whole documents table; a document's source is its host, its language the path below."""
    return quality_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that ``quality_scores`` rejects."""
    rejected = quality_scores(docs, labels).filter("NOT keep").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
