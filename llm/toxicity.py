"""Toxicity scores from averaged subword embeddings.

A text is the bag of the byte n-grams of its words.  Their embeddings are averaged
and a linear softmax turns the average into a score; embeddings and softmax are
trained jointly.  Misspelt words share most n-grams with the words they come from,
so they need not occur in the labelled texts.

After training, embedding and softmax collapse into one weight per n-gram, and
scoring a text is one lookup per byte and n-gram length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from llm.samples import labelled_sample, remainder
from llm.text_arrays import text_grams
from spotcast.sources.tables import read_table

GRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 18
# Labelled texts per class that the model is fitted on.
TEXTS_PER_CLASS = 1_500
# N-grams in fewer sampled texts than this share are left out.
LEAST_SHARE = 0.005
DIMENSIONS, ROUNDS, RATE, DECAY, SPREAD = 4, 50, 0.05, 3e-5, 30.0
THRESHOLD = 0.7


def _bag(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-grams of every text and how often each comes."""
    found: list[list[np.ndarray]] = [[] for _ in range(len(column))]
    for i, grams in text_grams(column, GRAM_SIZES, BUCKET_BITS):
        found[i].append(grams[grams > 0])
    return [np.unique(np.concatenate([np.zeros(0, np.int32), *g]), return_counts=True) for g in found]


def fit(texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weight of every n-gram and the bias, for the log-odds of an averaged text.

    ``prior`` is the share of toxic texts where the model will be used.
    """
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    prior_odds = float(np.log((prior + 1e-6) / (1 - prior + 1e-6)))
    if not 0 < toxic.sum() < len(toxic):
        return weights, prior_odds
    grams = np.concatenate([g for g, _ in texts])
    share = np.concatenate([c / max(1, c.sum()) for _, c in texts]).astype(np.float32) * SPREAD
    row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(g) for g, _ in texts])
    common = np.bincount(grams, minlength=1 << BUCKET_BITS) >= max(2, LEAST_SHARE * len(texts))
    keep = common[grams]
    order = np.argsort(grams[keep], kind="stable")
    grams, share, row = grams[keep][order], share[keep][order], row[keep][order]
    used, starts, at = np.unique(grams, return_index=True, return_inverse=True)
    at = at.astype(np.int32)
    if not len(used):
        return weights, prior_odds

    rng = np.random.default_rng(11)
    embedding = rng.normal(0, 0.01, (DIMENSIONS, len(used))).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias, truth = np.zeros(2, np.float32), np.eye(2, dtype=np.float32)[toxic]
    parameters = (embedding, softmax, bias)
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, ROUNDS + 1):
        average = np.stack([np.bincount(row, share * e[at], len(texts)) for e in embedding], 1)
        logits = average @ softmax + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - truth) / len(texts)
        back = (error @ softmax.T).astype(np.float32)
        to_embedding = np.stack([np.add.reduceat(share * back[row, k], starts) for k in range(DIMENSIONS)])
        gradients = (to_embedding + DECAY * embedding, average.T @ error, error.sum(0))
        for value, gradient, mean, square in zip(parameters, gradients, means, squares):  # Adam
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    weights[used] = SPREAD * ((softmax[:, 1] - softmax[:, 0]) @ embedding)
    sampled = toxic.mean()
    return weights, float(bias[1] - bias[0] + prior_odds - np.log(sampled / (1 - sampled)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                    per_class: int = TEXTS_PER_CLASS) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every row of ``docs`` (``doc_id``, ``text``).

    ``labels`` (``doc_id``, ``toxic``) names the texts to learn from; at most
    ``per_class`` of each class are used, chosen by hash.  Null and empty texts, and
    all texts when ``labels`` lacks a class, get the share of toxic labels as their
    score.  Repeated rows are scored one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _bag(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([g.astype(np.int32).tobytes() for g, _ in found], pa.binary()),
                 pa.array([c.astype(np.int32).tobytes() for _, c in found], pa.binary())],
                names=["toxic", "grams", "counts"])

    sample = (docs.select("doc_id", "text").join(labelled_sample(known, "toxic", per_class), "doc_id")
              .mapInArrow(bags, "toxic int, grams binary, counts binary").toArrow())
    texts = [(np.frombuffer(g.as_buffer(), np.int32), np.frombuffer(c.as_buffer(), np.int32))
             for g, c in zip(sample["grams"], sample["counts"])]
    weights, bias = fit(texts, np.array(sample["toxic"].to_pylist(), int), prior)
    model = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        for batch in batches:
            total, count = np.zeros(len(batch)), np.zeros(len(batch))
            for i, grams in text_grams(batch["text"], GRAM_SIZES, BUCKET_BITS):
                total[i] += weights[grams].sum(dtype=np.float64)
                count[i] += np.count_nonzero(grams)
            odds = np.clip(total / np.maximum(count, 1) + bias, -500, 500)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-odds)))],
                                             names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id bigint, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of the whole documents table; a third of the labels is held out."""
    labels = read_table(spark, base_dir, "labels").filter(remainder(3) != 1)
    return (toxicity_scores(read_table(spark, base_dir, "documents"), labels)
            .select("doc_id", (remainder(3) == 1).alias("held_out"), "score", "predicted"))
