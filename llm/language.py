"""Language identification in two steps: the language family, then the language.

Closely related languages are hard to tell apart by a classifier that must also
separate them from all others.  Linear support vector machines therefore first
choose the family; within it, one machine for every pair of languages votes.
Texts are described by how often each byte n-gram of their words occurs.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from llm.samples import labelled_sample, remainder
from llm.text_arrays import text_grams
from spotcast.sources.tables import read_table

# Families of common languages; a language that is not listed is a family of its own.
FAMILIES = {
    **dict.fromkeys(("en", "de", "nl", "sv", "da", "no", "is"), "germanic"),
    **dict.fromkeys(("fr", "es", "it", "pt", "ro", "ca", "gl"), "romance"),
    **dict.fromkeys(("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"), "slavic"),
}
GRAM_SIZES = (2, 3)
BUCKET_BITS = 12
# Labelled texts per language that the machines are fitted on.
TEXTS_PER_LANGUAGE = 400
UNDETERMINED = "und"


def profiles(column: pa.Array) -> np.ndarray:
    """Share of every n-gram bucket in each text, as square roots so that common n-grams weigh less."""
    out = np.zeros((len(column), 1 << BUCKET_BITS), np.float32)
    for i, grams in text_grams(column, GRAM_SIZES, BUCKET_BITS):
        out[i] += np.bincount(grams.ravel(), minlength=out.shape[1])
    out[:, 0] = 0
    return np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))


def fit_machine(x: np.ndarray, positive: np.ndarray, rounds: int = 300, cost: float = 100.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sign = np.where(positive, 1.0, -1.0)
    balance = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    weights = ahead = np.zeros(x.shape[1])
    step = 1 / (1 + 2 * cost * (x ** 2).sum(1).max())
    for k in range(rounds):  # accelerated gradient descent
        short = np.maximum(0, 1 - sign * (x @ ahead))
        following = ahead - step * (ahead - 2 * cost * (x.T @ (balance * sign * short)))
        weights, ahead = following, following + k / (k + 3) * (following - weights)
    return weights


class LanguageModel:
    """Machines for families, and for pairs of languages within each family."""

    def __init__(self, x: np.ndarray, languages: list[str], families: Mapping[str, str]) -> None:
        family = np.array([families.get(v, f"only {v}") for v in languages])
        language = np.array(languages)
        self.families = sorted(set(family.tolist()))
        self.members = {f: sorted(set(language[family == f].tolist())) for f in self.families}
        self.pairs = [p for f in self.families for p in combinations(self.members[f], 2)]
        machines = [fit_machine(x, family == f) for f in self.families]
        for a, b in self.pairs:
            own = (language == a) | (language == b)
            machines.append(fit_machine(x[own], language[own] == a))
        self.weights = np.stack(machines, 1) if machines else np.zeros((x.shape[1] + 1, 0))

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each profile and how sure it is, from 0 to 1."""
        margins = x @ self.weights[:-1] + self.weights[-1]
        chance = 1 / (1 + np.exp(-4 * np.clip(margins, -50, 50)))
        count = len(self.families)
        best = margins[:, :count].argmax(1)
        found, score = [], chance[np.arange(len(x)), best] if count > 1 else np.ones(len(x))
        for i, f in enumerate(best):
            names = self.members[self.families[f]]
            votes = dict.fromkeys(names, 0.0)
            for k, (a, b) in enumerate(self.pairs, count):
                if a in votes:
                    # A vote counts 1; how clear it was decides ties.
                    votes[a] += (margins[i, k] >= 0) + chance[i, k] / 1000
                    votes[b] += (margins[i, k] < 0) + (1 - chance[i, k]) / 1000
            winner = max(names, key=votes.get)
            sure = [chance[i, k] if winner == a else 1 - chance[i, k]
                    for k, (a, b) in enumerate(self.pairs, count) if winner in (a, b)]
            found.append(winner)
            score[i] *= min(sure, default=1.0)
        return found, score


def languages(docs: DataFrame, labelled: DataFrame, families: Mapping[str, str] = FAMILIES,
              per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs`` (``doc_id``, ``text``).

    Learns from the rows of ``labelled`` (``doc_id``, ``text``, ``lang``) whose
    language is known, at most ``per_language`` of each, chosen by hash.  Null texts,
    texts without any letter, and all texts when nothing is labelled are ``und`` with
    score 0.  Repeated rows are judged one by one; other columns are ignored.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [r.tobytes() for r in profiles(part["text"])]
                yield pa.RecordBatch.from_arrays([part["lang"], pa.array(rows, pa.binary())], names=["lang", "profile"])

    chosen = labelled_sample(labelled, "lang", per_language).select("doc_id")
    sample = (labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull()).join(chosen, "doc_id")
              .mapInArrow(describe, "lang string, profile binary").toArrow())
    x = np.array([np.frombuffer(v.as_buffer(), np.float32) for v in sample["profile"]] or
                 np.zeros((0, 1 << BUCKET_BITS)), np.float32)
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(x, sample["lang"].to_pylist(), families))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found, score = ([None] * len(part), np.zeros(len(part)))
                if model.value.families:
                    found, score = model.value.predict(profiles(part["text"]))
                known = [bool(k) and f is not None for k, f in zip(part["has_letter"].to_pylist(), found)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([f if k else UNDETERMINED for f, k in zip(found, known)]),
                     pa.array(np.where(known, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                        F.col("text").rlike(r"\p{L}").alias("has_letter"))
            .mapInArrow(judge, "doc_id bigint, lang_pred string, score double"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of the whole documents table; a quarter of the labels is held out."""
    docs = read_table(spark, base_dir, "documents")
    return (languages(docs, docs.filter(remainder(4) != 2))
            .select("doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score"))
