"""Learned operators on held-out documents with a known answer, and on odd input."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corpus_fixtures import make_docs, words
from llm.language import languages
from llm.quality import quality_scores
from llm.toxicity import toxicity_scores
from llm.vector_search import nearest

ODD = [None, "", "123 !?", "x" * 50_000]


def test_languages_held_out(make_docs, words):
    marks = {"en": "th", "de": "sch", "fr": "eau", "es": "ción"}
    text = lambda mark, n: " ".join(w + mark if i % 3 == 0 else w for i, w in enumerate(words(n).split()))
    rows = [(i, text(mark, 5 + i % 60), lang, "s") for i in range(400) for lang, mark in [list(marks.items())[i % 4]]]
    docs = make_docs(rows + [(1000 + i, t, None, None) for i, t in enumerate(ODD)])
    found = {r.doc_id: r for r in languages(docs, docs.filter("doc_id < 200")).collect()}
    held_out = rows[200:]
    assert np.mean([found[r[0]].lang_pred == r[2] for r in held_out]) > 0.95
    assert [found[1000 + i].lang_pred for i in range(3)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in languages(docs, docs.limit(0)).collect()} == {"und"}


def test_toxicity_catches_unseen_spellings(spark, make_docs, words):
    rows = [(i, words(30) + (" grumblefoo " if i % 2 else " ") + words(30), "en", "s") for i in range(400)]
    rows += [(1000, words(30) + " grumblefooz " + words(30), "en", "s"), *((2000 + i, t, None, None) for i, t in enumerate(ODD))]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5, None), (None, 1)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in toxicity_scores(make_docs(rows), labels).collect()}
    assert np.mean([found[i].predicted == i % 2 for i in range(300, 400)]) > 0.9
    assert found[1000].score > 0.5
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    assert toxicity_scores(make_docs(rows[:3]), labels.limit(0)).count() == 3


def test_quality_finds_junk_and_shrinks_sites(spark, make_docs, words):
    rows = [(i, " ".join(w + "$$$" for w in words(40).split()) if i % 4 == 0 else words(40), None, f"s{i % 3}") for i in range(400)]
    rows += [(1000 + i, t, "en", None) for i, t in enumerate(ODD)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id bigint, quality int")
    found = {r.doc_id: r for r in quality_scores(make_docs(rows), labels).collect()}
    assert np.mean([found[i].keep == (i % 4 > 0) for i in range(200, 400)]) > 0.97
    assert len(found) == len(rows)
    assert quality_scores(make_docs(rows), labels.limit(0)).count() == len(rows)
    assert quality_scores(make_docs([]), labels).count() == 0


def test_nearest_finds_true_neighbours(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 8))
    x[::7] = x[0]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [None] * 8), (5080, [1.0])]
    vectors = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest(vectors, lambda v: v % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = []
    for q in range(0, 3000, 20):
        score = (x * x[q]).sum(1)
        score[q] = -np.inf
        best = np.argsort(-score, kind="stable")[:20]
        hits.append(len({v for v, _ in found[q]} & set(best.tolist())) / 20)
        assert [s for _, s in found[q]] == sorted((s for _, s in found[q]), reverse=True)
    assert set(found) == set(range(0, 3000, 20)) and np.mean(hits) >= 0.9
    few = nearest(vectors.filter(F.col("vec_id") < 5), lambda v: v % 20 == 0).collect()
    assert [r.rank for r in few] == [1, 2, 3, 4]
    assert nearest(vectors.filter("vec_id >= 5000 AND vec_id < 5080"), lambda v: v % 20 == 0).count() == 0
