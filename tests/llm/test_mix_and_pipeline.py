"""The source mix and the pipeline as a whole."""

from __future__ import annotations

import numpy as np
import pytest

from corpus_fixtures import make_docs, words
import corpus_pipeline
from llm.source_mix import Mix, mixed_documents, schedule, targets


def test_targets_reshare_what_small_sources_cannot_give():
    assert targets(np.array([10.0, 100, 100]), np.array([3.0, 1, 2]), 210, 2).tolist() == pytest.approx([20, 190 / 3, 380 / 3])
    assert targets(np.zeros(2), np.ones(2), 0, 2).tolist() == [0, 0]


def test_every_stretch_of_the_schedule_has_the_shares():
    source, rank = schedule(np.array([3.0, 1, 2]), 6000)
    for start in range(0, 6000, 600):
        assert np.abs(np.bincount(source[start:start + 600], minlength=3) - [300, 100, 200]).max() <= 4
    assert all(sorted(rank[source == s]) == list(range((source == s).sum())) for s in range(3))


def test_mix_reaches_its_targets(make_docs, words):
    rows = [(i, words(1 + i % 90), "en", [None, "a", "b", "c", "é"][i % 5]) for i in range(500)]
    docs = make_docs(rows + [(900, None, None, "a"), (901, "", None, None), (902, words(3000), "en", "b")])
    mix = Mix(docs, slots=2000)
    taken = mix.taken().collect()
    assert sorted(r.doc_id for r in taken) == sorted([*range(500), 900, 901, 902])
    assert all(0 <= r.taken <= 2 * r.size for r in taken)
    total: dict[tuple, int] = {}
    for r in taken:
        total[r.source_size, r.target] = total.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(got - target) <= 0.02 * target + 3 * mix.block_words for (_, target), got in total.items())
    assert sorted(taken) == sorted(Mix(docs.repartition(7), slots=2000).taken().collect())
    assert sum(r.words for r in mix.sequence().collect()) == sum(r.taken for r in taken)
    assert Mix(make_docs([])).taken().count() == 0
    assert mixed_documents(docs).columns == docs.columns


def test_small_sources_reach_their_targets(make_docs, words):
    docs = make_docs([(i, words(400), "en", "large") for i in range(300)] + [(i, words(5), "en", "small") for i in range(300, 304)]
                     + [(i, words(31), "en", "tiny") for i in range(304, 305)])
    taken = {r.doc_id: r.taken for r in Mix(docs, slots=100).taken().collect()}
    assert [taken[i] for i in range(300, 305)] == [10] * 4 + [62]
    kept = [r.doc_id for r in mixed_documents(docs, slots=100).filter("source != 'large'").collect()]
    assert sorted(kept) == sorted([*range(300, 305)] * 2)


def test_pipeline_runs_on_odd_tables(spark, odd_dir):
    docs, steps = spark.read.parquet(f"{odd_dir}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        path = corpus_pipeline.work_dir(spark, "stages")
        stage(spark, docs, odd_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        steps[name] = docs.count()
        assert name == "pieces" or docs.columns == columns
    assert 0 < steps["near_duplicates"] < steps["lines"] == steps["quality"] < 1000
    assert steps["pieces"] == steps["mix"]


def test_last_stage_encodes_texts_without_any_space(spark, make_docs, odd_dir):
    pieces = corpus_pipeline.encode_pieces(spark, make_docs(["9" * 60_000, "語" * 60_000, None]), odd_dir)
    assert [r.restored for r in pieces.orderBy("doc_id").collect()] == [True] * 3
