"""Fixtures of the corpus tests: the suite's session, and documents made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, or from (doc_id, text, lang, source) tuples."""
    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "en", "s") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    return make


@pytest.fixture
def words():
    """A source of invented sentences, the same ones each time."""
    rng = random.Random(3)
    syllables = ["ba", "du", "ki", "lo", "me", "nu", "pa", "ri", "so", "te", "vu", "za"]

    def sentence(n: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))
    return sentence
