"""The corpus pipeline: from raw documents to piece identifiers.

Each stage takes the documents that the one before kept, and its result is written
before the next one reads it:

1. quality: documents that the quality model rejects go;
2. lines: lines that recur in different documents go;
3. near_duplicates: one document of every near-duplicate group stays;
4. mix: documents are repeated or left out so that sources reach their target weights;
5. pieces: texts become piece identifiers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from llm import line_templates, pieces, quality, shingle_join, source_mix
from spotcast.session import work_dir
from spotcast.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality is good enough."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that recur in different documents."""
    return (line_templates.without_recurring_lines(docs)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of every near-duplicate group."""
    return shingle_join.representatives(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece identifiers of every document."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns what the last one makes."""
    work = work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
