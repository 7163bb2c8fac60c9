"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the full output of the previous stage and `sf_dir` is
the corpus directory, which holds the labelled documents used to train the classifiers. Every stage except the
last preserves the columns of `docs`, including any beyond `doc_id, text, source`. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.jaccard import drop_near_duplicates
from ledgerflow.llm.queries import (
    QUALITY,
    TOXICITY,
    encode_with_digests,
    production_mixture,
)
from ledgerflow.llm.shingles import Similarity
from ledgerflow.llm.tables import read_corpus_table
from ledgerflow.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Texts that are null or have no words are treated as non-toxic."""
    return docs.filter(TOXICITY.score(spark, sf_dir) < TOXICITY.threshold)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including those with null or blank text."""
    return docs.filter(QUALITY.score(spark, sf_dir) >= QUALITY.threshold)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document may appear up to three times."""
    return production_mixture().apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids`. Null text has no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's `documents` table, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
