"""Queries that run each operator over a full corpus table with production parameters; see `tables` for schemas."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.boilerplate import extract_main_text
from ledgerflow.llm.bpe import Vocabulary, encode_documents
from ledgerflow.llm.jaccard import similarity_components
from ledgerflow.llm.mixing import Mixture, lexical_diversity, cyclic_weights
from ledgerflow.llm.neighbours import PartitionIndex
from ledgerflow.llm.quality import QualityModel, fit_quality
from ledgerflow.llm.shingles import Similarity
from ledgerflow.llm.tables import read_corpus_table, read_documents
from ledgerflow.llm.toxicity import ToxicityModel, fit_toxicity


@dataclass(frozen=True)
class Classifier:
    """A classifier for one column of `labels`. One of its `folds` folds is held out from training for evaluation."""

    fit: Callable[[DataFrame, DataFrame], QualityModel | ToxicityModel]
    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def score(self, spark: SparkSession, data_dir: str) -> Column:
        """Train on the corpus and return an expression that scores the `text` column of any table."""
        labels = read_corpus_table(spark, data_dir, "labels").filter(
            ~self._is_held_out()
        )
        documents = read_corpus_table(spark, data_dir, "documents")
        return self.fit(
            documents, labels.select("doc_id", F.col(self.label).alias("label"))
        ).score("text")

    def predictions(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return `doc_id, held_out, score, predicted` for each document. Rows with a null id are never held out."""
        held_out = self._is_held_out().alias("held_out")
        score = self.score(spark, data_dir).alias("score")
        scored_df = read_documents(spark, data_dir).select("doc_id", held_out, score)
        return scored_df.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )

    def _is_held_out(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )


QUALITY = Classifier(fit_quality, "quality", folds=5, held_out_fold=0, threshold=0.3)
TOXICITY = Classifier(fit_toxicity, "toxic", folds=3, held_out_fold=1, threshold=0.7)


def production_mixture() -> Mixture:
    """Return the production data mixture.

    The word budget equals the corpus size and is split 5:2:1, with at most three epochs and a preference for
    lexically diverse texts.
    """
    return Mixture(
        cyclic_weights((5, 2, 1)), quality=lexical_diversity(), budget=1.0, max_epochs=3
    )


def encode_with_digests(documents: DataFrame) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and of the decoded text."""
    encoded_df = encode_documents(documents, Vocabulary.load(), with_decoded=True)
    digests = [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded_df.select("doc_id", "n_tokens", *digests, "token_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the production mixture takes from each document."""
    return production_mixture().plan(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the acceptance threshold."""
    return QUALITY.predictions(spark, data_dir)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests for comparison against another tokenizer."""
    return encode_with_digests(read_documents(spark, data_dir)).drop("token_ids")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of documents linked by at least 90% Jaccard similarity on three-word shingles."""
    return similarity_components(
        read_corpus_table(spark, data_dir, "documents"), Similarity(words=3, percent=90)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    return TOXICITY.predictions(spark, data_dir)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    index = PartitionIndex.build(read_corpus_table(spark, data_dir, "embeddings"))
    return index.neighbours(F.col("vec_id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
