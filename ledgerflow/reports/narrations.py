"""Reports on frequent and near-duplicate narrations (payment descriptions)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import text
from ledgerflow.operators.frames import with_column_evaluated_once
from ledgerflow.operators.similarity import find_similar_texts


def dominant_narrations(ledger: DataFrame, one_in: int = 200) -> DataFrame:
    """Return narrations that account for at least 1 / `one_in` of the rows with a narration.

    Counts are partially aggregated before the shuffle, and the total reuses that shuffle. This costs little more
    than a sketch, so `estimated_rows` is exact despite its name.
    """
    counts = (
        _extract_narrations(ledger)
        .groupBy("narration")
        .agg(F.count("*").alias("estimated_rows"))
    )
    return counts.filter(
        F.col("estimated_rows") * one_in >= counts.agg(F.sum("estimated_rows")).scalar()
    )


def narration_variants(ledger: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Find pairs of near-duplicate narrations, such as misspelt or truncated variants."""
    pairs = find_similar_texts(_extract_narrations(ledger).toDF("text"), min_similarity)
    return pairs.toDF("narration_a", "narration_b", "similarity")


def _extract_narrations(ledger: DataFrame) -> DataFrame:
    with_narration = with_column_evaluated_once(
        ledger, "narration", text.narration(F.col("transaction_details"))
    )
    return with_narration.select("narration").dropna()
