"""Exact and approximate quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordered import sum_after, sum_before, with_running

# The relative rank error of an approximate quantile is at most 1 / _ACCURACY.
_ACCURACY = 2_000


def estimate_quantiles(value: Column, **quantiles: float) -> list[Column]:
    """Return one aggregate per named quantile. All share a single mergeable sketch of the values."""
    estimates = F.percentile_approx(value, list(quantiles.values()), _ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]


def exact_medians(
    histogram: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute each group's `median` and `size` from its distinct values and their `count`.

    The first column of `order` holds the values; the rest only break ties. Spark's built-in `median` collects
    all of a group's values in one task. Instead, this finds the one or two middle values, which have at most
    half of the group on either side, and averages them.
    """
    count, value_column = F.col("count"), order[0]
    cumulative_df = with_running(
        histogram, keys, order, below=sum_before(count), above=sum_after(count)
    )
    size = F.col("below") + count + F.col("above")
    middle_df = cumulative_df.filter(2 * F.greatest("below", "above") <= size)
    return middle_df.groupBy(*keys).agg(
        ((F.min(value_column) + F.max(value_column)) / 2).alias("median"),
        F.max(size).alias("size"),
    )
