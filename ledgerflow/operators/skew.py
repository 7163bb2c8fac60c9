"""Salted joins for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, so it does not
help when one side is an aggregate or when the result is grouped on the join key. These joins instead salt
each key in proportion to its size: the rows of a hot key are spread across salt values, and matching rows on
the other side are replicated for each salt. Other keys have a single salt and are not replicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.frames import null_safe_join
from ledgerflow.session import get_shuffle_partitions

_SAMPLES_PER_PARTITION = 8
_MAX_SAMPLES = 65_535


def get_sample_size(spark: SparkSession) -> int:
    """Return a sample size that gives several splits per shuffle partition but is small enough to broadcast."""
    return min(get_shuffle_partitions(spark) * _SAMPLES_PER_PARTITION - 1, _MAX_SAMPLES)


def probes(df: DataFrame, id_cols: Sequence[str], value: Column) -> DataFrame:
    """Uniformly sample `value` from at most `get_sample_size` rows, as `_probe`, to estimate its distribution.

    Sampling depends only on `id_cols`, so a recomputed stage gets the same sample. The sample affects only
    how work is partitioned, never the result.
    """
    row_hash = F.xxhash64(*id_cols)
    buckets = df.groupBy(F.pmod(row_hash, F.lit(get_sample_size(df.sparkSession))))
    return buckets.agg(F.min_by(value, row_hash).alias("_probe")).select("_probe")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed `df` to a `lookup` with few rows per key, using null-safe equality.

    `id_cols` uniquely identify the rows of `df`. `how` is `inner`, `left`, `left_semi` or `left_anti`.
    Salting adds at most `get_sample_size` keys to the lookup. If `df` is expensive to compute, pass a cheaper
    DataFrame with the same keys as `measured_on` to use for hot key detection.
    """
    if is_broadcastable(lookup):
        return null_safe_join(df, lookup, keys, how)
    salts = _SaltCounts.measure(
        df if measured_on is None else measured_on, keys, id_cols, "_lane"
    )
    return null_safe_join(
        salts.deal(df), salts.copy(lookup), [*keys, salts.name], how
    ).drop(salts.name)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id_cols: Sequence[str],
    right_id_cols: Sequence[str],
) -> DataFrame:
    """Perform a null-safe inner join, salting keys that are hot on either or both sides."""
    left_salts = _SaltCounts.measure(left, keys, left_id_cols, "_left_lane")
    right_salts = _SaltCounts.measure(right, keys, right_id_cols, "_right_lane")
    salt_cols = [left_salts.name, right_salts.name]
    return null_safe_join(
        right_salts.copy(left_salts.deal(left)),
        left_salts.copy(right_salts.deal(right)),
        [*keys, *salt_cols],
    ).drop(*salt_cols)


@dataclass(frozen=True)
class _SaltCounts:
    """The number of salt values for each hot key on one side of a join: one per occurrence in the sample."""

    counts: DataFrame
    keys: Sequence[str]
    identity: Sequence[str]
    name: str

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], salt_col: str
    ) -> _SaltCounts:
        key_counts = (
            probes(df, id_cols, F.xxhash64(*keys))
            .groupBy("_probe")
            .agg(F.count("*").alias("_lanes"))
        )
        # Safe to broadcast: at most `get_sample_size` rows with two numeric columns.
        return cls(
            F.broadcast(key_counts.filter(F.col("_lanes") > 1)), keys, id_cols, salt_col
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign each row of the sampled side one of its key's salt values."""
        return self._with_lane(df, F.pmod(F.xxhash64(*self.identity), "_lanes"))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row of the other side across all of its key's salt values."""
        return self._with_lane(df, F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1)))

    def _with_lane(self, df: DataFrame, salt: Column) -> DataFrame:
        with_counts = df.join(
            self.counts, F.xxhash64(*self.keys) == F.col("_probe"), "left"
        ).fillna({"_lanes": 1})
        return with_counts.withColumn(self.name, salt).drop("_probe", "_lanes")
