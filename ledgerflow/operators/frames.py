"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst inlines a regular column's expression into each downstream filter on it, which would parse
    a message several times. Emitting the column from a generator acts as an optimization barrier.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on `keys` using null-safe equality."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by `order` for each key, using partial aggregation before the shuffle."""
    return _select_row_per_key(df, keys, order, F.max_by)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by `order` for each key."""
    return _select_row_per_key(df, keys, order, F.min_by)


def most_frequent(name: str, count: Column) -> Column:
    """Aggregate distinct values and their `count` to the non-null mode, breaking ties by the smallest value."""
    return F.min(F.when(F.col(name).isNotNull(), F.struct(-count, name)))[name]


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source."""
    tagged_dfs = [
        df.select(F.lit(name).alias(source_column), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(
        Column.__add__, [F.when(condition, 1).otherwise(0) for condition in conditions]
    )


def concat_true_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or "" if there are none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("_row")
    )
    return aggregated_df.select(
        *[
            name if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        ]
    )
