"""Skew-tolerant running aggregates over ordered groups of any size.

A window function sorts each group in one task, which fails when one account or topic partition holds a large
share of the rows. This module splits large groups into blocks of consecutive rows, runs windows within each
block, and combines the results with the aggregates of preceding or following blocks. The rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerflow.operators.frames import null_safe_join, with_column_evaluated_once
from ledgerflow.operators.skew import get_sample_size, probes

_BLOCK_COLUMNS = ("_is_cut", "_block")


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's preceding or following rows, excluding the current row. Nulls are ignored."""

    value: Column
    over_window: Callable[[Column], Column]
    over_block: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda v, _: F.sum(v), _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over following rows, or 0 if there are none."""
    return replace(sum_before(value), looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum over preceding rows."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), F.greatest)


def last_before(value: Column) -> RunningAggregate:
    """Return the last preceding non-null value. Wrap it in a struct to get the previous row's value even if null."""
    return RunningAggregate(
        value,
        _last_non_null,
        lambda v, sort_key: F.max_by(v, F.when(v.isNotNull(), sort_key)),
        F.coalesce,
    )


def first_after(value: Column) -> RunningAggregate:
    """Return the first following non-null value."""

    def over_block(v: Column, sort_key: Column) -> Column:
        return F.min_by(v, F.when(v.isNotNull(), sort_key))

    return RunningAggregate(
        value, _last_non_null, over_block, F.coalesce, looks_ahead=True
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows split into blocks. Chained `with_running` calls reuse the blocks and the shuffle."""

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group by `keys`, which may be empty. `order` is ascending, nulls first, and must be unique within a group."""
        return cls(_with_blocks(df, keys, order), keys, order)

    def with_running(self, **columns: RunningAggregate) -> OrderedGroups:
        block_keys = [*self.keys, *_BLOCK_COLUMNS]
        inputs = {name: f"_input_{name}" for name in columns}
        carried = {name: f"_carried_{name}" for name in columns}
        df = self.blocked.withColumns(
            {inputs[name]: aggregate.value for name, aggregate in columns.items()}
        )

        def apply_window(
            name: str, partition: Sequence[str], order: Sequence[str]
        ) -> Column:
            aggregate = columns[name]
            return aggregate.over_window(F.col(inputs[name])).over(
                _directional_window(partition, order, aggregate.looks_ahead)
            )

        # Groups are split only at sampled rows, so there are at most twice as many block summaries as samples.
        sort_key = F.struct(*self.order)
        block_summaries = (
            df.filter("_is_cut")
            .groupBy(*block_keys)
            .agg(
                *[
                    columns[name].over_block(F.col(value), sort_key).alias(value)
                    for name, value in inputs.items()
                ]
            )
        )
        cross_block_df = block_summaries.select(
            *block_keys,
            *[
                apply_window(name, block_keys[:-1], ["_block"]).alias(carried[name])
                for name in columns
            ],
        )
        within_block_df = df.withColumns(
            {name: apply_window(name, block_keys, self.order) for name in columns}
        )
        combined_df = null_safe_join(
            within_block_df, F.broadcast(cross_block_df), block_keys, "left"
        ).withColumns(
            {
                name: aggregate.combine(F.col(name), F.col(carried[name]))
                for name, aggregate in columns.items()
            }
        )
        return replace(
            self, blocked=combined_df.drop(*inputs.values(), *carried.values())
        )

    def rows(self) -> DataFrame:
        return self.blocked.drop(*_BLOCK_COLUMNS)


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns to `df`; see `OrderedGroups`."""
    return OrderedGroups.of(df, keys, order).with_running(**columns).rows()


def _with_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Assign each row a block index: the number of its group's sampled boundaries at or before it."""
    sort_key = F.struct(*order)
    sample_df = probes(
        df,
        [*keys, *order],
        F.struct(_group_hash(keys).alias("group"), sort_key.alias("place")),
    )
    boundaries = F.sort_array(F.collect_list("_probe.place")).alias("_cuts")
    if keys:
        boundaries_by_group = sample_df.groupBy(
            F.col("_probe.group").alias("_group")
        ).agg(boundaries)
        df = df.join(
            F.broadcast(boundaries_by_group),
            _group_hash(keys) == F.col("_group"),
            "left",
        )
    else:
        df = df.withColumn("_cuts", sample_df.agg(boundaries).scalar())
    df = df.withColumns(
        {"_is_cut": F.col("_cuts").isNotNull(), "_place": sort_key, "_passed": F.lit(0)}
    )

    # Binary search, unrolled into projections so that it stays in whole-stage codegen.
    for bit in reversed(range(get_sample_size(df.sparkSession).bit_length())):
        step = 1 << bit
        boundary_reached = F.get("_cuts", F.col("_passed") + (step - 1)) <= F.col(
            "_place"
        )
        df = df.withColumn(
            "_passed", F.col("_passed") + F.when(boundary_reached, step).otherwise(0)
        )
    # Optimization barrier: tracing a join key back through these projections would double its expression at each one.
    return with_column_evaluated_once(
        df.drop("_group", "_cuts", "_place"), "_block", F.col("_passed")
    ).drop("_passed")


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


def _directional_window(
    partition: Sequence[str], order: Sequence[str], looks_ahead: bool
) -> WindowSpec:
    """Build a window over the preceding or following rows.

    Following rows are scanned in reverse order, because Spark recomputes a shrinking frame for every row.
    """
    sort_columns = [F.desc(name) if looks_ahead else F.asc(name) for name in order]
    return (
        Window.partitionBy(*partition)
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried, F.lit(0))
