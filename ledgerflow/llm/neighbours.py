"""Approximate nearest neighbour search over learned partitions.

A router trained on a sample assigns each vector to its most probable partition and sends each query to its
top-ranked partitions, where exact distances are computed. A partition's vectors and queries are both split into
blocks, and each task compares one pair of blocks, so skewed partitions and duplicate vectors cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import lengths_to_offsets, is_run_start, position_in_run
from ledgerflow.llm.routing import Router, fit_router
from ledgerflow.llm.training import draw_sample
from ledgerflow.operators.skew import lookup_join
from ledgerflow.scratch import materialize

_QUERY_BATCH_SIZE = 128
_VALUES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class PartitionIndex:
    """A vector index over learned partitions.

    `entries` is a materialized table of `entry, vec_id, embedding, partition`. `sizes` holds the row count of each
    learned partition.
    """

    router: Router
    entries: DataFrame
    sizes: np.ndarray
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        sample_rows: int = 6_000,
        recall: float = 0.97,
        block_rows: int = 16_384,
    ) -> PartitionIndex:
        """Build an index from `vec_id, embedding` rows; other columns are ignored.

        The router is trained on at most `sample_rows` distinct vectors of the most common dimension, and probes
        enough partitions to reach `recall` on a holdout set. Rows are dropped if the id or the vector is null,
        or if the vector is empty, all zero or has a null or non-finite component. Only vectors of the same
        dimension are compared. Duplicate rows are indexed as separate entries.
        """
        valid_df = _filter_valid_vectors(vectors)
        dim_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        dim, count = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
        sample = draw_sample(
            valid_df.filter(F.size("embedding") == dim).select("embedding"),
            count,
            sample_rows,
        )
        router = fit_router(
            _to_matrix(sample.toArrow()["embedding"].combine_chunks(), dim), recall
        )

        top_partition = _select_partitions(
            router, lambda ranked: np.arange(ranked.shape[1]) == 0
        )[0]
        entries = materialize(
            valid_df.withColumns(
                {"partition": top_partition, "entry": F.monotonically_increasing_id()}
            )
        )
        sizes = dict(
            entries.filter(F.col("partition") >= 0)
            .groupBy("partition")
            .count()
            .collect()
        )
        return cls(
            router,
            entries,
            np.array([sizes.get(part, 0) for part in range(len(router.bias))]),
            block_rows,
        )

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return `query_id, rank, vec_id, score` for the `k` nearest entries found per valid `vec_id, embedding` row.

        The score is the Euclidean distance in double precision. Ties go to the smaller id. A query gets fewer than
        `k` rows only if the index has fewer candidates.
        """
        return self._search(
            _filter_valid_vectors(queries).withColumn(
                "entry", -1 - F.monotonically_increasing_id()
            ),
            k,
        )

    def neighbours(self, query_filter: Column, k: int = 10) -> DataFrame:
        """Like `search`, but query with the entries that match a filter on `vec_id`, excluding self-matches."""
        return self._search(self.entries.filter(query_filter).drop("partition"), k)

    def _search(self, queries: DataFrame, k: int) -> DataFrame:
        probes, sizes = self.router.probes, self.sizes

        def is_probed(ranked: np.ndarray) -> np.ndarray:
            ranked_sizes = sizes.take(ranked, mode="clip")
            return (np.arange(ranked.shape[1]) < probes) | (
                np.cumsum(ranked_sizes, axis=1) - ranked_sizes <= k
            )

        routed_df = materialize(
            queries.withColumn("partition", _select_partitions(self.router, is_probed))
        )
        probes_df = routed_df.withColumn("partition", F.explode("partition"))
        grid = materialize(
            self._blocks(self.entries, "down").join(
                self._blocks(probes_df, "across"), "partition"
            )
        )
        cells = _group_by_cell(probes_df, grid, "across", "down").cogroup(
            _group_by_cell(self.entries, grid, "down", "across")
        )
        schema = "query long, query_id long, vec_id long, score double"
        matches_df = cells.applyInArrow(
            lambda query_rows, entry_rows: _nearest_in_cell(query_rows, entry_rows, k),
            schema,
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy("score", "vec_id")
        )
        return matches_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def _blocks(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("partition").agg(
            F.ceil(F.count("*") / self.block_rows).alias(output_col)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so the upper bound on the largest component also rejects NaN.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(
        F.col("vec_id").isNotNull()
        & (max_abs > 0)
        & (max_abs < float("inf"))
        & has_no_nulls
    )


def _select_partitions(
    router: Router, is_selected: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Return an array column of each `embedding`'s ranked partitions, filtered by `is_selected`."""

    def route(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        routes = []
        for dim in np.unique(dims):
            ranked = router.ranked_partitions(
                _to_matrix(vectors.filter(dims == dim), dim)
            )
            mask = np.broadcast_to(is_selected(ranked), ranked.shape)
            routes.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(mask.sum(axis=1)), ranked[mask]
                )
            )
        return pa.concat_arrays(routes).take(
            np.argsort(np.argsort(dims, kind="stable"))
        )

    return F.arrow_udf(route, "array<long>")("embedding")


def _group_by_cell(
    df: DataFrame, grid: DataFrame, salt_col: str, replica_col: str
) -> GroupedData:
    """Group `df` by grid cell, hashing each row to one `salt_col` block and copying it to every `replica_col` block."""
    salted_df = lookup_join(df, grid, ["partition"], ["entry", "partition"])
    salted_df = salted_df.withColumn(
        salt_col, F.pmod(F.xxhash64("entry"), F.col(salt_col))
    )
    salted_df = salted_df.withColumn(
        replica_col,
        F.explode(F.sequence(F.lit(0).cast("long"), F.col(replica_col) - 1)),
    )
    return salted_df.groupBy("partition", "down", "across")


def _nearest_in_cell(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    query_indices = [np.empty(0, np.int64)]
    entry_indices = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if len(queries) and len(entries):
        dim = len(entries["embedding"][0])
        entries, entry_matrix = _limit_duplicate_vectors(entries, dim, k + 1)
        query_matrix = _to_matrix(queries["embedding"].combine_chunks(), dim)
        query_keys = queries["entry"].to_numpy()
        entry_keys = entries["entry"].to_numpy()
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            rows, columns = _find_candidate_pairs(
                query_matrix[start : start + _QUERY_BATCH_SIZE], entry_matrix, k + 1
            )
            is_not_self = query_keys[rows + start] != entry_keys[columns]
            rows = rows[is_not_self] + start
            columns = columns[is_not_self]
            distances = _compute_exact_distances(
                query_matrix, entry_matrix, rows, columns
            )
            order = np.lexsort([columns, distances, rows])
            top_k = order[position_in_run(is_run_start(rows[order])) < k]
            query_indices.append(rows[top_k])
            entry_indices.append(columns[top_k])
            scores.append(distances[top_k])
    matched_queries = queries.select(["entry", "vec_id"]).take(
        np.concatenate(query_indices)
    )
    columns = [
        *matched_queries.columns,
        entries["vec_id"].take(np.concatenate(entry_indices)),
        np.concatenate(scores),
    ]
    return pa.table(columns, names=["query", "query_id", "vec_id", "score"])


def _limit_duplicate_vectors(
    entries: pa.Table, dim: int, max_copies: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the entries sorted by id and their matrix, keeping at most `max_copies` of each vector.

    Identical vectors tie on distance, so only those with the smallest ids can appear in the results.
    """
    entries = entries.sort_by("vec_id")
    matrix = _to_matrix(entries["embedding"].combine_chunks(), dim)
    vector_bytes = pa.Array.from_buffers(
        pa.binary(matrix.strides[0]), len(matrix), [None, pa.py_buffer(matrix)]
    )
    codes = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    keep_indices = np.sort(
        order[position_in_run(is_run_start(codes[order])) < max_copies]
    )
    return entries.take(keep_indices), matrix[keep_indices]


def _find_candidate_pairs(
    queries: np.ndarray, entries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate index pairs that include each query's `k` nearest entries.

    Uses a single matrix product, with a tolerance for its rounding errors.
    """
    sq_norms = np.einsum("ij,ij->i", entries, entries)
    approx_scores = sq_norms - 2 * (queries @ entries.T)
    kth = min(k, len(entries)) - 1
    threshold = np.partition(approx_scores + 1e-11 * sq_norms, kth, axis=1)[
        :, kth
    ] + 2e-11 * np.sum(queries**2, axis=1)
    return np.nonzero(~(approx_scores - 1e-11 * sq_norms > threshold[:, None]))


def _compute_exact_distances(
    queries: np.ndarray, entries: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the exact Euclidean distance of each pair, summing squared differences in component order."""
    batches = np.array_split(
        np.arange(len(rows)), len(rows) * entries.shape[1] // _VALUES_PER_BATCH + 1
    )
    sums = [
        np.cumsum((queries[rows[batch]] - entries[columns[batch]]) ** 2, axis=1)[
            :, -1
        ].copy()
        for batch in batches
    ]
    return np.sqrt(np.concatenate(sums))


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dim)
