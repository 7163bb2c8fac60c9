"""Tests for nearest-neighbour search over learned partitions, compared with brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.neighbours import PartitionIndex
from ledgerflow.llm.routing import partition_graph
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def test_graph_partitions_are_balanced_and_do_not_mix_cliques():
    graph = np.array(
        [
            [other for other in range(64) if other % 2 == node % 2 and other != node]
            for node in range(64)
        ]
    )
    partition_ids = partition_graph(graph, depth=2)
    assert np.bincount(partition_ids).tolist() == [16] * 4
    assert set(partition_ids[::2]).isdisjoint(partition_ids[1::2])


@pytest.mark.parametrize("spread", [0, 4], ids=["uniform", "clustered"])
def test_recall_against_brute_force(spark, no_broadcast, spread):
    rng = np.random.default_rng(5)
    centres = spread * rng.normal(size=(30, 24))
    vectors = (
        centres[rng.integers(30, size=3000)] + rng.normal(size=(3000, 24))
    ).astype(np.float32)
    vectors[2000:] = vectors[2000]
    index = PartitionIndex.build(
        table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist())),
        sample_rows=1200,
        block_rows=100,
    )
    assert index.sizes.sum() == 3000 and index.router.probes <= (
        5 if spread else 14
    ) < len(index.sizes)

    neighbours_by_query = defaultdict(list)
    for query_id, _, neighbour_id, distance in sorted(
        collect_rows(index.neighbours(F.col("vec_id") % 20 == 0))
    ):
        assert distance == pytest.approx(
            math.dist(vectors[query_id].tolist(), vectors[neighbour_id].tolist()),
            rel=1e-14,
        )
        neighbours_by_query[query_id].append((distance, neighbour_id))
    assert len(neighbours_by_query) == 150 and all(
        len(nearest) == 10 and nearest == sorted(nearest)
        for nearest in neighbours_by_query.values()
    )
    recalls = []
    for query_id, nearest in sorted(neighbours_by_query.items()):
        ranked_ids = np.argsort(
            np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1),
            kind="stable",
        )
        recalls.append(
            len(
                set(ranked_ids[ranked_ids != query_id][:10])
                & {neighbour_id for _, neighbour_id in nearest}
            )
            / 10
        )
    assert np.mean(recalls[:100]) >= 0.9 and recalls[100:] == [1] * 50


def test_handles_invalid_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (2, [1.0, 3.0]), (2, [1.0, 3.0]), (3, [1.0, -3.0])]
    rows += [(4, [1.0]), (5, [-3.0]), (None, [1.0, 0.0])]
    index = PartitionIndex.build(
        with_conflicting_columns(
            table(spark, VECTOR_SCHEMA, rows + list(enumerate(invalid_vectors, 10)))
        )
    )
    neighbours_df = index.neighbours(~F.col("vec_id").isin(2, 3, 5))
    assert_same_rows(
        neighbours_df, [(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 3.0), (4, 1, 5, 4.0)]
    )
    queries_df = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, [(1, [1.0, 0.0]), (8, None), (9, [1.0, 1.0, 1.0])])
    )
    assert collect_rows(index.search(queries_df, k=1)) == [(1, 1, 1, 0.0)]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        PartitionIndex.build(table(spark, VECTOR_SCHEMA, []))
        .neighbours(F.lit(True))
        .count()
        == 0
    )
