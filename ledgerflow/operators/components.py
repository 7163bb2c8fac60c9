"""Connected and strongly connected components (SCCs) of a graph of `src, dst` edges with string node IDs.

Both algorithms need a number of iterations logarithmic in the graph size, regardless of path length,
and neither sends a component of unbounded size to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.kernels import find_component_roots, kosaraju_scc
from ledgerflow.operators.skew import lookup_join
from ledgerflow.scratch import materialize, materialize_with_count

EDGE_COLUMNS = ("src", "dst")

# Pruning continues only while an iteration retains less than this fraction of the edges, which limits iterations.
_PRUNE_RATIO_THRESHOLD = 0.8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for each endpoint, ignoring edge direction. The component ID is one of its nodes.

    In each iteration, every task contracts its local edges into a few roots. Nodes shared between tasks
    link their roots, and those links form the smaller graph for the next iteration.
    """
    levels = []
    while True:
        roots = _find_local_roots(edges, seed=len(levels))
        # A node has at most one row per task here, regardless of its degree.
        labels = roots.withColumn(
            "component", F.min("root").over(Window.partitionBy("node"))
        ).distinct()
        is_link = F.col("root") != F.col("component")
        labels, link_count = materialize_with_count(labels, is_link)
        levels.append(labels.filter(~is_link).drop("root"))
        if not link_count:
            return reduce(_propagate_components, reversed(levels))
        edges = (
            labels.filter(is_link)
            .select("root", "component")
            .toDF(*EDGE_COLUMNS)
            .distinct()
        )


def strongly_connected_components(
    edges: DataFrame, edges_per_task: int = 200_000
) -> DataFrame:
    """Return `node, component` for at least every node on a cycle. `edges` must be distinct.

    The graph is partitioned into subgraphs that no cycle crosses, starting with its connected components.
    A subgraph with at most `edges_per_task` edges is solved in one task. Larger ones are pruned, then each node
    is labeled with its minimum ancestor and minimum descendant under a random ordering. If the two match, that
    label is its component; otherwise the pair identifies its smaller subgraph for the next iteration.
    """
    subgraphs = connected_components(edges).select(
        F.col("node").alias("src"), F.xxhash64("component").alias("piece")
    )
    edges = materialize(lookup_join(edges, subgraphs, ["src"], EDGE_COLUMNS))
    scc_dfs = []
    for seed in count():
        oversized_df = (
            edges.groupBy("piece").count().filter(F.col("count") > edges_per_task)
        )
        oversized_df, oversized_count = materialize_with_count(oversized_df)
        scc_dfs.append(
            _find_scc_per_subgraph(
                lookup_join(edges, oversized_df, ["piece"], EDGE_COLUMNS, "left_anti")
            )
        )
        if not oversized_count:
            break
        edges = prune_sources_and_sinks(
            lookup_join(
                edges, oversized_df, ["piece"], EDGE_COLUMNS, "left_semi"
            ).select(*EDGE_COLUMNS)
        )
        upstream = _find_min_ancestors(edges, seed).toDF("node", "upstream")
        downstream = _find_min_ancestors(
            edges.select("dst", "src").toDF(*EDGE_COLUMNS), seed
        ).toDF("node", "downstream")
        labels = materialize(upstream.join(downstream, "node"))
        is_resolved = F.col("upstream") == F.col("downstream")
        scc_dfs.append(
            labels.filter(is_resolved).select(
                "node", F.col("upstream").alias("component")
            )
        )
        edges = _filter_intra_subgraph_edges(
            edges,
            labels.filter(~is_resolved).select(
                "node", F.xxhash64("upstream", "downstream")
            ),
        )
    return materialize(reduce(DataFrame.unionByName, scc_dfs))


def prune_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of source and sink nodes, which cannot be on a cycle, until an iteration removes too few."""
    edges, edge_count = materialize_with_count(edges)
    while True:
        internal_nodes = materialize(
            edges.select("src").distinct().intersect(edges.select("dst").distinct())
        )
        outgoing_edges = lookup_join(
            edges, internal_nodes, ["src"], EDGE_COLUMNS, "left_semi"
        )
        internal_edges = lookup_join(
            outgoing_edges,
            internal_nodes.toDF("dst"),
            ["dst"],
            EDGE_COLUMNS,
            "left_semi",
            measured_on=edges,
        )
        previous_count, (edges, edge_count) = edge_count, materialize_with_count(
            internal_edges
        )
        if edge_count >= _PRUNE_RATIO_THRESHOLD * previous_count:
            return edges


def label_by_min_node(components: DataFrame) -> DataFrame:
    """Map `node, component` rows to `node`, its component's minimum node (`least`) and the component's `size`."""
    summaries = components.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return lookup_join(components, summaries, ["component"], ["node"]).drop("component")


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return `node, root` per partition. Roots are chosen by hash so a steady fraction of nodes is eliminated."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        table = pa.Table.from_batches(buffered_batches)
        endpoints = (
            pa.chunked_array(table["src"].chunks + table["dst"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate(
            [table["src_draw"].to_numpy(), table["dst_draw"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        roots = find_component_roots(
            len(nodes), *np.split(np.argsort(hash_order)[codes], 2)
        )
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})

    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    bidirectional_edges = edges.select(
        F.inline(F.array(F.struct(*EDGE_COLUMNS), reversed_edge))
    )
    # Rebalancing co-locates a node's edges, but splits those of high-degree nodes to bound partition size.
    rebalanced_edges = bidirectional_edges.hint("rebalance", "src")
    hashed_edges = rebalanced_edges.withColumns(
        {f"{end}_draw": F.xxhash64(end, F.lit(seed)) for end in EDGE_COLUMNS}
    )
    return hashed_edges.mapInArrow(contract_partition, "node string, root string")


def _propagate_components(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    """Assign each node in `fine` the component that later iterations (`coarse`) found for its root."""
    joined_df = lookup_join(
        fine, coarse.toDF("component", "final"), ["component"], ["node"], "left"
    )
    return materialize(
        joined_df.select("node", F.coalesce("final", "component").alias("component"))
    )


def _find_scc_per_subgraph(edges: DataFrame) -> DataFrame:
    def find_scc(subgraph: pa.Table) -> pa.Table:
        component_by_node = kosaraju_scc(
            zip(subgraph["src"].to_pylist(), subgraph["dst"].to_pylist())
        )
        return pa.table(
            {
                "node": list(component_by_node),
                "component": list(component_by_node.values()),
            }
        )

    return edges.groupBy("piece").applyInArrow(
        find_scc, "node string, component string"
    )


def _find_min_ancestors(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's minimum ancestor, including itself, under a hash ordering determined by `seed`."""
    nodes = edges.select(F.explode(F.array(*EDGE_COLUMNS)).alias("node")).distinct()
    labels = materialize(
        nodes.withColumn(
            "label", F.struct(F.xxhash64("node", F.lit(seed)).alias("draw"), "node")
        )
    )
    changes = True
    while changes:
        # Pointer jumping: ancestors of a node's label are also its ancestors, so long paths converge in few steps.
        paths = edges.union(labels.select("label.node", "node"))
        candidates = lookup_join(
            paths, labels.toDF("src", "label"), ["src"], EDGE_COLUMNS
        )
        candidates = candidates.select(F.col("dst").alias("node"), "label")
        all_labels = candidates.unionByName(
            labels.withColumn("before", F.col("label")), allowMissingColumns=True
        )
        min_labels = all_labels.groupBy("node").agg(
            F.min("label").alias("label"), F.min("before").alias("before")
        )
        min_labels, changes = materialize_with_count(
            min_labels, F.col("label") != F.col("before")
        )
        labels = min_labels.drop("before")
    return labels.select("node", "label.node")


def _filter_intra_subgraph_edges(edges: DataFrame, subgraphs: DataFrame) -> DataFrame:
    """Keep edges with both endpoints in the same subgraph, given `node, piece` assignments."""
    labeled_edges = materialize(
        lookup_join(edges, subgraphs.toDF("src", "piece"), ["src"], EDGE_COLUMNS)
    )
    return materialize(
        lookup_join(
            labeled_edges,
            subgraphs.toDF("dst", "piece"),
            ["dst", "piece"],
            EDGE_COLUMNS,
            "left_semi",
        )
    )
