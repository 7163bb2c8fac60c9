"""Transfer graph analysis: connected components, cycle detection and fund tracing."""

from __future__ import annotations

from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.components import (
    EDGE_COLUMNS,
    connected_components,
    label_by_min_node,
    strongly_connected_components,
)
from ledgerflow.operators.frames import most_frequent
from ledgerflow.operators.kernels import earliest_arrivals
from ledgerflow.operators.ledger import filter_has_account, filter_valid_date
from ledgerflow.operators.skew import lookup_join
from ledgerflow.scratch import materialize, materialize_with_count, scratch_copy
from ledgerflow.transfers.legs import PARTIES, outgoing_transfers

_TRACE_COLUMNS = ("account_number", "source_account", "reached_at")
_MIN_TIMESTAMP = -(2**63)


def linked_groups(ledger: DataFrame) -> DataFrame:
    """Assign each account and payee to its connected component, ignoring transfer direction."""
    edges = outgoing_transfers(ledger).select(*PARTIES).toDF(*EDGE_COLUMNS).distinct()
    components = label_by_min_node(connected_components(edges)).withColumnRenamed(
        "node", "account_number"
    )
    accounts = filter_has_account(ledger).select("account_number").distinct()
    return accounts.join(components, "account_number", "full").select(
        "account_number",
        F.coalesce("least", "account_number").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def circles(ledger: DataFrame) -> DataFrame:
    """Return each account on a cycle, with its strongly connected component and outgoing transfer count within it."""
    edges = materialize(outgoing_transfers(ledger).groupBy(*PARTIES).count())
    members = label_by_min_node(
        strongly_connected_components(edges.select(*PARTIES).toDF(*EDGE_COLUMNS))
    )
    members = materialize(members.filter(F.col("size") > 1))
    member_edges = lookup_join(
        edges, members.withColumnRenamed("node", "payer"), ["payer"], PARTIES
    )
    payees = members.select(F.col("node").alias("payee"), "least")
    internal_edges = lookup_join(
        member_edges, payees, ["payee", "least"], PARTIES, "left_semi"
    )
    totals = internal_edges.groupBy("payer", "least", "size").agg(F.sum("count"))
    return totals.toDF("account_number", "circle_id", "circle_size", "transfers_within")


def trace(
    ledger: DataFrame, source: str | None = None, transfers_per_task: int = 200_000
) -> DataFrame:
    """Return the accounts reachable from `source` by time-ordered transfers, with their earliest arrival times.

    `source` defaults to the payer with the most ledger rows. Transfers are range-partitioned by payer into blocks
    and stored once. Each iteration reads only the blocks of accounts whose arrival time just improved, and traverses
    paths of any length within each block. Only a hop between blocks requires another iteration.
    """
    dated_transfers = filter_valid_date(outgoing_transfers(ledger)).select(
        *PARTIES, F.unix_micros("transaction_date").alias("at")
    )
    transfers, transfer_count = materialize_with_count(dated_transfers.distinct())
    source_account = F.lit(source or _find_most_active_payer(ledger, transfers)).cast(
        "string"
    )
    partitioned = transfers.repartitionByRange(
        transfer_count // transfers_per_task + 1, *transfers.columns
    )
    blocks = materialize(
        partitioned.withColumn("block", F.spark_partition_id()), partition_by=["block"]
    )
    block_index = materialize(blocks.select("payer", "block").distinct())

    def traverse_block(edges: pa.Table, frontier: pa.Table) -> pa.Table:
        hops = zip(*(edges[name].to_pylist() for name in ("payer", "payee", "at")))
        arrivals = earliest_arrivals(
            hops, zip(frontier["at"].to_pylist(), frontier["payer"].to_pylist())
        )
        return pa.table({"payer": list(arrivals), "at": list(arrivals.values())})

    single_row = ledger.sparkSession.range(1, numPartitions=1)
    reached = single_row.select(
        source_account.alias("payer"),
        F.lit(_MIN_TIMESTAMP).alias("at"),
        F.lit(True).alias("improved"),
    )
    with ExitStack() as scratch_copies:
        while True:
            frontier = reached.filter("improved").join(block_index, "payer")
            if not (
                active_blocks := [
                    block for (block,) in frontier.select("block").distinct().collect()
                ]
            ):
                break
            cogrouped = (
                blocks.filter(F.col("block").isin(active_blocks))
                .groupBy("block")
                .cogroup(frontier.groupBy("block"))
            )
            candidates = cogrouped.applyInArrow(traverse_block, "payer string, at long")
            all_arrivals = candidates.unionByName(
                reached.select("payer", "at", F.col("at").alias("known")), True
            )
            is_improved = ~F.min("at").eqNullSafe(F.min("known"))
            # Delete the previous iteration's scratch copy as soon as the new one is written.
            with scratch_copies.pop_all():
                earliest = all_arrivals.groupBy("payer").agg(
                    F.min("at").alias("at"), is_improved.alias("improved")
                )
                reached = scratch_copies.enter_context(scratch_copy(earliest))
        recipients = reached.filter(F.col("payer") != source_account)
        return materialize(
            recipients.select("payer", source_account, F.timestamp_micros("at")).toDF(
                *_TRACE_COLUMNS
            )
        )


def _find_most_active_payer(ledger: DataFrame, transfers: DataFrame) -> str | None:
    row_counts = ledger.groupBy(F.col("account_number").alias("payer")).count()
    payers = row_counts.join(transfers.select("payer").distinct(), "payer", "left_semi")
    return payers.agg(most_frequent("payer", F.col("count"))).first()[0]
