"""PageRank over the transfer graph, weighted by transfer amount.

Edges are partitioned once, so each iteration shuffles only scores. To limit skew, the edges of a payer
with a high out-degree are salted into several buckets (the `lane` column), and its score is replicated to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerflow.operators.skew import lookup_join
from ledgerflow.scratch import cached, checkpoint, materialize_with_count
from ledgerflow.session import get_shuffle_partitions
from ledgerflow.transfers.legs import PARTIES, outgoing_transfers

_SALTS_PER_TASK = 16

# A sum of finite amounts can overflow to infinity. Dividing them by this factor first prevents that.
_OVERFLOW_SCALE = 2.0**64


def flow_ranks(
    ledger: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_task: int = 100_000,
) -> DataFrame:
    """Compute each account's PageRank score, weighted by transfer amount. The scores sum to 1."""
    sum_exprs = F.sum("amount").alias("amount"), F.sum(
        F.col("amount") / _OVERFLOW_SCALE
    ).alias("units")
    edges, edge_count = materialize_with_count(
        outgoing_transfers(ledger).groupBy(*PARTIES).agg(*sum_exprs)
    )
    num_partitions = min(
        edge_count // links_per_task + 2, get_shuffle_partitions(ledger.sparkSession)
    )
    accounts, account_count = materialize_with_count(
        _build_accounts(edges, edge_count // (num_partitions * _SALTS_PER_TASK) + 1)
    )
    weighted_edges = _build_weighted_edges(edges, accounts).repartition(
        num_partitions, "payer", "lane"
    )

    # A score is the rank `received` over incoming edges plus an equal share of the unpropagated rank mass.
    initial_scores = accounts.select("payer", "lanes", F.lit(0.0).alias("received"))
    scores, propagated_mass = initial_scores, 0.0

    def compute_score() -> Column:
        return F.col("received") + (1 - propagated_mass) / max(account_count, 1)

    with cached(weighted_edges):
        for _ in range(iterations if account_count else 0):
            contributions = initial_scores.unionByName(
                _propagate_scores(scores, damping * compute_score(), weighted_edges)
            )
            aggregated = contributions.groupBy("payer").agg(
                F.max("lanes").alias("lanes"), F.sum("received").alias("received")
            )
            observation = Observation()
            scores = checkpoint(
                aggregated.observe(observation, F.sum("received").alias("carried"))
            )
            propagated_mass = observation.get["carried"]
    return scores.select(
        F.col("payer").alias("account_number"), compute_score().alias("flow_rank")
    )


def _build_accounts(edges: DataFrame, edges_per_salt: int) -> DataFrame:
    """Return each account as a `payer`, with its total `sent` and salt count (`lanes`, 0 if it sent nothing)."""
    parties = edges.select("payer", "amount", "units").union(
        edges.select("payee", F.lit(None), F.lit(None))
    )
    num_salts = F.ceil(F.count("amount") / edges_per_salt)
    sum_exprs = F.sum("amount").alias("sent"), F.sum("units").alias("units_sent")
    return parties.groupBy("payer").agg(*sum_exprs, num_salts.alias("lanes"))


def _build_weighted_edges(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    has_overflow = F.col("sent") == float("inf")
    weight = F.when(has_overflow, F.col("units") / F.col("units_sent")).otherwise(
        F.col("amount") / F.col("sent")
    )
    return lookup_join(edges, accounts, ["payer"], PARTIES).select(
        *PARTIES,
        (F.pmod(F.xxhash64("payee"), "lanes") + 1).alias("lane"),
        weight.alias("share"),
    )


def _propagate_scores(
    scores: DataFrame, damped_score: Column, weighted_edges: DataFrame
) -> DataFrame:
    """Distribute each payer's `damped_score` by edge weight to its payees, aliased to `payer` for the next iteration."""
    salt = F.explode(F.sequence(F.lit(1), "lanes")).alias("lane")
    salted_scores = scores.filter(F.col("lanes") > 0).select(
        "payer", salt, damped_score.alias("amount")
    )
    return weighted_edges.join(
        salted_scores.hint("shuffle_hash"), ["payer", "lane"]
    ).select(
        F.col("payee").alias("payer"),
        F.lit(0).alias("lanes"),
        (F.col("share") * F.col("amount")).alias("received"),
    )
