"""Run the transfer analyses against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sources.snapshot import read_warehouse
from ledgerflow.transfers import legs, network, ranking


def match_transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outgoing and incoming transfer legs one-to-one, keeping unmatched legs."""
    return legs.pair_legs(read_warehouse(spark, data_dir))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the transfer graph."""
    return network.linked_groups(read_warehouse(spark, data_dir))


def circular_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of accounts whose transfers form cycles."""
    return network.circles(read_warehouse(spark, data_dir))


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's PageRank score, weighted by transfer amount."""
    return ranking.flow_ranks(read_warehouse(spark, data_dir))


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that funds from the most active payer could have reached."""
    return network.trace(read_warehouse(spark, data_dir))
