"""Queries that train and apply the models on a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.models import anomalies, categories, outflow, overdraft, segments
from ledgerflow.sources.snapshot import read_table, read_warehouse
from ledgerflow.workspace import Workspace


def categorize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a category to every transaction, save the model and log its accuracy on held-out labels."""
    workspace = Workspace(spark, data_dir, "categorize")
    ledger = read_warehouse(spark, data_dir)
    labels = read_table(spark, data_dir, "transaction_labels")
    return categories.learn_categories(
        ledger, labels, workspace.path("model"), workspace.table("model_log")
    )


def segment_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four segments by activity, payment size and share of deposits."""
    return segments.assign_segments(read_warehouse(spark, data_dir))


def forecast_monthly_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each account's monthly withdrawals and forecast the next month."""
    return outflow.forecast_outflow(read_warehouse(spark, data_dir))


def predict_overdraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's predicted overdraft risk and actual outcome for the latest month."""
    return overdraft.backtest_risk(read_warehouse(spark, data_dir))


def score_transaction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's anomaly score relative to its account, with the reasons for it."""
    return anomalies.score_anomalies(read_warehouse(spark, data_dir))
