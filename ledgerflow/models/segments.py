"""Cluster accounts into behavioral segments."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ledger import deposited, turnover, filter_has_account
from ledgerflow.scratch import materialize_with_count

FEATURES = ("log_rows", "log_size", "deposit_share")


def build_account_features(ledger: DataFrame) -> DataFrame:
    """Compute each account's log transaction count, mean log payment size and share of deposits."""
    return (
        filter_has_account(ledger)
        .groupBy("account_number")
        .agg(
            F.log1p(F.count("*")).alias("log_rows"),
            F.avg(F.log1p(turnover())).alias("log_size"),
            F.avg((deposited() > 0).cast("double")).alias("deposit_share"),
        )
    )


def assign_segments(ledger: DataFrame, segments: int = 4, seed: int = 0) -> DataFrame:
    """Return each account's features and `segment`, assigned by k-means on the standardized features."""
    accounts, account_count = materialize_with_count(build_account_features(ledger))
    if account_count < 2:
        return accounts.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"),
    ]
    return (
        Pipeline(stages=stages)
        .fit(accounts)
        .transform(accounts)
        .select(*accounts.columns, "segment")
    )
