"""Approximate dashboard metrics that shuffle mergeable sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import is_positive
from ledgerflow.operators.ledger import (
    filter_booked,
    booking_day,
    booking_month,
    filter_valid_date,
)
from ledgerflow.operators.quantiles import estimate_quantiles

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_LOG_REGISTERS = 14
_TRAILING_DAYS = 30


def active_accounts(ledger: DataFrame) -> DataFrame:
    """Estimate the number of distinct active accounts per day and over the trailing 30 days."""
    daily = filter_booked(ledger).groupBy(booking_day().alias("day"))
    daily = daily.agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("account_number", _LOG_REGISTERS).alias("sketch"),
    )
    exploded = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(_TRAILING_DAYS - 1)))
    )
    is_same_day = F.col("age") == 0
    return (
        exploded.groupBy(F.date_add("day", "age").alias("activity_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("transactions"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "accounts_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts_30d"),
        )
        .dropna(subset=["transactions"])
    )


def amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of withdrawal and deposit amounts per month."""
    amounts = filter_valid_date(ledger).select(
        booking_month().alias("month_start"),
        F.col("withdrawal_amount").alias("withdrawal"),
        F.col("deposit_amount").alias("deposit"),
    )
    amount = F.col("amount")
    return (
        amounts.unpivot("month_start", ["withdrawal", "deposit"], "direction", "amount")
        .filter(is_positive(amount))
        .groupBy("month_start", "direction")
        .agg(
            F.count("*").alias("amounts"),
            *estimate_quantiles(amount, p50=0.5, p90=0.9, p99=0.99),
        )
    )
