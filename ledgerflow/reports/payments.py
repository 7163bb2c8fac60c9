"""Payment reports: top withdrawals, outliers, duplicate cheques, recurring payments and audit samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import text
from ledgerflow.functions.amounts import is_positive, total
from ledgerflow.operators.frames import null_safe_join, with_column_evaluated_once
from ledgerflow.operators.ledger import (
    POSTING_ORDER,
    filter_booked,
    booking_day,
    booking_month,
    filter_has_account,
    withdrawn,
)
from ledgerflow.operators.quantiles import exact_medians
from ledgerflow.operators.skew import lookup_join
from ledgerflow.schemas import LEDGER_KEY
from ledgerflow.scratch import materialize

# Inclusive range of days between two payments that counts as a monthly interval.
MONTHLY_GAP_DAYS = (26, 35)


def largest_withdrawals(ledger: DataFrame, places: int = 5) -> DataFrame:
    """Return the top `places` withdrawals by amount per account, breaking ties by ascending transaction ID."""
    withdrawals = filter_has_account(ledger).filter(
        is_positive(F.col("withdrawal_amount"))
    )
    order = [F.desc("withdrawal_amount"), F.asc("transaction_id")]
    return _top_n_per_key(withdrawals, "account_number", order, places, "place").select(
        "account_number",
        "place",
        "transaction_id",
        "transaction_date",
        "transaction_details",
        "withdrawal_amount",
    )


def monthly_sample(ledger: DataFrame, size: int = 25) -> DataFrame:
    """Sample each month deterministically by taking the smallest ID hashes. Undated rows form their own group."""
    rows = ledger.withColumn("month_start", booking_month())
    ranked = _top_n_per_key(
        rows, "month_start", [F.sha2("transaction_id", 256)], size, "draw_no"
    )
    sample = ranked.select(
        "month_start",
        "draw_no",
        "transaction_id",
        "account_number",
        "withdrawal_amount",
        "deposit_amount",
    )
    return null_safe_join(
        sample,
        rows.groupBy("month_start").agg(F.count("*").alias("group_rows")),
        ["month_start"],
    )


def repeated_cheques(ledger: DataFrame) -> DataFrame:
    """Find cheques that an account paid more than once, matching on the normalized cheque number."""
    cheque = text.cheque_digits(F.col("cheque_number")).alias("cheque")
    payments = filter_has_account(ledger).select(
        "account_number", cheque, withdrawn().alias("amount")
    )
    return (
        payments.filter(F.col("cheque").isNotNull() & (F.col("amount") > 0))
        .groupBy("account_number", "cheque")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("amount").alias("distinct_amounts"),
            total(F.col("amount")).alias("withdrawal_total"),
        )
        .filter(F.col("payments") > 1)
    )


def outsized_withdrawals(
    ledger: DataFrame, min_history: int = 20, min_score: int = 50
) -> DataFrame:
    """Find withdrawals more than `min_score` median absolute deviations (MAD) above their account's median.

    Medians are used because a single data entry error would distort the mean and standard deviation.
    """
    keys = ["account_number"]
    amount = F.col("amount")
    median = F.col("median_amount")
    withdrawals = (
        filter_has_account(ledger)
        .select(*LEDGER_KEY, *keys, withdrawn().alias("amount"))
        .filter(amount > 0)
    )
    histogram = materialize(withdrawals.groupBy(*keys, "amount").count())

    medians = exact_medians(histogram, keys, ["amount"]).filter(
        F.col("size") >= min_history
    )
    medians = materialize(medians.select(*keys, F.col("median").alias("median_amount")))
    with_median = lookup_join(histogram, medians, keys, [*keys, "amount"])
    deviations = exact_medians(
        with_median.withColumn("distance", F.abs(amount - median)),
        keys,
        ["distance", "amount"],
    )
    deviations = deviations.filter(F.col("median") > 0).select(
        *keys, F.col("median").alias("median_deviation")
    )

    excess = amount - median
    mad = F.col("median_deviation")
    with_stats = lookup_join(
        withdrawals, materialize(medians.join(deviations, keys)), keys, LEDGER_KEY
    )
    return with_stats.filter(excess > mad * min_score).withColumns(
        {
            "median_amount": median.cast("double"),
            "median_deviation": mad.cast("double"),
            "score": excess.cast("double") / mad.cast("double"),
        }
    )


def monthly_payments(
    ledger: DataFrame, min_days: int = 4, min_monthly_share: float = 0.75
) -> DataFrame:
    """Find payments to the same payee that recur roughly monthly, such as rent, loans and subscriptions.

    The window runs over each payee's distinct payment days, so partition size is bounded by the date range.
    """
    payee_key = ["account_number", "narration"]
    withdrawals = filter_booked(ledger).filter(is_positive(F.col("withdrawal_amount")))
    daily = (
        with_column_evaluated_once(
            withdrawals, "narration", text.narration(F.col("transaction_details"))
        )
        .dropna(subset=["narration"])
        .groupBy(*payee_key, booking_day().alias("day"))
        .agg(F.max_by("withdrawal_amount", F.struct(*POSTING_ORDER)).alias("amount"))
        .withColumn(
            "gap",
            F.datediff(
                "day", F.lag("day").over(Window.partitionBy(*payee_key).orderBy("day"))
            ),
        )
    )
    payee_stats = daily.groupBy(*payee_key).agg(
        F.count("*").alias("payment_days"),
        F.count_if(F.col("gap").between(*MONTHLY_GAP_DAYS)).alias("monthly_gaps"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max_by("amount", "day").alias("last_amount"),
    )
    payment_days = F.col("payment_days")
    return payee_stats.filter(
        (payment_days >= min_days)
        & (F.col("monthly_gaps") >= min_monthly_share * (payment_days - 1))
    )


def _top_n_per_key(
    df: DataFrame, key: str, order: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the top `n` rows per key, with their row number in `rank_column`.

    Spark plans this as a window group limit that each task applies before the shuffle, so even a large group
    shuffles at most `n` rows per task.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked.filter(F.col(rank_column) <= n)
