"""Streaming alerts on the transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions import dates
from ledgerflow.functions.amounts import amount_or_zero, cents, is_positive, total
from ledgerflow.functions.text import digits_only
from ledgerflow.operators.decoding import (
    decode_booked_transactions,
    decode_transactions,
)
from ledgerflow.operators.ledger import filter_has_account
from ledgerflow.operators.skew import lookup_join
from ledgerflow.schemas import TOPIC_POSITION
from ledgerflow.scratch import materialize
from ledgerflow.sinks import Table
from ledgerflow.sources.topics import Topic
from ledgerflow.streaming.runtime import StreamSettings, start_stream, upsert_stream


def alert_on_velocity(
    spark: SparkSession,
    topic: Topic,
    sink: Table,
    settings: StreamSettings,
    min_withdrawals: int = 5,
    window: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamingQuery:
    """Upsert an alert per account and sliding window that reaches `min_withdrawals`. Late messages are included."""
    withdrawals = (
        decode_booked_transactions(topic.stream(spark))
        .select(
            "account_no",
            F.timestamp_millis("date_ms").alias("at"),
            cents(F.col("withdrawal_amt")).alias("amount"),
        )
        .filter(F.col("amount") > 0)
    )
    window_totals = withdrawals.groupBy(
        "account_no", F.window("at", window, slide)
    ).agg(
        F.count("*").alias("withdrawals"),
        total(F.col("amount")).alias("withdrawal_total"),
    )
    alerts = window_totals.filter(F.col("withdrawals") >= min_withdrawals).select(
        "account_no",
        dates.epoch_ms_to_timestamp_ntz(F.unix_millis("window.start")).alias(
            "window_start"
        ),
        "withdrawals",
        "withdrawal_total",
    )
    return upsert_stream(alerts, sink, settings, ["account_no", "window_start"])


def alert_against_history(
    spark: SparkSession,
    topic: Topic,
    warehouse: DataFrame,
    sink: Table,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append an alert for each withdrawal from an unknown account or above the account's historical maximum.

    The warehouse is aggregated once, when the job starts.
    """
    amount = F.col("withdrawal_amount")
    previous_max = amount_or_zero(F.max(F.when(is_positive(amount), amount))).alias(
        "previous_max"
    )
    history = materialize(
        filter_has_account(warehouse).groupBy("account_number").agg(previous_max)
    )

    def process_batch(batch: DataFrame, load_id: str) -> None:
        enriched = lookup_join(
            batch, history, ["account_number"], TOPIC_POSITION, "left"
        )
        reason = F.when(F.col("previous_max").isNull(), "unknown_account").when(
            F.col("withdrawal_amt") > F.col("previous_max"), "above_history"
        )
        sink.append_new(
            enriched.withColumn("reason", reason).dropna(subset=["reason"]),
            TOPIC_POSITION,
            load_id,
        )

    withdrawals = (
        decode_transactions(topic.stream(spark))
        .filter(F.col("withdrawal_amt") > 0)
        .select(
            *TOPIC_POSITION,
            digits_only(F.col("account_no")).alias("account_number"),
            "withdrawal_amt",
        )
    )
    return start_stream(filter_has_account(withdrawals), process_batch, settings)
