"""Keyed tables maintained by streaming upserts.

Each is a streaming aggregation without a watermark, so arbitrarily late messages still update their row.
Partial aggregation before the shuffle means a hot key reaches the state store as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions import dates
from ledgerflow.operators.decoding import ARRIVAL_ORDER, decode_booked_transactions
from ledgerflow.operators.frames import last_row_per_key
from ledgerflow.operators.ledger import flow_totals
from ledgerflow.sinks import Table
from ledgerflow.sources.topics import Topic
from ledgerflow.streaming.runtime import StreamSettings, upsert_stream


def keep_hourly_totals(
    spark: SparkSession, topic: Topic, sink: Table, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the transaction count and totals for each account and hour."""
    hour_start = dates.epoch_ms_to_timestamp_ntz(
        dates.floor_ms(F.col("date_ms"), dates.HOUR_MS)
    ).alias("hour_start")
    hourly_groups = decode_booked_transactions(topic.stream(spark)).groupBy(
        "account_no", hour_start
    )
    totals = hourly_groups.agg(*flow_totals("withdrawal_amt", "deposit_amt"))
    return upsert_stream(totals, sink, settings, ["account_no", "hour_start"])


def keep_latest_balances(
    spark: SparkSession, topic: Topic, sink: Table, settings: StreamSettings
) -> StreamingQuery:
    """Upsert each account's latest reported balance. A late message cannot overwrite a newer balance."""
    with_balance = decode_booked_transactions(topic.stream(spark)).filter(
        F.col("balance_amt").isNotNull()
    )
    order_cols = ["date_ms", *ARRIVAL_ORDER]
    latest = last_row_per_key(
        with_balance.select("account_no", "balance_amt", *order_cols),
        ["account_no"],
        order_cols,
    )
    balances = latest.select(
        "account_no",
        dates.epoch_ms_to_timestamp_ntz(F.col("date_ms")).alias("balance_at"),
        "balance_amt",
    )
    return upsert_stream(balances, sink, settings, ["account_no"])


def keep_latest_amounts(
    updates: DataFrame, sink: Table, settings: StreamSettings
) -> StreamingQuery:
    """Upsert the amount with the highest `write_seq` for each id. Updates may arrive out of order."""
    latest = last_row_per_key(
        updates.select("id", "amount", "write_seq"), ["id"], ["write_seq"]
    )
    return upsert_stream(latest, sink, settings, ["id"])
