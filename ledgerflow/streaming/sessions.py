"""Sessionization of account activity.

Spark's session windows emit a session only after the watermark closes it, and then drop late data. This job uses
the sink as its state, so an arbitrarily late message can extend a stored session or merge two sessions. The session
key is prefixed with the end and start days, so each batch reads only the part of the sink overlapping its date range.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions import dates
from ledgerflow.functions.amounts import cents, total
from ledgerflow.operators.decoding import decode_booked_transactions
from ledgerflow.scratch import scratch_copy
from ledgerflow.sinks import DELETED, Table
from ledgerflow.sources.topics import Topic
from ledgerflow.streaming.runtime import StreamSettings, start_stream

SESSION_DAYS = ("last_day", "first_day")
SESSION_KEY = (*SESSION_DAYS, "account_no", "first_at")


def keep_sessions(
    spark: SparkSession,
    topic: Topic,
    sink: Table,
    settings: StreamSettings,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Upsert each account's sessions, starting a new session after more than `gap_minutes` of inactivity."""
    gap = F.lit(timedelta(minutes=gap_minutes))

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with scratch_copy(_aggregate_time_slots(batch, gap_minutes)) as slots:
            min_day, max_day = slots.agg(
                _epoch_day(F.min("first_at") - gap), _epoch_day(F.max("last_at") + gap)
            ).first()
            overlaps_batch = (F.col("last_day") >= F.lit(min_day)) & (
                F.col("first_day") <= F.lit(max_day)
            )
            stored = sink.read_keys(_with_days(slots), overlaps_batch).drop(
                *SESSION_DAYS
            )
            sink.upsert(
                _with_days(
                    _merge(_find_overlapping_sessions(stored, slots, gap), slots, gap)
                ),
                SESSION_KEY,
                load_id,
            )

    return start_stream(
        decode_booked_transactions(topic.stream(spark)), write_batch, settings
    )


def _epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))


def _with_days(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {
            "first_day": _epoch_day(F.col("first_at")),
            "last_day": _epoch_day(F.col("last_at")),
        }
    )


def _aggregate_time_slots(transactions: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate transactions by account and `gap_minutes` time slot. Such a slot never spans two sessions.

    This bounds the rows per account by the time range, regardless of transaction volume.
    """
    slot = dates.floor_ms(F.col("date_ms"), gap_minutes * dates.MINUTE_MS).alias("slot")
    slots = transactions.groupBy("account_no", slot).agg(
        dates.epoch_ms_to_timestamp_ntz(F.min("date_ms")).alias("first_at"),
        dates.epoch_ms_to_timestamp_ntz(F.max("date_ms")).alias("last_at"),
        F.count("*").alias("transactions"),
        total(cents(F.col("deposit_amt")) - cents(F.col("withdrawal_amt"))).alias(
            "net_flow"
        ),
    )
    return slots.drop("slot")


def _find_overlapping_sessions(
    stored: DataFrame, slots: DataFrame, gap: Column
) -> DataFrame:
    """Return stored sessions that overlap the time range of their account's new slots, padded by `gap`."""
    time_ranges = slots.groupBy("account_no").agg(
        (F.min("first_at") - gap).alias("since"),
        (F.max("last_at") + gap).alias("until"),
    )
    overlaps = (F.col("last_at") >= F.col("since")) & (
        F.col("first_at") <= F.col("until")
    )
    return (
        stored.join(time_ranges, "account_no").filter(overlaps).drop("since", "until")
    )


def _merge(stored: DataFrame, slots: DataFrame, gap: Column) -> DataFrame:
    """Merge stored sessions with new slots, returning the merged sessions and a tombstone for each obsolete key."""
    intervals = stored.withColumn("stored", F.lit(True)).unionByName(
        slots.withColumn("stored", F.lit(False))
    )
    account_window = Window.partitionBy("account_no").orderBy("first_at", "stored")
    previous_end = F.max("last_at").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_end.isNull() | (F.col("first_at") > previous_end + gap)
    with_start = intervals.withColumn(
        "start", F.when(is_session_start, F.col("first_at"))
    ).withColumn("start", F.max("start").over(account_window))
    sessions = with_start.groupBy("account_no", F.col("start").alias("first_at")).agg(
        F.max("last_at").alias("last_at"),
        F.sum("transactions").alias("transactions"),
        total(F.col("net_flow")).alias("net_flow"),
    )
    with_end = with_start.withColumn(
        "end", F.max("last_at").over(Window.partitionBy("account_no", "start"))
    )
    has_new_key = (F.col("first_at") != F.col("start")) | (
        _epoch_day(F.col("last_at")) != _epoch_day(F.col("end"))
    )
    superseded = with_end.filter(F.col("stored") & has_new_key)
    tombstones = superseded.select(
        "account_no", "first_at", "last_at", F.lit(True).alias(DELETED)
    )
    return sessions.unionByName(tombstones, allowMissingColumns=True)
