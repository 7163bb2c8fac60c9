"""Topic health checks: schema drift, offset gaps, delivery delays and key collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json_text
from ledgerflow.functions.amounts import total
from ledgerflow.operators import decoding
from ledgerflow.operators.frames import union_with_source
from ledgerflow.operators.keyed_writes import select_valid_writes, decode_with_keys
from ledgerflow.operators.ledger import deposited, withdrawn
from ledgerflow.operators.ordered import last_before, with_running
from ledgerflow.operators.quantiles import estimate_quantiles
from ledgerflow.schemas import KEYED_LEDGER_KEY, TOPIC_POSITION
from ledgerflow.scratch import materialize


def profile_field_types(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Count messages per topic, top-level field and JSON type, with first-seen and last-seen timestamps."""
    members = json_text.tagged_members(json_text.tag_scalars(F.col("payload")))
    fields = (
        union_with_source(topics, "topic")
        .withColumn("members", members)
        .select("topic", "appended_at", F.inline(_deduplicate_keys(F.col("members"))))
    )
    return fields.groupBy(
        "topic",
        json_text.untag_string(F.col("key")).alias("field_name"),
        json_text.tagged_type(F.col("value")).alias("json_type"),
    ).agg(
        F.count("*").alias("messages"),
        F.min("appended_at").alias("first_seen"),
        F.max("appended_at").alias("last_seen"),
    )


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Find the missing offset ranges between consecutive messages in each topic partition."""
    offsets = materialize(
        union_with_source(topics, "topic").select(
            "topic", *TOPIC_POSITION, "appended_at"
        )
    )
    previous = last_before(F.struct("topic_offset", "appended_at"))
    with_previous = with_running(
        offsets, ["topic", "topic_partition"], ["topic_offset"], previous=previous
    )
    first_missing = F.col("previous.topic_offset") + 1
    offset = F.col("topic_offset")
    return with_previous.filter(first_missing < offset).select(
        "topic",
        "topic_partition",
        first_missing.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - first_missing).alias("missing_offsets"),
        F.col("previous.appended_at").alias("before_at"),
        F.col("appended_at").alias("after_at"),
    )


def summarize_delivery_delays(
    topics: Mapping[str, DataFrame], event_time_fields: Mapping[str, str]
) -> DataFrame:
    """Estimate delivery delay quantiles per topic partition and count messages that exceed the watermark delay.

    `event_time_fields` maps each topic to the payload field that holds the event time in epoch milliseconds.
    """
    event_times_by_topic = {
        topic: decoding.decode_lenient(
            messages, [decoding.epoch_field(event_time_fields[topic], "sent_ms")]
        )
        for topic, messages in topics.items()
    }
    delay = F.col("delay_ms")
    return (
        union_with_source(event_times_by_topic, "topic")
        .filter(F.col("sent_ms") > 0)
        .withColumn("delay_ms", F.unix_millis("appended_at") - F.col("sent_ms"))
        .groupBy("topic", "topic_partition")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(delay > decoding.WATERMARK_DELAY_MS).alias("over_15s"),
            *estimate_quantiles(delay, p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
        )
    )


def overwritten_writes(messages: DataFrame) -> DataFrame:
    """Report the statement messages and amounts overwritten by later writes to the keyed ledger, per account.

    Keys collide because the ledger keeps one row per date and account, and statement dates have day
    granularity. Duplicate deliveries of a write are counted once.
    """
    writes = select_valid_writes(decode_with_keys(messages))
    dedup_columns = [
        name for name in writes.columns if name not in decoding.ARRIVAL_ORDER
    ]
    distinct_writes = writes.groupBy(*dedup_columns).agg(
        F.max(F.struct(*decoding.ARRIVAL_ORDER)).alias("arrival")
    )
    amount_by_metric = {"lost_withdrawals": withdrawn(), "lost_deposits": deposited()}
    losses_by_key = distinct_writes.groupBy(*KEYED_LEDGER_KEY).agg(
        F.count("*").alias("writes"),
        *[
            (total(amount) - F.max_by(amount, "arrival")).alias(name)
            for name, amount in amount_by_metric.items()
        ],
    )
    return losses_by_key.groupBy("account_number").agg(
        F.sum("writes").alias("writes"),
        F.sum(F.col("writes") - 1).alias("overwritten"),
        *[total(F.col(name)).alias(name) for name in amount_by_metric],
    )


def _deduplicate_keys(members: Column) -> Column:
    """Keep only the last value of each duplicate JSON key, matching the decoder's behaviour."""
    keys, size = members["key"], F.size(members)
    deduplicated = F.filter(
        members,
        lambda member, index: ~F.array_contains(
            F.slice(keys, index + 2, size), member["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == size, members).otherwise(
        deduplicated
    )
