"""Streaming ingestion from topics into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.json_text import encode_object
from ledgerflow.operators import decoding
from ledgerflow.schemas import AMOUNT_CELLS, TOPIC_POSITION
from ledgerflow.scratch import cached
from ledgerflow.sinks import Table
from ledgerflow.sources.topics import Topic
from ledgerflow.streaming.runtime import StreamSettings, append_stream, start_stream


def load_transactions(
    spark: SparkSession,
    topic: Topic,
    sink: Table,
    settings: StreamSettings,
    with_position: bool = False,
) -> StreamingQuery:
    """Append the transaction topic to its sink, skipping malformed messages and blanking invalid fields.

    Late and duplicate messages are kept. `with_position` adds each message's partition and offset as the
    sink key, which makes batch replays idempotent even for a table that cannot track load IDs.
    """
    key_cols = TOPIC_POSITION if with_position else ()
    decoded = decoding.with_event_time(
        decoding.decode_transactions(topic.stream(spark)), "date_ms"
    )
    return append_stream(
        decoding.normalize_transactions(decoded, keep=key_cols),
        sink,
        settings,
        key_cols,
    )


def load_events(
    spark: SparkSession, topic: Topic, sink: Table, settings: StreamSettings
) -> StreamingQuery:
    """Append the event topic to its sink. A malformed message or an unconvertible field fails the job."""
    decoded = decoding.decode_strict(topic.stream(spark), decoding.EVENT_FIELDS)
    return append_stream(
        decoding.normalize_events(decoding.with_event_time(decoded, "event_ms")),
        sink,
        settings,
    )


def load_statements(
    spark: SparkSession,
    topic: Topic,
    sink: Table,
    settings: StreamSettings,
    quarantine: Table | None = None,
) -> StreamingQuery:
    """Append the statement topic to its sink without trimming values or applying defaults.

    An invalid message fails the job, reporting its partition and offset. Restart with a `quarantine` table to skip it.
    """
    key_cols = TOPIC_POSITION

    def write_batch(batch: DataFrame, load_id: str) -> None:
        if quarantine is None:
            sink.append_new(
                decoding.decode_strict(batch, decoding.STATEMENT_FIELDS).drop(
                    "appended_at"
                ),
                key_cols,
                load_id,
            )
            return
        validated = decoding.decode_with_errors(batch, decoding.STATEMENT_FIELDS)
        with cached(decoding.drop_valid_payloads(validated)) as decoded:
            quarantine.append_new(
                decoding.select_strict_failures(decoded), key_cols, load_id
            )
            sink.append_new(
                decoding.select_valid_rows(decoded).drop("appended_at"),
                key_cols,
                load_id,
            )

    return start_stream(topic.stream(spark), write_batch, settings)


def load_distinct_transactions(
    spark: SparkSession,
    topic: Topic,
    sink: Table,
    settings: StreamSettings,
    lanes: int = 4096,
) -> StreamingQuery:
    """Deduplicate and append transactions, regardless of how far apart the duplicates arrive.

    The state store holds digests rather than full rows. Spark shuffles all duplicates of a row to one task, so
    to limit skew the first stage salts them into `lanes` buckets and passes at most one per bucket to the second.
    """
    decoded = decoding.decode_transactions(topic.stream(spark))
    transactions = decoding.normalize_transactions(decoded, keep=TOPIC_POSITION)
    value_cols = {
        name: F.col(name) for name in transactions.columns if name not in TOPIC_POSITION
    }
    # Adding zero normalizes -0.0 to 0.0; the two compare equal but serialize differently.
    value_cols.update({name: F.col(name) + 0.0 for name in AMOUNT_CELLS})
    dedup_cols = {
        "digest": F.unhex(F.sha2(encode_object(value_cols), 256)),
        "lane": F.pmod(F.hash(*TOPIC_POSITION), F.lit(lanes)),
    }
    deduplicated = (
        transactions.withColumns(dedup_cols)
        .dropDuplicates(["digest", "lane"])
        .dropDuplicates(["digest"])
    )
    return append_stream(
        deduplicated.drop(*dedup_cols, *TOPIC_POSITION), sink, settings
    )
