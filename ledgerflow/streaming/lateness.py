"""Streaming jobs that require a per-message watermark.

Spark's built-in watermark is global and advances only between micro-batches, so the rows it drops depend on
batch boundaries. Here each message is compared with the maximum event time at lower offsets in its topic
partition. Each partition's maximum event time so far, its high-water mark, is kept in a state table between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.dates import SECOND_MS, floor_ms, epoch_ms_to_timestamp_ntz
from ledgerflow.operators import decoding
from ledgerflow.operators.decoding import WATERMARK_DELAY_MS
from ledgerflow.operators.ordered import max_before, with_running
from ledgerflow.schemas import TOPIC_POSITION
from ledgerflow.scratch import cached
from ledgerflow.sinks import DELETED, ParquetTable, Table
from ledgerflow.sources.topics import Topic
from ledgerflow.streaming.runtime import StreamSettings, start_stream

_COUNT_COLUMNS = ("events", "test_data_sum")


def report_late_transactions(
    spark: SparkSession,
    topic: Topic,
    sink: Table,
    settings: StreamSettings,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> StreamingQuery:
    """Append the transactions that arrive behind the watermark, which a windowed job would drop."""
    max_time_table = settings.state_table("marks")

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            late_rows = _with_lateness(batch, max_time_table, load_id, delay_ms).filter(
                F.col("late_ms") > 0
            )
            report = late_rows.select(
                *TOPIC_POSITION,
                "account_no",
                epoch_ms_to_timestamp_ntz(F.col("time_ms")).alias("transaction_date"),
                epoch_ms_to_timestamp_ntz(F.col("time_ms") + F.col("late_ms")).alias(
                    "watermark_at"
                ),
                "late_ms",
            )
            sink.append_new(report, TOPIC_POSITION, load_id)

    decoded = decoding.decode_transactions(topic.stream(spark, in_offset_order=True))
    timestamped = decoded.select(
        *TOPIC_POSITION, "account_no", F.col("date_ms").alias("time_ms")
    )
    return start_stream(timestamped.dropna(subset=["time_ms"]), process_batch, settings)


def count_events_in_windows(
    spark: SparkSession,
    topic: Topic,
    sink: Table,
    settings: StreamSettings,
    window_ms: int = 10 * SECOND_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> StreamingQuery:
    """Count on-time events in tumbling windows, and emit each window once every partition's watermark has passed it.

    A partition that sends its first event long after the others can update or reopen closed windows.
    The sink is keyed on the window so that these corrections can be upserted.
    """
    max_time_table = settings.state_table("marks")
    window_table = settings.state_table("windows")

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            on_time = _with_lateness(batch, max_time_table, load_id, delay_ms).filter(
                F.coalesce("late_ms", F.lit(0)) <= 0
            )
            counts = on_time.groupBy(
                floor_ms(F.col("time_ms"), window_ms).alias("start_ms")
            ).agg(
                F.count("*").alias("events"),
                F.coalesce(F.sum("test_data"), F.lit(0)).alias("test_data_sum"),
            )
            min_start_ms, max_start_ms = batch.agg(
                F.min("time_ms") - window_ms, F.max("time_ms")
            ).first()
            in_batch = F.col("start_ms").between(min_start_ms, max_start_ms)
            _upsert_window_counts(
                counts,
                window_table.read_keys(counts, in_batch, before_load=load_id),
                window_table,
                load_id,
            )

        # A window can change only if it is in this batch or the minimum watermark crossed it in either direction.
        new_max_times = max_time_table.read(spark)
        cutoffs_ms = [
            max_times.agg(F.min("time_ms") - window_ms - delay_ms).first()[0]
            for max_times in (
                max_time_table.read_keys(
                    new_max_times, F.lit(True), before_load=load_id
                ),
                new_max_times,
            )
        ]
        watermark_crossed = F.col("start_ms").between(*cutoffs_ms) | F.col(
            "start_ms"
        ).between(*reversed(cutoffs_ms))
        was_closed, is_closed = (
            (F.col("start_ms") <= F.lit(cutoff_ms)).eqNullSafe(True)
            for cutoff_ms in cutoffs_ms
        )
        window_states = window_table.read_keys(counts, in_batch | watermark_crossed)
        window_states = window_states.withColumns(
            {"was_closed": was_closed, "is_closed": is_closed}
        )
        is_closed_and_updated = F.col("is_closed") & (F.col("last_load") == load_id)
        changes = window_states.filter(
            is_closed_and_updated | (F.col("was_closed") != F.col("is_closed"))
        ).select(
            epoch_ms_to_timestamp_ntz(F.col("start_ms")).alias("window_start"),
            *_COUNT_COLUMNS,
            (~F.col("is_closed")).alias(DELETED),
        )
        sink.upsert(changes, ["window_start"], load_id)

    messages = topic.stream(spark, in_offset_order=True)
    events = decoding.select_valid_rows(
        decoding.decode_with_errors(messages, decoding.EVENT_FIELDS)
    )
    timestamped = events.select(
        *TOPIC_POSITION, "test_data", F.col("event_ms").alias("time_ms")
    )
    return start_stream(timestamped.dropna(subset=["time_ms"]), process_batch, settings)


def _with_lateness(
    batch: DataFrame, max_time_table: ParquetTable, load_id: str, delay_ms: int
) -> DataFrame:
    """Update the high-water marks and add `late_ms`: watermark minus `time_ms`, null for a partition's first row."""
    event_times = batch.select("topic_partition", "time_ms")
    previous_max_times = max_time_table.read_keys(
        event_times, F.lit(True), before_load=load_id
    )
    new_max_times = (
        previous_max_times.unionByName(event_times)
        .groupBy("topic_partition")
        .agg(F.max("time_ms").alias("time_ms"))
    )
    max_time_table.upsert(new_max_times, ["topic_partition"], load_id)

    # The previous high-water mark has a null offset, so it sorts before the messages in its partition.
    rows = batch.unionByName(previous_max_times, allowMissingColumns=True)
    with_running_max = with_running(
        rows, ["topic_partition"], ["topic_offset"], mark=max_before(F.col("time_ms"))
    )
    messages = with_running_max.filter(F.col("topic_offset").isNotNull())
    return messages.withColumn(
        "late_ms", F.col("mark") - delay_ms - F.col("time_ms")
    ).drop("mark")


def _upsert_window_counts(
    counts: DataFrame,
    stored_counts: DataFrame,
    window_table: ParquetTable,
    load_id: str,
) -> None:
    previous = stored_counts.select(
        "start_ms", F.struct(*_COUNT_COLUMNS).alias("earlier")
    )
    totals = [
        (F.col(name) + F.coalesce(F.col("earlier")[name], F.lit(0))).alias(name)
        for name in _COUNT_COLUMNS
    ]
    merged = counts.join(previous, "start_ms", "left").select(
        "start_ms", *totals, F.lit(load_id).alias("last_load")
    )
    window_table.upsert(merged, ["start_ms"], load_id)
