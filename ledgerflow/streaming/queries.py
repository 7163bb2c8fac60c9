"""Run the streaming jobs against a snapshot. Each processes all available input and returns the sink contents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.snapshot import get_archived_topic, read_warehouse, stream_table
from ledgerflow.streaming import (
    alerts,
    landing,
    lateness,
    live_tables,
    loads,
    reversals,
    routes,
    sessions,
)
from ledgerflow.workspace import Workspace


def transaction_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction sink, with one normalized row per well-formed message."""
    return _run_stream_to_completion(
        spark, data_dir, "transaction_messages", loads.load_transactions
    )


def event_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event sink. An invalid message fails the run."""
    return _run_stream_to_completion(
        spark, data_dir, "event_messages", loads.load_events
    )


def statement_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages from the statement topic. Invalid messages go to a quarantine table."""
    workspace = Workspace(spark, data_dir, "load_statements")
    topic = get_archived_topic(data_dir, "statement_messages")
    sink = workspace.table("sink")
    loads.load_statements(
        spark, topic, sink, workspace.stream_settings(), workspace.table("quarantine")
    ).awaitTermination()
    return sink.read(spark)


def record_files_to_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON exports through a topic and return the transaction sink."""
    workspace = Workspace(spark, data_dir, "route_record_files")
    exports = workspace.landed_record_files()
    sink = workspace.table("sink")
    rejects = workspace.table("refused")
    routes.route_record_files(
        spark, exports, workspace.topic(), sink, rejects, workspace.stream_settings()
    ).awaitTermination()
    return sink.read(spark)


def workbooks_to_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing folder's workbooks through a topic and return the transaction sink."""
    workspace = Workspace(spark, data_dir, "route_workbooks")
    folder = workspace.landed_workbooks()
    sink = workspace.table("sink")
    unreadable = workspace.table("unreadable")
    routes.route_workbooks(
        spark, folder, workspace.topic(), sink, unreadable, workspace.stream_settings()
    ).awaitTermination()
    return sink.read(spark)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a landing folder as a stream and return the load log."""
    workspace = Workspace(spark, data_dir, "watch_landing_folder")
    staging = workspace.table("staging")
    rejects = workspace.table("rejects")
    load_log = workspace.table("load_log")
    folder = workspace.landed_workbooks()
    settings = workspace.stream_settings()
    landing.watch_landing_folder(
        spark, folder, staging, rejects, load_log, settings
    ).awaitTermination()
    return load_log.read(spark)


def upsert_keyed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest amount for each id."""
    workspace = Workspace(spark, data_dir, "keep_latest_amounts")
    updates = stream_table(spark, data_dir, "amount_updates")
    sink = workspace.table("sink")
    live_tables.keep_latest_amounts(
        updates, sink, workspace.stream_settings()
    ).awaitTermination()
    return sink.read(spark)


def event_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count for each closed ten-second window."""
    return _run_stream_to_completion(
        spark, data_dir, "event_messages", lateness.count_events_in_windows
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that arrived more than 15 seconds behind their topic partition's latest event time."""
    return _run_stream_to_completion(
        spark, data_dir, "transaction_messages", lateness.report_late_transactions
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated transaction sink."""
    return _run_stream_to_completion(
        spark, data_dir, "transaction_messages", loads.load_distinct_transactions
    )


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly totals for each account."""
    return _run_stream_to_completion(
        spark, data_dir, "transaction_messages", live_tables.keep_hourly_totals
    )


def stream_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current balance of each account."""
    return _run_stream_to_completion(
        spark, data_dir, "transaction_messages", live_tables.keep_latest_balances
    )


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which an account made five or more withdrawals."""
    return _run_stream_to_completion(
        spark, data_dir, "transaction_messages", alerts.alert_on_velocity
    )


def stream_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed withdrawals that are anomalous compared with the warehouse history."""
    warehouse = read_warehouse(spark, data_dir)
    return _run_stream_to_completion(
        spark,
        data_dir,
        "transaction_messages",
        alerts.alert_against_history,
        warehouse=warehouse,
    )


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's sessions, using a 30-minute inactivity gap."""
    return _run_stream_to_completion(
        spark, data_dir, "transaction_messages", sessions.keep_sessions
    ).drop(*sessions.SESSION_DAYS)


def stream_reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reversal paired with its candidate withdrawals from the preceding seven days."""
    return _run_stream_to_completion(
        spark, data_dir, "transaction_messages", reversals.pair_reversals
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    job: Callable[..., StreamingQuery],
    **inputs: DataFrame,
) -> DataFrame:
    workspace = Workspace(spark, data_dir, job.__name__)
    sink = workspace.table("sink")
    query = job(
        spark,
        get_archived_topic(data_dir, topic),
        sink=sink,
        settings=workspace.stream_settings(),
        **inputs,
    )
    query.awaitTermination()
    return sink.read(spark)
