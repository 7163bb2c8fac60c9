"""Test that streaming jobs produce the same output regardless of batch boundaries and failure points."""

import json

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerflow import commands
from ledgerflow.sources.folders import WORKBOOK_PATTERN, FileFolder
from ledgerflow.sources.snapshot import read_warehouse, table_path
from ledgerflow.sources.topics import FolderTopic
from ledgerflow.streaming import (
    alerts,
    landing,
    lateness,
    live_tables,
    loads,
    reversals,
    routes,
    sessions,
    sql,
)
from ledgerflow.streaming.runtime import StreamSettings
from tests.support import (
    FlakyTable,
    assert_matches_sql,
    assert_same_rows,
    write_stream_file,
    make_message_table,
    collect_rows,
    make_workbook,
)

TRANSACTION_JOBS = {
    loads.load_transactions: sql.TRANSACTION_SINK,
    loads.load_distinct_transactions: sql.DISTINCT_TRANSACTIONS,
    lateness.report_late_transactions: sql.LATE_TRANSACTIONS,
    live_tables.keep_hourly_totals: sql.HOURLY_TOTALS,
    live_tables.keep_latest_balances: sql.LATEST_BALANCES,
    alerts.alert_on_velocity: sql.VELOCITY_ALERTS,
    sessions.keep_sessions: sql.ACCOUNT_SESSIONS,
    reversals.pair_reversals: sql.REVERSAL_PAIRS,
}


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "arrivals"


@pytest.fixture
def topic(folder):
    return FolderTopic(str(folder), files_per_batch=1)


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"), drain=True)


@pytest.fixture
def rough_ride(spark, odd_dir, folder, parquet_table):
    """Return a helper that streams a table in three batches and checks the sink against reference SQL.

    The second batch fails twice: once before it is written and once after.
    """

    def run_with_failures(table_name, start_query, expected_sql):
        sink = FlakyTable(parquet_table().path)
        first, second, third = split_into_three_batches(
            pq.read_table(table_path(odd_dir, table_name))
        )
        write_stream_file(folder, first)
        start_query(sink).awaitTermination()
        write_stream_file(folder, second)
        for failure_point in ("before", "after"):
            sink.failures.append(failure_point)
            with pytest.raises(StreamingQueryException, match="planned"):
                start_query(sink).awaitTermination()
        write_stream_file(folder, third)
        start_query(sink).awaitTermination()
        assert_matches_sql(
            sink.read(spark).drop(*sessions.SESSION_DAYS), odd_dir, expected_sql
        )

    return run_with_failures


def split_into_three_batches(table):
    """Split a table into three batches.

    Each topic partition stays in offset order, and one partition first appears in the last batch.
    """
    if "topic_offset" in table.column_names:
        table = table.append_column("joins_late", pc.equal(table["topic_partition"], 3))
        sort_columns = ["joins_late", "appended_at", "topic_offset"]
        table = table.sort_by(
            [(name, "ascending") for name in sort_columns]
        ).drop_columns("joins_late")
    batch_size = table.num_rows // 3 + 1
    return [table.slice(i * batch_size, batch_size) for i in range(3)]


def send_messages(folder, *values, partition=0, first_offset=0):
    write_stream_file(
        folder, make_message_table(map(json.dumps, values), partition, first_offset)
    )


@pytest.mark.parametrize("job", TRANSACTION_JOBS, ids=lambda job: job.__name__)
def test_transaction_job_recovers_from_failures(
    spark, rough_ride, topic, settings, job
):
    rough_ride(
        "transaction_messages",
        lambda sink: job(spark, topic, sink, settings),
        TRANSACTION_JOBS[job],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (loads.load_events, sql.EVENT_SINK),
        (lateness.count_events_in_windows, sql.CLOSED_EVENT_WINDOWS),
    ],
    ids=["load", "windows"],
)
def test_event_job_recovers_from_failures(
    spark, rough_ride, topic, settings, job, expected
):
    rough_ride(
        "event_messages", lambda sink: job(spark, topic, sink, settings), expected
    )


def test_history_alerts_recover_from_failures(
    spark, rough_ride, odd_dir, topic, settings
):
    def start_query(sink):
        return alerts.alert_against_history(
            spark, topic, read_warehouse(spark, odd_dir), sink, settings
        )

    rough_ride("transaction_messages", start_query, sql.HISTORY_ALERTS)


def test_latest_amount_upserts_recover_from_failures(
    spark, rough_ride, folder, settings
):
    def start_query(sink):
        return commands.keep_latest_amounts(spark, str(folder), sink, settings)

    rough_ride("amount_updates", start_query, sql.LATEST_AMOUNTS)


def test_statement_load_and_quarantine_recover_from_failures(
    spark, rough_ride, topic, settings, parquet_table
):
    quarantine = parquet_table()

    def start_query(sink):
        return loads.load_statements(spark, topic, sink, settings, quarantine)

    rough_ride("statement_messages", start_query, sql.STATEMENT_SINK)
    positions = collect_rows(
        quarantine.read(spark).select("topic_partition", "topic_offset")
    )
    assert len(positions) == len(set(positions)) > 0


def test_poison_message_fails_statement_load_until_quarantined(
    spark, folder, topic, settings, new_table
):
    sink, quarantine = new_table(), new_table()
    send_messages(folder, {".": "x"}, {"DATE": "soon"}, partition=2, first_offset=40)
    with pytest.raises(
        StreamingQueryException, match="partition 2, offset 41: bad_field DATE"
    ):
        loads.load_statements(spark, topic, sink, settings).awaitTermination()
    loads.load_statements(spark, topic, sink, settings, quarantine).awaitTermination()
    assert collect_rows(sink.read(spark).select("topic_offset", "dot_mark")) == [
        (40, "x")
    ]
    assert collect_rows(quarantine.read(spark).select("payload")) == [
        ('{"DATE": "soon"}',)
    ]


def test_invalid_event_fails_load_but_not_window_counts(
    spark, folder, topic, settings, tmp_path, parquet_table
):
    send_messages(
        folder,
        {"event_timestamp": 1},
        {"event_timestamp": 2, "test_data": "x"},
        [],
        {"event_timestamp": 25_000},
    )
    with pytest.raises(StreamingQueryException, match="offset 1: bad_field test_data"):
        loads.load_events(spark, topic, parquet_table(), settings).awaitTermination()
    sink = parquet_table()
    window_settings = StreamSettings(str(tmp_path / "windows"), drain=True)
    lateness.count_events_in_windows(
        spark, topic, sink, window_settings
    ).awaitTermination()
    assert collect_rows(sink.read(spark).select("events", "test_data_sum")) == [(1, 0)]


def test_late_starting_partition_reopens_and_corrects_windows(
    spark, folder, topic, settings, new_table
):
    sink = new_table()

    def process_batch(*seconds, **kwargs):
        send_messages(
            folder,
            *[{"event_timestamp": second * 1000} for second in seconds],
            **kwargs,
        )
        lateness.count_events_in_windows(
            spark, topic, sink, settings
        ).awaitTermination()
        return [
            event_count for _, event_count, _ in sorted(collect_rows(sink.read(spark)))
        ]

    assert process_batch(1, 11, 12, 100) == [1, 2]
    assert process_batch(2, 25, partition=1) == [2]
    assert process_batch(9, 10, 35, partition=1, first_offset=2) == [2, 3]


def test_late_message_merges_two_stored_sessions(
    spark, folder, topic, settings, new_table
):
    sink = new_table()

    def process_batch(*minutes, first_offset):
        send_messages(
            folder,
            *[{"Account No": "1", "DATE": minute * 60_000} for minute in minutes],
            first_offset=first_offset,
        )
        sessions.keep_sessions(spark, topic, sink, settings).awaitTermination()
        return [row[3] for row in sorted(collect_rows(sink.read(spark)))]

    assert process_batch(10, 70, 101, first_offset=0) == [1, 1, 1]
    assert process_batch(40, first_offset=3) == [3, 1]


def test_running_stream_reports_watermark_without_dropping_late_rows(
    spark, folder, topic, tmp_path, new_table
):
    sink = new_table()
    send_messages(folder, {"DATE": 0}, {"DATE": 60_000})
    query = loads.load_transactions(
        spark, topic, sink, StreamSettings(str(tmp_path / "c"), "100 milliseconds")
    )
    try:
        query.processAllAvailable()
        send_messages(folder, {"DATE": 50_000}, {"DATE": 1_000}, {}, first_offset=2)
        query.processAllAvailable()
        assert (
            query.lastProgress["eventTime"]["watermark"] == "1970-01-01T00:00:45.000Z"
        )
    finally:
        query.stop()
    assert sink.read(spark).count() == 5


def test_two_streams_can_write_sequentially_to_same_sink(
    spark, folder, topic, tmp_path, parquet_table
):
    sink = parquet_table()
    send_messages(folder, {})
    for name in ("one", "two"):
        loads.load_transactions(
            spark, topic, sink, StreamSettings(str(tmp_path / name), drain=True)
        ).awaitTermination()
    assert sink.read(spark).count() == 2


def test_restarted_route_publishes_only_new_files(
    spark, tmp_path, topic, settings, parquet_table
):
    exports = tmp_path / "exports"
    sink = parquet_table()
    rejects = parquet_table()
    exports.mkdir()
    for name, expected_count in [("a", 2), ("a", 2), ("b", 4)]:
        (exports / name).write_text("[{}, {}]")
        routes.route_record_files(
            spark, FileFolder(str(exports)), topic, sink, rejects, settings
        ).awaitTermination()
        assert sink.read(spark).count() == expected_count


def test_each_landed_workbook_is_staged_once(spark, folder, settings, parquet_table):
    staging = parquet_table()
    rejects = parquet_table()
    load_log = FlakyTable(parquet_table().path, failures=["before"])
    workbook_bytes = make_workbook([["DEPOSIT AMT"], [1], ["nil"]])

    def run_watcher():
        landing_folder = FileFolder(str(folder), WORKBOOK_PATTERN)
        landing.watch_landing_folder(
            spark, landing_folder, staging, rejects, load_log, settings
        ).awaitTermination()

    folder.mkdir()
    (folder / "a.xlsx").write_bytes(workbook_bytes)
    with pytest.raises(StreamingQueryException, match="planned"):
        run_watcher()
    for name, content in {
        "copy.xlsx": workbook_bytes,
        "zero.xlsx": b"",
        "skipped.tmp": workbook_bytes,
    }.items():
        (folder / name).write_bytes(content)
        run_watcher()
    loaded = [(name, "loaded", 2, 1, 1) for name in ("a.xlsx", "copy.xlsx")]
    assert_same_rows(
        load_log.read(spark), [*loaded, ("zero.xlsx", "unreadable", 0, 0, 0)]
    )
    assert staging.read(spark).count() == rejects.read(spark).count() == 2
