"""Tests that no data is lost, duplicated or modified across reruns and jobs, or with unusual file names and dates."""

import io
import json
import math
import os
import time
import zipfile
from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException

from ledgerflow import commands
from ledgerflow.plans import daily, publishing, repairs, staging
from ledgerflow.sinks import DELETED, JdbcTable, ParquetTable, parquet
from ledgerflow.sources import file_streams
from ledgerflow.sources.folders import (
    RECORD_FILE_PATTERN,
    WORKBOOK_PATTERN,
    FileFolder,
    restore_files,
)
from ledgerflow.sources.snapshot import stream_table
from ledgerflow.sources.topics import FolderTopic
from ledgerflow.streaming import live_tables, loads, routes, sessions
from ledgerflow.streaming.landing import watch_landing_folder
from ledgerflow.streaming.runtime import StreamSettings
from tests.support import (
    FlakyTable,
    make_arrow_table,
    assert_same_rows,
    write_stream_file,
    make_df,
    make_message_table,
    collect_rows,
    utc,
    make_workbook,
)

SHEET = [["DEPOSIT AMT"], [1], ["1,234.50"], ["nil"]]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "amount_updates.parquet").mkdir()
    return tmp_path / "amount_updates.parquet"


@pytest.fixture
def landing(folder):
    return FileFolder(str(folder), WORKBOOK_PATTERN)


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"), drain=True)


def backdate(path):
    os.utime(path, (time.time() - 366 * 86_400,) * 2)


def make_keyed_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(id, amount)"
    ).coalesce(1)


@pytest.mark.parametrize("source", ["topic", "command", "snapshot"])
def test_streams_year_old_file_arriving_after_newer_files(
    spark, folder, settings, parquet_table, source
):
    sink = parquet_table()
    start_query = {
        "topic": lambda: loads.load_transactions(
            spark, FolderTopic(str(folder)), sink, settings
        ),
        "command": lambda: commands.keep_latest_amounts(
            spark, str(folder), sink, settings
        ),
        "snapshot": lambda: live_tables.keep_latest_amounts(
            stream_table(spark, str(folder.parent), "amount_updates"), sink, settings
        ),
    }[source]
    for i, name in enumerate(["new", "old"]):
        update = make_arrow_table("amount_updates", [(i, name, 1.0)])
        pq.write_table(
            make_message_table(["{}"], first_offset=i) if source == "topic" else update,
            folder / name,
        )
        if name == "old":
            backdate(folder / name)
        start_query().awaitTermination()
    assert sink.read(spark).count() == 2


def test_backlog_drains_in_multiple_batches_and_recovers_from_failure(
    spark, folder, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_streams, "BATCH_BYTES_PER_CORE", 1)
    for file_index in range(3):
        write_stream_file(
            folder, make_message_table(["{}", "{}"], first_offset=2 * file_index)
        )
    sink = FlakyTable(str(tmp_path / "sink"), failures=[None, "after"])
    with pytest.raises(StreamingQueryException, match="planned"):
        loads.load_transactions(
            spark, FolderTopic(str(folder)), sink, settings, with_position=True
        ).awaitTermination()
    assert sink.read(spark).count() == 4
    loads.load_transactions(
        spark, FolderTopic(str(folder)), sink, settings, with_position=True
    ).awaitTermination()
    assert_same_rows(
        sink.read(spark).select("topic_partition", "topic_offset"),
        [(0, offset) for offset in range(6)],
    )


def test_ingest_repair_reingest_and_watch_stage_each_row_once(
    spark, folder, landing, settings, parquet_table
):
    staged, rejects, unreadable, load_log = (parquet_table() for _ in range(4))
    for name in ("a.xlsx", "_b.xlsx"):
        (folder / name).write_bytes(make_workbook(SHEET))
    assert (
        staging.ingest_workbooks(spark, landing, staged, rejects, unreadable).files_read
        == 2
    )
    assert repairs.reload_rejects(spark, rejects, staged, parquet_table()) == 2
    staging.ingest_workbooks(spark, landing, staged, rejects, unreadable)
    watch_landing_folder(
        spark, landing, staged, rejects, load_log, settings, files_per_batch=1
    ).awaitTermination()

    late_file = folder / "_year" / ".month" / "day" / ".c.xlsx"
    late_file.parent.mkdir(parents=True)
    late_file.write_bytes(make_workbook(SHEET[:2]))
    backdate(late_file)
    watch_landing_folder(
        spark, landing, staged, rejects, load_log, settings
    ).awaitTermination()
    accepted = [(name, row) for name in ("a.xlsx", "_b.xlsx") for row in (2, 3)] + [
        ("_year/.month/day/.c.xlsx", 2)
    ]
    assert_same_rows(staged.read(spark).select("source_file", "source_row"), accepted)
    assert_same_rows(
        rejects.read(spark).select("source_file", "source_row"),
        [("a.xlsx", 4), ("_b.xlsx", 4)],
    )


def test_daily_run_decodes_only_new_and_changed_workbooks(
    spark, folder, landing, parquet_table
):
    tables = [parquet_table() for _ in range(5)]

    def run_and_count_files_read():
        return daily.run_daily_ledger(spark, landing, *tables, retries=0)[0].counts[
            "files_read"
        ]

    for name in ("a.xlsx", "b.xlsx"):
        (folder / name).write_bytes(make_workbook(SHEET))
    assert [run_and_count_files_read(), run_and_count_files_read()] == [2, 0]
    (folder / "b.xlsx").write_bytes(make_workbook(SHEET[:2]))
    assert run_and_count_files_read() == 1 and tables[3].read(spark).count() == 3


def test_treats_error_cells_as_blank_and_reports_1904_date_system(
    spark, folder, landing, parquet_table, caplog
):
    sheet_xml = '<row><c t="str"><v>DEPOSIT AMT</v></c><c t="e"><v>#REF!</v></c></row><row><c t="e"><v>#N/A</v></c></row>'
    base_workbook = zipfile.ZipFile(io.BytesIO(make_workbook([], sheet_xml=sheet_xml)))
    with zipfile.ZipFile(folder / "mac.xlsx", "w") as mac_workbook:
        for name in base_workbook.namelist():
            mac_workbook.writestr(
                name,
                base_workbook.read(name).replace(
                    b"<sheets>", b'<workbookPr date1904="1"/><sheets>'
                ),
            )
    staged = parquet_table()
    assert (
        staging.ingest_workbooks(
            spark, landing, staged, parquet_table(), parquet_table()
        ).files_with_1904_dates
        == 1
    )
    assert (
        collect_rows(staged.read(spark).select("deposit_amount")) == [(0.0,)]
        and "mac.xlsx" in caplog.text
    )


def test_validate_workbooks_reports_per_file_stats(spark, folder, landing):
    rows = [
        ["DATE", "DEPOSIT AMT", "BALANCE AMT", "CHQ.NO."],
        [1.9, "5", "", "x"],
        [-0.5, 7.5],
        [1e9, 8],
        ["3/5/2025"],
    ]
    (folder / "usual.xlsx").write_bytes(make_workbook(rows))
    with zipfile.ZipFile(folder / "usual.xlsx") as base_workbook, zipfile.ZipFile(
        folder / "mac.xlsx", "w"
    ) as mac_workbook:
        for name in base_workbook.namelist():
            content = base_workbook.read(name).replace(
                b"><v>7.5</v>", b' t="e"><v>#N/A</v>'
            )
            mac_workbook.writestr(
                name,
                content.replace(b"<sheets>", b'<workbookPr date1904="true"/><sheets>'),
            )
    (folder / "headers.xlsx").write_bytes(make_workbook(rows[:1]))
    (folder / "zero.xlsx").write_bytes(b"")
    assert_same_rows(
        commands.validate_workbooks(spark, landing),
        [
            (
                "usual.xlsx",
                True,
                1900,
                1,
                4,
                0,
                2,
                date(1899, 12, 29),
                date(1899, 12, 31),
            ),
            ("mac.xlsx", True, 1904, 1, 4, 1, 2, date(1903, 12, 31), date(1904, 1, 2)),
            ("headers.xlsx", True, 1900, 1, 0, 0, 0, None, None),
            ("zero.xlsx", False, *[None] * 7),
        ],
    )


def test_load_typed_rows_preserves_duplicates_and_completes_partial_load(
    spark, parquet_table, monkeypatch
):
    monkeypatch.setattr(staging, "_COPIES_PER_RUN", 2)
    duplicate_row = (
        " 7'",
        datetime(1969, 12, 31, 23, 59, 58, 900_000),
        None,
        None,
        None,
        -math.inf,
        math.nan,
        None,
    )
    rows = [
        duplicate_row,
        (None, None, "ATM", "", None, 1e-4, -0.0, 1e7),
        duplicate_row,
        duplicate_row,
    ]
    staged = parquet_table()
    input_dfs = [
        make_df(spark, "streamed_transactions", batch)
        for batch in (rows[:1], rows, rows[::-1])
    ]
    assert [staging.load_typed_rows(df, staged, "first") for df in input_dfs] == [
        1,
        3,
        0,
    ]
    raw_headers_df = spark.sql(
        "SELECT 731001385550D AS `Account No`, DATE'2025-03-09' AS DATE, 873D AS `CHQ.NO.`"
    )
    assert staging.load_typed_rows(raw_headers_df, staged, "second") == 1
    assert_same_rows(
        staged.read(spark).dropDuplicates(["transaction_id"]).drop("transaction_id"),
        [
            *[(" 7'", utc(1969, 12, 31, 23, 59, 58), None, "N/A", -math.inf, 0.0, 0.0)]
            * 3,
            (None, utc(1970, 1, 1), "ATM", "", 1e-4, -0.0, 1e7),
            ("731001385550", utc(2025, 3, 9), None, "873", 0.0, 0.0, 0.0),
        ],
    )


def test_corrupted_amounts_are_restored_and_logged_once_despite_failure(
    spark, parquet_table
):
    def ledger(**amounts_by_id):
        rows = [
            (transaction_id, "1", None, None, None, *amounts)
            for transaction_id, amounts in amounts_by_id.items()
        ]
        return make_df(spark, "warehouse_transactions", rows)

    warehouse = FlakyTable(parquet_table().path, failures=[None, "before"])
    change_log = parquet_table()
    warehouse.append(
        ledger(a=(2.5, 1.07, 3.0), b=(math.inf, None, 0.0), c=(1.0, 1.0, 1.0))
    )
    staged_df = ledger(
        a=(-2.5, 1e7, 4.0), b=(-math.inf, -1.0, -0.0), d=(-1.0, 0.0, 0.0)
    )
    with pytest.raises(OSError, match="planned"):
        repairs.restore_amounts(spark, staged_df, warehouse, change_log)
    assert repairs.restore_amounts(spark, staged_df, warehouse, change_log) == 0
    assert_same_rows(
        warehouse.read(spark),
        ledger(a=(-2.5, 1e7, 3.0), b=(math.inf, None, 0.0), c=(1.0, 1.0, 1.0)),
    )
    expected_changes = [
        ("a", "withdrawal_amount", 2.5, -2.5),
        ("a", "deposit_amount", 1.07, 1e7),
    ]
    assert_same_rows(change_log.read(spark), expected_changes)


@pytest.mark.parametrize(("legacy", "cheque"), [(False, "873"), (True, "873.0")])
def test_load_rows_accepts_typed_columns(spark, parquet_table, legacy, cheque):
    sheet_df = spark.sql(
        "SELECT 'a.csv' AS source_file, 2L AS source_row, 873D AS `CHQ.NO.`, 2.5D AS `DEPOSIT AMT`"
    )
    staging.load_rows(sheet_df, staged := parquet_table(), legacy=legacy)
    assert collect_rows(
        staged.read(spark).select("cheque_number", "deposit_amount")
    ) == [(cheque, 2.5)]


def test_missing_exports_are_reported_and_load_no_rows(
    spark, folder, settings, tmp_path, parquet_table
):
    exports = FileFolder(str(folder), RECORD_FILE_PATTERN)
    topic = FolderTopic(str(tmp_path / "topic"))
    rejected_files = parquet_table()
    sink = parquet_table()
    counts = publishing.publish_record_files(
        spark, exports, topic, rejected_files, expected=["transactions.json"]
    )
    assert counts == publishing.PublishCounts(1, 0, 0)
    routes.route_record_files(
        spark, FileFolder(f"{folder}/absent"), topic, sink, rejected_files, settings
    ).awaitTermination()
    assert (
        collect_rows(rejected_files.read(spark)) == [("transactions.json", "missing")]
        and sink.read(spark).count() == 0
    )


def test_restore_files_handles_unusual_names_and_paths(spark, tmp_path):
    paths = [
        "выписка" * 17 + ".xlsx",
        "%" * 250,
        "../up",
        "/root//a/./b",
        "a\0b",
        "%00%25%--%2E",
        "_x",
        ".y",
        "c:d e",
    ]
    archive_df = make_df(
        spark,
        "statement_files",
        [(path, utc(2025, 1, 1), path.encode()) for path in paths],
    )
    assert_same_rows(
        restore_files(archive_df, str(tmp_path / "in")).read(spark),
        archive_df.drop("modified_at"),
    )
    assert os.listdir(tmp_path) == ["in"]


def test_deleted_key_can_be_appended_again(spark, new_table):
    table = new_table()
    table.append(make_keyed_df(spark, ("a", 1), ("b", 2)), ["id"])
    table.upsert(
        make_keyed_df(spark, ("a", 0)).selectExpr("*", f"true AS {DELETED}"), ["id"]
    )
    assert (
        table.append(make_keyed_df(spark, ("a", 3), ("b", 4)), ["id"], load="named")
        == 1
    )
    assert_same_rows(table.read(spark), [("a", 3), ("b", 2)])


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_direct_parquet_read_returns_current_rows_or_fails(spark, tmp_path, write):
    table = ParquetTable(str(tmp_path))
    for load_id in ("first", "second"):
        table.append(make_keyed_df(spark, ("a", 1)), load=load_id)
    assert (
        spark.read.parquet(table.path).count()
        == ds.dataset(table.path).count_rows()
        == 2
    )
    getattr(table, write)(
        make_keyed_df(spark, ("a", 2)), *[["id"]] * (write == "upsert")
    )
    assert collect_rows(table.read(spark)) == [("a", 2)]
    for reader in (spark.read, spark.read.schema("id string, amount int")):
        with pytest.raises((PySparkException, Py4JJavaError), match="superseded"):
            reader.parquet(table.path).count()
    with pytest.raises(pa.ArrowInvalid, match="superseded"):
        ds.dataset(table.path).count_rows()


def test_write_lists_only_latest_shelf_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "WRITES_PER_SHELF", 2)
    table = ParquetTable(str(tmp_path))
    for i in range(6):
        if i == 2:
            with pytest.raises((PySparkException, Py4JJavaError), match="planned"):
                table.append_new(
                    spark.range(1).selectExpr("raise_error('planned') AS id"),
                    ["id"],
                    "2",
                )
        table.append_new(make_keyed_df(spark, ("a", i)), ["id"], str(i))

    listed_paths = []
    original_child_names = parquet.child_names
    monkeypatch.setattr(
        parquet,
        "child_names",
        lambda *args: listed_paths.append(args[1]) or original_child_names(*args),
    )
    assert [
        table.append_new(make_keyed_df(spark, ("a", 6)), ["id"], load_id)
        for load_id in ("0", "6")
    ] == [0, 1]
    assert {path[-8:] for path in listed_paths if "shelf=" in path} == {"00000003"}
    assert_same_rows(table.read(spark), [("a", i) for i in range(7)])


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, tmp_path):
    table = ParquetTable(str(tmp_path), fold_after=2)
    table.append(spark.range(50_000).selectExpr("string(id) AS id", "0 AS amount"))
    table.upsert(
        make_keyed_df(spark, ("9", 0)).selectExpr("*", f"true AS {DELETED}"), ["id"]
    )
    for i in range(3):
        table.upsert(make_keyed_df(spark, (str(i), 1)), ["id"])
    assert collect_rows(table.read(spark).selectExpr("count(*)", "sum(amount)")) == [
        (49_999, 3)
    ]
    assert (
        sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )
        < 50_020
    )


def test_session_batch_skips_rows_from_unrelated_days(
    spark, folder, settings, tmp_path
):
    sink = ParquetTable(str(tmp_path / "sink"))

    def publish_and_process(*minutes):
        write_stream_file(
            folder,
            make_message_table(
                json.dumps({"Account No": "1", "DATE": minute * 60_000})
                for minute in minutes
            ),
        )
        sessions.keep_sessions(
            spark, FolderTopic(str(folder)), sink, settings
        ).awaitTermination()

    publish_and_process(10)
    # Deliberately corrupt the first day's data pages so that reading them would fail. The footers stay intact.
    first_day_files = {
        file: file.read_bytes() for file in (tmp_path / "sink").rglob("part-*.parquet")
    }
    for file, content in first_day_files.items():
        end_offset = max(
            column_chunk.data_page_offset
            for column_chunk in map(
                pq.read_metadata(file).row_group(0).column, range(6)
            )
        )
        file.write_bytes(
            content[:4] + b"\xff" * (end_offset - 4) + content[end_offset:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    midnight = 9 * 24 * 60
    publish_and_process(midnight - 10)
    publish_and_process(midnight + 10)
    for file, content in first_day_files.items():
        file.write_bytes(content)
    assert_same_rows(
        sink.read(spark).select("first_day", "last_day", "transactions"),
        [(0, 0, 1), (8, 9, 2)],
    )


@pytest.mark.parametrize("kind", ["timestamp_ntz", "string"])
def test_jdbc_read_without_transaction_ids_is_evenly_partitioned(spark, database, kind):
    date_expr = f"CAST(timestamp_seconds(nullif(id * id * id, 0)) AS {kind}) AS transaction_date"
    table = JdbcTable(database, f"without_ids_{kind}", connections=4, rows_per_task=10)
    table.append(spark.range(200, numPartitions=1).selectExpr("id", date_expr))
    assert_same_rows(table.read(spark).select("id"), [(i,) for i in range(200)])
    partition_sizes = Counter(
        collect_rows(table.read(spark).selectExpr("spark_partition_id()"))
    ).values()
    assert len(partition_sizes) == 4 and max(partition_sizes) < 55
