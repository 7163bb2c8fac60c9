"""Tests for batch job reruns, failures and auxiliary tables. All malformed input is synthetic."""

import json
from datetime import date

import pytest

from ledgerflow.audits.staging import check_quality
from ledgerflow.operators import statements
from ledgerflow.plans import daily, publishing, repairs, staging, topic_loads, warehouse
from ledgerflow.plans.staging import IngestCounts
from ledgerflow.schemas import LEDGER_COLUMNS, LEDGER_KEY
from ledgerflow.sources.folders import RECORD_FILE_PATTERN, WORKBOOK_PATTERN, FileFolder
from ledgerflow.sources.snapshot import read_table
from ledgerflow.sources.topics import FolderTopic
from tests.support import (
    FlakyTable,
    assert_same_rows,
    make_df,
    make_message_table,
    get_physical_plan,
    collect_rows,
    utc,
    make_workbook,
)

SHEET = [
    ["Account No", "DATE", "WITHDRAWAL AMT", "BALANCE AMT"],
    ["007'", 45717.5, 20, -250.75],
    ["007'", 45717.5, 20, -250.75],
    ["007'", "junk", None, 10_000_000],
    ["007'", "3/5/2025", "1,234.50", 0],
]


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.xlsx").write_bytes(make_workbook(SHEET))
    (folder / "broken.xlsx").write_bytes(b"not a workbook")
    return folder


def make_workbook_source(folder):
    return FileFolder(str(folder), WORKBOOK_PATTERN)


def make_statement_df(spark, path, *withdrawals):
    rows = [
        (path, 2 + index, "1", None, None, None, None, cell, None, None, ".")
        for index, cell in enumerate(withdrawals)
    ]
    return make_df(spark, "statement_rows", rows)


def make_ledger_df(spark, *rows):
    """Build a ledger DataFrame from `(id, account, date, withdrawal)` tuples."""
    return make_df(
        spark,
        "warehouse_transactions",
        [(*row[:3], "ATM", "N/A", row[3], 0.0, 5.0) for row in rows],
    )


def make_messages_df(spark, *payloads):
    return make_df(
        spark,
        "transaction_messages",
        collect_rows(make_message_table(map(json.dumps, payloads))),
    )


def test_ingest_reports_exact_counts_and_is_idempotent(spark, landing, new_table):
    staging_table, rejects_table, unreadable_table = tables = (
        new_table(),
        new_table(),
        new_table(),
    )
    assert staging.ingest_workbooks(
        spark, make_workbook_source(landing), *tables
    ) == IngestCounts(2, 1, 4, 1, 3)
    assert staging.ingest_workbooks(
        spark, make_workbook_source(landing), *tables
    ) == IngestCounts(2, 1, 4, 1, 0)
    assert_same_rows(
        staging_table.read(spark).select("source_row", *LEDGER_COLUMNS[1:]),
        [
            (2, "007'", utc(2025, 3, 1, 12), None, "N/A", 20.0, 0.0, -250.75),
            (3, "007'", utc(2025, 3, 1, 12), None, "N/A", 20.0, 0.0, -250.75),
            (4, "007'", utc(1970, 1, 1), None, "N/A", 0.0, 0.0, 1e7),
        ],
    )
    rejected_df = rejects_table.read(spark).select(
        "source_row", "transaction_date", "bad_value", "reason"
    )
    assert collect_rows(rejected_df) == [
        (5, "3/5/2025", "1,234.50", statements.REJECT_REASON)
    ]
    [(path, error)] = collect_rows(
        unreadable_table.read(spark).select("source_file", "error")
    )
    assert path == "broken.xlsx" and "zip" in error


def test_new_file_at_reused_path_is_ingested(spark, landing, parquet_table):
    tables = parquet_table(), parquet_table(), parquet_table()
    assert (
        staging.ingest_workbooks(
            spark, make_workbook_source(landing), *tables, first_only=True
        ).files_read
        == 1
    )
    (landing / "a.xlsx").write_bytes(make_workbook(SHEET[:2]))
    assert (
        staging.ingest_workbooks(
            spark, make_workbook_source(landing), *tables
        ).rows_written
        == 1
    )


def test_load_preserves_legacy_staging_schema_without_cheque_column(spark, new_table):
    legacy_table = new_table()
    legacy_table.append(
        make_ledger_df(spark, ("old", "1", None, 1.0)).drop("cheque_number"), LEDGER_KEY
    )
    assert [
        staging.load_rows(
            make_statement_df(spark, "s.xlsx", "5", "5", "nil"), legacy_table
        )
        for _ in range(2)
    ] == [2, 0]
    assert legacy_table.read(spark).columns == [
        name for name in LEDGER_COLUMNS if name != "cheque_number"
    ]


def test_stages_sheet_with_headers_and_typed_columns(spark):
    headers = [
        "source_file",
        "source_row",
        "Account No",
        "DATE",
        "CHQ.NO.",
        "DEPOSIT AMT",
        "BALANCE AMT",
    ]
    sheet_df = spark.createDataFrame(
        [("a.csv", 2, "7'", utc(2025, 3, 9, 2), 873.0, float("nan"), -2.5)], headers
    )
    cleaned_df = statements.clean_ledger(
        statements.stage_rows(statements.as_statement_cells(sheet_df))
    )
    legacy_df = statements.clean_ledger_as_legacy(
        statements.stage_rows(statements.as_statement_cells(sheet_df, legacy=True))
    )
    assert collect_rows(cleaned_df)[0][3:] == (
        "7",
        utc(2025, 3, 9, 2),
        None,
        "873",
        0.0,
        0.0,
        -2.5,
    )
    assert collect_rows(legacy_df)[0][3:] == (
        "7",
        utc(2025, 3, 9, 2),
        "nan",
        "873.0",
        0.0,
        0.0,
        2.5,
    )


def test_current_and_legacy_cleaning_parse_string_amounts(spark):
    columns = [
        "account_number",
        "transaction_details",
        "withdrawal_amount",
        "deposit_amount",
        "balance_amount",
    ]
    staged_df = spark.createDataFrame(
        [("7'", "x", "Rs. 500", "1,234.50", "(75.00)")], columns
    )
    cleaned_df = statements.clean_ledger(staged_df)
    assert (
        collect_rows(cleaned_df)
        == collect_rows(statements.clean_ledger(cleaned_df))
        == [("7", "x", 500.0, 1234.5, -75.0)]
    )
    assert collect_rows(statements.clean_ledger_as_legacy(staged_df)) == [
        ("7", "x", 0.5, 1234.5, 75.0)
    ]


def test_row_transforms_avoid_shuffles_python_udfs_and_unused_columns(
    spark, sample_dir
):
    staged_df = statements.stage_rows(read_table(spark, sample_dir, "statement_rows"))
    plan = get_physical_plan(statements.clean_ledger(staged_df))
    assert not any(
        token in plan for token in ("Exchange", "Python", "value_date", "dot_mark")
    )


def test_publish_supports_preview_and_completes_partial_load(
    spark, parquet_table, new_table, capsys
):
    staging_table = parquet_table()
    target_table = new_table()
    staging_table.append(
        make_ledger_df(
            spark, ("a", "1'", None, 1.0), ("b", "0-2" * 20, utc(2024, 1, 1), -2e7)
        )
    )
    target_table.append(make_ledger_df(spark, ("a", "kept", None, 9.0)), LEDGER_KEY)
    assert [
        warehouse.publish_ledger(spark, staging_table, target_table, preview)
        for preview in (True, False)
    ] == [1, 0]
    expected_df = make_ledger_df(
        spark, ("a", "kept", None, 9.0), ("b", "02" * 20, utc(2024, 1, 1), -2e7)
    )
    assert_same_rows(target_table.read(spark), expected_df)
    output = capsys.readouterr().out
    assert output.count("balance_amount: double") == 1 and "02" * 20 in output


def test_daily_run_retries_failed_stage_once(spark, landing, parquet_table):
    staging_table = FlakyTable(parquet_table().path, failures=["after"])
    target_table = parquet_table()
    tables = (
        staging_table,
        parquet_table(),
        parquet_table(),
        target_table,
        parquet_table(),
    )
    results = daily.run_daily_ledger(spark, make_workbook_source(landing), *tables)
    assert [(result.stage, result.attempts) for result in results] == [
        ("ingest", 2),
        ("publish", 1),
    ]
    assert results[1].counts == {"rows_written": 3}
    assert tuple(target_table.read(spark).columns) == LEDGER_COLUMNS


def test_daily_run_skips_publish_after_second_failure(spark, landing, parquet_table):
    staging_table = FlakyTable(parquet_table().path, failures=["before", "after"])
    target_table = parquet_table()
    args = (
        make_workbook_source(landing),
        staging_table,
        parquet_table(),
        parquet_table(),
        target_table,
        parquet_table(),
    )
    with pytest.raises(OSError, match="planned"):
        daily.run_daily_ledger(spark, *args)
    assert not target_table.exists(spark)
    daily.run_daily_ledger(spark, *args)
    assert target_table.read(spark).count() == 3


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0)])
def test_keeps_latest_delivery_regardless_of_load_order(spark, parquet_table, order):
    batches = [
        make_statement_df(spark, "1/a", "1", "2", "3")
        .union(make_statement_df(spark, "1/b", "4"))
        .union(make_statement_df(spark, "1/c", "5")),
        make_statement_df(spark, "2/a", "nil", "20"),
        make_statement_df(spark, "3/b", "nil"),
    ]
    staging_table = parquet_table()
    deliveries_table = parquet_table()
    for index in order:
        staging.load_latest_deliveries(batches[index], staging_table, deliveries_table)
    staged_df = staging_table.read(spark).select(
        "source_file", "source_row", "withdrawal_amount"
    )
    assert_same_rows(staged_df, [("2/a", 3, 20.0), ("1/c", 2, 5.0)])


def test_repaired_rows_move_from_quarantine_to_staging(spark, parquet_table):
    staging_table = parquet_table()
    rejects_table = parquet_table()
    repair_log = parquet_table()
    statement_df = make_statement_df(spark, "s.xlsx", "1", "(75.00)", "nil")
    staging.load_rows(statement_df, staging_table)
    staging.quarantine_rows(statement_df, rejects_table)
    assert [
        repairs.reload_rejects(spark, rejects_table, staging_table, repair_log)
        for _ in range(2)
    ] == [1, 0]
    assert_same_rows(
        staging_table.read(spark).select("source_row", "withdrawal_amount"),
        [(2, 1.0), (3, -75.0)],
    )
    assert collect_rows(rejects_table.read(spark).select("bad_value")) == [("nil",)]


def test_removed_duplicates_reference_retained_row(spark, parquet_table, no_broadcast):
    duplicates = [
        ("c", None, None, 0.0),
        ("a", None, None, -0.0),
        ("b", None, None, 0.0),
    ]
    staged_df = make_ledger_df(spark, *duplicates, ("d", "", None, 0.0))
    deduplicated_table = parquet_table()
    removed_table = parquet_table()
    repairs.remove_rerun_copies(staged_df, deduplicated_table, removed_table)
    assert_same_rows(
        deduplicated_table.read(spark).select("transaction_id", "copies"),
        [("a", 3), ("d", 1)],
    )
    assert_same_rows(removed_table.read(spark), [("b", "a"), ("c", "a")])


def test_second_compaction_removes_no_rows(spark, new_table):
    sink = new_table()
    sink.append(
        spark.createDataFrame(
            [(None, 1.0)] * 3 + [("a", 1.0)], "account_no string, balance_amt double"
        )
    )
    assert_same_rows(repairs.compact_sink(spark, sink), [(None, 1.0, 3), ("a", 1.0, 1)])
    assert_same_rows(repairs.compact_sink(spark, sink), [(None, 1.0, 1), ("a", 1.0, 1)])


def test_monthly_summary_counts_retried_load_once(spark, parquet_table):
    summary_table = parquet_table()
    ledger_df = make_ledger_df(
        spark, ("a", None, None, 1.0), ("b", "1", utc(2024, 1, 31, 23), 2.0)
    )
    warehouse.build_monthly_summary(ledger_df, summary_table)
    for load_id in ("monday", "monday", "tuesday"):
        warehouse.add_to_monthly_summary(ledger_df, summary_table, load_id)
    totals_df = summary_table.read(spark).selectExpr(
        "month_start", "transactions", "int(net_flow)", "added_rows"
    )
    assert_same_rows(totals_df, [(None, 3, -3, 2), (date(2024, 1, 1), 3, -6, 2)])


def test_backfill_overwrites_only_days_in_input(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    day_two_message = {"DATE": 86_400_000}
    topic_loads.backfill_archive(
        make_messages_df(spark, {"DATE": 1}, day_two_message, {}), archive_path
    )
    topic_loads.backfill_archive(
        make_messages_df(spark, day_two_message, day_two_message, {}), archive_path
    )
    daily_counts_df = topic_loads.summarize_archive_by_day(spark, archive_path).select(
        "transaction_day", "transactions"
    )
    assert_same_rows(
        daily_counts_df, [(date(1970, 1, 1), 1), (date(1970, 1, 2), 2), (None, 1)]
    )


def test_statement_upsert_rejects_messages_without_key(spark, new_table):
    valid_message = {"Account No": " 7 ", "DATE": 1500}
    messages_df = make_messages_df(
        spark,
        {**valid_message, "CHQ.NO.": "1"},
        valid_message,
        {"DATE": 0},
        {**valid_message, "DATE": 1e18},
        {"DATE": "x"},
        [],
    )
    ledger_table = new_table()
    rejects_table = new_table()
    counts_table = new_table()
    for _ in range(2):
        topic_loads.upsert_statements(
            messages_df, ledger_table, rejects_table, counts_table
        )
    assert collect_rows(ledger_table.read(spark)) == [
        ("1970-01-01 00:00:01", "7", *[None] * 5)
    ]
    assert collect_rows(counts_table.read(spark).select("writes")) == [(2,)]
    reasons_df = rejects_table.read(spark).select("topic_offset", "reason")
    assert_same_rows(
        reasons_df, [(2, "no_key"), (3, "no_key"), (4, "bad_field"), (5, "not_object")]
    )


def test_manual_insert_allows_duplicates(spark, new_table):
    table = new_table()
    assert [
        topic_loads.insert_values(spark, table, [("a", 1.5), ("b", None)])
        for _ in range(2)
    ] == [2, 2]
    assert_same_rows(table.read(spark), [("a", 1.5), ("b", None)] * 2)


def test_rejected_and_missing_exports_are_reported(spark, tmp_path, parquet_table):
    folder = tmp_path / "exports"
    folder.mkdir()
    for name, content in {
        "good": b"[{}, 1, {}]",
        "object": b"{}",
        "empty": b"",
        "latin": b'[{"a": "\xe9"}]',
    }.items():
        (folder / f"{name}.json").write_bytes(content)
    exports = FileFolder(str(folder), RECORD_FILE_PATTERN)
    topic = FolderTopic(f"{tmp_path}/t")
    rejects_table = parquet_table()
    counts = publishing.publish_record_files(
        spark, exports, topic, rejects_table, expected=["good.json", "late.json"]
    )
    assert counts == publishing.PublishCounts(
        files_refused=4, rows_read=2, messages_sent=2
    )
    assert dict(collect_rows(rejects_table.read(spark))) == {
        "object.json": "not_array",
        "empty.json": "invalid_json",
        "latin.json": "invalid_json",
        "late.json": "missing",
    }


def test_quality_check_reports_each_failing_row_and_rule(spark, parquet_table):
    findings_table = parquet_table()
    staged_df = make_ledger_df(
        spark, ("a", "1", utc(2024, 1, 1), 1.0), ("b", "x", None, 1.0)
    )
    assert (
        check_quality(staged_df, findings_table).filter("failed_rows = 0").count() == 5
    )
    assert_same_rows(
        findings_table.read(spark), [("b", "account_missing"), ("b", "date_missing")]
    )
