"""Tests for workbook ingestion, from raw bytes to staging and the stream sink. All corrupt files are synthetic."""

import html
import io
import json
import re
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerflow.audits import queries as audits
from ledgerflow.operators import sql
from ledgerflow.plans import queries as plans
from ledgerflow.plans.sql import (
    CLEAN_LEDGER,
    PUBLISHED_WAREHOUSE,
    REJECTED_ROWS,
    STAGED_ROWS,
)
from ledgerflow.schemas import CELL_COLUMN_BY_HEADER, DATE_HEADERS
from ledgerflow.sources import workbooks, xlsx
from ledgerflow.sources.folders import WORKBOOK_PATTERN, FileFolder
from ledgerflow.streaming import queries as streaming
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_duckdb_query,
    collect_rows,
    read_stored_rows,
    make_workbook,
)

CONSUMED_ROWS_SQL = f"""
SELECT source_file, source_row, account_no, date_trunc('millisecond', {sql.parse_date("transaction_date")}) AS booked,
       transaction_details, chq_no, date_trunc('millisecond', {sql.parse_date("value_date")}) AS valued,
       {sql.number("withdrawal_amt")} AS w, {sql.number("deposit_amt")} AS d, {sql.number("balance_amt")} AS b
FROM statement_rows"""


def parse_first_sheet(content):
    return list(xlsx.read_first_sheet(content, DATE_HEADERS))


def parse_first_sheet_with_regex(content):
    """Parse the first sheet with regexes, as a naive reference implementation independent of the library's parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.rpartition("/")[2]: archive.read(name).decode()
        for name in archive.namelist()
    }
    rel_id = re.search(r'r:id="(\w+)"', parts["workbook.xml"])[1]
    sheet_xml = parts[
        re.search(rf'Id="{rel_id}"[^>]*/(sheet\d+\.xml)"', parts["workbook.xml.rels"])[
            1
        ]
    ]
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("sharedStrings.xml", "")
    )
    rows = {}
    for column, row, attributes, cell_xml in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>]*)>(.*?)</c>', sheet_xml
    ):
        cell_xml = (
            shared_strings[int(cell_xml[3:-4])] if 't="s"' in attributes else cell_xml
        )
        value = html.unescape(re.sub("<[^>]*>", "", cell_xml))
        if " t=" not in attributes and rows[1].get(column) in DATE_HEADERS:
            timestamp = datetime(1899, 12, 30) + timedelta(
                milliseconds=round(Decimal(value) * 86_400_000)
            )
            value = f"{timestamp:%Y-%m-%d %H:%M:%S.%f}"[:-3]
        rows.setdefault(int(row), {})[column] = value
    headers = rows.pop(1)
    return {
        row_num: {header: row.get(column) for column, header in headers.items()}
        for row_num, row in rows.items()
    }


@pytest.fixture
def sheets(data_dir):
    """Map each landing workbook's path to its rows, keyed by row number, or to None if it is unreadable."""
    files = {
        path: content
        for path, _, content in read_stored_rows(data_dir, "statement_files")
        if path.endswith(".xlsx")
    }
    return {
        path: (
            parse_first_sheet_with_regex(content)
            if zipfile.is_zipfile(io.BytesIO(content))
            else None
        )
        for path, content in files.items()
    }


@pytest.fixture
def cells(sheets):
    rows = [
        (path, row_num, *map(row.get, CELL_COLUMN_BY_HEADER))
        for path, sheet in sheets.items()
        for row_num, row in (sheet or {}).items()
    ]
    return make_arrow_table("statement_rows", rows)


def test_decoded_workbooks_match_reference_parser(spark, data_dir, cells):
    assert_same_rows(plans.read_workbook_rows(spark, data_dir), cells)


def test_workbook_ingestion_applies_statement_row_staging_rules(spark, data_dir, cells):
    staged = plans.ingest_statement_workbooks(spark, data_dir).toArrow()
    expected = run_duckdb_query(data_dir, STAGED_ROWS, statement_rows=cells)
    assert_same_rows(
        staged.drop_columns("transaction_id"), expected.drop_columns("transaction_id")
    )
    txn_ids = staged["transaction_id"].to_pylist()
    assert len(set(txn_ids)) == len(txn_ids)
    assert all(
        re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", txn_id)
        for txn_id in txn_ids
    )


def test_daily_run_adds_staged_and_ingested_rows(spark, data_dir, cells):
    result_df = plans.daily_ledger_run(spark, data_dir)
    ingested_df = result_df.filter("origin = 'ingested'").drop(
        "transaction_id", "origin"
    )
    assert_same_rows(
        ingested_df,
        [
            row[3:]
            for row in collect_rows(
                run_duckdb_query(data_dir, CLEAN_LEDGER, statement_rows=cells)
            )
        ],
    )
    assert_same_rows(
        result_df.filter("origin != 'ingested'").drop("origin"),
        run_duckdb_query(data_dir, PUBLISHED_WAREHOUSE),
    )
    assert_same_rows(
        result_df.filter("origin = 'stored'").drop("origin"),
        read_stored_rows(data_dir, "warehouse_transactions"),
    )


def test_published_messages_use_source_headers_as_keys(spark, data_dir, sheets, cells):
    published_rows = collect_rows(plans.publish_statement_workbooks(spark, data_dir))
    expected_sql = f"SELECT * REPLACE (epoch_ms(booked) AS booked, epoch_ms(valued) AS valued) FROM ({CONSUMED_ROWS_SQL})"
    assert_same_rows(
        [(*row[:2], *row[3:]) for row in published_rows],
        run_duckdb_query(data_dir, expected_sql, statement_rows=cells),
    )
    for path, row_num, message, *_ in published_rows:
        payload, row = json.loads(message), sheets[path][row_num]
        assert payload.keys() == row.keys()
        for header in row.keys() - DATE_HEADERS:
            is_blank_amount = header.endswith(" AMT") and (row[header] or "").strip(
                " "
            ).lower() in ("", "nan")
            assert isinstance(payload[header], float) or payload[header] == (
                None if is_blank_amount else row[header]
            )


def test_stream_sink_receives_all_workbook_rows(spark, data_dir, cells):
    expected_sql = f"""
        SELECT trim(account_no, ' '), booked, transaction_details, chq_no, valued,
               coalesce(w, 0), coalesce(d, 0), coalesce(b, 0)
        FROM ({CONSUMED_ROWS_SQL})"""
    assert_same_rows(
        streaming.workbooks_to_stream_sink(spark, data_dir),
        run_duckdb_query(data_dir, expected_sql, statement_rows=cells),
    )


def test_load_log_records_status_and_row_counts_per_workbook(
    spark, data_dir, sheets, cells
):
    reject_counts = Counter(
        run_duckdb_query(data_dir, REJECTED_ROWS, statement_rows=cells)[
            "source_file"
        ].to_pylist()
    )
    expected = []
    for path, sheet in sheets.items():
        status = "unreadable" if sheet is None else "loaded" if sheet else "empty"
        expected.append(
            (
                path,
                status,
                len(sheet or {}),
                len(sheet or {}) - reject_counts[path],
                reject_counts[path],
            )
        )
    assert_same_rows(streaming.stream_landing_ingest(spark, data_dir), expected)


def test_headers_are_counted_per_file(spark, data_dir, sheets):
    nonempty_sheets = {
        path: list(sheet.values()) for path, sheet in sheets.items() if sheet
    }
    expected = []
    for header in {header for rows in nonempty_sheets.values() for header in rows[0]}:
        paths = [path for path, rows in nonempty_sheets.items() if header in rows[0]]
        non_null_count = sum(
            row[header] is not None for path in paths for row in nonempty_sheets[path]
        )
        is_mapped = header in CELL_COLUMN_BY_HEADER
        expected.append(
            (
                header,
                is_mapped,
                len(paths),
                non_null_count,
                min(paths),
                len(nonempty_sheets) - len(paths),
            )
        )
    assert_same_rows(audits.workbook_header_drift(spark, data_dir), expected)


def test_numeric_cells_preserve_raw_text_except_in_date_columns():
    rows = [
        ["CHQ.NO.", "DATE", "DATE"],
        [873, 45717.424455868, 1],
        [1.5e21, 1e99],
        [None, "3/5/2025"],
    ]
    assert parse_first_sheet(make_workbook(rows)) == [
        (2, {"CHQ.NO.": "873", "DATE": "2025-03-01 10:11:12.987"}),
        (3, {"CHQ.NO.": "1.5e+21", "DATE": "1e+99"}),
        (4, {"CHQ.NO.": None, "DATE": "3/5/2025"}),
    ]


def test_parses_rich_text_formulas_and_cells_without_references():
    rich_text_xml = "<r><t>Account</t></r><r><t> No</t></r><rPh><t>hint</t></rPh>"
    sheet_xml = (
        f'<row><c t="inlineStr"><is>{rich_text_xml}</is></c><c r="AB1" t="str"><v>DATE</v></c></row>'
        '<row><c s="3"/></row>'
        '<row><c t="str"><f>A9</f><v>007</v></c><c r="AA3"/><c><v>2</v></c></row>'
    )
    parsed_rows = parse_first_sheet(make_workbook([], sheet_xml=sheet_xml))
    assert parsed_rows == [
        (3, {"Account No": "007", "DATE": "1900-01-01 00:00:00.000"})
    ]


def test_parses_minimal_workbook_without_namespaces_or_optional_relationships():
    parts = {
        "xl/workbook.xml": '<workbook><sheets><sheet id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="tab.xml"/></Relationships>',
        "xl/sharedStrings.xml": "<sst><si><t>CHQ.NO.</t></si></sst>",
        "xl/tab.xml": '<sheetData><row><c t="s"><v>0</v></c></row><row><c><v>7</v></c></row></sheetData>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    assert parse_first_sheet(buffer.getvalue()) == [(2, {"CHQ.NO.": "7"})]


def test_corrupt_workbook_raises_read_error_or_parses_unchanged():
    content = make_workbook([["Account No", "DATE"], ["1", 45717], ["2", 45718]])
    expected = parse_first_sheet(content)
    for offset in range(len(content)):
        for corrupted in (
            content[:offset],
            content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :],
        ):
            try:
                assert parse_first_sheet(corrupted) == expected
            except xlsx.READ_ERRORS:
                continue


def test_large_truncated_sheet_yields_no_rows(spark):
    sheet_xml = "<row><c><v>1</v></c></row>" * 25_000
    files = {
        "whole": make_workbook([], sheet_xml=sheet_xml),
        "broken": make_workbook([], sheet_xml=sheet_xml + "<row"),
    }
    decoded_df = workbooks.decode_workbooks(
        spark.createDataFrame(list(files.items()), "path string, content binary")
    )
    assert collect_rows(
        workbooks.select_sheet_rows(decoded_df).groupBy("source_file").count()
    ) == [("whole", 24_999)]
    assert collect_rows(
        workbooks.select_unreadable_files(decoded_df).select("source_file")
    ) == [("broken",)]


def test_landing_folder_scan_is_recursive_and_includes_empty_files(spark, tmp_path):
    root = tmp_path / "in [50%] é"
    (root / "day 1").mkdir(parents=True)
    files = {"day 1/b+%41.xlsx": b"b", "day 1/é #1.xlsx": b"", "a.xlsx": b"a"}
    for path, content in {**files, "A.XLSX": b"c", "a.xlsx.tmp": b"d"}.items():
        (root / path).write_bytes(content)
    folder = FileFolder(str(root), WORKBOOK_PATTERN)
    assert_same_rows(folder.read(spark), files.items())
    assert collect_rows(folder.read(spark, first_only=True)) == [("a.xlsx", b"a")]


@pytest.mark.parametrize("folder", ["", "absent"])
def test_folder_without_workbooks_raises_file_not_found(spark, tmp_path, folder):
    (tmp_path / "note.txt").write_text("no workbook")
    with pytest.raises(FileNotFoundError):
        FileFolder(str(tmp_path / folder), WORKBOOK_PATTERN).read(spark)
