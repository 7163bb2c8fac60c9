"""Tests that every query handles empty input tables."""

import inspect

import pyarrow.parquet as pq
import pytest

from ledgerflow.audits import queries as audits
from ledgerflow.models import queries as models
from ledgerflow.plans import queries as plans
from ledgerflow.reports import queries as reports
from ledgerflow.sources.snapshot import TABLE_SCHEMAS
from ledgerflow.streaming import queries as streaming
from ledgerflow.transfers import queries as transfers
from tests.support import make_arrow_table, collect_rows, utc

QUERIES = [
    function
    for module in (plans, streaming, audits, reports, transfers, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]

EMPTY_INPUT_ROW_COUNTS = {
    streaming.stream_landing_ingest: 1,
    audits.scan_landing_folder: 1,
    audits.validate_workbooks: 1,
    audits.statement_load_audit: 1,
    audits.staging_quality_checks: 7,
    audits.statement_column_profile: 9,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    """Write a snapshot that is empty except for one zero-byte workbook, since an empty landing folder is an error."""
    folder = tmp_path_factory.mktemp("empty")
    rows_by_table = {"statement_files": [("a.xlsx", utc(2025, 1, 1), b"")]}
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_on_empty_tables(spark, empty_dir, query):
    assert len(collect_rows(query(spark, empty_dir))) == EMPTY_INPUT_ROW_COUNTS.get(
        query, 0
    )
