"""Test helpers for comparing results and building workbooks and topic messages."""

from __future__ import annotations

import io
import math
import os
import zipfile
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from functools import cache
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sinks import ParquetTable
from ledgerflow.sources.snapshot import TABLE_SCHEMAS, table_path

UTC_TIMESTAMP = pa.timestamp("us", "UTC")

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": UTC_TIMESTAMP,
    "timestamp_ntz": pa.timestamp("us"),
}


@dataclass(frozen=True)
class FlakyTable(ParquetTable):
    """A table that fails one write per entry in `failures`, either `before` or `after` the rows are stored."""

    failures: list[str] = field(default_factory=list)

    def _write(self, *args, **kwargs) -> None:
        failure = self.failures.pop(0) if self.failures else None
        if failure != "before":
            super()._write(*args, **kwargs)
        if failure:
            raise OSError(f"A planned failure {failure} the write")


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from `rows` using the schema of the named snapshot table."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    row_type = pa.struct(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_struct_array(pa.array([tuple(row) for row in rows], row_type))


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def read_stored_rows(data_dir: str, table_name: str) -> list[tuple]:
    return collect_rows(pq.read_table(table_path(data_dir, table_name)))


def run_duckdb_query(
    data_dir: str, query: str, **table_overrides: pa.Table
) -> pa.Table:
    """Run `query` in DuckDB against a snapshot, with `table_overrides` replacing tables of the same name."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            stored_table = pq.read_table(table_path(data_dir, table_name))
            conn.register(table_name, table_overrides.get(table_name, stored_table))
        return pa.table(conn.sql(query).arrow())


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(UTC_TIMESTAMP) if getattr(column.type, "tz", None) else column
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, treating NaNs as equal and tolerating summation-order error in doubles."""
    actual, expected = (
        sorted(
            (
                collect_rows(rows)
                if isinstance(rows, (DataFrame, pa.Table))
                else map(tuple, rows)
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"\n{got}\n{wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    expected = run_duckdb_query(data_dir, query)
    assert expected.num_rows > 0
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def evaluate(
    spark: SparkSession, column_fn, values: Sequence, data_type: str = "string"
) -> list:
    """Apply a column function to each of `values`, exercising Spark codegen as a real table would."""
    df = spark.createDataFrame(
        pa.table(
            {
                "at": range(len(values)),
                "value": pa.array(values, _ARROW_TYPES[data_type]),
            }
        )
    )
    result: Column = column_fn(F.col("value"))
    return [
        value
        for _, value in sorted(collect_rows(df.repartition(2).select("at", result)))
    ]


def trigram_similarity(a: str, b: str) -> float:
    shared = len(_trigrams(a) & _trigrams(b))
    return shared / (len(_trigrams(a)) + len(_trigrams(b)) - shared)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_stream_file(source_dir: Path, table: pa.Table) -> None:
    """Add a Parquet file to a streaming source directory, with a later modification time than any existing file."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    temp_path = source_dir / "_arriving"
    pq.write_table(table, temp_path)
    os.utime(temp_path, (temp_path.stat().st_mtime + file_index,) * 2)
    temp_path.rename(source_dir / f"part-{file_index}.parquet")


def make_message_table(
    payloads: Iterable[str | None], partition: int = 0, first_offset: int = 0
) -> pa.Table:
    rows = [
        (partition, offset, utc(2025, 1, 1) + timedelta(seconds=offset), payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return make_arrow_table("transaction_messages", rows)


def make_workbook(
    rows: Sequence[Sequence], shared: bool = True, sheet_xml: str | None = None
) -> bytes:
    """Build an XLSX file with `rows` in its first sheet, which is stored second in the archive, after a dummy sheet."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if shared:
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = [
            render_cell(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(values)
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    base_uri = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    relationships_ns = f"{base_uri}/officeDocument/2006/relationships"

    def render_sheet(body: str) -> str:
        return f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"

    def render_relationships(*targets: tuple[str, str]) -> str:
        items = [
            f'<Relationship Id="r{i}" Type="{relationships_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        ]
        return f'<Relationships xmlns="{base_uri}/package/2006/relationships">{"".join(items)}</Relationships>'

    sheet_list_xml = '<sheets><sheet name="Statement" r:id="r1"/><sheet name="Notes" r:id="r0"/></sheets>'
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}">{sheet_list_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            render_row(1, ["Account No"]) + render_row(2, ["decoy"])
        ),
        "xl/worksheets/sheet2.xml": render_sheet(
            sheet_xml or "".join(render_row(n, row) for n, row in enumerate(rows, 1))
        ),
    }
    items = "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    parts["xl/sharedStrings.xml"] = f"<sst {main_xmlns}>{items}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


@cache
def _trigrams(text: str) -> set[str]:
    return {text[i : i + 3] for i in range(len(text) - 2)}


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        repr(value.normalize() + 0 if isinstance(value, Decimal) else value)
        for value in row
    ]
    exact_keys = [
        "" if isinstance(value, float) else text for value, text in zip(row, exact_keys)
    ]
    return exact_keys, [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
