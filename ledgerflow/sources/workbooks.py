"""Decode statement workbooks into rows. Each file is decoded independently on an executor."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.schemas import AMOUNT_HEADERS, CELL_COLUMN_BY_HEADER, DATE_HEADERS
from ledgerflow.sources import xlsx

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 10_000
_DECODED_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "file_digest": pa.string(),
        "source_row": pa.int64(),
        "cells": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
        "has_1904_dates": pa.bool_(),
    }
)
_INSPECTION_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "readable": pa.bool_(),
        "date_system": pa.int32(),
        "other_tabs": pa.int32(),
        "data_rows": pa.int64(),
        "error_amounts": pa.int64(),
        "text_amounts": pa.int64(),
        "first_day": pa.date32(),
        "last_day": pa.date32(),
    }
)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode `path, content` rows into `source_file, file_digest, source_row, cells, error, has_1904_dates`.

    Each sheet row has its `cells` keyed by header. Each file also produces one status row with a null `source_row`,
    whose `error` is set if the file is unreadable, so that a single pass accounts for every file.
    """
    read_first_sheet = xlsx.read_first_sheet
    uses_1904_dates = xlsx.counts_days_from_1904
    read_errors = xlsx.READ_ERRORS

    def to_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(_DECODED_SCHEMA))
            )

    def decode_file(path: str, digest: str, content: bytes) -> list[pa.RecordBatch]:
        """Decode one file, buffering its rows so that corruption near the end produces no partial output.

        The buffer is bounded by the XLSX limit of 1,048,576 rows per sheet.
        """
        rows = (
            (path, digest, *row, None, None)
            for row in read_first_sheet(content, DATE_HEADERS)
        )
        try:
            return list(
                to_batches(
                    chain(
                        rows,
                        [(path, digest, None, None, None, uses_1904_dates(content))],
                    )
                )
            )
        except read_errors as error:
            return list(
                to_batches(
                    iter(
                        [
                            (
                                path,
                                digest,
                                None,
                                None,
                                f"{type(error).__name__}: {error}",
                                False,
                            )
                        ]
                    )
                )
            )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_row in zip(*batch.columns):
                yield from decode_file(*(value.as_py() for value in file_row))

    files_with_digest = files.select(
        "path", F.sha2("content", 256).alias("digest"), "content"
    )
    return files_with_digest.mapInArrow(
        decode_partition, from_arrow_schema(_DECODED_SCHEMA)
    )


def inspect_workbooks(files: DataFrame) -> DataFrame:
    """Profile each `path, content` row for data that a load could null out, misdate or skip.

    Reports the date system, the number of extra sheets, and the number of amounts stored as errors or text. The
    range of the date cells shows whether the date system matters. Metrics are null for unreadable files.
    """
    inspect_workbook = xlsx.inspect_workbook
    read_errors = xlsx.READ_ERRORS

    def inspect_file(path: str, content: bytes) -> dict:
        try:
            return {
                "path": path,
                "readable": True,
                **inspect_workbook(content, AMOUNT_HEADERS, DATE_HEADERS[0]),
            }
        except read_errors:
            return {"path": path, "readable": False}

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = [
                inspect_file(path.as_py(), content.as_py())
                for path, content in zip(*batch.columns)
            ]
            yield pa.RecordBatch.from_pylist(profiles, _INSPECTION_SCHEMA)

    return files.select("path", "content").mapInArrow(
        inspect_partition, from_arrow_schema(_INSPECTION_SCHEMA)
    )


def select_sheet_rows(decoded: DataFrame) -> DataFrame:
    """Return the sheet rows, with cells for every header in their sheet."""
    return decoded.where(F.col("source_row").isNotNull()).drop(
        "error", "has_1904_dates"
    )


def with_statement_columns(decoded: DataFrame) -> DataFrame:
    """Replace `cells` with the nine statement columns. Headers missing from a sheet produce nulls."""
    columns = {
        name: F.col("cells")[header] for header, name in CELL_COLUMN_BY_HEADER.items()
    }
    return decoded.withColumns(columns).drop("cells")


def statement_rows(decoded: DataFrame) -> DataFrame:
    """Return the sheet rows from the output of `with_statement_columns`."""
    return select_sheet_rows(decoded).select(
        "source_file", "source_row", "file_digest", *CELL_COLUMN_BY_HEADER.values()
    )


def select_statement_cells(decoded: DataFrame) -> DataFrame:
    """Return the sheet rows with `cells` flattened into the nine statement columns."""
    return statement_rows(with_statement_columns(decoded))


def select_file_outcomes(decoded: DataFrame) -> DataFrame:
    """Return one row per file, with a null `error` if it was readable."""
    return decoded.where(F.col("source_row").isNull()).select(
        "source_file", "file_digest", "error"
    )


def select_file_versions(decoded: DataFrame) -> DataFrame:
    """Return `path`, `file_digest` and `has_1904_dates` for each file."""
    files = decoded.where(F.col("source_row").isNull())
    return files.select(
        F.col("source_file").alias("path"), "file_digest", "has_1904_dates"
    )


def select_unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with their `error`."""
    return select_file_outcomes(decoded).where(F.col("error").isNotNull())
