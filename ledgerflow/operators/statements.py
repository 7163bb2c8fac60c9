"""Batch transformations from raw statement cells to typed, keyed and cleaned ledger rows.

All transformations are row-wise and need no shuffle. Their input has the columns of `schemas.STATEMENT_ROWS`,
plus `file_digest` if it was read from files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampNTZType, TimestampType

from ledgerflow import schemas
from ledgerflow.functions import amounts, dates, text
from ledgerflow.functions.dates import STATEMENT_FORMATS, DateFormat
from ledgerflow.operators.frames import count_true
from ledgerflow.schemas import (
    AMOUNT_CELLS,
    LEDGER_AMOUNT_BY_CELL,
    LEDGER_AMOUNTS,
    SHEET_POSITION,
)

REJECT_REASON = "amount is not a decimal number"


def as_statement_cells(sheet: DataFrame, legacy: bool = False) -> DataFrame:
    """Convert a sheet read by another tool, with its original headers and inferred types, to raw string cells.

    Such tools infer floats for a numeric cheque column with nulls. `legacy` preserves the resulting `873.0` format.
    """
    renamed = sheet.withColumnsRenamed(schemas.CELL_COLUMN_BY_HEADER)
    types = {column.name: column.dataType for column in renamed.schema}

    def cast_to_string(name: str) -> Column:
        if name not in types:
            return F.lit(None).cast("string")
        cell = F.col(name)
        if types[name] == TimestampType():
            cell = dates.cast_in_utc(cell, TimestampType(), TimestampNTZType())
        if types[name] == DoubleType() and not legacy:
            int_value = cell.try_cast("bigint")
            return F.when(int_value == cell, int_value.cast("string")).otherwise(
                cell.cast("string")
            )
        return cell.cast("string")

    return renamed.withColumns(
        {name: cast_to_string(name) for name in schemas.CELL_COLUMNS}
    )


def with_transaction_id(cells: DataFrame) -> DataFrame:
    """Add a deterministic `transaction_id` derived from each row's source file and position.

    Values are excluded because two identical payments can both be legitimate. Ids are stable across reruns,
    while a new file at a reused path gets new ids because its digest differs.
    """
    digest = F.col("file_digest") if "file_digest" in cells.columns else F.lit("")
    source_key = F.concat_ws(
        "|", F.col("source_row").cast("string"), digest, "source_file"
    )
    return cells.withColumn("transaction_id", text.stable_uuid(source_key))


def is_bad_amount(cell: Column) -> Column:
    """Flag cells that are neither blank nor a finite decimal number, such as `1,234.50` or `nil`."""
    return amounts.as_amount(cell).isNull() & ~amounts.is_blank_amount(cell)


def is_rejected() -> Column:
    """Flag rows with an invalid amount. Dates, accounts and details are repaired or kept, and never reject a row."""
    return reduce(Column.__or__, [is_bad_amount(F.col(cell)) for cell in AMOUNT_CELLS])


def stage_rows(
    cells: DataFrame, date_formats: Sequence[DateFormat] = STATEMENT_FORMATS
) -> DataFrame:
    """Return the sheet position and ledger columns of valid rows, filling missing values with defaults."""
    valid_rows = with_transaction_id(cells.filter(~is_rejected()))
    return valid_rows.select(*_staged_columns(amounts.as_amount, date_formats))


def to_ledger_values(sheet: DataFrame) -> DataFrame:
    """Convert a sheet with typed dates and amounts to ledger values. No rows are rejected, and NaN becomes 0."""
    typed_cols = ("transaction_date", *AMOUNT_CELLS)
    renamed = sheet.withColumnsRenamed(schemas.CELL_COLUMN_BY_HEADER)
    filled = renamed.withColumns(
        {name: F.lit(None) for name in typed_cols if name not in renamed.columns}
    )
    booked_at = F.col("transaction_date")
    date_type = filled.schema["transaction_date"].dataType
    if date_type != TimestampType():
        booked_at = dates.cast_in_utc(
            booked_at.cast(TimestampNTZType()), TimestampNTZType(), TimestampType()
        )
    values = {
        name: F.nanvl(F.col(cell).cast("double"), F.lit(0.0))
        for cell, name in LEDGER_AMOUNT_BY_CELL.items()
    }
    return as_statement_cells(
        filled.withColumns({"booked": booked_at, **values})
    ).select(
        F.col("account_no").alias("account_number"),
        dates.date_or_epoch(dates.truncate_to_seconds(F.col("booked"))).alias(
            "transaction_date"
        ),
        "transaction_details",
        F.coalesce("chq_no", F.lit(schemas.NO_CHEQUE)).alias("cheque_number"),
        *[amounts.amount_or_zero(F.col(name)).alias(name) for name in LEDGER_AMOUNTS],
    )


def select_rejected_rows(cells: DataFrame) -> DataFrame:
    """Return the rows that `stage_rows` rejects, with all raw cells and the first invalid column and value."""
    invalid_flags = {cell: is_bad_amount(F.col(cell)) for cell in AMOUNT_CELLS}
    return with_transaction_id(cells.filter(is_rejected())).withColumns(
        {
            "reason": F.lit(REJECT_REASON),
            "bad_column": F.coalesce(
                *[
                    F.when(is_invalid, cell)
                    for cell, is_invalid in invalid_flags.items()
                ]
            ),
            "bad_value": F.coalesce(
                *[
                    F.when(is_invalid, F.col(cell))
                    for cell, is_invalid in invalid_flags.items()
                ]
            ),
            "bad_cells": count_true(list(invalid_flags.values())),
        }
    )


def is_repairable() -> Column:
    """Flag rows where every amount cell is blank or parses as a manually formatted amount."""
    cells = map(F.col, AMOUNT_CELLS)
    return reduce(
        Column.__and__,
        [amounts.is_blank_amount(c) | amounts.read_money(c).isNotNull() for c in cells],
    )


def repair_rows(
    rejects: DataFrame, date_formats: Sequence[DateFormat] = STATEMENT_FORMATS
) -> DataFrame:
    """Stage rows from `select_rejected_rows` whose amounts are only misformatted, with a `repaired_cells` count."""
    columns = _staged_columns(amounts.read_money, date_formats)
    return rejects.filter(is_repairable()).select(
        *columns, F.col("bad_cells").alias("repaired_cells")
    )


def clean_ledger(staged: DataFrame) -> DataFrame:
    """Strip non-digits from account numbers and parse string amounts, preserving sign and magnitude."""
    types = dict(staged.dtypes)
    parsed_amounts = {
        name: amounts.read_money(F.col(name))
        for name in LEDGER_AMOUNTS
        if types.get(name) == "string"
    }
    return staged.withColumns(
        {"account_number": text.digits_only(F.col("account_number")), **parsed_amounts}
    )


def clean_ledger_as_legacy(staged: DataFrame) -> DataFrame:
    """Reproduce legacy cleaning, including dropped signs, misparsed exponents and `nan` for missing details."""
    types = dict(staged.dtypes)
    scrubbed = {
        name: (
            amounts.legacy_scrub_text
            if types[name] == "string"
            else amounts.legacy_scrub
        )(F.col(name))
        for name in LEDGER_AMOUNTS
    }
    details = F.coalesce("transaction_details", F.lit(schemas.NO_DETAILS))
    return clean_ledger(
        staged.withColumns({"transaction_details": details, **scrubbed})
    )


def _staged_columns(
    parse_amount: Callable[[Column], Column], formats: Sequence[DateFormat]
) -> list[Column]:
    booked_at = dates.truncate_to_seconds(
        dates.parse_date(F.col("transaction_date"), formats)
    )
    return [
        *map(F.col, SHEET_POSITION),
        F.col("transaction_id"),
        F.col("account_no").alias("account_number"),
        dates.date_or_epoch(booked_at).alias("transaction_date"),
        F.col("transaction_details"),
        F.coalesce("chq_no", F.lit(schemas.NO_CHEQUE)).alias("cheque_number"),
        *[
            amounts.amount_or_zero(parse_amount(F.col(cell))).alias(name)
            for cell, name in LEDGER_AMOUNT_BY_CELL.items()
        ],
    ]
