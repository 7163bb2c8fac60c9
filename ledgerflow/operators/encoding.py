"""Encode exported records, sheet rows and stored ledger rows as transaction messages.

Each encoder returns the `payload` along with the columns that identify its source.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import amounts, dates, json_text
from ledgerflow.functions.dates import STATEMENT_FORMATS, DateFormat
from ledgerflow.operators.frames import count_true
from ledgerflow.schemas import (
    AMOUNT_HEADERS,
    CELL_COLUMN_BY_HEADER,
    DATE_HEADERS,
    SHEET_POSITION,
)

# Message key -> default JSON value for records that lack the field.
MISSING_FIELD_DEFAULTS = {
    "Account No": '""',
    "DATE": "0",
    "TRANSACTION DETAILS": '""',
    "CHQ.NO.": '""',
    "VALUE DATE": "0",
    "WITHDRAWAL AMT": "0.0",
    "DEPOSIT AMT": "0.0",
    "BALANCE AMT": "0.0",
}


def encode_records(records: DataFrame) -> DataFrame:
    """Encode each record from `split_record_files` as a message, preserving JSON types and explicit nulls."""
    record_keys = {key: CELL_COLUMN_BY_HEADER[key] for key in MISSING_FIELD_DEFAULTS}
    fields = json_text.tagged_fields(F.col("record"), list(record_keys.values()))
    values = {
        key: F.col("fields")[record_key] for key, record_key in record_keys.items()
    }
    members = {
        key: F.coalesce(json_text.untag(v), F.lit(MISSING_FIELD_DEFAULTS[key]))
        for key, v in values.items()
    }
    return (
        records.filter(F.col("record").isNotNull())
        .withColumn("fields", fields)
        .select(
            "path",
            "record_no",
            json_text.assemble_object(members).alias("payload"),
            count_true([value.isNull() for value in values.values()]).alias(
                "defaulted_keys"
            ),
            count_true(
                [json_text.tagged_type(value) == "null" for value in values.values()]
            ).alias("null_keys"),
        )
    )


def encode_sheet_rows(
    sheet_rows: DataFrame, date_formats: Sequence[DateFormat] = STATEMENT_FORMATS
) -> DataFrame:
    """Encode each sheet row as a message, with the sheet's headers as JSON keys and dates in epoch milliseconds."""
    cells = F.col("cells")
    encode_date = partial(_date_to_json, formats=date_formats)
    encoders = {
        **dict.fromkeys(DATE_HEADERS, encode_date),
        **dict.fromkeys(AMOUNT_HEADERS, _amount_to_json),
    }
    members = {
        header: F.when(
            F.map_contains_key(cells, header),
            F.coalesce(encode(cells[header]), F.lit("null")),
        )
        for header, encode in encoders.items()
    }
    text_cells = F.map_filter(cells, lambda header, _: ~header.isin(*encoders))
    return sheet_rows.select(
        *SHEET_POSITION, json_text.assemble_object(members, text_cells).alias("payload")
    )


def encode_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Encode each ledger row as a message. JSON has no NaN or infinity, so non-finite amounts become null."""
    payload = json_text.encode_object(
        {
            "Account No": F.col("account_number"),
            "DATE": F.unix_millis("transaction_date"),
            "TRANSACTION DETAILS": F.col("transaction_details"),
            "CHQ.NO.": F.col("cheque_number"),
            "VALUE DATE": F.lit(None).cast("bigint"),
            "WITHDRAWAL AMT": amounts.finite_or_null(F.col("withdrawal_amount")),
            "DEPOSIT AMT": amounts.finite_or_null(F.col("deposit_amount")),
            "BALANCE AMT": amounts.finite_or_null(F.col("balance_amount")),
        }
    )
    return ledger.select("transaction_id", payload.alias("payload"))


def _date_to_json(cell: Column, formats: Sequence[DateFormat]) -> Column:
    return F.unix_millis(dates.parse_date(cell, formats)).cast("string")


def _amount_to_json(cell: Column) -> Column:
    """Encode a numeric cell as a JSON number. Other non-blank text is passed through for the consumer to handle."""
    quoted_text = F.when(~amounts.is_blank_amount(cell), json_text.quote(cell))
    return F.coalesce(amounts.as_amount(cell).cast("string"), quoted_text)
