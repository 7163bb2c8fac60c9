"""Convert statement messages into writes to the ledger keyed by date and account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.functions.text import empty_as_null
from ledgerflow.operators import decoding
from ledgerflow.schemas import KEYED_LEDGER_KEY, LEDGER_AMOUNT_BY_CELL


def decode_with_keys(messages: DataFrame) -> DataFrame:
    """Run `decode_with_errors` and add key columns. Otherwise valid rows with an incomplete key get reason `no_key`."""
    booking_time = F.timestamp_millis(dates.valid_epoch_ms(F.col("date_ms")))
    keyed_df = decoding.decode_with_errors(
        messages, decoding.STATEMENT_FIELDS
    ).withColumns(
        {
            "transaction_date": dates.format_seconds(booking_time),
            "account_number": empty_as_null(F.trim("account_no")),
        }
    )
    is_key_missing = (
        F.col("transaction_date").isNull() | F.col("account_number").isNull()
    )
    return keyed_df.withColumn(
        "reason", F.coalesce("reason", F.when(is_key_missing, "no_key"))
    )


def select_valid_writes(decoded_df: DataFrame) -> DataFrame:
    """Project valid rows from `decode_with_keys` to the ledger schema, followed by the arrival order columns."""
    return decoding.select_valid_rows(decoded_df).select(
        *KEYED_LEDGER_KEY,
        "transaction_details",
        F.col("chq_no").alias("cheque_number"),
        *[F.col(cell).alias(name) for cell, name in LEDGER_AMOUNT_BY_CELL.items()],
        *decoding.ARRIVAL_ORDER,
    )
