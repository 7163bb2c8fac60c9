"""Reconcile the batch and streaming pipelines, which use different cleaning rules and have no shared id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.functions.amounts import cents
from ledgerflow.functions.text import digits_only, digits_or_empty, empty_as_null
from ledgerflow.operators.decoding import decode_transactions
from ledgerflow.operators.frames import most_frequent, union_with_source

# Reconciliation key: the columns that remain comparable after each pipeline's cleaning.
SIGNATURE_COLUMNS = (
    "account_number",
    "transaction_date",
    "withdrawal_amount",
    "deposit_amount",
)


def batch_signature() -> list[Column]:
    """Return the `SIGNATURE_COLUMNS` expressions for a ledger row."""
    return _build_signature(*map(F.col, SIGNATURE_COLUMNS))


def stream_signature() -> list[Column]:
    """Return the `SIGNATURE_COLUMNS` expressions for a row produced by `decode_transactions`."""
    date = F.timestamp_millis("date_ms")
    return _build_signature(
        F.col("account_no"), date, F.col("withdrawal_amt"), F.col("deposit_amt")
    )


def reconcile(staging: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare batch and stream counts per signature: `matched`, `count_differs`, `batch_only` or `stream_only`."""
    signatures_by_source = {
        "batch": staging.select(*batch_signature()),
        "stream": decode_transactions(messages).select(*stream_signature()),
    }
    batch_rows = F.col("batch_rows")
    stream_rows = F.col("stream_rows")
    status = (
        F.when(stream_rows == 0, "batch_only")
        .when(batch_rows == 0, "stream_only")
        .when(batch_rows == stream_rows, "matched")
        .otherwise("count_differs")
    )
    return _count_per_side(signatures_by_source).withColumn("status", status)


def account_spellings(staging: DataFrame, streamed: DataFrame) -> DataFrame:
    """Map each raw account spelling to its digits, count its rows per table and flag the most frequent per account."""
    spellings_by_source = {
        "staging": staging.select(F.col("account_number").alias("spelling")).dropna(),
        "stream": streamed.select(F.col("account_no").alias("spelling")).dropna(),
    }
    account_number = empty_as_null(digits_only(F.col("spelling"))).alias(
        "account_number"
    )
    spellings = _count_per_side(spellings_by_source).select(
        "spelling", account_number, "staging_rows", "stream_rows"
    )
    total_rows = F.col("staging_rows") + F.col("stream_rows")
    top_spellings = spellings.groupBy("account_number").agg(
        most_frequent("spelling", total_rows).alias("spelling")
    )
    top_spellings = top_spellings.select(
        "spelling", F.col("account_number").isNotNull().alias("is_main")
    )
    return spellings.join(top_spellings, "spelling", "left").fillna({"is_main": False})


def _build_signature(
    account: Column, date: Column, withdrawal: Column, deposit: Column
) -> list[Column]:
    truncated_timestamp = dates.date_or_epoch(dates.truncate_to_seconds(date))
    columns = (
        digits_or_empty(account),
        truncated_timestamp,
        cents(withdrawal),
        cents(deposit),
    )
    return [column.alias(name) for column, name in zip(columns, SIGNATURE_COLUMNS)]


def _count_per_side(dfs_by_side: dict[str, DataFrame]) -> DataFrame:
    """Return each distinct row with a `<side>_rows` count per side, using one aggregation instead of an outer join."""
    unioned = union_with_source(dfs_by_side, "side")
    counts = [
        F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in dfs_by_side
    ]
    return unioned.groupBy(*unioned.columns[1:]).agg(*counts)
