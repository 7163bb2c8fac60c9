"""Publish staging data to the warehouse and maintain its derived tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.audits.routes import (
    SIGNATURE_COLUMNS,
    batch_signature,
    stream_signature,
)
from ledgerflow.functions.text import empty_as_null
from ledgerflow.operators import statements
from ledgerflow.operators.decoding import ARRIVAL_ORDER, decode_transactions
from ledgerflow.operators.frames import first_row_per_key, null_safe_join
from ledgerflow.reports.cash_flow import MONTHLY_KEY, monthly_totals
from ledgerflow.schemas import (
    AMOUNT_CELLS,
    LEDGER_AMOUNT_BY_CELL,
    LEDGER_KEY,
    NO_CHEQUE,
    SHEET_POSITION,
)
from ledgerflow.sinks import Table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20


def publish_ledger(
    spark: SparkSession,
    staging: Table,
    warehouse: Table,
    preview: bool = False,
    legacy: bool = False,
) -> int:
    """Clean all staging rows, append those with new IDs to the warehouse, and return the number written.

    Existing rows are never updated. `legacy` reproduces the bugs in the old cleaning logic for comparison.
    """
    clean = statements.clean_ledger_as_legacy if legacy else statements.clean_ledger
    ledger = clean(staging.read(spark).drop(*SHEET_POSITION))
    if preview:
        ledger.printSchema()
        ledger.show(PREVIEW_ROWS, truncate=False)
    rows_written = warehouse.append(ledger, LEDGER_KEY)
    log.info("Published %d new rows to %s", rows_written, warehouse)
    return rows_written


def get_unpublished_rows(staging: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the cleaned rows that `publish_ledger` would append."""
    return statements.clean_ledger(staging).join(
        warehouse, list(LEDGER_KEY), "left_anti"
    )


def combine_routes(
    warehouse: DataFrame, staging: DataFrame, messages: DataFrame
) -> DataFrame:
    """Union all batch rows with the earliest message for each stream-only transaction.

    The batch and stream routes have no common ID, so the transaction signature is the join key.
    """
    batch = warehouse.unionByName(get_unpublished_rows(staging, warehouse))
    streamed = decode_transactions(messages).select(
        *stream_signature(),
        *ARRIVAL_ORDER,
        "transaction_details",
        "chq_no",
        *AMOUNT_CELLS,
    )
    batch_keys = batch.select(*batch_signature()).distinct()
    stream_only = first_row_per_key(streamed, SIGNATURE_COLUMNS, ARRIVAL_ORDER).join(
        batch_keys, list(SIGNATURE_COLUMNS), "left_anti"
    )
    stream_rows = stream_only.select(
        "account_number",
        "transaction_date",
        "transaction_details",
        F.coalesce(empty_as_null(F.col("chq_no")), F.lit(NO_CHEQUE)).alias(
            "cheque_number"
        ),
        *[
            F.coalesce(cell, F.lit(0.0)).alias(name)
            for cell, name in LEDGER_AMOUNT_BY_CELL.items()
        ],
        F.lit("stream").alias("route"),
    )
    return batch.withColumn("route", F.lit("batch")).unionByName(
        stream_rows, allowMissingColumns=True
    )


def build_monthly_summary(warehouse: DataFrame, summary: Table) -> None:
    """Rebuild the monthly totals from the full warehouse as the baseline for `add_to_monthly_summary`."""
    summary.replace(
        monthly_totals(warehouse).withColumn("added_rows", F.lit(0).cast("bigint"))
    )


def add_to_monthly_summary(new_rows: DataFrame, summary: Table, load: str) -> None:
    """Incrementally merge a load's totals into the affected months. Retrying the same `load` is idempotent.

    `added_rows` counts the rows merged in since the summary was built.
    """
    increments = monthly_totals(new_rows).withColumn(
        "added_rows", F.col("transactions")
    )
    measures = [name for name in increments.columns if name not in MONTHLY_KEY]
    stored = summary.read_or_empty(increments).withColumnsRenamed(
        {name: f"stored_{name}" for name in measures}
    )
    merged = null_safe_join(increments, stored, MONTHLY_KEY, "left").select(
        *MONTHLY_KEY,
        *[
            F.coalesce(F.col(name) + F.col(f"stored_{name}"), name).alias(name)
            for name in measures
        ],
    )
    summary.upsert(merged, MONTHLY_KEY, load)
