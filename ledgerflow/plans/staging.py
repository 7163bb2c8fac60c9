"""Load statements into the staging table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import STATEMENT_FORMATS, DateFormat
from ledgerflow.functions.json_text import encode_object
from ledgerflow.functions.text import stable_uuid, statement_name
from ledgerflow.operators import statements
from ledgerflow.operators.skew import lookup_join
from ledgerflow.schemas import FILE_VERSION, LEDGER_KEY, SHEET_POSITION
from ledgerflow.scratch import materialize_with_metrics, scratch_copy, scratch_scope
from ledgerflow.session import get_shuffle_partitions
from ledgerflow.sinks import DELETED, Table
from ledgerflow.sources import workbooks
from ledgerflow.sources.folders import FileFolder

log = logging.getLogger(__name__)

STATEMENT_ROW_KEY = ("statement_name", "source_row")

_COPIES_PER_RUN = 100_000


@dataclass(frozen=True)
class IngestCounts:
    """File and row counts for an ingestion run. `rows_written` excludes valid rows that were already staged."""

    files_read: int
    files_unreadable: int
    rows_read: int
    rows_rejected: int
    rows_written: int
    files_with_1904_dates: int = 0


def ingest_workbooks(
    spark: SparkSession,
    landing: FileFolder,
    staging: Table,
    rejects: Table,
    unreadable: Table,
    first_only: bool = False,
    date_formats: Sequence[DateFormat] = STATEMENT_FORMATS,
    loaded_files: Table | None = None,
) -> IngestCounts:
    """Stage the workbooks in a landing folder, quarantining rejected rows and recording unreadable files.

    Raises an error if the folder has no workbooks. Each file is decoded once. Files already in `loaded_files` with
    the same content are skipped and not counted. That table is written last, so an interrupted run loses no data.
    """
    is_row = F.col("source_row").isNotNull()
    conditions = [
        ~is_row,
        F.col("error").isNotNull(),
        is_row,
        statements.is_rejected(),
        F.col("has_1904_dates"),
    ]
    with scratch_scope():
        files = landing.read(
            spark, first_only, done=read_processed_files(spark, loaded_files)
        )
        decoded = workbooks.with_statement_columns(workbooks.decode_workbooks(files))
        decoded, (*read_counts, num_1904_files) = materialize_with_metrics(
            decoded, *map(F.count_if, conditions)
        )
        cells = workbooks.statement_rows(decoded)
        counts = IngestCounts(
            *read_counts, load_rows(cells, staging, date_formats), num_1904_files
        )
        quarantine_rows(cells, rejects, staging)
        report_unreadable(decoded, unreadable)
        if num_1904_files:
            report_1904_dates(decoded)
        if loaded_files:
            loaded_files.append(workbooks.select_file_versions(decoded), FILE_VERSION)
    log.info("Staged %s: %s", landing.path, counts)
    return counts


def read_processed_files(spark: SparkSession, table: Table | None) -> DataFrame | None:
    """Return the file versions recorded by earlier runs, or None if `table` is unset or does not exist."""
    return table.read(spark) if table and table.exists(spark) else None


def load_rows(
    cells: DataFrame,
    staging: Table,
    date_formats: Sequence[DateFormat] = STATEMENT_FORMATS,
    legacy: bool = False,
) -> int:
    """Append valid rows that are not yet in staging, writing only the columns in the table's schema.

    Cells may be strings or typed values, under either column names or sheet headers. With `legacy`, a cheque number
    that was read as a float keeps its float formatting, e.g. `873.0`.
    """
    return staging.append(
        statements.stage_rows(
            statements.as_statement_cells(cells, legacy), date_formats
        ),
        LEDGER_KEY,
    )


def load_typed_rows(sheet: DataFrame, staging: Table, delivery: str) -> int:
    """Append a delivery of typed rows with no file name, row number or key, and return the number of new rows.

    Columns may use cell names or sheet headers. Duplicates are preserved: each key is derived from the `delivery`
    name, the row's values and its occurrence number. This makes the load idempotent and independent of row order.
    """
    rows = statements.to_ledger_values(sheet)
    values = {name: F.col(name) for name in rows.columns} | {
        "transaction_date": F.unix_seconds("transaction_date")
    }
    # Hash the serialized row, since grouping by the columns would treat -0.0 and 0.0 as equal.
    distinct_rows = rows.groupBy(
        F.sha2(encode_object(values), 256).alias("digest")
    ).agg(F.first(F.struct(*rows.columns)).alias("row"), F.count("*").alias("copies"))
    # Expand heavily duplicated rows in chunks spread across tasks to avoid skew.
    chunks = distinct_rows.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_RUN)))
    )
    chunk_end = F.least("copies", F.col("first") + (_COPIES_PER_RUN - 1))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(sheet.sparkSession), "digest", "first"
    )
    numbered = repartitioned.withColumn(
        "number", F.explode(F.sequence("first", chunk_end))
    )
    key = stable_uuid(F.concat_ws("|", "digest", "number", F.lit(delivery)))
    return staging.append(
        numbered.select(key.alias("transaction_id"), "row.*"), LEDGER_KEY
    )


def quarantine_rows(
    cells: DataFrame, rejects: Table, staging: Table | None = None
) -> int:
    """Append new rejected rows to the quarantine table, skipping any already repaired and moved to `staging`."""
    rejected = statements.select_rejected_rows(statements.as_statement_cells(cells))
    if staging:
        staged_keys = staging.read_or_empty(rejected.select(*LEDGER_KEY))
        rejected = rejected.join(staged_keys, list(LEDGER_KEY), "left_anti").select(
            *rejected.columns
        )
    return rejects.append(rejected, LEDGER_KEY)


def report_1904_dates(decoded: DataFrame) -> int:
    """Count and warn about workbooks that use the 1904 date system, whose dates are decoded four years early."""
    count, example = (
        decoded.filter("has_1904_dates").agg(F.count("*"), F.min("source_file")).first()
    )
    if count:
        log.warning(
            "%d workbooks, such as %s, count days from 1904; their dates are 1,462 days early",
            count,
            example,
        )
    return count


def report_unreadable(decoded: DataFrame, unreadable: Table) -> None:
    """Record each workbook that could not be decoded, along with its error."""
    if new_files := unreadable.append(
        workbooks.select_unreadable_files(decoded), ["source_file", "file_digest"]
    ):
        log.warning("%d unreadable workbooks are listed in %s", new_files, unreadable)


def load_latest_deliveries(
    cells: DataFrame,
    staging: Table,
    deliveries: Table,
    date_formats: Sequence[DateFormat] = STATEMENT_FORMATS,
) -> None:
    """Stage the latest delivery of each statement, fully replacing earlier deliveries with the same name.

    Delivery folders are named by date, so the path that sorts last is the latest. `deliveries` tracks the current
    delivery, which cannot be inferred from staging if all its rows were rejected. It is written last so that a rerun
    completes an interrupted replacement.
    """
    spark = cells.sparkSession
    name = statement_name(F.col("source_file")).alias("statement_name")
    latest = (
        cells.select("source_file")
        .distinct()
        .groupBy(name)
        .agg(F.max("source_file").alias("source_file"))
    )
    current = deliveries.read_or_empty(latest).withColumnRenamed(
        "source_file", "in_force"
    )
    is_newer = F.col("in_force").isNull() | (F.col("source_file") > F.col("in_force"))

    with scratch_copy(
        latest.join(current, "statement_name", "left").filter(is_newer).drop("in_force")
    ) as new_files:
        changes = lookup_join(
            statements.stage_rows(cells, date_formats),
            new_files,
            ["source_file"],
            SHEET_POSITION,
        )
        if staging.exists(spark):
            staged_keys = staging.read(spark).select(*STATEMENT_ROW_KEY)
            stale_keys = lookup_join(
                staged_keys,
                new_files,
                ["statement_name"],
                STATEMENT_ROW_KEY,
                "left_semi",
            )
            changes = changes.join(stale_keys, list(STATEMENT_ROW_KEY), "full")
        staging.upsert(
            changes.withColumn(DELETED, F.col("source_file").isNull()),
            STATEMENT_ROW_KEY,
        )
        deliveries.upsert(new_files, ["statement_name"])
