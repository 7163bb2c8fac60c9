"""Incrementally load workbooks from the landing folder into staging.

Spark's file stream source ignores names that start with a dot or an underscore, and tracks every path on the
driver. This stream therefore acts only as a polling trigger. Each batch processes the files that the executors find
in the folder and that are not yet in the load log.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.dates import STATEMENT_FORMATS, DateFormat
from ledgerflow.operators import statements
from ledgerflow.plans.staging import load_rows, quarantine_rows, report_1904_dates
from ledgerflow.scratch import scratch_copy, scratch_scope
from ledgerflow.sinks import Table
from ledgerflow.sources import workbooks
from ledgerflow.sources.file_streams import BATCH_BYTES_PER_CORE
from ledgerflow.sources.folders import FileFolder, FileListing
from ledgerflow.streaming.runtime import StreamSettings, start_stream


def watch_landing_folder(
    spark: SparkSession,
    landing: FileFolder,
    staging: Table,
    rejects: Table,
    load_log: Table,
    settings: StreamSettings,
    files_per_batch: int | None = None,
    date_formats: Sequence[DateFormat] = STATEMENT_FORMATS,
) -> StreamingQuery:
    """Stage each new workbook once, regardless of its name or modification time, and log the outcome.

    Files must appear atomically: upload them with a different extension, then rename them. A backlog is staged in
    chunks, of about `files_per_batch` files if set. Each chunk is logged after it is staged, so a restart reprocesses
    only the interrupted chunk. Rows already staged or repaired by another job are not duplicated.
    """

    def stage_files(files: DataFrame) -> None:
        with scratch_copy(workbooks.decode_workbooks(files)) as decoded:
            cells = workbooks.select_statement_cells(decoded)
            load_rows(cells, staging, date_formats)
            quarantine_rows(cells, rejects, staging)
            report_1904_dates(decoded)
            load_log.append(build_log_entries(decoded), ["path"])

    def stage_new_files(trigger_batch: DataFrame, load_id: str) -> None:
        with scratch_scope():
            files = landing.files(trigger_batch.sparkSession)
            pending = FileListing.of(
                landing,
                files.join(
                    load_log.read_or_empty(files.select("path")), "path", "left_anti"
                ),
            )
            if pending.count or not load_log.exists(spark):
                max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
                for chunk in pending.parts(
                    ceil(
                        pending.count / files_per_batch
                        if files_per_batch
                        else pending.size / max_bytes
                    )
                ):
                    stage_files(chunk.read())

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_stream(trigger_stream, stage_new_files, settings)


def build_log_entries(decoded: DataFrame) -> DataFrame:
    """Build one log entry per workbook with its status (`loaded`, `empty` or `unreadable`) and row counts."""
    row_counts = (
        workbooks.select_statement_cells(decoded)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(statements.is_rejected()).alias("rows_rejected"),
        )
    )
    files = (
        workbooks.select_file_outcomes(decoded)
        .join(row_counts, "source_file", "left")
        .fillna(0)
    )
    status = F.when(F.col("error").isNotNull(), "unreadable").when(
        F.col("rows_read") == 0, "empty"
    )
    return files.select(
        F.col("source_file").alias("path"),
        status.otherwise("loaded").alias("status"),
        "rows_read",
        (F.col("rows_read") - F.col("rows_rejected")).alias("rows_staged"),
        "rows_rejected",
    )
