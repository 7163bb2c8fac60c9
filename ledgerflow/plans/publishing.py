"""Jobs that publish files and stored rows to a topic. Messages are sent from the executors."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import STATEMENT_FORMATS, DateFormat
from ledgerflow.operators import encoding
from ledgerflow.plans.staging import (
    read_processed_files,
    report_1904_dates,
    report_unreadable,
)
from ledgerflow.schemas import FILE_VERSION
from ledgerflow.scratch import materialize_with_count, scratch_copy
from ledgerflow.sinks import Table
from ledgerflow.sources import records, workbooks
from ledgerflow.sources.folders import FileFolder
from ledgerflow.sources.topics import Topic

log = logging.getLogger(__name__)

_REJECTED_FILE_COLUMNS = ["path", "status"]


@dataclass(frozen=True)
class PublishCounts:
    """Publish metrics. `messages_sent` is less than `rows_read` only if already published messages were skipped."""

    files_refused: int
    rows_read: int
    messages_sent: int


def publish_record_files(
    spark: SparkSession,
    exports: FileFolder,
    topic: Topic,
    refused: Table,
    expected: Sequence[str] = (),
    skip_published: bool = False,
    published_files: Table | None = None,
) -> PublishCounts:
    """Publish each record in a folder of JSON exports, using the message field names.

    Files that are malformed or not a JSON array produce no messages and are recorded in `refused`, as are
    `expected` paths that are `missing`. A folder with no exports produces no messages. Files already listed in
    `published_files` with the same content are skipped, and the rest are added to it after publishing.
    """
    files = exports.read_if_any(
        spark, done=read_processed_files(spark, published_files)
    )
    with scratch_copy(records.split_record_files(files)) as elements:
        is_rejected = F.col("status") != "ok"
        rejects = elements.filter(is_rejected).select(*_REJECTED_FILE_COLUMNS)
        num_rejected, rows_read = elements.agg(
            F.count_if(is_rejected), F.count("record")
        ).first()
        if expected:
            expected_df = spark.createDataFrame(
                [(path, "missing") for path in set(expected)], _REJECTED_FILE_COLUMNS
            )
            missing, num_missing = materialize_with_count(
                expected_df.join(exports.files(spark), "path", "left_anti")
            )
            rejects, num_rejected = (
                rejects.unionByName(missing),
                num_rejected + num_missing,
            )
        if num_new_rejects := refused.append(rejects, _REJECTED_FILE_COLUMNS):
            log.warning("%d refused exports are listed in %s", num_new_rejects, refused)
        num_sent = topic.publish(encoding.encode_records(elements), skip_published)
        if published_files:
            published_files.append(
                elements.select(*FILE_VERSION).distinct(), FILE_VERSION
            )
    counts = PublishCounts(num_rejected, rows_read, num_sent)
    log.info("Published %s: %s", exports.path, counts)
    return counts


def publish_workbooks(
    spark: SparkSession,
    landing: FileFolder,
    topic: Topic,
    unreadable: Table,
    first_only: bool = False,
    skip_published: bool = False,
    date_formats: Sequence[DateFormat] = STATEMENT_FORMATS,
    published_files: Table | None = None,
) -> PublishCounts:
    """Publish each sheet row in a landing folder, using the sheet's headers as field names.

    Fails if the folder contains no workbooks. See `publish_record_files` for how `published_files` is used.
    """
    files = landing.read(
        spark, first_only, done=read_processed_files(spark, published_files)
    )
    with scratch_copy(workbooks.decode_workbooks(files)) as decoded:
        report_unreadable(decoded, unreadable)
        report_1904_dates(decoded)
        num_sent = topic.publish(
            encoding.encode_sheet_rows(
                workbooks.select_sheet_rows(decoded), date_formats
            ),
            skip_published,
        )
        counts = PublishCounts(
            *decoded.agg(F.count("error"), F.count("source_row")).first(), num_sent
        )
        if published_files:
            published_files.append(
                workbooks.select_file_versions(decoded), FILE_VERSION
            )
    log.info("Published %s: %s", landing.path, counts)
    return counts


def replay_ledger(ledger: DataFrame, topic: Topic) -> int:
    """Publish stored ledger rows as transaction messages to backfill a new consumer."""
    return topic.publish(encoding.encode_ledger_rows(ledger))
