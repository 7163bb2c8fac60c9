"""Daily batch pipeline: ingest workbooks into staging, then publish staging to the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from ledgerflow.functions.dates import STATEMENT_FORMATS, DateFormat
from ledgerflow.plans.staging import ingest_workbooks
from ledgerflow.plans.warehouse import publish_ledger
from ledgerflow.sinks import Table
from ledgerflow.sources.folders import FileFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageOutcome:
    """The result of a successful stage, with the counts from its final attempt."""

    stage: str
    attempts: int
    counts: dict[str, int]


def run_daily_ledger(
    spark: SparkSession,
    landing: FileFolder,
    staging: Table,
    rejects: Table,
    unreadable: Table,
    warehouse: Table,
    loaded_files: Table,
    retries: int = 1,
    date_formats: Sequence[DateFormat] = STATEMENT_FORMATS,
) -> list[StageOutcome]:
    """Ingest the landing folder into staging and, on success, publish staging to the warehouse.

    Both stages are idempotent because they append only new keys, so a failed stage or the whole run can be retried.
    `loaded_files` tracks processed workbooks, so each run decodes only new and changed ones.
    """

    def ingest() -> dict[str, int]:
        tables = (staging, rejects, unreadable)
        return asdict(
            ingest_workbooks(
                spark,
                landing,
                *tables,
                date_formats=date_formats,
                loaded_files=loaded_files,
            )
        )

    def publish() -> dict[str, int]:
        return {"rows_written": publish_ledger(spark, staging, warehouse)}

    return [
        _run_stage("ingest", ingest, retries),
        _run_stage("publish", publish, retries),
    ]


def _run_stage(
    stage: str, stage_fn: Callable[[], dict[str, int]], retries: int, attempt: int = 1
) -> StageOutcome:
    try:
        outcome = StageOutcome(stage, attempt, stage_fn())
    except Exception:
        log.exception("Attempt %d of stage %s failed", attempt, stage)
        if attempt > retries:
            raise
        return _run_stage(stage, stage_fn, retries, attempt + 1)
    log.info("Finished: %s", outcome)
    return outcome
