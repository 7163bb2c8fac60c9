"""Repair jobs for tables that earlier loads left with missing, corrupted or duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import amounts
from ledgerflow.functions.dates import STATEMENT_FORMATS, DateFormat
from ledgerflow.operators import statements
from ledgerflow.operators.skew import lookup_join
from ledgerflow.schemas import LEDGER_AMOUNTS, LEDGER_KEY, SHEET_POSITION
from ledgerflow.scratch import materialize, scratch_copy
from ledgerflow.sinks import Table


def reload_rejects(
    spark: SparkSession,
    rejects: Table,
    staging: Table,
    repair_log: Table,
    date_formats: Sequence[DateFormat] = STATEMENT_FORMATS,
) -> int:
    """Move quarantined rows whose amounts are only misformatted into staging, and return the number written.

    `repair_log` records each row's id and repaired cell count. Rows are removed from quarantine last,
    so an interrupted run loses no data.
    """
    quarantined = rejects.read(spark)
    with scratch_copy(statements.repair_rows(quarantined, date_formats)) as repaired:
        repair_log.append(repaired.select(*LEDGER_KEY, "repaired_cells"), LEDGER_KEY)
        rows_written = staging.append(repaired.drop("repaired_cells"), LEDGER_KEY)
    rejects.replace(quarantined.filter(~statements.is_repairable()))
    return rows_written


def restore_amounts(
    spark: SparkSession, staging: DataFrame, warehouse: Table, change_log: Table
) -> int:
    """Restore the staged values of warehouse amounts that lost their sign or exponent in a legacy load.

    Other differences are left unchanged. Each change is logged with its id, column, old and new value before it
    is applied, so an interrupted run loses no log entries. Returns the number of new entries.
    """

    def detect_change(name: str) -> Column:
        old, new = F.col(name), F.col("staged")[name]
        is_scrubbed = (old == F.abs(new)) | (old == amounts.legacy_scrub(new))
        is_corrupt = (
            amounts.is_finite(old) & amounts.is_finite(new) & (old != new) & is_scrubbed
        )
        return F.when(
            is_corrupt,
            F.struct(
                F.lit(name).alias("column"),
                old.alias("old_value"),
                new.alias("new_value"),
            ),
        )

    staged = staging.select(*LEDGER_KEY, F.struct(*LEDGER_AMOUNTS).alias("staged"))
    joined = warehouse.read(spark).join(staged, list(LEDGER_KEY))
    restored = {
        name: F.coalesce(detect_change(name)["new_value"], name)
        for name in LEDGER_AMOUNTS
    }
    changes = F.array_compact(F.array(*map(detect_change, LEDGER_AMOUNTS)))
    with scratch_copy(
        joined.withColumns({"changes": changes, **restored}).filter(
            F.size("changes") > 0
        )
    ) as repaired:
        num_logged = change_log.append(
            repaired.select(*LEDGER_KEY, F.inline("changes")), [*LEDGER_KEY, "column"]
        )
        warehouse.upsert(repaired, LEDGER_KEY)
    return num_logged


def remove_rerun_copies(staging: DataFrame, repaired: Table, removed: Table) -> None:
    """Deduplicate rows on all value columns, keeping the smallest id and the occurrence count as `copies`.

    The value columns include the balance, so two legitimate payments of the same amount are both kept.
    `removed` maps each dropped id to its `kept_id`.
    """
    staging = staging.drop(*SHEET_POSITION)
    value_cols = [name for name in staging.columns if name not in LEDGER_KEY]
    deduplicated = staging.groupBy(*value_cols).agg(
        F.min("transaction_id").alias("transaction_id"), F.count("*").alias("copies")
    )
    repaired.replace(deduplicated.select(*staging.columns, "copies"))

    duplicated = repaired.read(staging.sparkSession).filter(F.col("copies") > 1)
    pairs = lookup_join(
        staging,
        duplicated.withColumnRenamed("transaction_id", "kept_id"),
        value_cols,
        LEDGER_KEY,
    )
    removed.replace(
        pairs.filter(F.col("transaction_id") != F.col("kept_id")).select(
            "transaction_id", "kept_id"
        )
    )


def compact_sink(spark: SparkSession, sink: Table) -> DataFrame:
    """Deduplicate a keyless sink in place, and return the distinct rows with their occurrence count as `copies`.

    Stop the stream that writes to the sink first, or rows it appends concurrently will be overwritten.
    """
    df = sink.read(spark)
    deduplicated = materialize(
        df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    sink.replace(deduplicated.drop("copies"))
    return deduplicated
