"""Trial runs of the batch jobs against a snapshot. Each query returns the data its job wrote or published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import decoding, statements
from ledgerflow.plans import daily, publishing, repairs, staging, topic_loads, warehouse
from ledgerflow.schemas import (
    KEYED_LEDGER_KEY,
    LEDGER_KEY,
    LEDGER_VALUES,
    SHEET_POSITION,
)
from ledgerflow.scratch import materialize
from ledgerflow.sources import workbooks
from ledgerflow.sources.snapshot import (
    read_archived_workbooks,
    read_table,
    read_warehouse,
)
from ledgerflow.sources.topics import Topic
from ledgerflow.workspace import Workspace


def ingest_statement_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing folder into an empty staging table and return its rows."""
    workspace = Workspace(spark, data_dir, "ingest")
    table = workspace.table("staging")
    staging.ingest_workbooks(
        spark,
        workspace.landed_workbooks(),
        table,
        workspace.table("rejects"),
        workspace.table("unreadable"),
    )
    return table.read(spark)


def read_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw cells of all readable workbooks, recording unreadable ones in a separate table."""
    decoded = materialize(
        workbooks.decode_workbooks(read_archived_workbooks(spark, data_dir))
    )
    staging.report_unreadable(
        decoded, Workspace(spark, data_dir, "read-workbooks").table("unreadable")
    )
    return workbooks.select_statement_cells(decoded).drop("file_digest")


def stage_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw statement rows into an empty staging table and return its rows."""
    table = Workspace(spark, data_dir, "stage").table("staging")
    staging.load_rows(read_table(spark, data_dir, "statement_rows"), table)
    return table.read(spark)


def stage_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream sink's typed, keyless rows into an empty staging table and return its rows."""
    table = Workspace(spark, data_dir, "stage-typed").table("staging")
    staging.load_typed_rows(
        read_table(spark, data_dir, "streamed_transactions"),
        table,
        delivery="stream sink",
    )
    return table.read(spark)


def statement_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined statement rows, each with its first invalid column and value."""
    rejects = Workspace(spark, data_dir, "quarantine").table("rejects")
    staging.quarantine_rows(read_table(spark, data_dir, "statement_rows"), rejects)
    return rejects.read(spark).select(
        *SHEET_POSITION, "bad_column", "bad_value", "bad_cells"
    )


def clean_statement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch transformations in one pass, from raw cells to the cleaned ledger."""
    return statements.clean_ledger(
        statements.stage_rows(read_table(spark, data_dir, "statement_rows"))
    )


def clean_ledger_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ledger with the legacy load's defects, for comparison during a migration."""
    staged = statements.stage_rows(read_table(spark, data_dir, "statement_rows"))
    return statements.clean_ledger_as_legacy(staged.drop("transaction_id"))


def replace_redelivered_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the latest delivery of each statement and return the staged rows."""
    workspace = Workspace(spark, data_dir, "deliveries")
    table = workspace.table("staging")
    staging.load_latest_deliveries(
        read_table(spark, data_dir, "statement_rows"),
        table,
        workspace.table("deliveries"),
    )
    return table.read(spark).select("statement_name", *SHEET_POSITION, *LEDGER_VALUES)


def publish_ledger_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all staged rows and return the updated warehouse."""
    workspace = Workspace(spark, data_dir, "publish-ledger")
    target = workspace.copy_of("warehouse_transactions")
    warehouse.publish_ledger(spark, workspace.source("staging_transactions"), target)
    return target.read(spark)


def legacy_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse from staging with the legacy logic, as a baseline for validating a migration."""
    workspace = Workspace(spark, data_dir, "publish-legacy")
    target = workspace.table("warehouse")
    warehouse.publish_ledger(
        spark, workspace.source("staging_transactions"), target, legacy=True
    )
    return target.read(spark)


def daily_ledger_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return the warehouse. `origin` records where each row was before the run."""
    workspace = Workspace(spark, data_dir, "daily")
    staged = workspace.copy_of("staging_transactions")
    target = workspace.copy_of("warehouse_transactions")
    rejects = workspace.table("rejects")
    unreadable = workspace.table("unreadable")
    loaded_files = workspace.table("loaded_files")
    daily.run_daily_ledger(
        spark,
        workspace.landed_workbooks(),
        staged,
        rejects,
        unreadable,
        target,
        loaded_files,
    )

    df = target.read(spark)
    for origin, table in {
        "stored": "warehouse_transactions",
        "staged": "staging_transactions",
    }.items():
        ids = read_table(spark, data_dir, table).select(
            *LEDGER_KEY, F.lit(origin).alias(origin)
        )
        df = df.join(ids, list(LEDGER_KEY), "left")
    return df.withColumn(
        "origin", F.coalesce("stored", "staged", F.lit("ingested"))
    ).drop("stored", "staged")


def unified_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batch and streaming transactions into one ledger table without double counting."""
    table = Workspace(spark, data_dir, "unify").table("ledger")
    staged = read_table(spark, data_dir, "staging_transactions")
    messages = read_table(spark, data_dir, "transaction_messages")
    table.replace(
        warehouse.combine_routes(read_warehouse(spark, data_dir), staged, messages)
    )
    return table.read(spark)


def refresh_monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge unpublished staging rows into the monthly summary and return the updated totals."""
    summary = Workspace(spark, data_dir, "refresh").table("monthly_cash_flow")
    existing_rows = read_warehouse(spark, data_dir)
    warehouse.build_monthly_summary(existing_rows, summary)
    new_rows = warehouse.get_unpublished_rows(
        read_table(spark, data_dir, "staging_transactions"), existing_rows
    )
    warehouse.add_to_monthly_summary(new_rows, summary, load="staging")
    return summary.read(spark)


def publish_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON exports and return the messages with their missing field counts."""
    workspace = Workspace(spark, data_dir, "publish-records")
    publishing.publish_record_files(
        spark,
        workspace.landed_record_files(),
        workspace.topic(),
        workspace.table("refused"),
    )
    schema = "path string, record_no bigint, payload string, defaulted_keys int, null_keys int"
    return (
        workspace.topic()
        .read_published(spark, schema)
        .withColumnRenamed("payload", "message")
    )


def publish_statement_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the workbooks and return the messages with their decoded fields."""
    workspace = Workspace(spark, data_dir, "publish-workbooks")
    publishing.publish_workbooks(
        spark,
        workspace.landed_workbooks(),
        workspace.topic(),
        workspace.table("unreadable"),
    )
    return _read_decoded_messages(
        spark, workspace.topic(), "source_file string, source_row bigint"
    )


def replay_warehouse_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the warehouse to a topic and return the messages with their decoded fields."""
    topic = Workspace(spark, data_dir, "replay").topic()
    publishing.replay_ledger(read_warehouse(spark, data_dir), topic)
    return _read_decoded_messages(spark, topic, "transaction_id string").drop(
        "value_date_ms"
    )


def transaction_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the dead-letter table for the transaction topic."""
    table = Workspace(spark, data_dir, "dead-letters").table("dead_letters")
    topic_loads.collect_dead_letters(
        read_table(spark, data_dir, "transaction_messages"), table
    )
    return table.read(spark).drop("appended_at")


def backfill_transaction_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an archive from the entire transaction topic and return its daily summary."""
    archive = Workspace(spark, data_dir, "backfill").path("archive")
    topic_loads.backfill_archive(
        read_table(spark, data_dir, "transaction_messages"), archive
    )
    return topic_loads.summarize_archive_by_day(spark, archive)


def upsert_keyed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the statement topic into the keyed ledger and return it with the number of `writes` per key."""
    workspace = Workspace(spark, data_dir, "upsert-ledger")
    ledger = workspace.copy_of("keyed_ledger")
    write_counts = workspace.table("write_counts")
    messages = read_table(spark, data_dir, "statement_messages")
    topic_loads.upsert_statements(
        messages, ledger, workspace.table("refused"), write_counts
    )
    with_counts = ledger.read(spark).join(
        write_counts.read(spark), list(KEYED_LEDGER_KEY), "left"
    )
    return with_counts.fillna({"writes": 0})


def reload_repaired_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined statement rows and return those reloaded into staging."""
    workspace = Workspace(spark, data_dir, "repair")
    table = workspace.table("staging")
    rejects = workspace.table("rejects")
    repair_log = workspace.table("repair_log")
    staging.quarantine_rows(read_table(spark, data_dir, "statement_rows"), rejects)
    repairs.reload_rejects(spark, rejects, table, repair_log)
    return (
        table.read(spark)
        .join(repair_log.read(spark), "transaction_id")
        .drop("transaction_id")
    )


def repair_warehouse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore lost signs and exponents, and return the warehouse with each row's count of change log entries."""
    workspace = Workspace(spark, data_dir, "restore-amounts")
    target = workspace.copy_of("warehouse_transactions")
    change_log = workspace.table("change_log")
    repairs.restore_amounts(
        spark, read_table(spark, data_dir, "staging_transactions"), target, change_log
    )
    change_counts = (
        change_log.read(spark)
        .groupBy(*LEDGER_KEY)
        .agg(F.count("*").cast("int").alias("repaired_cells"))
    )
    return (
        target.read(spark)
        .join(change_counts, list(LEDGER_KEY), "left")
        .fillna({"repaired_cells": 0})
    )


def remove_staging_rerun_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging without the duplicates that reruns loaded under new ids."""
    workspace = Workspace(spark, data_dir, "remove-copies")
    repaired = workspace.table("staging")
    staged = read_table(spark, data_dir, "staging_transactions")
    repairs.remove_rerun_copies(staged, repaired, workspace.table("removed_ids"))
    return repaired.read(spark)


def compact_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the stream sink and return the distinct rows with their occurrence counts."""
    return repairs.compact_sink(
        spark, Workspace(spark, data_dir, "compact").copy_of("streamed_transactions")
    )


def _read_decoded_messages(
    spark: SparkSession, topic: Topic, headers: str
) -> DataFrame:
    published = topic.read_published(spark, f"{headers}, payload string").withColumn(
        "message", F.col("payload")
    )
    return decoding.decode_lenient(published, decoding.STATEMENT_FIELDS).drop(
        "dot_mark"
    )
