"""Audit queries that run against a snapshot."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.audits import cells, continuity, deliveries, routes, staging, topics
from ledgerflow.sources import records, workbooks
from ledgerflow.sources.snapshot import (
    read_archived_files,
    read_archived_workbooks,
    read_table,
    read_warehouse,
)
from ledgerflow.workspace import Workspace

_TOPIC_TABLES = ("transaction_messages", "statement_messages", "event_messages")
_EVENT_TIME_FIELDS = {
    "transaction_messages": "DATE",
    "event_messages": "event_timestamp",
}


def scan_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing folder's workbooks with their digests, flagging the first by path and exact duplicates."""
    return deliveries.file_inventory(
        Workspace(spark, data_dir, "scan").landed_workbooks().read(spark)
    )


def workbook_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the headers of the landed workbooks to detect renamed, missing and unknown columns."""
    return deliveries.header_usage(read_archived_workbooks(spark, data_dir))


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed workbook for data that a load could read as blank, date incorrectly or skip."""
    return workbooks.inspect_workbooks(
        Workspace(spark, data_dir, "validate").landed_workbooks().read(spark)
    )


def validate_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each JSON export is a well-formed array and count its records."""
    return records.validate_record_files(
        read_archived_files(spark, data_dir, "record_files")
    )


def statement_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, defaults applied and control totals for a statement load, per file and overall."""
    return cells.load_audit(_read_statement_rows(spark, data_dir))


def parse_text_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each amount cell with both the correct and the legacy rules."""
    return cells.amount_readings(_read_statement_rows(spark, data_dir))


def parse_statement_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction date, reporting its format and any day/month ambiguity."""
    return cells.date_readings(_read_statement_rows(spark, data_dir))


def statement_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw statement column."""
    return cells.column_profile(_read_statement_rows(spark, data_dir))


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statement rows whose balance does not reconcile with the previous row."""
    return continuity.continuity_breaks(_read_statement_rows(spark, data_dir))


def rebuild_missing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive blank or unparseable statement balances from the neighbouring rows."""
    return continuity.rebuilt_balances(_read_statement_rows(spark, data_dir))


def statement_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each statement's opening balance against the account's previous closing balance."""
    return continuity.statement_chain(_read_statement_rows(spark, data_dir))


def redelivered_statement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that changed when a statement was redelivered."""
    return deliveries.redelivery_changes(_read_statement_rows(spark, data_dir))


def staging_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that fail each ledger rule and write the failing ids to a findings table."""
    findings = Workspace(spark, data_dir, "quality").table("findings")
    return staging.check_quality(_read_staging(spark, data_dir), findings)


def staging_warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staging with the warehouse to identify new and changed rows."""
    return staging.compare_with_warehouse(
        _read_staging(spark, data_dir), read_warehouse(spark, data_dir)
    )


def legacy_scrub_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the legacy amount scrub would affect each account's staged amounts."""
    return staging.scrub_damage(_read_staging(spark, data_dir))


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged transactions with those in the transaction topic."""
    return routes.reconcile(
        _read_staging(spark, data_dir),
        read_table(spark, data_dir, "transaction_messages"),
    )


def account_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw account spelling to its normalized account number."""
    return routes.account_spellings(
        _read_staging(spark, data_dir),
        read_table(spark, data_dir, "streamed_transactions"),
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and value types observed in each topic."""
    return topics.profile_field_types(
        _read_message_tables(spark, data_dir, _TOPIC_TABLES)
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition."""
    return topics.find_offset_gaps(_read_message_tables(spark, data_dir, _TOPIC_TABLES))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message delivery delay quantiles for each topic partition."""
    return topics.summarize_delivery_delays(
        _read_message_tables(spark, data_dir, _EVENT_TIME_FIELDS), _EVENT_TIME_FIELDS
    )


def keyed_ledger_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's transactions and amounts lost to overwrites in a ledger keyed on date and account."""
    return topics.overwritten_writes(read_table(spark, data_dir, "statement_messages"))


def _read_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_rows")


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_transactions")


def _read_message_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
