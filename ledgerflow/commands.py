"""CLI command registry. Each command is a library function whose parameters are exposed as options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow import schemas
from ledgerflow.audits import cells, continuity, deliveries, topics
from ledgerflow.audits import routes as route_audits
from ledgerflow.audits import staging as staging_audits
from ledgerflow.models import anomalies, categories, outflow, overdraft, segments
from ledgerflow.plans import daily, publishing, repairs, staging, topic_loads, warehouse
from ledgerflow.reports import accounts, cash_flow, estimates, narrations, payments
from ledgerflow.sinks import Table
from ledgerflow.sources import records, workbooks
from ledgerflow.sources.file_streams import read_parquet_stream
from ledgerflow.sources.folders import FileFolder
from ledgerflow.streaming import (
    alerts,
    lateness,
    live_tables,
    loads,
    reversals,
    routes,
    sessions,
)
from ledgerflow.streaming.landing import watch_landing_folder
from ledgerflow.streaming.runtime import StreamSettings
from ledgerflow.transfers import legs, network, ranking


def list_landing_folder(spark: SparkSession, landing: FileFolder) -> DataFrame:
    """List the files in a landing folder with their checksums, identifying the first file and exact duplicates."""
    return deliveries.file_inventory(landing.read(spark))


def list_headers(spark: SparkSession, landing: FileFolder) -> DataFrame:
    """List the workbook headers in a landing folder and count the files with and without each header."""
    return deliveries.header_usage(landing.read(spark))


def validate_workbooks(spark: SparkSession, landing: FileFolder) -> DataFrame:
    """Check workbooks for causes of data loss or wrong dates: error cells, text amounts, 1904 dates, extra sheets."""
    return workbooks.inspect_workbooks(landing.read(spark))


def validate_exports(spark: SparkSession, exports: FileFolder) -> DataFrame:
    """Check that each JSON export is a well-formed array and count its records."""
    return records.validate_record_files(exports.read(spark))


def insert_value(spark: SparkSession, table: Table, entry_id: str, value: float) -> int:
    """Append a single (id, value) row to a table with no primary key."""
    return topic_loads.insert_values(spark, table, [(entry_id, value)])


def keep_latest_amounts(
    spark: SparkSession, updates: str, sink: Table, settings: StreamSettings
) -> StreamingQuery:
    """Stream updates from a folder of Parquet files and upsert the latest amount for each id."""
    return live_tables.keep_latest_amounts(
        read_parquet_stream(spark, updates, schemas.AMOUNT_UPDATES), sink, settings
    )


def field_types(messages: DataFrame, topic_name: str) -> DataFrame:
    """Profile the field names and value types observed in a topic."""
    return topics.profile_field_types({topic_name: messages})


def offset_gaps(messages: DataFrame, topic_name: str) -> DataFrame:
    """Find the missing offset ranges in each partition of a topic."""
    return topics.find_offset_gaps({topic_name: messages})


def delivery_delays(
    messages: DataFrame, topic_name: str, time_key: str = "DATE"
) -> DataFrame:
    """Compute approximate quantiles of message delivery latency for each partition of a topic."""
    return topics.summarize_delivery_delays(
        {topic_name: messages}, {topic_name: time_key}
    )


COMMANDS = {
    # Batch loads
    "daily-run": daily.run_daily_ledger,
    "ingest-workbooks": staging.ingest_workbooks,
    "stage-rows": staging.load_rows,
    "stage-typed-rows": staging.load_typed_rows,
    "quarantine-rows": staging.quarantine_rows,
    "stage-latest-deliveries": staging.load_latest_deliveries,
    "publish-ledger": warehouse.publish_ledger,
    "combine-routes": warehouse.combine_routes,
    "build-monthly-summary": warehouse.build_monthly_summary,
    "add-to-monthly-summary": warehouse.add_to_monthly_summary,
    "publish-records": publishing.publish_record_files,
    "publish-workbooks": publishing.publish_workbooks,
    "replay-ledger": publishing.replay_ledger,
    "collect-dead-letters": topic_loads.collect_dead_letters,
    "backfill-archive": topic_loads.backfill_archive,
    "upsert-statements": topic_loads.upsert_statements,
    "insert-value": insert_value,
    # Repairs
    "reload-rejects": repairs.reload_rejects,
    "restore-amounts": repairs.restore_amounts,
    "remove-rerun-copies": repairs.remove_rerun_copies,
    "compact-sink": repairs.compact_sink,
    # Streams
    "stream-transactions": loads.load_transactions,
    "stream-events": loads.load_events,
    "stream-statements": loads.load_statements,
    "stream-distinct-transactions": loads.load_distinct_transactions,
    "route-records": routes.route_record_files,
    "route-workbooks": routes.route_workbooks,
    "watch-landing-folder": watch_landing_folder,
    "keep-hourly-totals": live_tables.keep_hourly_totals,
    "keep-latest-balances": live_tables.keep_latest_balances,
    "keep-latest-amounts": keep_latest_amounts,
    "keep-sessions": sessions.keep_sessions,
    "count-event-windows": lateness.count_events_in_windows,
    "report-late-transactions": lateness.report_late_transactions,
    "alert-on-velocity": alerts.alert_on_velocity,
    "alert-against-history": alerts.alert_against_history,
    "pair-reversals": reversals.pair_reversals,
    # Audits
    "list-landing-folder": list_landing_folder,
    "list-headers": list_headers,
    "validate-workbooks": validate_workbooks,
    "validate-exports": validate_exports,
    "load-audit": cells.load_audit,
    "column-profile": cells.column_profile,
    "amount-readings": cells.amount_readings,
    "date-readings": cells.date_readings,
    "continuity-breaks": continuity.continuity_breaks,
    "rebuilt-balances": continuity.rebuilt_balances,
    "statement-chain": continuity.statement_chain,
    "redelivery-changes": deliveries.redelivery_changes,
    "check-quality": staging_audits.check_quality,
    "compare-with-warehouse": staging_audits.compare_with_warehouse,
    "scrub-damage": staging_audits.scrub_damage,
    "reconcile": route_audits.reconcile,
    "account-spellings": route_audits.account_spellings,
    "field-types": field_types,
    "offset-gaps": offset_gaps,
    "delivery-delays": delivery_delays,
    "overwritten-writes": topics.overwritten_writes,
    # Reports
    "monthly-totals": cash_flow.monthly_totals,
    "period-rollup": cash_flow.period_rollup,
    "trailing-flows": cash_flow.trailing_flows,
    "channel-shares": cash_flow.channel_shares,
    "value-date-lags": cash_flow.value_date_lags,
    "account-summaries": accounts.summaries,
    "silences": accounts.silences,
    "closing-balances": accounts.closing_balances,
    "overdrafts": accounts.overdrafts,
    "largest-withdrawals": payments.largest_withdrawals,
    "outsized-withdrawals": payments.outsized_withdrawals,
    "repeated-cheques": payments.repeated_cheques,
    "monthly-payments": payments.monthly_payments,
    "monthly-sample": payments.monthly_sample,
    "active-accounts": estimates.active_accounts,
    "amount-quantiles": estimates.amount_quantiles,
    "dominant-narrations": narrations.dominant_narrations,
    "narration-variants": narrations.narration_variants,
    # Transfers
    "pair-legs": legs.pair_legs,
    "linked-groups": network.linked_groups,
    "circles": network.circles,
    "flow-ranks": ranking.flow_ranks,
    "trace": network.trace,
    # Models
    "learn-categories": categories.learn_categories,
    "assign-categories": categories.assign_categories,
    "assign-segments": segments.assign_segments,
    "forecast-outflow": outflow.forecast_outflow,
    "backtest-overdraft-risk": overdraft.backtest_risk,
    "score-anomalies": anomalies.score_anomalies,
}
