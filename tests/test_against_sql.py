"""Check that each query with a SQL equivalent matches the DuckDB result on the same tables."""

import pytest

from ledgerflow.audits import queries as audits
from ledgerflow.audits import sql as audits_sql
from ledgerflow.models import queries as models
from ledgerflow.models import sql as models_sql
from ledgerflow.plans import queries as plans
from ledgerflow.plans import sql as plans_sql
from ledgerflow.reports import queries as reports
from ledgerflow.reports import sql as reports_sql
from ledgerflow.streaming import queries as streaming
from ledgerflow.streaming import sql as streaming_sql
from ledgerflow.transfers import queries as transfers
from ledgerflow.transfers import sql as transfers_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    plans.stage_statement_rows: plans_sql.STAGED_ROWS,
    plans.statement_rejects: plans_sql.REJECTED_ROWS,
    plans.reload_repaired_rejects: plans_sql.REPAIRED_ROWS,
    plans.clean_statement_ledger: plans_sql.CLEAN_LEDGER,
    plans.clean_ledger_compat: plans_sql.LEGACY_LEDGER,
    plans.replace_redelivered_statements: plans_sql.LATEST_DELIVERIES,
    plans.publish_ledger_to_warehouse: plans_sql.PUBLISHED_WAREHOUSE,
    plans.legacy_warehouse_load: plans_sql.LEGACY_WAREHOUSE,
    plans.unified_ledger: plans_sql.UNIFIED_LEDGER,
    plans.refresh_monthly_cash_flow: plans_sql.REFRESHED_MONTHLY_TOTALS,
    plans.transaction_dead_letters: plans_sql.DEAD_LETTERS,
    plans.backfill_transaction_archive: plans_sql.ARCHIVED_DAYS,
    plans.upsert_keyed_ledger: plans_sql.UPSERTED_KEYED_LEDGER,
    plans.remove_staging_rerun_copies: plans_sql.DEDUPLICATED_STAGING,
    plans.compact_stream_sink: plans_sql.COMPACTED_SINK,
    streaming.transaction_stream_load: streaming_sql.TRANSACTION_SINK,
    streaming.stream_drop_resends: streaming_sql.DISTINCT_TRANSACTIONS,
    streaming.event_stream_load: streaming_sql.EVENT_SINK,
    streaming.statement_stream_load: streaming_sql.STATEMENT_SINK,
    streaming.upsert_keyed_amounts: streaming_sql.LATEST_AMOUNTS,
    streaming.event_window_counts: streaming_sql.CLOSED_EVENT_WINDOWS,
    streaming.stream_late_messages: streaming_sql.LATE_TRANSACTIONS,
    streaming.stream_hourly_totals: streaming_sql.HOURLY_TOTALS,
    streaming.stream_latest_balance: streaming_sql.LATEST_BALANCES,
    streaming.stream_velocity_alerts: streaming_sql.VELOCITY_ALERTS,
    streaming.stream_history_alerts: streaming_sql.HISTORY_ALERTS,
    streaming.stream_account_sessions: streaming_sql.ACCOUNT_SESSIONS,
    streaming.stream_reversal_pairs: streaming_sql.REVERSAL_PAIRS,
    audits.scan_landing_folder: audits_sql.FILE_INVENTORY,
    audits.validate_record_files: audits_sql.RECORD_FILE_STATUS,
    audits.statement_load_audit: audits_sql.LOAD_AUDIT,
    audits.parse_text_amounts: audits_sql.AMOUNT_READINGS,
    audits.parse_statement_dates: audits_sql.DATE_READINGS,
    audits.statement_column_profile: audits_sql.COLUMN_PROFILE,
    audits.balance_continuity_breaks: audits_sql.CONTINUITY_BREAKS,
    audits.rebuild_missing_balances: audits_sql.REBUILT_BALANCES,
    audits.statement_chain_check: audits_sql.STATEMENT_CHAIN,
    audits.redelivered_statement_diff: audits_sql.REDELIVERY_CHANGES,
    audits.staging_quality_checks: audits_sql.RULE_FAILURES,
    audits.staging_warehouse_diff: audits_sql.WAREHOUSE_DIFFERENCES,
    audits.legacy_scrub_damage: audits_sql.SCRUB_DAMAGE,
    audits.batch_stream_reconciliation: audits_sql.ROUTE_RECONCILIATION,
    audits.account_spelling_map: audits_sql.ACCOUNT_SPELLINGS,
    audits.message_schema_drift: audits_sql.FIELD_TYPES,
    audits.topic_offset_gaps: audits_sql.OFFSET_GAPS,
    audits.keyed_ledger_overwrites: audits_sql.OVERWRITTEN_WRITES,
    reports.monthly_cash_flow: reports_sql.MONTHLY_TOTALS,
    reports.cash_flow_rollup: reports_sql.PERIOD_ROLLUP,
    reports.rolling_cash_flow: reports_sql.TRAILING_FLOWS,
    reports.channel_mix: reports_sql.CHANNEL_SHARES,
    reports.value_date_lag: reports_sql.VALUE_DATE_LAGS,
    reports.account_summary: reports_sql.ACCOUNT_SUMMARIES,
    reports.dormant_periods: reports_sql.INACTIVITY_GAPS,
    reports.daily_closing_balances: reports_sql.CLOSING_BALANCES,
    reports.overdraft_spells: reports_sql.OVERDRAFTS,
    reports.top_withdrawals: reports_sql.LARGEST_WITHDRAWALS,
    reports.audit_sample: reports_sql.MONTHLY_SAMPLE,
    reports.duplicate_cheques: reports_sql.DUPLICATE_CHEQUES,
    reports.unusual_withdrawals: reports_sql.OUTLIER_WITHDRAWALS,
    reports.recurring_payments: reports_sql.MONTHLY_PAYMENTS,
    reports.frequent_narrations: reports_sql.FREQUENT_NARRATIONS,
    transfers.match_transfer_legs: transfers_sql.PAIRED_LEGS,
    transfers.linked_account_groups: transfers_sql.LINKED_GROUPS,
    transfers.circular_transfer_groups: transfers_sql.TRANSFER_CYCLES,
    transfers.trace_funds: transfers_sql.TRACED_FUNDS,
    models.forecast_monthly_outflow: models_sql.OUTFLOW_FORECAST,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
