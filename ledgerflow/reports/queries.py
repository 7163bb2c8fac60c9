"""Entry points for running reports against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.reports import accounts, cash_flow, estimates, narrations, payments
from ledgerflow.sources.snapshot import read_table, read_warehouse


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash flow totals per account and month."""
    return cash_flow.monthly_totals(read_warehouse(spark, data_dir))


def cash_flow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bank-wide totals and active accounts by day, month, quarter and year."""
    return cash_flow.period_rollup(read_warehouse(spark, data_dir))


def rolling_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 7-day and 30-day cash flow for each account."""
    return cash_flow.trailing_flows(read_warehouse(spark, data_dir))


def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly volume and share of each payment channel."""
    return cash_flow.channel_shares(read_warehouse(spark, data_dir))


def value_date_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days from booking to value date for cheque and non-cheque payments."""
    return cash_flow.value_date_lags(
        read_table(spark, data_dir, "streamed_transactions")
    )


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's active date range, turnover, and bank-wide turnover rank and share."""
    return accounts.summaries(read_warehouse(spark, data_dir))


def dormant_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when an account was inactive for 60 days or more, and when activity resumed."""
    return accounts.silences(read_warehouse(spark, data_dir))


def daily_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's closing balance for every calendar day."""
    return accounts.closing_balances(read_warehouse(spark, data_dir))


def overdraft_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous period in which an account was overdrawn."""
    return accounts.overdrafts(read_warehouse(spark, data_dir))


def top_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest withdrawals per account."""
    return payments.largest_withdrawals(read_warehouse(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 transactions per month."""
    return payments.monthly_sample(read_warehouse(spark, data_dir))


def duplicate_cheques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cheque numbers that an account paid more than once."""
    return payments.repeated_cheques(read_warehouse(spark, data_dir))


def unusual_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier withdrawals far above their account's median."""
    return payments.outsized_withdrawals(read_warehouse(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's recurring monthly payments."""
    return payments.monthly_payments(read_warehouse(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day active account counts."""
    return estimates.active_accounts(read_warehouse(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of withdrawal and deposit amounts per month."""
    return estimates.amount_quantiles(read_warehouse(spark, data_dir))


def frequent_narrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return narrations that account for at least 0.5% of the rows with a narration."""
    return narrations.dominant_narrations(read_warehouse(spark, data_dir))


def similar_narrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of narrations with a trigram similarity of at least 80%."""
    return narrations.narration_variants(read_warehouse(spark, data_dir))
