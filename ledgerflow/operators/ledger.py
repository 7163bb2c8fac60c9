"""Filters, column expressions and aggregates shared by reports on a stored ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.functions.amounts import cents, total

# Sort order within an account. The transaction ID breaks timestamp ties.
POSTING_ORDER = ("transaction_date", "transaction_id")


def filter_has_account(ledger: DataFrame) -> DataFrame:
    """Keep rows with a non-empty account number."""
    return ledger.filter(F.col("account_number") != "")


def filter_valid_date(ledger: DataFrame) -> DataFrame:
    """Keep rows with a valid transaction date."""
    return ledger.filter(dates.is_known_date(F.col("transaction_date")))


def filter_booked(ledger: DataFrame) -> DataFrame:
    """Keep rows with both an account number and a valid transaction date."""
    return filter_valid_date(filter_has_account(ledger))


def booking_day() -> Column:
    return dates.utc_day(F.col("transaction_date"))


def booking_month() -> Column:
    """Return the first day of the transaction's month, or null if it has no valid date."""
    return dates.utc_month(F.col("transaction_date"))


def withdrawn() -> Column:
    """Return the signed withdrawal amount, exact to the cent."""
    return cents(F.col("withdrawal_amount"))


def deposited() -> Column:
    """Return the signed deposit amount, exact to the cent."""
    return cents(F.col("deposit_amount"))


def turnover() -> Column:
    """Return the sum of a row's absolute withdrawal and deposit amounts."""
    return F.abs(withdrawn()) + F.abs(deposited())


def flow_totals(
    withdrawal_column: str = "withdrawal_amount", deposit_column: str = "deposit_amount"
) -> list[Column]:
    """Return the `transactions`, `withdrawal_total` and `deposit_total` aggregate expressions."""
    return [
        F.count("*").alias("transactions"),
        total(cents(F.col(withdrawal_column))).alias("withdrawal_total"),
        total(cents(F.col(deposit_column))).alias("deposit_total"),
    ]
