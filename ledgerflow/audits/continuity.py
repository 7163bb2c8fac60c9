"""Check that statement balances reconcile with their movements across consecutive rows and files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.functions.amounts import TOTAL_DECIMAL_TYPE, as_cents
from ledgerflow.functions.text import digits_only
from ledgerflow.operators.ledger import filter_has_account
from ledgerflow.operators.ordered import (
    OrderedGroups,
    first_after,
    last_before,
    sum_before,
    with_running,
)
from ledgerflow.schemas import SHEET_POSITION
from ledgerflow.scratch import materialize

_STATEMENT_KEY = ("source_file", "account_number")


def continuity_breaks(cells: DataFrame) -> DataFrame:
    """Find rows whose balance is not the previous balance plus their movement, indicating a missing or mistyped row."""
    previous = last_before(F.struct("source_row", "balance"))
    postings = with_running(
        materialize(_postings(cells)), _STATEMENT_KEY, ["source_row"], previous=previous
    )
    stated_balance = F.col("balance")
    expected_balance = F.col("previous.balance") + F.col("movement")
    return postings.filter(stated_balance != expected_balance).select(
        *SHEET_POSITION,
        "account_number",
        F.col("previous.source_row").alias("previous_row"),
        stated_balance.cast(TOTAL_DECIMAL_TYPE).alias("stated_balance"),
        expected_balance.cast(TOTAL_DECIMAL_TYPE).alias("expected_balance"),
        (stated_balance - expected_balance)
        .cast(TOTAL_DECIMAL_TYPE)
        .alias("difference"),
    )


def rebuilt_balances(cells: DataFrame) -> DataFrame:
    """Derive each missing balance from an anchor: the nearest preceding stated balance, or else the next one.

    Each stated balance implies an opening balance, found by subtracting the cumulative movement. A missing
    balance is its anchor's implied opening balance plus the row's own cumulative movement.
    """
    cumulative_movement = F.col("moved_before") + F.col("movement")
    implied_opening = F.struct(
        "source_row", (F.col("balance") - cumulative_movement).alias("opening")
    )
    anchor_candidate = F.when(F.col("balance").isNotNull(), implied_opening)
    postings = (
        OrderedGroups.of(materialize(_postings(cells)), _STATEMENT_KEY, ["source_row"])
        .with_running(moved_before=sum_before(F.col("movement")))
        .with_running(
            earlier=last_before(anchor_candidate), later=first_after(anchor_candidate)
        )
        .rows()
    )
    anchor = F.coalesce("earlier", "later")
    return postings.filter(F.col("balance").isNull()).select(
        *SHEET_POSITION,
        "account_number",
        anchor["source_row"].alias("anchor_row"),
        (anchor["opening"] + cumulative_movement)
        .cast(TOTAL_DECIMAL_TYPE)
        .alias("rebuilt_balance"),
    )


def statement_chain(cells: DataFrame) -> DataFrame:
    """Check each statement's opening balance against the account's previous closing balance.

    `status` is `first`, `overlap`, `unknown` (a balance is missing), `continuous` or `gap`.
    """
    day = dates.utc_day(dates.parse_date(F.col("transaction_date"))).alias("day")
    statements = (
        _postings(cells, day)
        .groupBy("account_number", "source_file")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.min_by(F.col("balance") - F.col("movement"), "source_row")
            .cast(TOTAL_DECIMAL_TYPE)
            .alias("opening_balance"),
            F.max_by("balance", "source_row")
            .cast(TOTAL_DECIMAL_TYPE)
            .alias("closing_balance"),
        )
        .dropna(subset=["first_day"])
    )
    previous = last_before(F.struct("source_file", "last_day", "closing_balance"))
    with_previous = with_running(
        materialize(statements),
        ["account_number"],
        ["first_day", "source_file"],
        previous=previous,
    )
    is_continuous = F.col("previous.closing_balance") == F.col("opening_balance")
    status = (
        F.when(F.col("previous").isNull(), "first")
        .when(F.col("first_day") <= F.col("previous.last_day"), "overlap")
        .when(is_continuous.isNull(), "unknown")
        .when(is_continuous, "continuous")
        .otherwise("gap")
    )
    return with_previous.withColumns(
        {"previous_file": F.col("previous.source_file"), "status": status}
    ).drop("previous")


def _postings(cells: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select rows that have an account number, with their net `movement` and nullable stated `balance`."""
    deposit, withdrawal = (
        F.coalesce(as_cents(F.col(cell)), F.lit(0))
        for cell in ("deposit_amt", "withdrawal_amt")
    )
    postings = cells.select(
        *SHEET_POSITION,
        digits_only(F.col("account_no")).alias("account_number"),
        (deposit - withdrawal).alias("movement"),
        as_cents(F.col("balance_amt")).alias("balance"),
        *extra_columns,
    )
    return filter_has_account(postings)
