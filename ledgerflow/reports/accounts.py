"""Account-level reports: activity, dormant periods, balances and overdrafts.

Per-account windows run on one row per day, so partition size is bounded by the date range, not transaction volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.functions.amounts import is_finite, total
from ledgerflow.operators.ledger import (
    POSTING_ORDER,
    filter_booked,
    booking_day,
    turnover,
    filter_has_account,
)
from ledgerflow.operators.ordered import (
    OrderedGroups,
    last_before,
    max_before,
    sum_before,
    with_running,
)
from ledgerflow.scratch import materialize


def summaries(ledger: DataFrame) -> DataFrame:
    """Return one row per account with its active date range, turnover, and bank-wide turnover rank and share."""
    day = F.when(dates.is_known_date(F.col("transaction_date")), booking_day()).alias(
        "day"
    )
    accounts = materialize(
        filter_has_account(ledger)
        .select("account_number", day, turnover().alias("turnover"))
        .groupBy("account_number")
        .agg(
            F.count("*").alias("transactions"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("active_days"),
            total(F.col("turnover")).alias("turnover"),
        )
    )
    # Accounts tied on turnover share the rank of the first one, as with SQL RANK().
    new_rank = F.when(
        ~F.col("turnover").eqNullSafe(F.col("previous")), F.col("ahead") + 1
    )
    ranked = (
        OrderedGroups.of(
            accounts.withColumn("negated", -F.col("turnover")),
            [],
            ["negated", "account_number"],
        )
        .with_running(
            ahead=sum_before(F.lit(1)), previous=last_before(F.col("turnover"))
        )
        .with_running(tied_place=max_before(new_rank))
        .rows()
    )
    bank_turnover = accounts.agg(F.sum("turnover").cast("double")).scalar()
    return ranked.select(
        *accounts.columns,
        F.coalesce(new_rank, "tied_place").alias("turnover_rank"),
        F.try_divide(F.col("turnover").cast("double"), bank_turnover).alias(
            "turnover_share"
        ),
    )


def silences(ledger: DataFrame, min_days: int = 60) -> DataFrame:
    """Find gaps of at least `min_days` between an account's active days, or up to the ledger's last day."""
    days = filter_booked(ledger).select(
        "account_number", booking_day().alias("last_active_day")
    )
    report_day = days.agg(F.max("last_active_day")).scalar()
    next_active_day = F.lead("last_active_day").over(
        Window.partitionBy("account_number").orderBy("last_active_day")
    )
    return (
        days.distinct()
        .withColumn("next_active_day", next_active_day)
        .withColumn(
            "gap_days",
            F.datediff(F.coalesce("next_active_day", report_day), "last_active_day"),
        )
        .filter(F.col("gap_days") >= min_days)
    )


def closing_balances(ledger: DataFrame) -> DataFrame:
    """Return each account's daily closing balance from its first to last active day, forward-filling gaps."""
    daily = _filter_valid_balance(ledger).groupBy(
        "account_number", booking_day().alias("day")
    )
    daily = daily.agg(
        F.max_by("balance_amount", F.struct(*POSTING_ORDER)).alias("closing_balance"),
        F.count("*").alias("transactions"),
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy("account_number").orderBy("day")
    )
    date_ranges = daily.withColumn(
        "until", F.coalesce(F.date_sub(next_active_day, 1), "day")
    )
    forward_filled = date_ranges.withColumn(
        "since", F.explode(F.sequence(F.lit(0), F.datediff("until", "day")))
    )
    return forward_filled.select(
        "account_number",
        F.date_add("day", "since").alias("balance_day"),
        "closing_balance",
        F.when(F.col("since") == 0, F.col("transactions"))
        .otherwise(0)
        .alias("transactions"),
    )


def overdrafts(ledger: DataFrame) -> DataFrame:
    """Find periods of consecutive negative balances, numbered per account, with their dates and lowest balance."""
    balance = F.col("balance_amount")
    date = F.col("transaction_date")
    rows = _filter_valid_balance(ledger).select(
        "account_number", *POSTING_ORDER, "balance_amount"
    )
    # Gaps and islands: an overdraft's rows and the row that ends it have the same count of prior non-negative rows.
    islands = with_running(
        rows,
        ["account_number"],
        POSTING_ORDER,
        run=sum_before((balance >= 0).cast("int")),
    )
    periods = islands.groupBy("account_number", "run").agg(
        F.min(date).alias("started_at"),
        F.max(F.when(balance >= 0, date)).alias("ended_at"),
        F.count_if(balance < 0).alias("transactions"),
        F.min(balance).alias("lowest_balance"),
    )
    periods = materialize(periods.filter(F.col("transactions") > 0))
    numbered = with_running(
        periods, ["account_number"], ["run"], earlier=sum_before(F.lit(1))
    )
    return numbered.select(
        "account_number", (F.col("earlier") + 1).alias("spell_no"), *periods.columns[2:]
    )


def _filter_valid_balance(ledger: DataFrame) -> DataFrame:
    return filter_booked(ledger).filter(is_finite(F.col("balance_amount")))
