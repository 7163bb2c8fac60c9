"""Cash flow reports by account, period and channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import dates, text
from ledgerflow.functions.amounts import cents, total
from ledgerflow.operators.ledger import (
    filter_booked,
    booking_day,
    booking_month,
    deposited,
    flow_totals,
    filter_valid_date,
    withdrawn,
)
from ledgerflow.operators.skew import lookup_join
from ledgerflow.scratch import materialize

MONTHLY_KEY = ("account_number", "month_start")


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate totals by account and month. Rows missing either key form their own groups, so none are dropped."""
    totals = ledger.groupBy("account_number", booking_month().alias("month_start")).agg(
        *flow_totals()
    )
    return totals.withColumn(
        "net_flow", F.col("deposit_total") - F.col("withdrawal_total")
    )


def period_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up bank-wide totals and active accounts at the `day`, `month`, `quarter`, `year` and `all` grains.

    Distinct account counts are not additive, so coarser grains are computed from per-account monthly aggregates.
    """
    transaction_count = F.sum("transactions").alias("transactions")
    amount_totals = [
        total(F.col(name)).alias(name) for name in ("withdrawal_total", "deposit_total")
    ]

    def aggregate_by_grain(
        rows: DataFrame, starts: dict[str, Column], account_count: Column
    ) -> DataFrame:
        periods = [
            F.struct(F.lit(grain).alias("grain"), day.alias("period_start"))
            for grain, day in starts.items()
        ]
        by_period = rows.select("*", F.inline(F.array(*periods))).groupBy(
            "grain", "period_start"
        )
        return by_period.agg(
            transaction_count, account_count.alias("accounts"), *amount_totals
        )

    account = text.empty_as_null(F.col("account_number")).alias("account")
    daily = (
        filter_valid_date(ledger)
        .groupBy(booking_day().alias("day"), account)
        .agg(*flow_totals())
    )
    monthly = daily.groupBy(F.trunc("day", "month").alias("month"), "account").agg(
        transaction_count, *amount_totals
    )
    period_starts = {
        grain: F.trunc("month", grain) for grain in ("month", "quarter", "year")
    }
    return aggregate_by_grain(
        daily, {"day": F.col("day")}, F.count("account")
    ).unionByName(
        aggregate_by_grain(
            monthly,
            {**period_starts, "all": F.lit(None).cast("date")},
            F.count_distinct("account"),
        )
    )


def trailing_flows(ledger: DataFrame) -> DataFrame:
    """Compute each account's net flow per active day, with rolling sums over the trailing 7 and 30 calendar days.

    The windows run over daily totals, so each account's partition has at most one row per calendar day.
    """
    daily = filter_booked(ledger).groupBy(
        "account_number", booking_day().alias("flow_day")
    )
    daily = daily.agg(
        total(deposited() - withdrawn()).alias("net_day"),
        F.count("*").alias("transactions"),
    )
    account_window = Window.partitionBy("account_number").orderBy("day_number")

    def rolling_sum(column_name: str, window_days: int) -> Column:
        return F.sum(column_name).over(account_window.rangeBetween(1 - window_days, 0))

    return daily.withColumn("day_number", F.unix_date("flow_day")).select(
        "account_number",
        "flow_day",
        "net_day",
        rolling_sum("net_day", 7).alias("net_7d"),
        rolling_sum("net_day", 30).alias("net_30d"),
        rolling_sum("transactions", 30).alias("transactions_30d"),
    )


def channel_shares(ledger: DataFrame) -> DataFrame:
    """Compute each payment channel's monthly totals and its share of that month's transactions."""
    channel = text.channel(F.col("transaction_details")).alias("channel")
    by_channel = (
        filter_valid_date(ledger)
        .groupBy(booking_month().alias("month_start"), channel)
        .agg(*flow_totals())
    )
    by_channel = materialize(by_channel)
    monthly_counts = by_channel.groupBy("month_start").agg(
        F.sum("transactions").alias("month_rows")
    )
    joined = lookup_join(
        by_channel, monthly_counts, ["month_start"], ["month_start", "channel"]
    )
    return joined.withColumn(
        "month_share", F.col("transactions") / F.col("month_rows")
    ).drop("month_rows")


def value_date_lags(streamed: DataFrame) -> DataFrame:
    """Aggregate cheque and non-cheque payments by days from booking to value date, deduplicating replayed rows."""
    booking_date = F.col("transaction_date")
    value_date = F.col("value_date")
    sentinel_date = dates.epoch_ms_to_timestamp_ntz(F.lit(0))
    turnover = F.abs(cents(F.col("withdrawal_amt"))) + F.abs(
        cents(F.col("deposit_amt"))
    )
    return (
        streamed.filter((booking_date > sentinel_date) & (value_date > sentinel_date))
        .distinct()
        .groupBy(
            F.col("chq_no").rlike(r"\d").eqNullSafe(True).alias("has_cheque"),
            F.datediff(value_date, booking_date).alias("lag_days"),
        )
        .agg(F.count("*").alias("transactions"), total(turnover).alias("turnover"))
    )
