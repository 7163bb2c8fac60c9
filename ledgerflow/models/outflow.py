"""Linear trend forecast of each account's monthly withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.functions.amounts import total
from ledgerflow.operators.ledger import filter_booked, booking_day, withdrawn


def forecast_outflow(ledger: DataFrame, min_months: int = 3) -> DataFrame:
    """Fit a least-squares trend from each account's first month to the ledger's last, and forecast one month ahead.

    The fit needs only two sums, to which inactive months contribute zero. The monthly time series is therefore
    never materialized, and the sums are exact.
    """
    booked_df = filter_booked(ledger).withColumn(
        "month", dates.months_since_epoch(booking_day())
    )
    totals_df = booked_df.groupBy("account_number").agg(
        F.min("month").alias("first"),
        total(withdrawn()).alias("outflow"),
        total(withdrawn() * F.col("month")).alias("moment"),
    )
    first_month = F.col("first")
    last_month = F.col("last")
    num_months = F.col("history_months").cast("double")
    centred_moment = (
        2 * F.col("moment") - (first_month + last_month) * F.col("outflow")
    ).cast("double") / 2
    slope = centred_moment / (num_months * (num_months * num_months - 1) / 12)
    forecast = (
        F.col("outflow").cast("double") / num_months + slope * (num_months + 1) / 2
    )
    return (
        totals_df.withColumn("last", booked_df.agg(F.max("month")).scalar())
        .withColumn("history_months", last_month - first_month + 1)
        .filter(F.col("history_months") >= max(min_months, 2))
        .select(
            "account_number",
            "history_months",
            slope.alias("slope"),
            F.add_months(F.date_from_unix_date(F.lit(0)), last_month + 1).alias(
                "forecast_month"
            ),
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
        )
    )
