"""Predict the probability that an account is overdrawn in the next month."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerflow.functions import dates
from ledgerflow.functions.amounts import AMOUNT_DECIMAL_TYPE, amount_or_zero
from ledgerflow.operators.ledger import (
    POSTING_ORDER,
    filter_booked,
    booking_day,
    deposited,
    withdrawn,
)
from ledgerflow.scratch import materialize

# Cap on the inactivity feature; longer gaps carry no additional signal.
_MAX_INACTIVE_MONTHS = 3


def backtest_risk(ledger: DataFrame, regularization: float = 0.01) -> DataFrame:
    """Return each account's predicted `risk` and actual `overdrawn` label for the ledger's latest month.

    A logistic regression is trained on earlier months to predict an account's next month from its history.
    The latest month is held out from both training and the features to prevent leakage.
    """
    examples = materialize(build_monthly_examples(ledger))
    risk = _fit_risk_model(examples.filter(~F.col("is_test")), regularization)
    return examples.filter("is_test").select(
        "account_number", "overdrawn", risk.alias("risk")
    )


def _fit_risk_model(examples: DataFrame, regularization: float) -> Column:
    """Fit the model and return it as a column expression over `features`."""
    example_count, positive_count = examples.agg(
        F.count("*"), F.count_if("overdrawn")
    ).first()
    if positive_count in (0, example_count):
        # With only one class, fall back to the Laplace-smoothed base rate.
        return F.lit((positive_count + 1) / (example_count + 2))
    train_df = examples.select(
        array_to_vector("features"), F.col("overdrawn").cast("double")
    )
    model = LogisticRegression(regParam=regularization, maxIter=30, tol=1e-4).fit(
        train_df.toDF("features", "label")
    )
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def build_monthly_examples(ledger: DataFrame) -> DataFrame:
    """Build one example per account and month, with `features` from prior months and an `overdrawn` label.

    Every month after an account's first yields an example, including inactive months. Window functions run over
    one row per account and active month.
    """
    booked_df = filter_booked(ledger).withColumn(
        "month", dates.months_since_epoch(booking_day())
    )
    balance = F.col("balance_amount").try_cast(AMOUNT_DECIMAL_TYPE).cast("double")
    monthly_df = booked_df.groupBy("account_number", "month").agg(
        (F.count_if(F.col("balance_amount") < 0) / F.count("*")).alias(
            "negative_share"
        ),
        F.max_by(balance, F.when(balance.isNotNull(), F.struct(*POSTING_ORDER))).alias(
            "closing"
        ),
        F.min(balance).alias("lowest"),
        F.sum(F.abs(withdrawn())).cast("double").alias("outflow"),
        F.sum(deposited() - withdrawn()).cast("double").alias("net"),
    )
    month = F.col("month")
    following = F.col("following")
    latest = F.col("latest")
    target = F.col("target")
    history_window = Window.partitionBy("account_number").orderBy("month")
    history_df = monthly_df.withColumn(
        "latest", booked_df.agg(F.max("month")).scalar()
    ).select(
        "account_number",
        month,
        latest,
        F.coalesce(F.lead(month).over(history_window), latest).alias("following"),
        (F.lead("negative_share", default=0.0).over(history_window) > 0).alias(
            "then_overdrawn"
        ),
        F.array(*_history_features(history_window)).alias("history"),
    )
    inactive_months = F.least(target - month - 1, F.lit(_MAX_INACTIVE_MONTHS))
    return (
        history_df.filter(month < latest)
        .withColumn("target", F.explode(F.sequence(month + 1, following)))
        .select(
            "account_number",
            (target == latest).alias("is_test"),
            ((target == following) & F.col("then_overdrawn")).alias("overdrawn"),
            F.concat(
                "history",
                F.array(inactive_months.cast("double"), F.signum(inactive_months)),
            ).alias("features"),
        )
    )


def _history_features(history_window: WindowSpec) -> list[Column]:
    """Return bounded features of an account up to each month. Balances are scaled by its average monthly outflow."""
    avg_outflow = F.avg("outflow").over(history_window) + 1
    closing = amount_or_zero(F.last("closing", ignorenulls=True).over(history_window))
    was_overdrawn = F.signum("negative_share")
    return [
        F.col("negative_share"),
        was_overdrawn,
        F.avg(was_overdrawn).over(history_window.rowsBetween(-2, 0)),
        F.avg(was_overdrawn).over(history_window),
        (closing < 0).cast("double"),
        F.tanh(closing / avg_outflow),
        F.tanh(amount_or_zero(F.col("lowest")) / avg_outflow),
        F.tanh((closing + F.avg("net").over(history_window)) / avg_outflow),
    ]
