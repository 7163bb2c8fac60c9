"""Unsupervised per-account anomaly scoring for transactions.

Each transaction is compared with the rest of its account on four features. Each feature contributes a
non-negative score in nats, and the anomaly score is their sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import dates, text
from ledgerflow.operators.ledger import turnover
from ledgerflow.operators.skew import lookup_join
from ledgerflow.schemas import LEDGER_KEY
from ledgerflow.scratch import materialize

# Eight three-hour buckets cover the day; a ninth holds rows without a date.
_TIME_BUCKET_MS = 3 * dates.HOUR_MS
_UNDATED_BUCKET = dates.DAY_MS // _TIME_BUCKET_MS

# Prior variance of log amounts within a channel, and the prior's weight in pseudo-observations.
_PRIOR_VARIANCE = 1.0
_PRIOR_ROWS = 3

_ACCOUNT_KEY = ("account_number",)
_CHANNEL_KEY = (*_ACCOUNT_KEY, "channel")
_PAYEE_KEY = (*_CHANNEL_KEY, "payee")


def score_anomalies(ledger: DataFrame) -> DataFrame:
    """Return each transaction's amount, hour, channel and payee scores, their sum, and the `main_reason`."""
    features_df = materialize(_extract_features(ledger))
    enriched_df = lookup_join(
        features_df,
        materialize(_build_account_profiles(features_df)),
        _PAYEE_KEY,
        LEDGER_KEY,
    )
    scores = {
        "amount": _amount_anomaly_score(),
        "hour": _rarity_score(
            F.get("day_parts", F.col("day_part")), F.array_max("day_parts")
        ),
        "channel": _rarity_score(F.col("channel_rows"), F.col("top_channel_rows")),
        "payee": _rarity_score(F.col("payee_rows"), F.col("top_payee_rows")),
    }
    reasons = [
        F.struct(score.alias("surprise"), F.lit(feature).alias("trait"))
        for feature, score in scores.items()
    ]
    return enriched_df.select(
        *LEDGER_KEY,
        *_ACCOUNT_KEY,
        *[score.alias(f"{feature}_surprise") for feature, score in scores.items()],
        sum(scores.values()).alias("anomaly_score"),
        F.greatest(*reasons)["trait"].alias("main_reason"),
    )


def _extract_features(ledger: DataFrame) -> DataFrame:
    date = F.col("transaction_date")
    details = F.col("transaction_details")
    time_bucket = F.when(
        dates.is_known_date(date),
        F.floor(F.unix_millis(date) % dates.DAY_MS / _TIME_BUCKET_MS),
    )
    return ledger.select(
        *LEDGER_KEY,
        *_ACCOUNT_KEY,
        text.channel(details).alias("channel"),
        text.payee(details).alias("payee"),
        time_bucket.otherwise(_UNDATED_BUCKET).cast("int").alias("day_part"),
        F.log1p(turnover()).alias("size"),
    )


def _build_account_profiles(features_df: DataFrame) -> DataFrame:
    """Return one row per (account, channel, payee) with counts at all three levels, rolled up from the payee level."""
    bucket_cols = [f"part_{bucket}" for bucket in range(_UNDATED_BUCKET + 1)]
    payees_df = materialize(
        features_df.groupBy(*_PAYEE_KEY).agg(
            F.count("*").alias("payee_rows"),
            F.sum("size").alias("sizes"),
            F.sum(F.col("size") ** 2).alias("squares"),
            *[
                F.count_if(F.col("day_part") == bucket).alias(name)
                for bucket, name in enumerate(bucket_cols)
            ],
        )
    )
    channels_df = payees_df.groupBy(*_CHANNEL_KEY).agg(
        F.sum("payee_rows").alias("channel_rows"),
        F.max("payee_rows").alias("top_payee_rows"),
        *[F.sum(name).alias(name) for name in ("sizes", "squares", *bucket_cols)],
    )
    accounts_df = channels_df.groupBy(*_ACCOUNT_KEY).agg(
        F.max("channel_rows").alias("top_channel_rows"),
        F.array(*map(F.sum, bucket_cols)).alias("day_parts"),
    )
    channels_df = materialize(
        lookup_join(
            channels_df.drop(*bucket_cols), accounts_df, _ACCOUNT_KEY, _CHANNEL_KEY
        )
    )
    return lookup_join(
        payees_df.select(*_PAYEE_KEY, "payee_rows"),
        channels_df,
        _CHANNEL_KEY,
        _PAYEE_KEY,
    )


def _rarity_score(value_count: Column, max_count: Column) -> Column:
    """Score rarity relative to the account's most frequent value, so high-volume accounts are not penalized."""
    return F.log(max_count / value_count)


def _amount_anomaly_score() -> Column:
    """Score a row's log amount against a leave-one-out Student's t fit to its account and channel.

    The score is the log ratio of the peak density to the density at the observed value.
    """
    log_amount = F.col("size")
    other_count = F.col("channel_rows") - 1
    mean = F.coalesce(
        F.try_divide(F.col("sizes") - log_amount, other_count), log_amount
    )
    sum_sq_dev = F.greatest(
        F.col("squares") - log_amount**2 - other_count * mean**2, F.lit(0.0)
    )
    dof = other_count + _PRIOR_ROWS
    return (
        (dof + 1)
        / 2
        * F.log1p(
            (log_amount - mean) ** 2 / (sum_sq_dev + _PRIOR_ROWS * _PRIOR_VARIANCE)
        )
    )
