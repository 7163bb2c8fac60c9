"""Extract and match transfer legs: `XFER TO <payee>` for the payer and `XFER FROM <payer>` for the payee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import is_positive
from ledgerflow.functions.text import extract_transfer_counterparty
from ledgerflow.operators.ledger import (
    POSTING_ORDER,
    deposited,
    filter_has_account,
    withdrawn,
)
from ledgerflow.operators.ordered import sum_before, with_running
from ledgerflow.scratch import materialize

PARTIES = ("payer", "payee")


def outgoing_transfers(ledger: DataFrame) -> DataFrame:
    """Return `payer, payee, amount, transaction_date` for each outgoing leg, excluding self-transfers."""
    withdrawals = filter_has_account(ledger).filter(
        is_positive(F.col("withdrawal_amount"))
    )
    transfers = withdrawals.select(
        F.col("account_number").alias("payer"),
        extract_transfer_counterparty(F.col("transaction_details"), "TO").alias(
            "payee"
        ),
        F.col("withdrawal_amount").alias("amount"),
        "transaction_date",
    )
    return transfers.filter((F.col("payee") != "") & (F.col("payee") != F.col("payer")))


def pair_legs(ledger: DataFrame) -> DataFrame:
    """Pair the n-th outgoing leg with the n-th incoming leg of the same payer, payee and amount.

    Every leg appears exactly once. Unmatched legs have a null `out_id` or `in_id`.
    """
    account = F.col("account_number")
    details = F.col("transaction_details")
    paid_to = extract_transfer_counterparty(details, "TO")
    paid_by = extract_transfer_counterparty(details, "FROM")
    is_outgoing = F.col("outgoing")
    transfers = filter_has_account(ledger).filter(
        extract_transfer_counterparty(details) != ""
    )
    legs = transfers.withColumn("outgoing", paid_to != "").select(
        F.when(is_outgoing, account).otherwise(paid_by).alias("payer"),
        F.when(is_outgoing, paid_to).otherwise(account).alias("payee"),
        F.when(is_outgoing, withdrawn()).otherwise(deposited()).alias("amount"),
        is_outgoing,
        *POSTING_ORDER,
    )
    match_key = [*PARTIES, "amount"]
    legs = materialize(legs.filter(F.col("amount") > 0))
    numbered = with_running(
        legs, [*match_key, "outgoing"], POSTING_ORDER, earlier=sum_before(F.lit(1))
    )
    return numbered.groupBy(*match_key, (F.col("earlier") + 1).alias("pair_no")).agg(
        F.max(F.when(is_outgoing, F.col("transaction_id"))).alias("out_id"),
        F.max(F.when(~is_outgoing, F.col("transaction_id"))).alias("in_id"),
    )
