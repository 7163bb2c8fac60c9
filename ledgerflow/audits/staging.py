"""Data quality checks run on the staging table before it is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import amounts, dates
from ledgerflow.functions.text import digits_or_empty
from ledgerflow.operators.frames import concat_true_names
from ledgerflow.operators.statements import clean_ledger
from ledgerflow.schemas import LEDGER_AMOUNTS, LEDGER_VALUES, NO_DETAILS
from ledgerflow.sinks import Table


def ledger_rules() -> dict[str, Column]:
    """Map each rule name to the condition under which a ledger row fails it."""
    date = F.col("transaction_date")
    details = F.col("transaction_details")
    finite_amounts = {
        name: amounts.finite_or_null(F.col(name)) for name in LEDGER_AMOUNTS
    }
    withdrawal = amounts.amount_or_zero(finite_amounts["withdrawal_amount"])
    deposit = amounts.amount_or_zero(finite_amounts["deposit_amount"])
    return {
        "account_missing": digits_or_empty(F.col("account_number")) == "",
        "date_missing": date.isNull() | ~dates.is_known_date(date),
        "details_missing": details.isNull()
        | (F.trim(details) == "")
        | (details == NO_DETAILS),
        "amount_missing": reduce(
            Column.__or__, [amount.isNull() for amount in finite_amounts.values()]
        ),
        "negative_movement": (withdrawal < 0) | (deposit < 0),
        "both_sides": (withdrawal != 0) & (deposit != 0),
        "no_movement": (withdrawal == 0) & (deposit == 0),
    }


def check_quality(staging: DataFrame, findings: Table) -> DataFrame:
    """Overwrite `findings` with each failing id and rule, and return the failure count and an example id per rule."""
    rules = ledger_rules()
    failed_rules = F.array(
        *[F.when(failure_condition, name) for name, failure_condition in rules.items()]
    )
    findings.replace(
        staging.select(
            "transaction_id", F.explode(failed_rules).alias("rule_name")
        ).dropna()
    )

    failures = findings.read(staging.sparkSession).groupBy("rule_name")
    failures = failures.agg(
        F.count("*").alias("failed_rows"), F.min("transaction_id").alias("example_id")
    )
    checked_count = staging.agg(F.count("*").alias("checked_rows"))
    all_rules = checked_count.select(
        F.explode(F.lit(list(rules))).alias("rule_name"), "checked_rows"
    )
    return all_rules.join(failures, "rule_name", "left").fillna({"failed_rows": 0})


def compare_with_warehouse(staging: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Classify cleaned staging rows as `new`, `same` or `changed` against the warehouse, listing changed columns."""
    warehouse_rows = warehouse.select(
        "transaction_id", F.struct(*LEDGER_VALUES).alias("stored")
    )
    changed_columns = concat_true_names(
        {name: ~F.col(name).eqNullSafe(F.col("stored")[name]) for name in LEDGER_VALUES}
    )
    status = (
        F.when(F.col("stored").isNull(), "new")
        .when(changed_columns == "", "same")
        .otherwise("changed")
    )
    joined = clean_ledger(staging).join(warehouse_rows, "transaction_id", "left")
    return joined.select(
        "transaction_id",
        status.alias("status"),
        F.when(status == "changed", changed_columns).alias("changed_columns"),
    )


def scrub_damage(staging: DataFrame) -> DataFrame:
    """Report the sign and magnitude errors that the legacy scrub would introduce, per account and amount column."""
    normalized = staging.withColumn(
        "account_number", digits_or_empty(F.col("account_number"))
    )
    unpivoted = normalized.unpivot(
        "account_number", list(LEDGER_AMOUNTS), "amount_column", "amount"
    )
    amount = F.col("amount")
    return (
        unpivoted.filter(amounts.is_finite(amount))
        .groupBy("account_number", "amount_column")
        .agg(
            F.count("*").alias("checked"),
            F.count_if(amount < 0).alias("sign_lost"),
            F.count_if(amounts.uses_scientific_notation(amount)).alias("size_changed"),
            amounts.total(amounts.cents(amount)).alias("true_total"),
            amounts.total(amounts.cents(amounts.legacy_scrub(amount))).alias(
                "scrubbed_total"
            ),
        )
    )
