"""Profile raw statement cells and audit how the load rules parse them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import amounts, dates
from ledgerflow.operators.frames import most_frequent, count_true
from ledgerflow.operators.statements import is_rejected
from ledgerflow.schemas import (
    AMOUNT_CELLS,
    CELL_COLUMNS,
    LEDGER_AMOUNT_BY_CELL,
    SHEET_POSITION,
)


def amount_readings(cells: DataFrame) -> DataFrame:
    """Parse each amount cell as manually entered money, with the legacy parser's result in the `_compat` columns."""
    return cells.select(
        *SHEET_POSITION,
        *[
            amounts.read_money(F.col(cell)).alias(name)
            for cell, name in LEDGER_AMOUNT_BY_CELL.items()
        ],
        *[
            amounts.legacy_scrub_text(F.col(cell)).alias(
                cell.replace("_amt", "_compat")
            )
            for cell in AMOUNT_CELLS
        ],
    )


def date_readings(cells: DataFrame) -> DataFrame:
    """Parse each transaction date and report its format, staged value and whether day and month are ambiguous."""
    raw_date = F.col("transaction_date")
    parsed_at = F.col("parsed_at")
    format_name = F.coalesce(
        *[F.when(fmt.matches(raw_date), fmt.name) for fmt in dates.STATEMENT_FORMATS]
    )
    date_format = (
        F.when(parsed_at.isNotNull(), format_name)
        .when(F.trim(raw_date) != "", "invalid")
        .otherwise("missing")
    )
    parsed_day_first = dates.parse_date(raw_date, [dates.DAY_FIRST])
    return cells.withColumn("parsed_at", dates.parse_date(raw_date)).select(
        *SHEET_POSITION,
        date_format.alias("date_format"),
        F.timestamp_millis(F.unix_millis(parsed_at)).alias("parsed_at"),
        dates.format_seconds(dates.date_or_epoch(parsed_at)).alias("staged_text"),
        (parsed_day_first != parsed_at).eqNullSafe(True).alias("ambiguous"),
    )


def load_audit(cells: DataFrame) -> DataFrame:
    """Report rows read, accepted and rejected, defaults applied and control totals, per file and overall.

    The overall row has a null `source_file`.
    """
    is_accepted = F.col("accepted")

    def sum_accepted_amounts(cell: str) -> Column:
        return amounts.total(
            F.when(is_accepted, amounts.cents(amounts.as_amount(F.col(cell))))
        )

    blank_amount_count = count_true(
        [amounts.is_blank_amount(F.col(cell)) for cell in AMOUNT_CELLS]
    )
    metrics = {
        "rows_read": F.count("*"),
        "rows_accepted": F.count_if(is_accepted),
        "rows_rejected": F.count_if(~is_accepted),
        "dates_defaulted": F.count_if(
            is_accepted & dates.parse_date(F.col("transaction_date")).isNull()
        ),
        "cheques_defaulted": F.count_if(is_accepted & F.col("chq_no").isNull()),
        "amounts_defaulted": F.sum(
            F.when(is_accepted, blank_amount_count).otherwise(0)
        ),
        "withdrawal_total": sum_accepted_amounts("withdrawal_amt"),
        "deposit_total": sum_accepted_amounts("deposit_amt"),
    }
    grouped_by_file = cells.withColumn("accepted", ~is_rejected()).groupBy(
        "source_file"
    )
    file_metrics = grouped_by_file.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    overall_metrics = file_metrics.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics]
    )
    return file_metrics.unionByName(overall_metrics, allowMissingColumns=True)


def column_profile(cells: DataFrame) -> DataFrame:
    """Return null, blank and distinct counts, maximum length and most frequent value for each cell column."""
    value, count = F.col("value"), F.col("count")
    value_counts = (
        cells.unpivot([], list(CELL_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Seed each column with a null count of zero so it gets an output row even when the delivery is empty.
    zero_counts = cells.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CELL_COLUMNS))).alias("column_name"),
        F.col("id").alias("count"),
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(value.isNull(), count)).alias("null_cells"),
            F.sum(F.when(F.trim(value) == "", count).otherwise(0)).alias("blank_cells"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent("value", count).alias("top_value"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )
