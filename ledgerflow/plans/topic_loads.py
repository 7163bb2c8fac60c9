"""Full-topic batch loads and manual inserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.filesystem import escape_glob_path
from ledgerflow.operators import decoding
from ledgerflow.operators.keyed_writes import select_valid_writes, decode_with_keys
from ledgerflow.operators.ledger import flow_totals
from ledgerflow.schemas import KEYED_LEDGER_KEY, TOPIC_POSITION, TRANSACTION_SINK
from ledgerflow.scratch import scratch_copy
from ledgerflow.sinks import Table


def collect_dead_letters(messages: DataFrame, dead_letters: Table) -> int:
    """Dead-letter the transaction messages that lenient decoding drops or partially decodes, with the reason."""
    invalid = decoding.select_invalid_messages(
        decoding.decode_with_errors(messages, decoding.TRANSACTION_FIELDS)
    )
    return dead_letters.append(invalid, TOPIC_POSITION)


def backfill_archive(messages: DataFrame, archive: str) -> None:
    """Archive the transaction topic partitioned by day, overwriting only the partitions present in `messages`."""
    rows = decoding.normalize_transactions(decoding.decode_transactions(messages))
    # Rebalancing writes a small partition as one file while still splitting a large one across tasks.
    by_day = rows.withColumn("transaction_day", F.to_date("transaction_date")).hint(
        "rebalance", "transaction_day"
    )
    writer = by_day.write.partitionBy("transaction_day").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(archive)


def summarize_archive_by_day(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily row counts, distinct account counts and totals for an archive written by `backfill_archive`."""
    rows = spark.read.schema(f"{TRANSACTION_SINK}, transaction_day date").parquet(
        escape_glob_path(archive)
    )
    transaction_count, *totals = flow_totals("withdrawal_amt", "deposit_amt")
    account_count = F.count_distinct("account_no").alias("accounts")
    return rows.groupBy("transaction_day").agg(
        transaction_count, account_count, *totals
    )


def upsert_statements(
    messages: DataFrame, ledger: Table, refused: Table, write_counts: Table
) -> None:
    """Upsert the statement topic into the ledger keyed on date and account, with last-write-wins semantics.

    An account's transactions on the same day can overwrite each other, so `write_counts` records the number of
    writes per key. Invalid messages and writes with a missing key go to `refused`.
    """
    with scratch_copy(
        decoding.drop_valid_payloads(decode_with_keys(messages))
    ) as decoded:
        refused.append(decoding.select_strict_failures(decoded), TOPIC_POSITION)
        writes = select_valid_writes(decoded)
        value_columns = [
            name
            for name in writes.columns
            if name not in (*KEYED_LEDGER_KEY, *decoding.ARRIVAL_ORDER)
        ]
        last_write = F.max_by(
            F.struct(*value_columns), F.struct(*decoding.ARRIVAL_ORDER)
        ).alias("last")
        with scratch_copy(
            writes.groupBy(*KEYED_LEDGER_KEY).agg(
                last_write, F.count("*").alias("writes")
            )
        ) as by_key:
            ledger.upsert(by_key.select(*KEYED_LEDGER_KEY, "last.*"), KEYED_LEDGER_KEY)
            write_counts.upsert(by_key.drop("last"), KEYED_LEDGER_KEY)


def insert_values(
    spark: SparkSession, table: Table, entries: Sequence[tuple[str, float | None]]
) -> int:
    """Append literal `(id, value)` rows to a table with no key, for manual entries or to smoke test a sink."""
    rows = [
        F.struct(F.lit(key).alias("id"), F.lit(value).cast("double").alias("value"))
        for key, value in entries
    ]
    return table.append(
        spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    )
