"""Match reversals to their candidate original withdrawals.

Either side may arrive first and arbitrarily late, so state can never be evicted. A stream-stream join would keep
all withdrawals in its state store and send all duplicates of one to a single task. Instead, earlier messages are
stored in Parquet, partitioned by period, and each batch is joined with matching candidates from its own periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.filesystem import child_names, escape_glob_path
from ledgerflow.functions.amounts import cents
from ledgerflow.functions.dates import DAY_MS, floor_ms
from ledgerflow.operators.decoding import decode_booked_transactions
from ledgerflow.operators.skew import grid_join, lookup_join
from ledgerflow.schemas import TOPIC_POSITION
from ledgerflow.scratch import scratch_copy
from ledgerflow.sinks import Table
from ledgerflow.sources.topics import Topic
from ledgerflow.streaming.runtime import StreamSettings, start_stream

PAIR_KEY = (
    "reversal_partition",
    "reversal_offset",
    "original_partition",
    "original_offset",
)

_JOIN_KEY = ("account_no", "amount", "period")


def pair_reversals(
    spark: SparkSession,
    topic: Topic,
    sink: Table,
    settings: StreamSettings,
    max_days: int = 7,
) -> StreamingQuery:
    """Pair each reversal with withdrawals of the same account and amount in the preceding `max_days` days.

    `max_days` also sets the period length, so it must not change for the lifetime of a checkpoint.
    """
    lookback_ms = max_days * DAY_MS
    state_path = settings.state_folder("candidates")

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with scratch_copy(batch.withColumn("load", F.lit(load_id))) as incoming:
            sink.append_new(
                _find_new_pairs(
                    _union_stored_candidates(incoming, state_path, load_id),
                    load_id,
                    lookback_ms,
                ),
                PAIR_KEY,
                load_id,
            )
            incoming.hint("rebalance", "period").write.partitionBy("period").mode(
                "append"
            ).parquet(state_path)

    return start_stream(
        _build_candidates(decode_booked_transactions(topic.stream(spark)), lookback_ms),
        write_batch,
        settings,
    )


def _build_candidates(transactions: DataFrame, lookback_ms: int) -> DataFrame:
    """Build join candidates, assigning withdrawals to their own period and reversals also to the previous one."""

    def build_candidate(is_reversal: bool, amount: Column, period: Column) -> Column:
        return F.struct(
            F.lit(is_reversal).alias("is_reversal"),
            amount.alias("amount"),
            period.alias("period"),
        )

    current_period = floor_ms(F.col("date_ms"), lookback_ms)
    reversal_amount = F.when(
        F.col("transaction_details").rlike("(?i)^ *REVERSAL"),
        cents(F.col("deposit_amt")),
    )
    candidates = F.array(
        build_candidate(False, cents(F.col("withdrawal_amt")), current_period),
        build_candidate(True, reversal_amount, current_period),
        build_candidate(True, reversal_amount, current_period - lookback_ms),
    )
    return transactions.select(
        *TOPIC_POSITION, "account_no", "date_ms", F.inline(candidates)
    ).filter(F.col("amount") > 0)


def _union_stored_candidates(
    incoming: DataFrame, state_path: str, load_id: str
) -> DataFrame:
    """Union `incoming` with matching stored candidates, deduplicating any that a replayed batch wrote twice."""
    spark = incoming.sparkSession
    partitions = set(child_names(spark, state_path))
    if partitions:
        partitions &= {
            f"period={row.period}"
            for row in incoming.select("period").distinct().collect()
        }
    if not partitions:
        return incoming
    paths = [escape_glob_path(f"{state_path}/{partition}") for partition in partitions]
    stored = (
        spark.read.schema(incoming.schema)
        .option("basePath", state_path)
        .parquet(*paths)
        .filter(F.col("load") != load_id)
    )
    lookup_keys = incoming.select(
        *_JOIN_KEY, (~F.col("is_reversal")).alias("is_reversal")
    ).distinct()
    return incoming.unionByName(
        lookup_join(
            stored, lookup_keys, lookup_keys.columns, TOPIC_POSITION, "left_semi"
        ).distinct()
    )


def _find_new_pairs(candidates: DataFrame, load_id: str, lookback_ms: int) -> DataFrame:
    """Return the reversal-withdrawal pairs in which at least one message belongs to this load."""
    message = F.struct(
        *TOPIC_POSITION, "date_ms", (F.col("load") == load_id).alias("is_new")
    )
    reversals = candidates.filter(F.col("is_reversal")).select(
        *_JOIN_KEY, message.alias("reversal")
    )
    originals = candidates.filter(~F.col("is_reversal")).select(
        *_JOIN_KEY, message.alias("original")
    )

    reversal = F.col("reversal")
    original = F.col("original")
    gap_ms = reversal["date_ms"] - original["date_ms"]
    pairs = grid_join(
        reversals, originals, _JOIN_KEY, ["reversal"], ["original"]
    ).filter(
        gap_ms.between(0, lookback_ms)
        & (reversal != original)
        & (reversal["is_new"] | original["is_new"])
    )
    position_cols = [
        side[name] for side in (reversal, original) for name in TOPIC_POSITION
    ]
    return pairs.select(*position_cols, "account_no", "amount", gap_ms).toDF(
        *PAIR_KEY, "account_no", "amount", "gap_ms"
    )
