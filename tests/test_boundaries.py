"""Boundary tests for values at and near each threshold."""

import json
from datetime import timedelta

import pytest

from ledgerflow.functions.dates import DAY_MS
from ledgerflow.reports import accounts, payments
from ledgerflow.sources.topics import FolderTopic
from ledgerflow.streaming import lateness, reversals
from ledgerflow.streaming.runtime import StreamSettings
from tests.support import (
    assert_same_rows,
    write_stream_file,
    make_df,
    make_message_table,
    utc,
)


@pytest.fixture
def sink_after(spark, tmp_path, parquet_table):
    """Provide a function that runs a streaming job on the given payloads and returns the sink contents."""

    def run_job(job, *payloads):
        write_stream_file(
            tmp_path / "topic", make_message_table(map(json.dumps, payloads))
        )
        sink = parquet_table()
        settings = StreamSettings(str(tmp_path / "checkpoint"), drain=True)
        job(
            spark, FolderTopic(str(tmp_path / "topic")), sink, settings
        ).awaitTermination()
        return sink.read(spark)

    return run_job


def make_withdrawals_df(spark, rows):
    """Build a ledger DataFrame from `(account, days since 2024-01-01, withdrawal amount)` tuples."""
    ledger_rows = [
        (
            str(index),
            account,
            utc(2024, 1, 1) + timedelta(days=day_offset),
            "ATM",
            "N/A",
            float(amount),
            0.0,
            0.0,
        )
        for index, (account, day_offset, amount) in enumerate(rows)
    ]
    return make_df(spark, "warehouse_transactions", ledger_rows)


def test_message_at_watermark_is_not_late(sink_after):
    late_df = sink_after(
        lateness.report_late_transactions,
        {"DATE": 60_000},
        {"DATE": 45_000},
        {"DATE": 44_999},
    )
    assert_same_rows(late_df.select("topic_offset", "late_ms"), [(2, 1)])


@pytest.mark.parametrize("reversed_at", [70 * DAY_MS, 77 * DAY_MS - 1])
def test_reversal_lookback_is_exactly_seven_days(sink_after, reversed_at):
    reversal = {
        "Account No": "1",
        "DATE": reversed_at,
        "TRANSACTION DETAILS": "REVERSAL",
        "DEPOSIT AMT": 5,
    }
    gaps_ms = [-1, 0, 7 * DAY_MS, 7 * DAY_MS + 1]
    originals = [
        {"Account No": "1", "DATE": reversed_at - gap_ms, "WITHDRAWAL AMT": 5}
        for gap_ms in gaps_ms
    ]
    pairs_df = sink_after(reversals.pair_reversals, reversal, *originals)
    assert_same_rows(pairs_df.select("gap_ms"), [(0,), (7 * DAY_MS,)])


def test_inactivity_gap_requires_at_least_sixty_days(spark):
    ledger_df = make_withdrawals_df(
        spark, [("a", 0, 1), ("a", 59, 1), ("a", 119, 1), ("b", 59, 1), ("c", 60, 1)]
    )
    assert_same_rows(
        accounts.silences(ledger_df).select("account_number", "gap_days"),
        [("a", 60), ("b", 60)],
    )


def test_withdrawal_outlier_requires_score_above_fifty_and_at_least_twenty_rows(spark):
    amounts = [9] * 9 + [10] * 2 + [11] * 7 + [60, 60.5]
    rows = [("twenty", 0, amount) for amount in amounts] + [
        ("nineteen", 0, amount) for amount in amounts[1:]
    ]
    outliers_df = payments.outsized_withdrawals(make_withdrawals_df(spark, rows))
    assert_same_rows(outliers_df.select("account_number", "score"), [("twenty", 50.5)])


def test_tied_turnovers_share_rank_across_blocks(spark):
    turnovers = [900, 800, 800] + [7] * 500 + list(range(20))
    ledger_df = make_withdrawals_df(
        spark, [(str(index), 0, amount) for index, amount in enumerate(turnovers)]
    )
    expected = [
        (str(index), 1 + sum(other > turnover for other in turnovers))
        for index, turnover in enumerate(turnovers)
    ]
    assert_same_rows(
        accounts.summaries(ledger_df).select("account_number", "turnover_rank"),
        expected,
    )


def test_turnover_share_is_null_when_total_turnover_is_zero(spark):
    summary_df = accounts.summaries(
        make_withdrawals_df(spark, [("a", 0, 0), ("b", 0, 0)])
    )
    assert_same_rows(
        summary_df.select("turnover_rank", "turnover_share"), [(1, None)] * 2
    )
