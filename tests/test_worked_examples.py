"""Tests for audits, reports and models on small datasets with hand-calculated expected results."""

import json
import uuid
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerflow.audits import queries as audits
from ledgerflow.models.overdraft import build_monthly_examples
from ledgerflow.operators import components, decoding
from ledgerflow.plans import queries as plans
from ledgerflow.reports import queries as reports
from ledgerflow.transfers import network, ranking
from ledgerflow.transfers import queries as transfers
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    make_message_table,
    collect_rows,
    utc,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def make_statement_row(
    row_num, account="1", out=None, into=None, balance=None, file="f", day=None
):
    return (file, row_num, account, day, None, None, None, out, into, balance, ".")


def make_ledger_row(
    txn_id,
    account="1",
    at=utc(2024, 1, 1),
    details="ATM",
    out=0.0,
    into=0.0,
    balance=0.0,
):
    return (txn_id, account, at, details, "N/A", out, into, balance)


def make_transfer_row(payer, payee, amount=1.0):
    return make_ledger_row(
        uuid.uuid4().hex, str(payer), details=f"XFER TO {payee}", out=amount
    )


def make_message_rows(*payloads):
    return collect_rows(
        make_message_table(
            payload if isinstance(payload, str) else json.dumps(payload)
            for payload in payloads
        )
    )


def test_detects_balance_continuity_breaks(run):
    rows = [
        make_statement_row(2, balance="100"),
        make_statement_row(3, "A/C 2", balance="7"),
        make_statement_row(4, "1'", out="10.005", balance=" 89.99 "),
        make_statement_row(6, into="1E1", out="nil", balance="105"),
        make_statement_row(7, into="1", balance="1,000"),
        make_statement_row(8, balance="3"),
        make_statement_row(9, "none", balance="4"),
        make_statement_row(2, file="g", balance="5"),
    ]
    breaks_df = run(audits.balance_continuity_breaks, statement_rows=rows)
    assert collect_rows(breaks_df) == [
        ("f", 6, "1", 4, Decimal("105"), Decimal("99.99"), Decimal("5.01"))
    ]


def test_rebuilds_missing_balances(run):
    rows = [
        make_statement_row(2, out="1"),
        make_statement_row(3, into="2"),
        make_statement_row(4, out="4", balance="50"),
        make_statement_row(5, into="8", balance="x"),
    ]
    rows += [
        make_statement_row(6, balance="70"),
        make_statement_row(7, out="16"),
        make_statement_row(8, "2", into="1"),
    ]
    assert_same_rows(
        run(audits.rebuild_missing_balances, statement_rows=rows),
        [
            ("f", 2, "1", 4, Decimal(52)),
            ("f", 3, "1", 4, Decimal(54)),
            ("f", 5, "1", 4, Decimal(58)),
            ("f", 7, "1", 6, Decimal(54)),
            ("f", 8, "2", None, None),
        ],
    )


def test_classifies_continuity_between_statements(run):
    rows = [
        make_statement_row(2, file="jan", day="2025-01-05", into="10", balance="110"),
        make_statement_row(3, file="jan", day="1/31/2025", out="30", balance="80"),
        make_statement_row(2, file="feb", day="3-Feb-25", out="5", balance="75"),
        make_statement_row(2, file="feb again", day="2025-02-03", balance="75"),
        make_statement_row(2, file="apr", day="2025-04-01", balance="60"),
        make_statement_row(3, file="apr", day="junk"),
        make_statement_row(2, file="may", day="2025-05-01", balance="60"),
        make_statement_row(2, file="undated", balance="1"),
    ]
    assert_same_rows(
        run(audits.statement_chain_check, statement_rows=rows).drop("account_number"),
        [
            (
                "jan",
                date(2025, 1, 5),
                date(2025, 1, 31),
                Decimal(100),
                Decimal(80),
                None,
                "first",
            ),
            (
                "feb",
                date(2025, 2, 3),
                date(2025, 2, 3),
                Decimal(80),
                Decimal(75),
                "jan",
                "continuous",
            ),
            (
                "feb again",
                date(2025, 2, 3),
                date(2025, 2, 3),
                Decimal(75),
                Decimal(75),
                "feb",
                "overlap",
            ),
            (
                "apr",
                date(2025, 4, 1),
                date(2025, 4, 1),
                Decimal(60),
                None,
                "feb again",
                "gap",
            ),
            (
                "may",
                date(2025, 5, 1),
                date(2025, 5, 1),
                Decimal(60),
                Decimal(60),
                "apr",
                "unknown",
            ),
        ],
    )


def test_reconciles_batch_and_stream_transactions(run):
    timestamp = utc(1970, 1, 1, 0, 0, 1)
    staging_rows = [
        make_ledger_row("a", "0-1'", timestamp, out=5.004),
        make_ledger_row("b", "2", timestamp),
        make_ledger_row("c", "2", timestamp),
    ]
    staging_rows += [make_ledger_row("d", "3", timestamp, into=-1.0)]
    messages = make_message_rows(
        {"Account No": " 01", "DATE": 1999, "WITHDRAWAL AMT": "5"},
        {"Account No": 2, "DATE": 1000},
        {},
        "[",
    )
    assert_same_rows(
        run(
            audits.batch_stream_reconciliation,
            staging_transactions=staging_rows,
            transaction_messages=messages,
        ),
        [
            ("01", timestamp, Decimal(5), Decimal(0), 1, 1, "matched"),
            ("2", timestamp, Decimal(0), Decimal(0), 2, 1, "count_differs"),
            ("3", timestamp, Decimal(0), Decimal(-1), 1, 0, "batch_only"),
            ("", utc(1970, 1, 1), Decimal(0), Decimal(0), 0, 1, "stream_only"),
        ],
    )


def test_unified_ledger_merges_and_deduplicates_batch_and_stream(run):
    timestamp = utc(1970, 1, 1, 0, 0, 1)
    warehouse_rows = [make_ledger_row("a", "1", timestamp)]
    staging_rows = [
        make_ledger_row("a", "9", timestamp),
        make_ledger_row("b", "2'", timestamp, out=3.0),
    ]
    stream_only_payload = {
        "Account No": "9",
        "DATE": 1500,
        "CHQ.NO.": "",
        "BALANCE AMT": -4,
    }
    messages = make_message_rows(
        {"Account No": "2", "DATE": 1000, "WITHDRAWAL AMT": 3},
        {**stream_only_payload, "TRANSACTION DETAILS": "first"},
        {**stream_only_payload, "TRANSACTION DETAILS": "resent"},
    )
    tables = {
        "warehouse_transactions": warehouse_rows,
        "staging_transactions": staging_rows,
        "transaction_messages": messages,
    }
    assert_same_rows(
        run(plans.unified_ledger, **tables),
        [
            ("a", "1", timestamp, "ATM", "N/A", 0.0, 0.0, 0.0, "batch"),
            ("b", "2", timestamp, "ATM", "N/A", 3.0, 0.0, 0.0, "batch"),
            (None, "9", timestamp, "first", "N/A", 0.0, 0.0, -4.0, "stream"),
        ],
    )


def test_matches_transfer_legs(run):
    rows = [
        make_ledger_row("late", "1", utc(2024, 1, 2), "XFER TO 2", out=5.0),
        make_ledger_row("undated", "1", None, " xfer  to 2 rent", out=4.996),
        make_ledger_row("in", "2", utc(2024, 1, 3), "XFER FROM 1", into=5.0),
        make_ledger_row("lone", "2", utc(2024, 1, 3), "XFER FROM 10", into=5.0),
        make_ledger_row("no leg", "1", utc(2024, 1, 3), "XFER TO 2", into=5.0),
    ]
    assert_same_rows(
        run(transfers.match_transfer_legs, warehouse_transactions=rows),
        [
            ("1", "2", Decimal(5), 1, "undated", "in"),
            ("1", "2", Decimal(5), 2, "late", None),
            ("10", "2", Decimal(5), 1, None, "lone"),
        ],
    )


def test_detects_overdraft_periods(run):
    balances = [5.0, -1.0, None, -7.0, 0.0, float("-inf"), -2.0]
    rows = [
        make_ledger_row(str(day), at=utc(2024, 1, day), balance=balance)
        for day, balance in enumerate(balances, 1)
    ]
    assert_same_rows(
        run(
            reports.overdraft_spells,
            warehouse_transactions=[
                *rows,
                make_ledger_row("x", at=utc(1970, 1, 1), balance=-9.0),
            ],
        ),
        [
            ("1", 1, utc(2024, 1, 2), utc(2024, 1, 5), 2, -7.0),
            ("1", 2, utc(2024, 1, 7), None, 1, -2.0),
        ],
    )


def test_detects_recurring_payments(run):
    dates_by_details = {
        "Rent  flat": [(1, 1), (1, 27), (3, 2), (4, 1), (4, 2), (4, 2)],
        "GYM": [(1, 1), (2, 1), (3, 1), (4, 6)],
        "LOAN": [(1, 1), (2, 1), (3, 1)],
        "nan": [(1, 1), (2, 1), (3, 1), (4, 1)],
    }
    rows = [
        make_ledger_row(
            f"{details}{index}",
            at=utc(2024, *day),
            details=f"{details} #{index}",
            out=100.0 + index,
        )
        for details, payment_dates in dates_by_details.items()
        for index, day in enumerate(payment_dates)
    ]
    recurring_df = run(reports.recurring_payments, warehouse_transactions=rows)
    assert collect_rows(recurring_df) == [
        ("1", "RENT FLAT", 5, 3, date(2024, 1, 1), date(2024, 4, 2), 105.0)
    ]


def test_decoding_preserves_nested_json_text_and_rejects_trailing_data(spark):
    # These payloads are synthetic.
    messages = make_message_rows(
        '{"CHQ.NO.":{"DATE":1.5},"Account No":[731001385550.0],"TRANSACTION DETAILS":[1e999,null,"|a|"]}',
        '{"CHQ.NO.":"null","Account No":null,"TRANSACTION DETAILS":false}',
        '{"DATE":5},{"__end_of_json_text__":"__end_of_json_text__"}] junk',
        '{"DATE":5},{"end":"end"}] junk',
    )
    decoded_df = decoding.decode_transactions(
        make_df(spark, "transaction_messages", messages)
    )
    assert_same_rows(
        decoded_df.select("chq_no", "account_no", "transaction_details"),
        [
            ('{"DATE":1.5}', "[731001385550.0]", '[1e999,null,"|a|"]'),
            ("null", None, "false"),
        ],
    )


def test_overdraft_examples_include_inactive_months(spark):
    rows = [
        make_ledger_row("a", at=utc(2024, 1, 5)),
        make_ledger_row("b", at=utc(2024, 11, 5), balance=-1.0),
    ]
    examples_df = build_monthly_examples(make_df(spark, "warehouse_transactions", rows))
    assert_same_rows(
        examples_df.select("is_test", "overdrawn"),
        [(False, False)] * 9 + [(True, True)],
    )


def test_flow_ranks_are_scale_invariant_when_amount_sum_overflows(spark):
    def compute_ranks(amount):
        rows = [make_transfer_row(1, payee, amount) for payee in (2, 2, 3)]
        return ranking.flow_ranks(
            make_df(spark, "warehouse_transactions", rows), iterations=2
        )

    assert_same_rows(compute_ranks(1e308), compute_ranks(1.0))


def test_traces_thousand_hop_chain_in_few_iterations(spark, monkeypatch):
    calls = []
    original_scratch_copy = network.scratch_copy
    monkeypatch.setattr(
        network, "scratch_copy", lambda df: calls.append(1) or original_scratch_copy(df)
    )
    chain_df = make_df(
        spark,
        "warehouse_transactions",
        [make_transfer_row(account, account + 1) for account in range(1000, 2000)],
    )
    reachable_df = network.trace(chain_df, "1000", transfers_per_task=400).select(
        "account_number"
    )
    assert_same_rows(reachable_df, [(str(account),) for account in range(1001, 2001)])
    assert len(calls) <= 4


def test_pruning_sources_and_sinks_preserves_cycles(spark):
    edges = [("a", "b"), ("b", "a"), ("in", "a"), ("b", "x"), ("x", "y"), ("x", "z")]
    assert_same_rows(
        components.prune_sources_and_sinks(
            spark.createDataFrame(edges, list(components.EDGE_COLUMNS))
        ),
        edges[:2],
    )
