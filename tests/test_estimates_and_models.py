"""Tests that compare approximate results with exact values and evaluate models on held-out data."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.audits import queries as audits
from ledgerflow.models import anomalies, categories, overdraft
from ledgerflow.models import queries as models
from ledgerflow.operators import sql
from ledgerflow.reports import queries as reports
from ledgerflow.sources.snapshot import read_table, read_warehouse
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    make_df,
    collect_rows,
    read_stored_rows,
    trigram_similarity,
    utc,
)


def assert_near_quantiles(sorted_values, quantiles, estimates):
    rank_tolerance = 0.002 * len(sorted_values) + 1
    for quantile, estimate in zip(quantiles, estimates, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= quantile * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_approx_active_accounts_are_within_tolerance(spark, data_dir):
    accounts_by_day = defaultdict(list)
    for day, account in collect_rows(
        run_duckdb_query(
            data_dir, f"SELECT day, account_number FROM {sql.BOOKED_FACTS}"
        )
    ):
        accounts_by_day[day].append(account)
    estimates = collect_rows(reports.approx_active_accounts(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimates],
        [(day, len(accounts)) for day, accounts in accounts_by_day.items()],
    )
    for day, _, *approx_counts in estimates:
        for window_days, estimate in zip((1, 30), approx_counts):
            exact = len(
                {
                    account
                    for days_back in range(window_days)
                    for account in accounts_by_day.get(day - timedelta(days_back), ())
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("snapshot", ["large_sample_dir", "odd_dir"])
def test_approx_amount_quantiles_are_within_tolerance(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    amounts_sql = f"""
        SELECT month_start, replace(side, '_amount', ''), list(amount ORDER BY amount)
        FROM {sql.LEDGER_FACTS} UNPIVOT (amount FOR side IN (withdrawal_amount, deposit_amount))
        WHERE day IS NOT NULL AND isfinite(amount) AND amount > 0 GROUP BY 1, 2"""
    groups = {
        (month, direction): values
        for month, direction, values in collect_rows(
            run_duckdb_query(data_dir, amounts_sql)
        )
    }
    estimates = collect_rows(reports.approx_amount_quantiles(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*group, len(values)) for group, values in groups.items()],
    )
    for row in estimates:
        assert_near_quantiles(groups[row[:2]], (0.5, 0.9, 0.99), row[3:])


def test_approx_delivery_delays_are_within_tolerance(spark, data_dir):
    groups = {}
    for topic, timestamp_field in {
        "transaction_messages": "DATE",
        "event_messages": "event_timestamp",
    }.items():
        delays_sql = f"""
            SELECT topic_partition, list(epoch_ms(appended_at) - sent)
            FROM (SELECT *, epoch_ms({sql.field_time(timestamp_field)}) AS sent FROM {sql.json_objects(topic)})
            WHERE sent > 0 GROUP BY 1"""
        groups.update(
            {
                (topic, partition): sorted(values)
                for partition, values in collect_rows(
                    run_duckdb_query(data_dir, delays_sql)
                )
            }
        )
    estimates = collect_rows(audits.approx_delivery_delay(spark, data_dir))
    expected_counts = [
        (*group, len(values), sum(delay > 15_000 for delay in values))
        for group, values in groups.items()
    ]
    assert_same_rows([row[:4] for row in estimates], expected_counts)
    for row in estimates:
        assert_near_quantiles(groups[row[:2]], (0.5, 0.95, 0.99), row[4:])


def test_similar_narrations_against_brute_force_baseline(spark, data_dir):
    details = [
        row[3] or "" for row in read_stored_rows(data_dir, "warehouse_transactions")
    ]
    narrations = {
        " ".join(re.findall("[A-Za-z]+", text)).upper() for text in details
    } - {"NAN"}
    pairs = combinations(sorted(text for text in narrations if len(text) >= 3), 2)
    expected = {
        (a, b, similarity)
        for a, b in pairs
        if (similarity := trigram_similarity(a, b)) >= 0.8
    }
    actual = collect_rows(reports.similar_narrations(spark, data_dir))
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
    assert set(actual) <= expected


def test_labels_are_resolved_by_vote_and_predictions_use_training_categories(
    spark, odd_dir
):
    votes = defaultdict(Counter)
    for transaction_id, category in read_stored_rows(odd_dir, "transaction_labels"):
        if category is not None:
            votes[transaction_id][category] += 1
    expected = []
    for transaction_id, *_ in read_stored_rows(odd_dir, "warehouse_transactions"):
        _, label = min(
            [(-count, category) for category, count in votes[transaction_id].items()],
            default=(0, None),
        )
        expected.append(
            (
                transaction_id,
                (
                    "unlabelled"
                    if label is None
                    else "test" if transaction_id[-1] in "012" else "train"
                ),
                label,
            )
        )
    rows = collect_rows(models.categorize_transactions(spark, odd_dir))
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row[3] for row in rows} <= {
        label for _, split, label in expected if split == "train"
    }


@pytest.mark.parametrize(
    ("snapshot", "least"), [("sample_dir", 0.65), ("large_sample_dir", 0.8)]
)
def test_category_model_meets_minimum_holdout_accuracy(spark, request, snapshot, least):
    test_df = models.categorize_transactions(
        spark, request.getfixturevalue(snapshot)
    ).filter("split = 'test'")
    assert test_df.selectExpr("avg(int(label = predicted))").first()[0] >= least


def test_saved_model_reproduces_predictions_and_ignores_test_labels(
    spark, sample_dir, tmp_path, parquet_table
):
    ledger_df = read_warehouse(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "transaction_labels")
    model_path = str(tmp_path / "saved")
    retrained_path = str(tmp_path / "other")
    model_log = parquet_table()
    categories.learn_categories(ledger_df, labels_df, model_path, model_log)
    corrupted_category = F.when(
        F.col("transaction_id").rlike("[012]$"), "spoiled"
    ).otherwise(F.col("category"))
    retrained_df = categories.learn_categories(
        ledger_df,
        labels_df.withColumn("category", corrupted_category),
        retrained_path,
        model_log,
    )
    accuracies = dict(collect_rows(model_log.read(spark).drop("test_rows")))
    assert accuracies[model_path] >= 0.65 and accuracies[retrained_path] == 0
    reloaded_df = categories.assign_categories(ledger_df, model_path)
    assert_same_rows(
        reloaded_df.select("transaction_id", "predicted"),
        retrained_df.select("transaction_id", "predicted"),
    )


@pytest.mark.parametrize("snapshot", ["sample_dir", "large_sample_dir", "odd_dir"])
def test_account_segments_form_compact_clusters(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    rows = collect_rows(models.segment_accounts(spark, data_dir))
    features_sql = f"""
        SELECT account_number, ln(1 + count(*)), avg(ln(1e0 + abs(withdrawn) + abs(deposited))),
               count_if(deposited > 0) / count(*)
        FROM {sql.LEDGER_FACTS} WHERE account_number <> '' GROUP BY 1"""
    assert_same_rows(
        [row[:4] for row in rows], run_duckdb_query(data_dir, features_sql)
    )

    points, segments = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    assert set(segments) == {0, 1, 2, 3}
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    squared_distances = np.stack(
        [
            ((points - points[segments == segment].mean(axis=0)) ** 2).sum(axis=1)
            for segment in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == segments).mean() >= 0.95
    assert np.choose(segments, squared_distances).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize(
    ("snapshot", "least"),
    [("sample_dir", 0.65), ("large_sample_dir", 0.8), ("odd_dir", 0)],
)
def test_overdraft_model_meets_minimum_auc(spark, request, snapshot, least):
    data_dir = request.getfixturevalue(snapshot)
    rows = collect_rows(models.predict_overdraft(spark, data_dir))
    labels_sql = f"""
        SELECT account_number, count(*) FILTER (is_test AND balance_amount < 0) > 0
        FROM (SELECT *, month_start = max(month_start) OVER () AS is_test FROM {sql.BOOKED_FACTS})
        GROUP BY 1 HAVING NOT bool_and(is_test)"""
    assert_same_rows([row[:2] for row in rows], run_duckdb_query(data_dir, labels_sql))
    overdrawn = np.array([row[1] for row in rows])
    risks = np.array([row[2] for row in rows])
    assert ((risks >= 0) & (risks <= 1)).all()
    assert (
        np.sign(np.subtract.outer(risks[overdrawn], risks[~overdrawn])).mean() + 1
    ) / 2 >= least


def test_holdout_month_does_not_leak_into_risk_scores(spark, sample_dir):
    ledger_df = read_warehouse(spark, sample_dir)
    [(latest_date,)] = collect_rows(ledger_df.agg(F.max("transaction_date")))
    multiplier = F.when(
        F.col("transaction_date") >= utc(latest_date.year, latest_date.month, 1), -7
    ).otherwise(1)
    perturbed_df = ledger_df.withColumns(
        {
            name: F.col(name) * multiplier
            for name in ledger_df.columns
            if name.endswith("_amount")
        }
    )
    assert_same_rows(
        *[
            overdraft.backtest_risk(df).drop("overdrawn")
            for df in (perturbed_df, ledger_df)
        ]
    )


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    def make_payment(transaction_id, hour=10, details="CARD CORNER SHOP", amount=20.0):
        return (
            transaction_id,
            "1",
            utc(2024, 1, 1, hour),
            details,
            "N/A",
            amount,
            0.0,
            0.0,
        )

    # The account and its four anomalous payments are synthetic.
    rows = [
        make_payment(str(n), hour=9 + n % 9, amount=15.0 + n % 10) for n in range(90)
    ] + [
        make_payment("amount", amount=9000.0),
        make_payment("hour", hour=2),
        make_payment("channel", details="WIRE/1/CORNER SHOP"),
        make_payment("payee", details="CARD FARAWAY CASINO"),
    ]
    ranked_df = anomalies.score_anomalies(
        make_df(spark, "warehouse_transactions", rows)
    ).orderBy(F.desc("anomaly_score"))
    assert all(
        transaction_id == reason
        for transaction_id, reason in collect_rows(
            ranked_df.limit(4).select("transaction_id", "main_reason")
        )
    )


def test_every_transaction_has_finite_anomaly_score(spark, data_dir):
    scores = collect_rows(
        models.score_transaction_anomalies(spark, data_dir).select(
            "transaction_id", "anomaly_score"
        )
    )
    assert sorted(transaction_id for transaction_id, _ in scores) == sorted(
        row[0] for row in read_stored_rows(data_dir, "warehouse_transactions")
    )
    assert all(0 <= score < np.inf for _, score in scores)
