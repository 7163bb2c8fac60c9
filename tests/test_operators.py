"""Test the skew-resistant operators against standard windows, standard joins and brute-force references."""

import random
import statistics
import time
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow.operators import components, ordered, skew
from ledgerflow.operators.frames import null_safe_join
from ledgerflow.operators.quantiles import exact_medians
from ledgerflow.operators.similarity import find_similar_texts
from ledgerflow.reports import queries as reports
from ledgerflow.sources.snapshot import read_warehouse
from ledgerflow.transfers import network, ranking
from ledgerflow.transfers.legs import outgoing_transfers
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    trigram_similarity,
    utc,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, half of which have a null key and tie on the first sort column."""
    return spark.range(30_000).select(
        "id",
        F.when(F.col("id") % 2 == 1, F.col("id") % 1000).alias("key"),
        F.when(F.col("id") % 2 == 1, F.hash("id") % 5).alias("tie"),
        F.when(F.col("id") % 4000 < 900, F.hash("id", F.lit(1))).alias("value"),
    )


def largest_task_share(df):
    partition_sizes = (
        df.groupBy(F.spark_partition_id()).count().toArrow()["count"].to_pylist()
    )
    return max(partition_sizes) / sum(partition_sizes)


def make_edges_df(spark, edges):
    sources, targets = zip(*sorted(edges))
    return spark.createDataFrame(pa.table({"src": sources, "dst": targets}))


def reference_transitive_closure(edges):
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    closure = {}
    for start in {node for edge in edges for node in edge}:
        closure[start], frontier = set(), {start}
        while frontier:
            closure[start] |= frontier
            frontier = (
                set().union(*(successors[node] for node in frontier)) - closure[start]
            )
    return closure


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    value = F.col("value")
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("tie", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following = preceding.orderBy(F.desc("tie"), F.desc("id"))
    running_df = ordered.with_running(
        skewed,
        keys,
        ["tie", "id"],
        a=ordered.sum_before(value),
        b=ordered.sum_after(value),
        c=ordered.max_before(value),
        d=ordered.last_before(value),
        e=ordered.first_after(value),
    )
    sums = [
        F.coalesce(F.sum(value).over(window), F.lit(0))
        for window in (preceding, following)
    ]
    nearest_values = [
        F.last(value, ignorenulls=True).over(window)
        for window in (preceding, following)
    ]
    assert_same_rows(
        running_df,
        skewed.select("*", *sums, F.max(value).over(preceding), *nearest_values),
    )


def test_hot_key_is_split_into_small_blocks(skewed):
    blocks_df = ordered.OrderedGroups.of(skewed, ["key"], ["tie", "id"]).blocked
    assert (
        blocks_df.groupBy("key", "_block").count().agg(F.max("count")).first()[0]
        < 30_000 / 8
    )


def test_running_aggregates_plan_quickly_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1000)
    df = session.range(10).selectExpr("id", "id % 2 AS key")
    running_df = ordered.with_running(
        df, ["key"], ["id"], earlier=ordered.sum_before(F.lit(1))
    )
    start = time.monotonic()
    get_physical_plan(running_df)
    assert time.monotonic() - start < 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(skewed, no_broadcast, how):
    lookup_df = skewed.groupBy("key").count().filter("key IS NULL OR key < 500")
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, null_safe_join(skewed, lookup_df, ["key"], how))


def test_lookup_join_distributes_hot_key_across_partitions(skewed, no_broadcast):
    lookup_df = skewed.groupBy("key").count()
    assert largest_task_share(null_safe_join(skewed, lookup_df, ["key"])) > 0.5
    assert (
        largest_task_share(skew.lookup_join(skewed, lookup_df, ["key"], ["id"])) < 0.25
    )


def test_grid_join_distributes_key_skewed_on_both_sides(skewed, no_broadcast):
    left_df = skewed.filter("id < 400").select("id", "key")
    right_df = skewed.filter("id < 200").selectExpr("id AS other", "key")
    joined_df = skew.grid_join(left_df, right_df, ["key"], ["id"], ["other"])
    assert_same_rows(joined_df, null_safe_join(left_df, right_df, ["key"]))
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("query", [reports.top_withdrawals, reports.audit_sample])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    _, _, before_shuffle = get_physical_plan(query(spark, sample_dir)).partition(
        "Exchange hashpartitioning"
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in before_shuffle.splitlines()
    )


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(size + 1) for _ in range(size)]
        for size in [*range(1, 40), 4000, 4001]
    }
    histogram = [
        (key, value, n)
        for key, values in groups.items()
        for value, n in Counter(values).items()
    ]
    medians_df = exact_medians(
        spark.createDataFrame(histogram, "key int, value int, count long"),
        ["key"],
        ["value"],
    )
    assert_same_rows(
        medians_df,
        [
            (key, float(statistics.median(values)), key)
            for key, values in groups.items()
        ],
    )


def test_connected_components_on_long_path_star_and_random_edges(spark, no_broadcast):
    rng = random.Random(2)
    edges = {(f"p{n:03d}", f"p{n + 1:03d}") for n in range(300)} | {
        ("hub", f"h{n}") for n in range(300)
    }
    edges |= {
        (f"r{rng.randrange(400)}", f"r{rng.randrange(400)}") for _ in range(220)
    } | {("loop", "loop")}
    closure = reference_transitive_closure(
        edges | {(target, source) for source, target in edges}
    )
    actual_df = components.label_by_min_node(
        components.connected_components(make_edges_df(spark, edges))
    )
    assert_same_rows(
        actual_df,
        [(node, min(component), len(component)) for node, component in closure.items()],
    )


@pytest.mark.parametrize("edges_per_task", [10, 10_000])
def test_strongly_connected_components_within_and_across_tasks(spark, edges_per_task):
    rng = random.Random(3)
    edges = {(f"c{n}", f"c{(n + 1) % 60}") for n in range(60)} | {
        ("c0", "t0"),
        ("r1", "c5"),
    }
    edges |= {(f"t{n}", f"t{n + 1}") for n in range(24)} | {
        (f"t{n + 2}", f"t{n}") for n in range(0, 24, 4)
    }
    edges |= {(f"r{rng.randrange(40)}", f"r{rng.randrange(40)}") for _ in range(60)}
    closure = reference_transitive_closure(edges)
    sccs = {
        node: {other for other in reachable if node in closure[other]}
        for node, reachable in closure.items()
    }
    actual_df = components.label_by_min_node(
        components.strongly_connected_components(
            make_edges_df(spark, edges), edges_per_task
        )
    )
    expected = [
        (node, min(scc), len(scc)) for node, scc in sccs.items() if len(scc) > 1
    ]
    assert_same_rows(actual_df.filter("size > 1"), expected)


@pytest.mark.parametrize("links_per_task", [32, 100_000])
def test_flow_ranks_match_reference_pagerank(spark, data_dir, links_per_task):
    ledger_df = read_warehouse(spark, data_dir)
    transfers = collect_rows(outgoing_transfers(ledger_df).drop("transaction_date"))
    sent = {account: 0.0 for transfer in transfers for account in transfer[:2]}
    for payer, _, amount in transfers:
        sent[payer] += amount
    scores = dict.fromkeys(sent, 1 / len(sent))
    for _ in range(20):
        received = dict.fromkeys(
            sent,
            sum(scores[account] for account in sent if not sent[account]) / len(sent),
        )
        for payer, payee, amount in transfers:
            received[payee] += scores[payer] * amount / sent[payer]
        scores = {
            account: 0.15 / len(sent) + 0.85 * received[account] for account in sent
        }
    assert_same_rows(
        ranking.flow_ranks(ledger_df, links_per_task=links_per_task), scores.items()
    )


def test_trace_follows_time_ordered_paths_and_returns_earliest_arrival(spark):
    hops = [
        ("1", "2", 9),
        ("1", "3", 2),
        ("3", "4", 2),
        ("4", "2", 3),
        ("2", "5", 4),
        ("3", "6", 1),
        ("5", "1", 8),
    ]
    rows = [
        (str(n), a, utc(2024, 1, day), f"XFER TO {b}", None, 1.0, 0.0, 0.0)
        for n, (a, b, day) in enumerate(hops)
    ]
    trace_df = network.trace(make_df(spark, "warehouse_transactions", rows), "1")
    assert {
        account: reached_at.day for account, _, reached_at in collect_rows(trace_df)
    } == {"2": 3, "3": 2, "4": 2, "5": 4}


@pytest.mark.parametrize("crowded_above", [1, 1000])
def test_finds_similar_texts_regardless_of_bucket_size_threshold(
    spark, no_broadcast, crowded_above
):
    rng = random.Random(4)
    texts = [
        "STANDING ORDER TO THE BANK OF " + "".join(rng.choices("ABCDEFGHé😀", k=12))
        for _ in range(150)
    ]
    texts += [text[:-n] for text in texts[:60] for n in (1, 8)] + [
        "AAA",
        "AAAA",
        "AB",
        "",
        "ABCDEF",
        "ABCDEFG",
    ]
    comparable = sorted({text for text in texts if len(text) >= 3})
    expected = {
        (a, b, s)
        for a, b in combinations(comparable, 2)
        if (s := trigram_similarity(a, b)) >= 0.8
    }
    actual = collect_rows(
        find_similar_texts(
            spark.createDataFrame(pa.table({"text": [*texts, None]})),
            0.8,
            crowded_above,
        )
    )
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected)
    assert set(actual) <= expected
