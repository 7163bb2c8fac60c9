"""Tests for mixing data sources according to target weights."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.mixing import (
    Mixture,
    lexical_diversity,
    named_weights,
    cyclic_weights,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

MIXTURE = Mixture(cyclic_weights((5, 2, 1)))


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source in weights
                if scale * weights[source] > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sources_meet_targets_with_full_epochs_and_sampled_remainder(
    spark, no_broadcast
):
    rng = random.Random(1)
    doc_counts = {"hot": 300, "B": 2, "a": 25, "é": 1, "￮": 40, "🙂": 9, None: 30}
    texts = [
        (prose(rng, rng.randint(1, 200)), source)
        for source in Counter(doc_counts).elements()
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    rows += (
        [(None, text, "odd") for text in EDGE_CASE_TEXTS]
        + [(7, "the same row", "ties")] * 60
        + [(8, None, "wordless")]
    )
    documents_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    mixture = Mixture(MIXTURE.weights, quality=lexical_diversity())
    plan_df = mixture.plan(documents_df)
    assert "Python" not in get_physical_plan(
        plan_df
    ) and "Arrow" not in get_physical_plan(plan_df)

    rows_by_source = defaultdict(list)
    for row in (plan_rows := plan_df.collect()):
        rows_by_source[row.source].append(row)
    assert_same_rows(
        [row[:2] for row in plan_rows],
        [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows],
    )
    targets = reference_targets(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert source_rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        epochs = targets[source] // max(source_rows[0].source_size, 1)
        assert all(
            row.copies in (epochs, min(epochs + 1, 3)) if row.size else row.copies == 0
            for row in source_rows
        )

    mixed_df = mixture.apply(documents_df.repartition(5))
    assert mixed_df.columns == documents_df.columns
    expected = Counter(
        (row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(collect_rows(mixed_df.select("doc_id", "source"))) == expected


def test_sampling_is_weighted_by_quality(spark):
    documents_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, "word", "web" if doc_id < 4000 else "unwanted")
            for doc_id in range(4100)
        ],
    )
    quality = F.get(
        F.lit([4.0, 1.0, float("nan"), None]), (F.col("doc_id") % 4).cast("int")
    )
    mixed_df = Mixture(
        named_weights({"web": 1}), quality=quality, budget=200 / 4100
    ).apply(documents_df)
    sample_counts = Counter(doc_id % 4 for doc_id, _, _ in collect_rows(mixed_df))
    assert sample_counts.total() == sample_counts[0] + sample_counts[1] == 200
    assert 140 <= sample_counts[0] <= 178


def test_budget_cutoff_can_fall_within_duplicate_rows(spark):
    documents_df = table(spark, DOCUMENT_SCHEMA, [(1, "two words", "web")] * 20)
    assert (
        collect_rows(
            Mixture(named_weights({"web": 1}), budget=1.35).apply(documents_df)
        )
        == [(1, "two words", "web")] * 27
    )


def test_empty_input_returns_empty_plan(spark):
    assert MIXTURE.plan(table(spark, DOCUMENT_SCHEMA, [])).count() == 0
