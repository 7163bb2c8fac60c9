"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import itertools
import random

import pytest

from ledgerflow.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from ledgerflow.llm.joins import BROADCAST_ROWS_SETTING
from ledgerflow.llm.shingles import Similarity
from ledgerflow.session import default_settings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, similarity):
    shingle_sets = [shingles(text, similarity.words) for _, text, _ in rows]
    labels = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and labels[a] != labels[b]
            and 100 * overlap
            >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = {
        label: {row[0] for row, row_label in zip(rows, labels) if row_label == label}
        - {None}
        for label in labels
    }
    return [
        (row[0], len(shingle_set), min(ids_by_label[label], default=None))
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def generate_near_duplicates(rng):
    """Generate near-duplicates above and below the threshold, edit chains, and short texts with a tiny vocabulary."""
    texts = [prose(rng, rng.randint(1, 150)) for _ in range(40)]
    for num_words, num_variants in [(30, 20), (70, 90), (200, 40)]:
        variants = [prose(rng, num_words).split()]
        for _ in range(num_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 2 + num_words // 100)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    ["x", "y", "z"], k=rng.randint(0, 1)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)]
    rng.shuffle(texts)
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("similarity", "cell_seats", "broadcast_rows"),
    [(Similarity(3, 90), 500, 1000), (Similarity(5, 80), 6, 0)],
)
def test_components_match_brute_force(spark, similarity, cell_seats, broadcast_rows):
    rows = generate_near_duplicates(random.Random(similarity.words))
    rows += [
        (1000 + i, text, None)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:4], "X", "É", "é", "a b"]
        )
    ]
    rows += [
        (None, rows[0][1], None),
        (None, "without an id", None),
        rows[1],
        (2, "another text of one id", None),
    ]
    documents_df = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    with default_settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        assert_same_rows(
            similarity_components(documents_df, similarity, cell_seats),
            brute_force_clusters(rows, similarity),
        )


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    rows = generate_near_duplicates(random.Random(17)) + [
        (900, None, None),
        (901, "", None),
    ]
    first_id_by_text = {text: doc_id for doc_id, text, _ in reversed(rows) if text}
    shingle_sets = sorted(
        (doc_id, shingles(text, 2)) for text, doc_id in first_id_by_text.items()
    )
    pair_stats = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in itertools.combinations(shingle_sets, 2)
    )
    pairs_df, members_df = find_similar_pairs(
        table(spark, DOCUMENT_SCHEMA, rows), Similarity(2, 75), cell_seats=20
    )
    assert_same_rows(
        pairs_df,
        [
            (a, b, overlap / union_size)
            for a, b, overlap, union_size in pair_stats
            if 4 * overlap >= 3 * union_size
        ],
    )
    assert_same_rows(
        members_df,
        [(doc_id, first_id_by_text.get(text, doc_id)) for doc_id, text, _ in rows],
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_deduplication_keeps_one_row_per_component_at_exact_threshold(
    spark, broadcast_rows
):
    def make_numbered_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    expected = [
        (1, make_numbered_text("a", 14), "s"),
        (3, make_numbered_text("b", 14), "s"),
        (4, make_numbered_text("b", 11), None),
    ]
    expected += [
        (5, "", "s"),
        (5, "", "s"),
        (6, None, "s"),
        (None, "no id", "s"),
        (1, "another text of one id", "s"),
    ]
    duplicates = [
        (2, make_numbered_text("a", 12), "s"),
        expected[0],
        (None, make_numbered_text("B", 14), "s"),
        (None, "no id", "s"),
    ]
    documents_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, duplicates + expected)
    )
    with default_settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        result_df = drop_near_duplicates(documents_df)
    assert result_df.columns == documents_df.columns
    assert_same_rows([row[:3] for row in collect_rows(result_df)], expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(similarity_components(table(spark, DOCUMENT_SCHEMA, []))) == []
