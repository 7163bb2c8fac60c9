"""Tests for joins against lookup tables that are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.joins import (
    BROADCAST_ROWS_SETTING,
    FILTER_WORDS_SETTING,
    BoundedLookup,
)
from ledgerflow.session import default_settings
from tests.llm.corpus import table
from tests.support import assert_same_rows


@pytest.mark.parametrize("filter_words", [1000, 1], ids=["roomy filter", "full filter"])
def test_all_join_types_return_exact_results(spark, no_broadcast, filter_words):
    rows = [(row_id, row_id % 400 or None) for row_id in range(1000)]
    value_by_key = {key: key * 2 for key in range(1, 900, 3)} | {None: -1}
    corpus_df = table(spark, "row long, key long", rows)
    lookup = BoundedLookup.of(
        table(spark, "key long, verdict long", value_by_key.items())
    )
    expected = {
        "inner": [
            (row_id, key, value_by_key[key])
            for row_id, key in rows
            if key in value_by_key
        ],
        "left": [(row_id, key, value_by_key.get(key)) for row_id, key in rows],
        "left_semi": [(row_id, key) for row_id, key in rows if key in value_by_key],
        "left_anti": [(row_id, key) for row_id, key in rows if key not in value_by_key],
    }
    with default_settings(
        spark, {BROADCAST_ROWS_SETTING: 0, FILTER_WORDS_SETTING: filter_words}
    ):
        for how, expected_rows in expected.items():
            assert_same_rows(
                lookup.applied_to(corpus_df, ["key"], ["row"], how), expected_rows
            )


def test_prefilter_has_low_false_positive_rate(spark):
    corpus_df = spark.range(100_000)
    in_lookup = F.col("id") % 5 == 0
    candidates_df, unmatched_df = BoundedLookup.of(corpus_df.filter(in_lookup)).sift(
        corpus_df, ["id"]
    )
    assert unmatched_df.filter(in_lookup).isEmpty()
    assert 20_000 <= candidates_df.count() < 20_800
