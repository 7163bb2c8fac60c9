"""Tests for the pipeline on a synthetic corpus and the queries on the sample corpus. The toxic text is made up."""

import random
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerflow.llm import queries, sql
from ledgerflow.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

CLEAN = range(150)
TOXIC = range(200, 260)
JUNK = range(300, 360)
COPIES = range(400, 420)
BLANK = range(500, 503)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(15)
    texts = {
        doc_id: prose(rng, rng.randint(80, 250)) for doc_id in (*CLEAN, *TOXIC, *JUNK)
    }
    texts[0] = prose(rng, 60_000)
    texts |= {
        doc_id: texts[doc_id].replace(". ", " nincompoop. ", 5) for doc_id in TOXIC
    }
    texts |= {doc_id: texts[doc_id].upper().replace(" ", "!! ") for doc_id in JUNK}
    texts |= {
        doc_id: texts[doc_id % 4 + 1] + " Ba." * (doc_id % 3) for doc_id in COPIES
    }
    texts |= dict(zip(BLANK, [None, "", " \n"]))
    rows = [
        (doc_id, text, ("web", "books", None)[doc_id % 3])
        for doc_id, text in texts.items()
    ]
    # The held-out labels are deliberately flipped to detect leakage: a model trained on them would fail.
    split_hashes = {
        doc_id: zlib.crc32(str(doc_id).encode()) for doc_id in (*CLEAN, *TOXIC, *JUNK)
    }
    labels = {
        "doc_id": list(split_hashes),
        "quality": [
            int((doc_id in JUNK) == (split_hashes[doc_id] % 5 == 0))
            for doc_id in split_hashes
        ],
        "toxic": [
            int((doc_id in TOXIC) != (split_hashes[doc_id] % 3 == 1))
            for doc_id in split_hashes
        ],
    }
    output_dir = tmp_path_factory.mktemp("corpus [1]")
    documents_df = table(
        spark, DOCUMENT_SCHEMA, [*rows, rows[9], (None, prose(rng, 99), "web")]
    )
    pq.write_table(
        with_conflicting_columns(documents_df).toArrow(),
        output_dir / "documents.parquet",
    )
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, monkeypatch):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(materialize(df)) or stage_outputs[-1],
    )
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    columns = pq.read_schema(f"{corpus_dir}/documents.parquet").names
    assert [df.columns for df in stage_outputs[:-1]] == [columns] * 4

    non_toxic, high_quality, deduplicated, mixed, tokenized = (
        Counter(df.toArrow()["doc_id"].to_pylist()) for df in stage_outputs
    )
    assert non_toxic == Counter([*CLEAN, 9, None, *JUNK, *COPIES, *BLANK])
    assert high_quality == Counter([*CLEAN, 9, None, *COPIES])
    assert deduplicated == Counter([*CLEAN, None])
    assert mixed.keys() < deduplicated.keys() and max(mixed.values()) == 3
    assert (
        tokenized == mixed
        and encoded_df.filter(
            "length(token_ids) != 4 * n_tokens OR n_tokens = 0"
        ).isEmpty()
    )


def test_pipeline_handles_empty_corpus(spark, corpus_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}").empty_table(), tmp_path / name
        )
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_near_duplicate_components_match_sql_on_sample(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
        expected = conn.sql(sql.NEAR_DUPLICATE_COMPONENTS).fetchall()
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_sample(spark, large_sample_dir, query, label):
    true_labels = dict(
        collect_rows(
            pq.read_table(
                f"{large_sample_dir}/labels.parquet", columns=["doc_id", label]
            )
        )
    )
    scored_rows = collect_rows(query(spark, large_sample_dir))
    confusion_matrix = Counter(
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out and doc_id in true_labels
    )
    assert all(
        confusion_matrix[value, value] > 9 * confusion_matrix[value, 1 - value]
        for value in (0, 1)
    )
