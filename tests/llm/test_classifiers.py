"""Tests for the toxicity and quality classifiers. All toxic and low-quality examples are synthetic."""

import itertools
import random

import numpy as np
import pytest

from ledgerflow.llm.quality import fit_quality, forward_backward
from ledgerflow.llm.toxicity import fit_toxicity
from ledgerflow.llm.training import collect_labelled_sample, minimize
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns
from tests.support import evaluate, collect_rows

TEXTS = "doc_id long, text string"
LABELS = "doc_id long, label int"


def insulting(generator, words, insults=("blockhead", "nincompoop", "dimwitted")):
    tokens = prose(generator, words).split(" ")
    for _ in range(2 + words // 50):
        tokens.insert(generator.randrange(len(tokens)), generator.choice(insults))
    return " ".join(tokens)


def junk(generator, words):
    text = prose(generator, words)
    return generator.choice(
        [text.upper().replace(" ", "!! "), text.replace(" ", " | "), "spam " * words]
    )


def fit_classifier(spark, fit, make_negative, make_positive):
    rng = random.Random(6)
    texts = [
        (make_positive if doc_id % 3 == 0 else make_negative)(rng, rng.randint(20, 300))
        for doc_id in range(240)
    ]
    documents_df = table(
        spark, TEXTS, [*enumerate(texts), (None, "no id"), (1000, None), (1, texts[1])]
    )
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(240)] + [
        (None, 1),
        (1000, 0),
        (2, None),
        (4, 7),
        (5000, 1),
    ]
    return fit(
        with_conflicting_columns(documents_df),
        with_conflicting_columns(table(spark, LABELS, labels)),
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_classifier(spark, fit_toxicity, prose, insulting)


@pytest.fixture(scope="module")
def quality(spark):
    return fit_classifier(spark, fit_quality, junk, prose)


def test_toxicity_model_classifies_held_out_texts(spark, toxicity):
    rng = random.Random(7)
    texts = [
        make_text(rng, num_words)
        for make_text in (prose, insulting)
        for num_words in (10, 50, 200, 800, 20_000)
    ]
    scores = evaluate(spark, toxicity.score, texts)
    assert max(scores[:5]) < 0.3 and min(scores[5:]) > 0.7


def test_ngram_embeddings_generalize_to_unseen_misspellings(spark, toxicity):
    texts = [
        insulting(random.Random(8), 40, [insult])
        for insult in ("BLOCKHEADS!", "n1ncompoop", "dimmwitted")
    ]
    assert min(evaluate(spark, toxicity.score, texts)) > 0.7


def test_quality_model_classifies_held_out_texts(spark, quality):
    rng = random.Random(9)
    scores = evaluate(
        spark,
        quality.score,
        [make_text(rng, 20 + 30 * n) for make_text in (junk, prose) for n in range(15)],
    )
    assert max(scores[:15]) < 0.1 and min(scores[15:]) > 0.9


def test_quality_score_is_fraction_of_text_in_good_lines(spark, quality):
    good_text = prose(random.Random(10), 72)
    bad_text = good_text.upper().replace(" ", "!! ")
    text = f"{good_text}\n\n{bad_text}\n{good_text}"
    [lines] = evaluate(spark, quality.label_lines, [text])
    assert [line["line"] for line in lines if line["good"] > 0.5] == [
        0,
        1,
        2,
        7,
        8,
        9,
    ] and len(lines) == 9
    assert evaluate(spark, quality.score, [text]) == [
        pytest.approx(2 * len(good_text) / len(text), abs=0.08)
    ]


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_edge_case_scores_are_independent_of_other_rows(spark, request, name):
    model = request.getfixturevalue(name)
    scores = evaluate(spark, model.score, EDGE_CASE_TEXTS)
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert evaluate(spark, model.score, EDGE_CASE_TEXTS[::-1] * 2) == pytest.approx(
        scores[::-1] * 2
    )
    assert evaluate(spark, model.score, [None]) == [0]
    assert collect_rows(table(spark, TEXTS, []).select(model.score("text"))) == []


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_fit_handles_empty_or_single_class_labels(spark, fit):
    documents_df = table(spark, TEXTS, [(1, "Some words."), (2, None)])
    assert evaluate(
        spark, fit(documents_df, table(spark, LABELS, [])).score, ["More words."]
    ) == [0.5]
    assert (
        evaluate(
            spark,
            fit(documents_df, table(spark, LABELS, [(1, 0), (2, 0)])).score,
            ["More words."],
        )[0]
        < 0.3
    )


def test_sample_respects_limits_and_excludes_conflicting_labels(spark):
    documents_df = table(
        spark,
        TEXTS,
        enumerate([*(f"{doc_id:04}" * 25 for doc_id in range(1000)), "x" * 1000, "?"]),
    )
    labels_df = table(
        spark,
        LABELS,
        [(doc_id, int(doc_id < 5)) for doc_id in range(1000)]
        + [(1000, 1), (1001, 0), (1001, 1)],
    )
    texts, sampled_labels = collect_labelled_sample(
        documents_df, labels_df, max_rows=100, max_bytes=6000
    )
    assert np.bincount(sampled_labels).tolist() == [30, 5] and {
        len(text) for text in texts.to_pylist()
    } == {100}


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(11)
    log_odds = 3 * rng.normal(size=11)
    transitions = rng.normal(size=(2, 2))
    is_sequence_start = np.isin(np.arange(11), [0, 1, 8])
    paths = np.array(list(itertools.product((0, 1), repeat=11)))
    transition_counts = np.eye(4)[
        (2 * np.roll(paths, 1, axis=1) + paths)[:, ~is_sequence_start]
    ].sum(axis=1)
    weights = np.exp(paths @ log_odds + transition_counts @ transitions.ravel())
    marginals, expected_counts, log_partition = forward_backward(
        log_odds, transitions, is_sequence_start
    )
    assert marginals == pytest.approx(weights @ paths / weights.sum())
    assert expected_counts.ravel() == pytest.approx(
        weights @ transition_counts / weights.sum()
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_optimizer_converges_on_rosenbrock_function():
    def rosenbrock(x, y):
        return (
            float(np.sum((1 - x) ** 2 + 100 * (y - x**2) ** 2)),
            2 * (x - 1) - 400 * x * (y - x**2),
            200 * (y - x**2),
        )

    assert np.concatenate(
        minimize(rosenbrock, [np.array([-1.2]), np.array([1.0])], 200)
    ) == pytest.approx([1, 1], abs=1e-3)
