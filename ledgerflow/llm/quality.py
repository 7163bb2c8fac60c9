"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. Emission scores use the features of the line and its two neighbours, and
transition scores link adjacent labels. Forward-backward gives each line's probability of being good, and a
document's quality is the mean of those probabilities, weighted by line length. Blank lines are skipped.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import (
    code_points,
    map_texts,
    lengths_to_offsets,
    is_run_start,
    position_in_run,
    split_words,
    iter_text_slices,
)
from ledgerflow.llm.training import collect_labelled_sample, minimize

LINE_LABELS_TYPE = "array<struct<line: int, n_chars: int, good: double>>"

_CHAR_CLASSES = _LETTER, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
_DOCUMENTS_PER_CHAIN = 4
_WEIGHT_DECAY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF that labels lines as good or bad.

    The columns of `weights` map the features of a line and its two neighbours to its log odds of being good.
    `transitions[a, b]` is the score of a transition from label a to label b.
    """

    character_kinds: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def label_lines(self, text: Column | str) -> Column:
        """Return each non-blank line's zero-based number, trimmed length and probability of being good."""
        return map_texts(text, self._label_lines, LINE_LABELS_TYPE)

    def score(self, text: Column | str) -> Column:
        """Return the expected fraction of characters in good lines, or 0 for null or blank text. Does not shuffle."""
        return F.aggregate(
            self.label_lines(text),
            F.array(F.lit(0.0), F.lit(0.0)),
            lambda acc, line: F.array(
                acc[0] + line["good"] * line["n_chars"], acc[1] + line["n_chars"]
            ),
            lambda acc: acc[0] / F.greatest(acc[1], F.lit(1.0)),
        )

    def _label_lines(self, texts: pa.Array) -> pa.Array:
        lines, doc_indices, line_numbers = _split_lines(texts)
        is_start = is_run_start(doc_indices)
        features = _extract_line_features(lines, doc_indices, self.character_kinds)
        good_probs, _, _ = forward_backward(
            _log_odds(features, self.weights, is_start), self.transitions, is_start
        )
        fields = [
            line_numbers.astype(np.int32),
            pc.utf8_length(lines).cast(pa.int32()),
            good_probs,
        ]
        labels = pa.StructArray.from_arrays(fields, ["line", "n_chars", "good"])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts))), labels
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 4_000,
    sample_bytes: int = 12 << 20,
) -> QualityModel:
    """Fit a quality model on `documents` (`doc_id, text`) and `labels` (`doc_id, label`), where 1 is good.

    Training uses at most `sample_rows` texts totalling at most `sample_bytes`; see `collect_labelled_sample`. Each
    line inherits its document's label. With no labels, every line is good with probability 0.5.
    """
    return train(*collect_labelled_sample(documents, labels, sample_rows, sample_bytes))


def train(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    class_lookup = np.array(
        [_classify_character(chr(code_point)) for code_point in range(1 << 16)],
        np.uint8,
    )
    feature_batches, doc_indices = [], []
    for batch in list(iter_text_slices(texts)) or [slice(0, 0)]:
        lines, batch_doc_indices, _ = _split_lines(texts[batch])
        feature_batches.append(
            _extract_line_features(lines, batch_doc_indices, class_lookup)
        )
        doc_indices.append(batch_doc_indices + batch.start)
    doc_indices = np.concatenate(doc_indices)
    # Labels are constant within a document, so chain several documents to expose the model to label changes.
    is_start = is_run_start(doc_indices // _DOCUMENTS_PER_CHAIN)
    features = np.concatenate(feature_batches)
    targets = labels[doc_indices]
    observed_counts = np.bincount(
        (2 * np.roll(targets, 1) + targets)[~is_start], minlength=4
    ).reshape(2, 2)

    def objective(weights: np.ndarray, transitions: np.ndarray) -> tuple:
        log_odds = _log_odds(features, weights, is_start)
        probs, expected_counts, log_partition = forward_backward(
            log_odds, transitions, is_start
        )
        penalty = _WEIGHT_DECAY / 2 * (np.sum(weights**2) + np.sum(transitions**2))
        loss = (
            log_partition
            - log_odds @ targets
            - np.sum(transitions * observed_counts)
            + penalty
        )
        errors = np.stack(
            [
                np.bincount(idx, probs - targets, len(targets))
                for idx in _neighbour_indices(is_start)
            ],
            axis=1,
        )
        return (
            loss,
            features.T @ errors + _WEIGHT_DECAY * weights,
            expected_counts - observed_counts + _WEIGHT_DECAY * transitions,
        )

    return QualityModel(
        class_lookup,
        *minimize(
            objective, [np.zeros((features.shape[1], 3)), np.zeros((2, 2))], steps=60
        ),
    )


def forward_backward(
    log_odds: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward over concatenated chains, where `is_start` marks the first line of each.

    Returns each line's marginal probability of label 1, the expected transition counts, and log Z.
    """
    log_scale = np.logaddexp(0, log_odds)
    emissions = np.exp(np.stack([-log_scale, log_odds - log_scale], axis=1))
    exp_transitions = np.exp(transitions)
    is_end = np.roll(is_start, -1)
    forward = _compute_forward_probs(emissions, exp_transitions, is_start)
    backward = _compute_forward_probs(emissions[::-1], exp_transitions.T, is_end[::-1])[
        ::-1
    ]

    prev_forward = np.roll(forward, 1, axis=0)
    prior = np.where(is_start[:, None], 1.0, prev_forward @ exp_transitions)
    joint = prior * backward
    normalizer = joint.sum(axis=1, keepdims=True)
    expected_counts = exp_transitions * (
        prev_forward[~is_start].T @ (backward / normalizer)[~is_start]
    )
    log_partition = np.sum(log_scale + np.log(np.sum(prior * emissions, axis=1)))
    return joint[:, 1] / normalizer[:, 0], expected_counts, log_partition


def _compute_forward_probs(
    emissions: np.ndarray, exp_transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute each line's label distribution given its chain up to that line.

    Uses a prefix scan with a doubling stride, which takes log n passes for a chain of n lines.
    """
    products = np.ascontiguousarray(
        np.where(is_start, 1.0, exp_transitions[:, :, None]) * emissions.T
    )
    positions, stride = position_in_run(is_start), 1
    while len(active_indices := np.flatnonzero(positions >= stride)):
        left = products.take(active_indices - stride, axis=2)
        right = products.take(active_indices, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        combined /= combined.sum(axis=(0, 1))
        for label_pair in np.ndindex(2, 2):
            products[label_pair][active_indices] = combined[label_pair]
        stride *= 2
    return (products[0] / products[0].sum(axis=0)).T


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the trimmed, non-blank lines with their document indices and original line numbers."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(line_lists.flatten())
    doc_indices = pc.list_parent_indices(line_lists).to_numpy()
    is_nonblank = pc.binary_length(lines).to_numpy() > 0
    return (
        lines.filter(is_nonblank),
        doc_indices[is_nonblank],
        position_in_run(is_run_start(doc_indices))[is_nonblank],
    )


def _extract_line_features(
    lines: pa.Array, doc_indices: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return one row of language-independent features per line, with values between -0.5 and 0.5."""
    n_lines = len(lines)
    char_codes, offsets = code_points(lines)
    lengths = np.diff(offsets)
    char_classes = class_lookup.take(char_codes, mode="clip")
    class_counts = [
        np.add.reduceat(char_classes == class_id, offsets[:-1], dtype=np.int32)
        for class_id in _CHAR_CLASSES
    ]

    words = split_words(lines)
    word_counts = np.bincount(words.owners, minlength=n_lines)
    line_word_keys = words.owners << 32 | words.codes
    consecutive_repeats = np.bincount(
        words.owners, ~is_run_start(line_word_keys), n_lines
    )
    total_repeats = np.bincount(
        words.owners, ~is_run_start(np.sort(line_word_keys)), n_lines
    )
    doc_line_keys = doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    _, line_codes, line_counts = np.unique(
        doc_line_keys, return_inverse=True, return_counts=True
    )

    # The smoothing constants in the denominators shrink the ratios of short lines, which carry little signal.
    features = np.column_stack(
        [
            np.ones(n_lines),
            *(np.sqrt(char_counts / (lengths + 8)) for char_counts in class_counts),
            *(
                np.minimum(class_counts[class_id] / (word_counts + 2), 1)
                for class_id in (_CAPITAL, _SYMBOL)
            ),
            consecutive_repeats / (word_counts + 2),
            total_repeats / (word_counts + 2),
            np.minimum(np.log1p(lengths) / 7, 1),
            np.minimum(lengths / (word_counts + 1) / 20, 1),
            char_classes[offsets[:-1]] == _CAPITAL,
            char_classes[offsets[1:] - 1] == _PUNCTUATION,
            line_counts[line_codes] > 1,
        ]
    )
    features -= 0.5
    return features


def _neighbour_indices(is_start: np.ndarray) -> list[np.ndarray]:
    """Return the indices of the current, previous and next lines, clamped at chain boundaries."""
    index = np.arange(len(is_start))
    return [index, index - ~is_start, index + ~np.roll(is_start, -1)]


def _log_odds(
    features: np.ndarray, weights: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    return sum(
        scores[idx]
        for scores, idx in zip((features @ weights).T, _neighbour_indices(is_start))
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if character in ".,;:?'\"()-" or (category[0] == "P" and not character.isascii()):
        return _PUNCTUATION
    if category in ("Lu", "Lt"):
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(category[0], _SYMBOL)
