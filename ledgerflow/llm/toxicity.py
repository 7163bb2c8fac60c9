"""Bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks for Efficient Text Classification".

A word embedding is the sum of the embeddings of its character n-grams and of the whole word. A text embedding
is the mean of its word embeddings, which a linear softmax layer maps to a probability. The embeddings and softmax
layer are trained jointly. Unseen misspellings still share most of their n-grams with the word seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from ledgerflow.llm.arrays import (
    code_points,
    map_texts,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    mix_hashes,
    split_words,
    iter_text_slices,
)
from ledgerflow.llm.training import collect_labelled_sample, log_softmax, minimize

NGRAM_LENGTHS = range(3, 7)
_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
_TRAINING_SLICE_BYTES = 1 << 18
_MIN_G_STATISTIC = 10.83  # G-test critical value at p = 0.001.
_WEIGHT_DECAY = 4e-5


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. `vectors[i]` embeds subwords hashing to `buckets[i]`; all other embeddings are zero."""

    buckets: np.ndarray
    vectors: np.ndarray
    softmax: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, or 0 if it is null or has no words. Does not shuffle."""
        return map_texts(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        # The output layer is linear, so projecting embeddings before averaging gives the same logits at lower cost.
        bucket_logits = np.zeros(_BUCKETS, np.float32)
        bucket_logits[self.buckets] = self.vectors @ (
            self.softmax[:, 1] - self.softmax[:, 0]
        )
        words = split_words(pc.utf8_lower(texts))
        word_logits = np.zeros(len(words.distinct))
        for word_idx, bucket_ids in _iter_subword_buckets(words.distinct):
            word_logits += np.bincount(
                word_idx, bucket_logits[bucket_ids], len(word_logits)
            )
        word_counts = np.bincount(words.owners, minlength=len(texts))
        mean_logits = np.bincount(
            words.owners, word_logits[words.codes], len(texts)
        ) / np.maximum(word_counts, 1)
        probabilities = (
            1 + np.tanh((mean_logits + self.bias[1] - self.bias[0]) / 2)
        ) / 2
        return pa.array(np.where(word_counts > 0, probabilities, 0.0))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 6_000,
    sample_bytes: int = 16 << 20,
    max_subwords: int = 4_000,
    dimensions: int = 8,
) -> ToxicityModel:
    """Fit a classifier on `documents` (`doc_id, text`) and `labels` (`doc_id, label`), where 1 means toxic.

    The training sample is capped at `sample_rows` texts and `sample_bytes` in total; see `collect_labelled_sample`.
    Embeddings are learned for up to `max_subwords` of the most discriminative subwords. Class weights are balanced,
    so scores do not reflect the base rate of toxicity. With no labels, every text containing words scores 0.5.
    """
    return train(
        *collect_labelled_sample(documents, labels, sample_rows, sample_bytes),
        max_subwords,
        dimensions,
    )


def train(
    texts: pa.Array, labels: np.ndarray, max_subwords: int, dimensions: int
) -> ToxicityModel:
    buckets, prior_scales = _select_informative_subwords(texts, labels, max_subwords)
    text_idx, subword_idx, freqs = _build_bag_of_subwords(texts, buckets)
    freqs = freqs * prior_scales[subword_idx]
    targets = np.eye(2)[labels]
    sample_weights = (0.5 / np.bincount(labels)[labels])[:, None]

    def objective(vectors: np.ndarray, softmax: np.ndarray, bias: np.ndarray) -> tuple:
        pooled = np.stack(
            [
                np.bincount(text_idx, freqs * dim[subword_idx], len(labels))
                for dim in vectors
            ],
            axis=1,
        )
        log_probabilities = log_softmax(pooled @ softmax + bias)
        errors = sample_weights * (np.exp(log_probabilities) - targets)
        vector_grad = np.stack(
            [
                np.bincount(subword_idx, freqs * dim[text_idx], len(buckets))
                for dim in softmax @ errors.T
            ]
        )
        l2_penalty = _WEIGHT_DECAY / 2 * (np.sum(vectors**2) + np.sum(softmax**2))
        loss = l2_penalty - np.sum(sample_weights * targets * log_probabilities)
        return (
            loss,
            vector_grad + _WEIGHT_DECAY * vectors,
            pooled.T @ errors + _WEIGHT_DECAY * softmax,
            errors.sum(axis=0),
        )

    initial_params = [
        np.zeros((dimensions, len(buckets))),
        np.random.default_rng(0).normal(size=(dimensions, 2)),
        np.zeros(2),
    ]
    vectors, softmax, bias = minimize(objective, initial_params, steps=150)
    return ToxicityModel(buckets, (vectors * prior_scales).T, softmax, bias)


def _select_informative_subwords(
    texts: pa.Array, labels: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most associated with the label by G-test, and the prior scales of their embeddings.

    A few words can make a long text toxic, so a model with equal priors would overfit to the remaining words.
    The scale grows with the log ratio of per-class document frequencies (Wang and Manning, "Baselines and Bigrams").
    """
    doc_counts = np.zeros((2, _BUCKETS), np.int32)
    for text_idx, bucket_ids, _ in _iter_bucket_occurrences(
        texts, np.ones(_BUCKETS, bool)
    ):
        pairs = np.sort(text_idx << _BUCKET_BITS | bucket_ids)
        pairs = pairs[is_run_start(pairs)]
        np.add.at(
            doc_counts.ravel(),
            labels[pairs >> _BUCKET_BITS] * _BUCKETS + pairs % _BUCKETS,
            np.int32(1),
        )
    buckets = np.flatnonzero(doc_counts[0] + doc_counts[1] > 2)
    doc_counts = doc_counts[:, buckets]
    class_sizes = np.bincount(labels, minlength=2)[:, None]
    base_rates = doc_counts.sum(axis=0) / max(len(labels), 1)
    g_stats = _g_statistic(doc_counts, class_sizes * base_rates) + _g_statistic(
        class_sizes - doc_counts, class_sizes * (1 - base_rates)
    )
    selected = np.argsort(-g_stats, kind="stable")[:limit]
    selected = np.sort(selected[g_stats[selected] >= _MIN_G_STATISTIC])
    class_rates = doc_counts[:, selected] / np.maximum(class_sizes, 1) + 1 / max(
        len(labels), 1
    )
    return buckets[selected], np.log(class_rates[1] / class_rates[0]) ** 2


def _g_statistic(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return 2 * np.sum(
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9)), axis=0
    )


def _build_bag_of_subwords(
    texts: pa.Array, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse COO matrix: text index, index into the sorted `buckets`, and occurrences divided by word count."""
    bucket_mask = np.zeros(_BUCKETS, bool)
    bucket_mask[buckets] = True
    keys = [np.empty(0, np.int64)]
    freqs = [np.empty(0)]
    for text_idx, bucket_ids, weights in _iter_bucket_occurrences(texts, bucket_mask):
        unique_keys, inverse = np.unique(
            text_idx << _BUCKET_BITS | bucket_ids, return_inverse=True
        )
        keys.append(unique_keys)
        freqs.append(np.bincount(inverse, weights))
    text_idx, bucket_ids = np.divmod(np.concatenate(keys), _BUCKETS)
    return text_idx, np.searchsorted(buckets, bucket_ids), np.concatenate(freqs)


def _iter_bucket_occurrences(
    texts: pa.Array, bucket_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (text index, bucket, mean-pooling weight) for each occurrence of a bucket in `bucket_mask`."""
    for text_slice in iter_text_slices(texts, _TRAINING_SLICE_BYTES):
        words = split_words(pc.utf8_lower(texts[text_slice]))
        word_idx, bucket_ids = map(
            np.concatenate, zip(*_iter_subword_buckets(words.distinct))
        )
        word_idx, bucket_ids = np.divmod(
            np.sort((word_idx << _BUCKET_BITS | bucket_ids)[bucket_mask[bucket_ids]]),
            _BUCKETS,
        )
        counts = np.bincount(word_idx, minlength=len(words.distinct))
        text_idx = np.repeat(words.owners, counts[words.codes])
        matched_buckets = bucket_ids[
            concat_ranges(lengths_to_offsets(counts)[words.codes], counts[words.codes])
        ]
        yield text_idx + text_slice.start, matched_buckets, 1 / np.bincount(
            words.owners
        )[text_idx]


def _iter_subword_buckets(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word index, bucket) arrays for each `<word>` and its n-grams, after stripping surrounding punctuation."""
    stripped = pc.replace_substring_regex(
        words, r"^[^\pL\pN]+|[^\pL\pM\pN]+$", ""
    ).cast(pa.string())
    chars, offsets = code_points(pc.binary_join_element_wise("<", stripped, ">", ""))
    lengths = np.diff(offsets)
    word_idx = np.repeat(np.arange(len(words)), lengths)
    ngram_hashes = chars = chars.astype(np.uint64)
    for length in range(2, NGRAM_LENGTHS.stop):
        ngram_hashes = (
            ngram_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[length - 1 :]
        )
        if length in NGRAM_LENGTHS:
            within_word = word_idx[: len(ngram_hashes)] == word_idx[length - 1 :]
            yield word_idx[: len(ngram_hashes)][within_word], _hash_to_bucket(
                ngram_hashes[within_word]
            )
    positional_hashes = mix_hashes(
        chars << np.uint64(32) | concat_ranges(0, lengths).astype(np.uint64)
    )
    yield np.arange(len(words)), _hash_to_bucket(
        np.add.reduceat(positional_hashes, offsets[:-1])
    )


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (mix_hashes(hashes) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
