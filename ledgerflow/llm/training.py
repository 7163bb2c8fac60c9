"""Shared training utilities for the small models: bounded sampling and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import sanitize_text
from ledgerflow.scratch import scratch_copy

_HASH_RANGE = 1 << 53


def draw_sample(df: DataFrame, row_count: int, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `limit` distinct rows out of `row_count`."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    # Pre-filter so that each task does not send `limit` rows to the final merge.
    filtered_df = df.filter(
        row_hash < _HASH_RANGE * min(1.0, 2 * limit / max(row_count, 1))
    )
    return filtered_df.distinct().orderBy(row_hash).limit(limit)


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample of untruncated texts and their labels in a deterministic pseudorandom order.

    `labels` has columns `doc_id, label`. Labels other than 0 and 1 are ignored, and IDs with conflicting labels are
    dropped. Each class is capped at half of `max_rows` and half of `max_bytes`. Texts are deduplicated within each
    class, and any text that takes a tenth of `max_bytes` or more is excluded.
    """
    grouped_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    ).groupBy("doc_id")
    valid_df = grouped_labels.agg(F.avg("label").alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    counts = dict(valid_df.groupBy("label").count().collect())
    class_samples = [
        draw_sample(
            valid_df.filter(valid_df.label == label),
            counts.get(label, 0),
            max_rows // 2,
        )
        for label in (0, 1)
    ]

    text_bytes = F.octet_length("text")
    texts_df = documents.select("doc_id", "text").join(
        F.broadcast(DataFrame.union(*class_samples)), "doc_id"
    )
    texts_df = texts_df.withColumn("text", sanitize_text("text")).filter(
        text_bytes < max_bytes // 10
    )
    unique_docs_df = texts_df.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    with scratch_copy(
        unique_docs_df.withColumn("draw", F.xxhash64("text"))
    ) as candidates_df:
        # At most `max_rows` rows remain at this point.
        deduped_df = candidates_df.groupBy("label", "draw").agg(
            F.min("doc_id").alias("doc_id"), F.max(text_bytes).alias("size")
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("label").orderBy("draw")
        )
        within_budget_df = deduped_df.withColumn("filled", cumulative_bytes).filter(
            F.col("filled") <= max_bytes // 2
        )
        sample = candidates_df.join(
            F.broadcast(within_budget_df), "doc_id", "left_semi"
        ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.int64)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def minimize(
    objective: Callable[..., tuple], initial_params: list[np.ndarray], steps: int
) -> list[np.ndarray]:
    """Minimize `objective` using L-BFGS with a backtracking line search.

    `objective` takes arrays shaped like `initial_params` and returns the loss followed by one gradient per array.
    """
    split_indices = np.cumsum([param.size for param in initial_params])[:-1]

    def unflatten(params: np.ndarray) -> list[np.ndarray]:
        return [
            chunk.reshape(param.shape)
            for chunk, param in zip(np.split(params, split_indices), initial_params)
        ]

    def evaluate(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, *gradients = objective(*unflatten(params))
        return loss, np.concatenate(gradients, axis=None)

    params = np.concatenate(initial_params, axis=None)
    loss, gradient = evaluate(params)
    history: deque = deque(maxlen=8)
    for _ in range(steps):
        step = _compute_descent_direction(gradient, history)
        slope = step @ gradient
        while (
            slope < -1e-9
            and not (trial := evaluate(params + step))[0] <= loss + 1e-4 * slope
        ):
            step, slope = step / 2, slope / 2
        if not slope < -1e-9:
            break
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        else:
            history.clear()
        params, (loss, gradient) = params + step, trial
    return unflatten(params)


def _compute_descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton direction from recent steps and gradient deltas (L-BFGS two-loop recursion)."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1e-9)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta / (grad_delta @ grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction
