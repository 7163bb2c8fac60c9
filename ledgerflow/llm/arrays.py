"""Utilities for processing text as flat NumPy arrays, in small batches within each task.

A text is never split across batches, so task memory scales with the larger of `SLICE_BYTES` and the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def sanitize_text(text: Column | str) -> Column:
    """Apply the cleanup shared by all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to batches of texts, sanitized as in `sanitize_text`. It must return one value per text.

    If `text` is itself the output of a Python UDF, Spark runs both UDFs in the same worker, since there is no
    JVM expression between them.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(_repair_utf8(texts[batch_slice]))
                for batch_slice in iter_text_slices(texts)
            ]
        )

    return F.arrow_udf(apply_in_batches, return_type)(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def _repair_utf8(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts


def compress_text(text: Column | str) -> Column:
    """Compress sanitized text for a shuffle. Zstandard halves prose, while Spark's default codec barely shrinks it."""

    def compress_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                zstandard.ZstdCompressor(1).compress,
                texts.cast(pa.binary()).to_pylist(),
            ),
            pa.binary(),
        )

    return map_texts(text, compress_batch, "binary")


def decompress_texts(values: pa.Array) -> Iterator[str]:
    """Lazily decompress the values produced by `compress_text`."""
    decompress = zstandard.ZstdDecompressor().decompress
    return (decompress(value.as_py()).decode() for value in values)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of `texts` of at most `max_bytes` bytes. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in input order. Word `i` is `distinct[codes[i]]` and belongs to text `owners[i]`."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on runs of ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    words = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        pc.list_parent_indices(token_lists).filter(is_word).to_numpy(),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit each text."""
    return np.frombuffer(
        join_texts(texts, "").encode("utf-32-le"), "<u4"
    ), lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def join_texts(texts: pa.Array, separator: str) -> str:
    list_array = pa.ListArray.from_arrays([0, len(texts)], texts)
    return pc.binary_join(list_array, pa.scalar(separator, texts.type))[0].as_py()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    run_start_mask = np.ones(len(values), bool)
    run_start_mask[1:] = values[1:] != values[:-1]
    return run_start_mask


def position_in_run(run_start_mask: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    positions = np.arange(len(run_start_mask))
    return positions - np.maximum.accumulate(np.where(run_start_mask, positions, 0))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values using the bijective SplitMix64 finalizer."""
    hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> np.uint64(31)
