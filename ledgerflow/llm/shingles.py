"""Word shingling and exact Jaccard comparison of a bounded number of shingle sets within a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerflow.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    mix_hashes,
    split_words,
)
from ledgerflow.operators.kernels import find_component_roots

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`.

    The methods use only integer arithmetic and accept both NumPy arrays and Spark columns.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be between 1 and 100 percent."
            )

    def is_reached(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def is_possible(self, max_overlap, size):
        """Return whether a set can reach the threshold when it shares at most `max_overlap` shingles."""
        return 100 * max_overlap >= self.percent * size


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the text index of each hash.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_size`
    words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    counts = np.bincount(words.owners, minlength=len(texts))

    # Zero-pad each text so that a short text still fills one shingle.
    text_starts = lengths_to_offsets(counts + shingle_size)
    padded = np.zeros(text_starts[-1], np.uint64)
    padded[concat_ranges(text_starts[:-1], counts)] = word_hashes[words.codes]
    windows = padded
    for shift in range(1, shingle_size):
        windows = mix_hashes(windows[:-1]) + padded[shift:]
    counts = np.maximum(counts - shingle_size + 1, counts > 0)
    hashes = windows[concat_ranges(text_starts[:-1], counts)]
    offsets = lengths_to_offsets(counts).tolist()
    for start, stop in zip(offsets, offsets[1:]):
        hashes[start:stop].sort()
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    is_distinct = is_run_start(hashes) | is_run_start(doc_indices)
    return hashes[is_distinct], doc_indices[is_distinct]


def to_list_array(hashes: np.ndarray, doc_indices: np.ndarray, n_docs: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_indices, minlength=n_docs)),
        hashes.view(np.int64),
    )


def find_all_edges(cell: pa.Table, similarity: Similarity) -> pa.Table:
    """Self-join the sets in one cell and return `src, dst, jaccard` for each matching pair, with `src < dst`."""
    node_ids = cell["node"].to_numpy()
    sizes = cell["size"].to_numpy()
    left, right, overlap = _find_verified_pairs(cell, similarity)
    src, dst = np.sort([node_ids[left], node_ids[right]], axis=0)
    return pa.table(
        {
            "src": src,
            "dst": dst,
            "jaccard": overlap / (sizes[left] + sizes[right] - overlap),
        }
    )


def find_spanning_edges(cell: pa.Table, similarity: Similarity) -> pa.Table:
    """Self-join the sets in one cell and return a `src, dst` edge from each non-root node to its component's root."""
    node_ids, node_indices = np.unique(cell["node"].to_numpy(), return_inverse=True)
    left, right, _ = _find_verified_pairs(cell, similarity)
    roots = find_component_roots(len(node_ids), node_indices[left], node_indices[right])
    is_non_root = roots != np.arange(len(node_ids))
    return pa.table({"src": node_ids[is_non_root], "dst": node_ids[roots[is_non_root]]})


def _find_verified_pairs(
    cell: pa.Table, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the overlap for each pair of distinct nodes that meets the similarity threshold.

    `cell` has `node, group, size, prefix_length` and `shared`: the shingles also found in other sets, rarest first.
    """
    node_ids = cell["node"].to_numpy()
    group_codes = cell["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    sizes = cell["size"].to_numpy()
    shared = cell["shared"].combine_chunks()
    lengths = shared.value_lengths().to_numpy().astype(np.int64)
    shingles = shared.flatten().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]

    _, first_rows = np.unique(group_codes, return_index=True)
    prefixes_overlap = (
        _count_overlaps(
            shingles, starts[first_rows], cell["prefix_length"].to_numpy()[first_rows]
        )
        > 0
    )
    np.fill_diagonal(prefixes_overlap, True)
    max_overlap = np.minimum.outer(lengths[first_rows], lengths[first_rows])
    group_pairs = prefixes_overlap & similarity.is_reached(
        max_overlap, sizes[first_rows, None], sizes[first_rows]
    )

    candidates = group_pairs[np.ix_(group_codes, group_codes)] & (
        node_ids[:, None] != node_ids
    )
    candidate_rows = np.flatnonzero(candidates.any(axis=1))
    overlaps = _count_overlaps(
        shingles, starts[candidate_rows], lengths[candidate_rows]
    )
    is_similar = similarity.is_reached(
        overlaps, sizes[candidate_rows, None], sizes[candidate_rows]
    )
    left, right = np.nonzero(
        np.triu(candidates[np.ix_(candidate_rows, candidate_rows)] & is_similar)
    )
    return candidate_rows[left], candidate_rows[right], overlaps[left, right]


def _count_overlaps(
    shingles: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count the values shared by each pair of distinct slices of `shingles`, using incidence matrix products."""
    values = shingles[concat_ranges(starts, lengths)]
    order = np.argsort(values)
    is_start = is_run_start(values[order])
    is_shared = ~(is_start & np.roll(is_start, -1))
    rows = np.repeat(np.arange(len(starts)), lengths)[order[is_shared]]
    columns = np.cumsum(is_start[is_shared]) - 1
    overlaps = np.zeros((len(starts), len(starts)), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for batch_start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(starts), min(_COLUMN_BATCH_SIZE, n_columns - batch_start)), np.float32
        )
        incidence[rows[batch], columns[batch] - batch_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
