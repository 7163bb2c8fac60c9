"""Context-triggered piecewise hashing, based on Kornblum, "Identifying almost identical files".

A rolling hash over the last eight code points splits the text into chunks whose average length is about the block
size. Chunk boundaries depend only on those code points, so an edit changes only the chunks it touches. Each distinct
chunk adds one character to the signature, in order of first occurrence, so a repeated word or line does not outweigh
the rest of the text.
The fingerprint format is `block size:signature:signature at twice that size:checksum`, so that texts whose
block sizes differ by a factor of two still have a pair of signatures to compare.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import map_texts, lengths_to_offsets

_WINDOW_SIZE = 8
_MIN_BLOCK_SIZE = 3
_TARGET_CHUNKS = 64
_MIN_CHUNKS = 8
_MAX_CHUNKS = 96
_SIGNATURE_ALPHABET = np.frombuffer(
    f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the whole text, treating null as empty. Does not shuffle.

    A fingerprint has up to about 220 characters, unless a larger block size would leave too few chunks to compare.
    """
    return map_texts(text, _compute_fingerprints, "string")


def fingerprint_similarity(
    fingerprint_a: Column | str, fingerprint_b: Column | str
) -> Column:
    """Estimate the similarity of two texts from their fingerprints, from 0 to 1. Returns null if either is null.

    Equal fingerprints score 1. Otherwise the score is the normalized Levenshtein similarity of the signatures at the
    smallest common block size, or 0 if there is none. Very short signatures can match by chance, so their score is
    scaled down.
    """
    fields_a = F.split(fingerprint_a, ":")
    fields_b = F.split(fingerprint_b, ":")
    block_size_a = fields_a[0].try_cast("long")
    block_size_b = fields_b[0].try_cast("long")

    def compare_signatures(index_a: int, index_b: int) -> Column:
        signature_a = F.get(fields_a, index_a)
        signature_b = F.get(fields_b, index_b)
        max_length = F.greatest(F.length(signature_a), F.length(signature_b))
        return (max_length - F.levenshtein(signature_a, signature_b)) / F.greatest(
            max_length, F.lit(_MIN_CHUNKS)
        )

    return (
        F.when(fields_a == fields_b, 1.0)
        .when(block_size_a == block_size_b, compare_signatures(1, 1))
        .when(block_size_a == 2 * block_size_b, compare_signatures(1, 2))
        .when(2 * block_size_a == block_size_b, compare_signatures(2, 1))
        .when(block_size_a != block_size_b, 0.0)
    )


def rolling_hashes(code_points: np.ndarray) -> np.ndarray:
    """Hash each window of eight consecutive code points by combining windows of one, two and four."""
    hashes = code_points * _HASH_MULTIPLIERS[0]
    for step, multiplier in zip((1, 2, 4), _HASH_MULTIPLIERS[1:]):
        hashes ^= hashes >> np.uint32(15)
        hashes = (hashes[:-step] * np.uint32(3) + hashes[step:]) * multiplier
    return hashes


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    strings = texts.to_pylist()
    padding = "\0" * (_WINDOW_SIZE - 1)
    hashes = rolling_hashes(
        np.frombuffer((padding + padding.join(strings)).encode("utf-32-le"), "<u4")
    )
    # A chunk's hash is the sum of its squared window hashes, so it is the difference of two prefix sums.
    prefix_sums = np.cumsum(hashes * hashes, dtype=np.uint32)
    starts = lengths_to_offsets([len(text) + len(padding) for text in strings]).tolist()
    fingerprints = []
    for text, start in zip(strings, starts):
        text_slice = slice(start, start + len(text))
        signatures = _compute_signatures(
            hashes[text_slice],
            prefix_sums[text_slice] - (prefix_sums[start - 1] if start else 0),
        )
        fingerprints.append(f"{signatures}:{xxhash.xxh3_64_hexdigest(text.encode())}")
    return pa.array(fingerprints, pa.string())


def _compute_signatures(hashes: np.ndarray, prefix_sums: np.ndarray) -> str:
    """Choose a block size and return `block size:signature:signature at twice that size`.

    The initial block size is derived from the text length, then decreased if there are too few chunks or increased if
    there are too many. If no size gives a chunk count within the limits, the signature grows to include all chunks.
    """
    block_size = _MIN_BLOCK_SIZE
    while block_size * _TARGET_CHUNKS < len(hashes):
        block_size *= 2
    while (
        len(signature := _encode_chunks(hashes, prefix_sums, block_size)) <= _MIN_CHUNKS
        and block_size > _MIN_BLOCK_SIZE
    ):
        block_size //= 2
    candidate_size = block_size
    candidate_signature = signature
    while len(candidate_signature) > _MAX_CHUNKS:
        candidate_size *= 2
        candidate_signature = _encode_chunks(hashes, prefix_sums, candidate_size)
    if len(candidate_signature) > _MIN_CHUNKS:
        block_size = candidate_size
        signature = candidate_signature
    return f"{block_size}:{signature}:{_encode_chunks(hashes, prefix_sums, 2 * block_size)}"


def _encode_chunks(hashes: np.ndarray, prefix_sums: np.ndarray, block_size: int) -> str:
    """Return the signature of the whole text at `block_size`, with one character per distinct chunk."""
    chunk_hashes = np.concatenate(
        [
            prefix_sums[np.flatnonzero(hashes[:-1] < 2**32 // block_size)],
            prefix_sums[-1:],
        ]
    )
    chunk_hashes[1:] -= chunk_hashes[:-1].copy()
    distinct_hashes = np.fromiter(dict.fromkeys(chunk_hashes.tolist()), np.uint32)
    return (
        _SIGNATURE_ALPHABET[distinct_hashes * _HASH_MULTIPLIERS[0] >> np.uint32(26)]
        .tobytes()
        .decode()
    )
