"""Find keys that occur in multiple shards of the same host, shuffling only a few bits per key.

Each shard emits its sorted, distinct keys as one row per range bucket and gets back a bitmap with one bit per key.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.arrays import is_run_start

ENCODED_KEYS_SCHEMA = "host string, shard long, bucket long, keys binary"

_SHARDS_PER_BUCKET = 16
# Header fields: the first key, the key count, and the number of low bits stored per key.
_HEADER_FORMAT = "<QIB"


def encode_key_buckets(keys: np.ndarray, max_key: int, n_shards: int) -> pa.Table:
    """Deduplicate, range-partition and encode one shard's unsigned keys as `bucket, keys` rows.

    All `n_shards` shards of the host must use the same key range, 0 to `max_key`.
    """
    keys = np.sort(keys)
    keys = keys[is_run_start(keys)]
    bucket = (
        keys // np.uint64(max_key // (n_shards // _SHARDS_PER_BUCKET + 1))
    ).astype(np.int64)
    starts = np.flatnonzero(is_run_start(bucket))
    return pa.table(
        {
            "bucket": bucket[starts],
            "keys": pa.array(
                map(_encode_elias_fano, np.split(keys, starts)[1:]), pa.binary()
            ),
        }
    )


def match_keys(encoded_df: DataFrame) -> DataFrame:
    """Return each `ENCODED_KEYS_SCHEMA` row's key `count` and a `shared` bitmap marking keys found in other shards."""

    def match_bucket(rows: pa.Table) -> pa.Table:
        key_arrays = [_decode_elias_fano(keys) for keys in rows["keys"].to_pylist()]
        keys = np.sort(np.concatenate(key_arrays))
        duplicates = keys[~is_run_start(keys)]
        bitmaps = [
            np.packbits(
                duplicates.searchsorted(arr) < duplicates.searchsorted(arr, "right")
            )
            for arr in key_arrays
        ]
        with_counts = rows.drop_columns("keys").append_column(
            "count", pa.array(map(len, key_arrays), pa.int64())
        )
        return with_counts.append_column(
            "shared", pa.array([bitmap.tobytes() for bitmap in bitmaps], pa.binary())
        )

    schema = "host string, shard long, bucket long, count long, shared binary"
    return encoded_df.groupBy("host", "bucket").applyInArrow(match_bucket, schema)


def shared_key_mask(keys: np.ndarray, matches: pa.Table) -> np.ndarray:
    """Return a mask of the shard's `keys` that also occur in another shard, given its rows from `match_keys`."""
    if not len(keys):
        return np.zeros(0, bool)
    rows = matches.sort_by("bucket").to_pylist()
    shared = np.concatenate(
        [
            np.unpackbits(np.frombuffer(row["shared"], np.uint8), count=row["count"])
            for row in rows
        ]
    )
    return shared.astype(bool)[np.unique(keys, return_inverse=True)[1]]


def _encode_elias_fano(keys: np.ndarray) -> bytes:
    """Encode ascending keys with Elias-Fano, which uses about 2 + log2(mean gap) bits per key."""
    offsets = (keys - keys[0]).astype("<u8")
    width = (int(offsets[-1]) // len(keys) // 2).bit_length()
    low = np.unpackbits(
        offsets.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    high = np.bincount(
        (offsets >> np.uint64(width)).astype(np.int64) + np.arange(len(keys))
    ).astype(np.uint8)
    return (
        struct.pack(_HEADER_FORMAT, keys[0], len(keys), width)
        + np.packbits(np.concatenate([low.ravel(), high])).tobytes()
    )


def _decode_elias_fano(encoded: bytes) -> np.ndarray:
    first_key, count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    low = np.zeros((count, 64), np.uint8)
    low[:, :width] = bits[: count * width].reshape(count, width)
    high = (np.flatnonzero(bits[count * width :]) - np.arange(count)).astype(np.uint64)
    return np.uint64(first_key) + (
        high << np.uint64(width) | np.packbits(low, bitorder="little").view("<u8")
    )
