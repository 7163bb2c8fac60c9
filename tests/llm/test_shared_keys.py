"""Tests for finding keys shared between shards of the same host."""

import random

import numpy as np
import pyarrow.compute as pc
import pytest

from ledgerflow.llm.shared_keys import (
    ENCODED_KEYS_SCHEMA,
    shared_key_mask,
    encode_key_buckets,
    match_keys,
)
from tests.llm.corpus import table


@pytest.mark.parametrize(
    ("highest", "shards"), [(900, 5), (10**7, 100), (2**64 - 1, 5), (2**64 - 1, 100)]
)
def test_shared_keys_match_set_intersection(spark, highest, shards):
    rng = random.Random(shards)
    key_pool = [rng.randint(0, highest) for _ in range(600)]
    key_lists = [
        [],
        [highest],
        [0, highest],
        rng.choices(key_pool, k=400),
        rng.choices(key_pool, k=90),
    ]
    keys_by_shard = {
        ("a", shard): np.array(keys, np.uint64) for shard, keys in enumerate(key_lists)
    }
    keys_by_shard["b", 0] = np.array(key_pool, np.uint64)
    rows = [
        (*host_shard, *row.values())
        for host_shard, keys in keys_by_shard.items()
        for row in encode_key_buckets(keys, highest, shards).to_pylist()
    ]
    matches = match_keys(table(spark, ENCODED_KEYS_SCHEMA, rows)).toArrow()
    for (host, shard), keys in keys_by_shard.items():
        other_keys = {
            key
            for host_shard, shard_keys in keys_by_shard.items()
            if host_shard[0] == host and host_shard[1] != shard
            for key in shard_keys.tolist()
        }
        shard_matches = matches.filter(
            (pc.field("host") == host) & (pc.field("shard") == shard)
        )
        assert shared_key_mask(keys, shard_matches).tolist() == [
            key in other_keys for key in keys.tolist()
        ]
