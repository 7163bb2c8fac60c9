"""Near-duplicate text detection using trigram Jaccard similarity.

MinHash LSH (Broder, 1997) hashes similar texts into the same bucket. Templated texts can produce oversized
buckets without meeting the threshold, so those buckets are split by prefix filtering on the rarest trigrams
(Chaudhuri, Ganti and Kaushik, 2006). Within the join, a 64-bit bitmap filter prunes most remaining candidates
(Sandes, Teodoro and Melo, 2020). Neither filter adds false negatives, and all candidates are verified exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.frames import with_column_evaluated_once
from ledgerflow.operators.kernels import minhash_bands
from ledgerflow.operators.skew import grid_join, lookup_join
from ledgerflow.scratch import materialize, materialize_with_count

# Target probabilities that a pair at the threshold collides in a given band, and that it collides in no band.
_BAND_MATCH_PROBABILITY = 1 / 6
_FALSE_NEGATIVE_RATE = 0.002

_FINGERPRINT_COLUMNS = ("id", "size", "parity")


def find_similar_texts(
    texts: DataFrame, min_similarity: float, bucket_split_threshold: int = 256
) -> DataFrame:
    """Return similar pairs of distinct `text` values as `text_a < text_b`, with their exact `similarity`.

    Recall is 99.8% for pairs at the threshold, and higher for more similar pairs.
    """
    if not 0 < min_similarity < 1:
        raise ValueError("min_similarity must lie between 0 and 1")
    fingerprints = materialize(
        _with_fingerprints(
            texts.select("text").filter(F.length("text") >= 3).distinct()
        )
    )
    pairs = materialize(
        _find_candidate_pairs(
            _blocks(fingerprints, min_similarity, bucket_split_threshold),
            min_similarity,
        )
    )

    for side in ("a", "b"):
        text_lookup = fingerprints.select("id", "text").toDF(
            f"id_{side}", f"text_{side}"
        )
        pairs = lookup_join(pairs, text_lookup, [f"id_{side}"], ["id_a", "id_b"])
    text_cols = ("text_a", "text_b")
    a, b = (_trigrams(F.col(name)) for name in text_cols)
    similarity = F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    matches = with_column_evaluated_once(pairs, "similarity", similarity).filter(
        F.col("similarity") >= min_similarity
    )
    return matches.select(
        F.least(*text_cols), F.greatest(*text_cols), "similarity"
    ).toDF(*text_cols, "similarity")


def _trigrams(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def _with_fingerprints(texts: DataFrame) -> DataFrame:
    """Add an `id`, a trigram count (`size`) and a 64-bit XOR bitmap (`parity`) to each text.

    Each trigram flips one bit, so the Hamming distance is a lower bound on the number of differing trigrams.
    """
    empty_bitmap = F.lit(0).cast("bigint")
    one_bit = F.lit(1).cast("bigint")

    def flip_bit(bitmap: Column, trigram: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", one_bit, F.pmod(F.hash(trigram), F.lit(64)))
        )

    return texts.withColumn("trigrams", _trigrams(F.col("text"))).select(
        F.monotonically_increasing_id().alias("id"),
        F.size("trigrams").alias("size"),
        F.aggregate("trigrams", empty_bitmap, flip_bit).alias("parity"),
        "text",
    )


def _assign_lsh_buckets(fingerprints: DataFrame, min_similarity: float) -> DataFrame:
    """Emit each fingerprint once per band, with its LSH bucket as `block`."""
    hashes_per_band = max(
        1, int(math.log(_BAND_MATCH_PROBABILITY) / math.log(min_similarity))
    )
    num_bands = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log(1 - min_similarity**hashes_per_band)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buckets = minhash_bands(
                batch["text"].to_pylist(), num_bands, hashes_per_band
            )
            repeated = batch.select(list(_FINGERPRINT_COLUMNS)).take(
                np.repeat(np.arange(len(batch)), num_bands)
            )
            yield repeated.append_column("block", pa.array(buckets.ravel()))

    return fingerprints.mapInArrow(
        assign_buckets, "id bigint, size int, parity bigint, block bigint"
    )


def _blocks(
    fingerprints: DataFrame, min_similarity: float, bucket_split_threshold: int
) -> DataFrame:
    """Assign blocking keys to fingerprints, so only texts that share a `block` need to be compared."""
    is_oversized = F.col("count") > bucket_split_threshold
    members = materialize(_assign_lsh_buckets(fingerprints, min_similarity))
    bucket_sizes, num_oversized = materialize_with_count(
        members.groupBy("block").count().filter(F.col("count") > 1), is_oversized
    )
    members = materialize(
        lookup_join(members, bucket_sizes, ["block"], ["id", "block"])
    )
    if not num_oversized:
        return members

    oversized = members.filter(is_oversized)
    prefixes = _rarest_trigrams(
        fingerprints.join(oversized, "id", "left_semi"), min_similarity
    )
    sub_blocks = (
        oversized.join(prefixes, "id")
        .withColumn("block", F.xxhash64("block", "trigram"))
        .drop("trigram")
    )
    return materialize(members.filter(~is_oversized).unionByName(sub_blocks))


def _rarest_trigrams(fingerprints: DataFrame, min_similarity: float) -> DataFrame:
    """Return each text's rarest trigrams, as a prefix long enough to overlap that of any similar text."""
    occurrences = fingerprints.select(
        "id", F.explode(_trigrams(F.col("text"))).alias("trigram")
    )
    frequencies = materialize(occurrences.groupBy("trigram").count())
    with_counts = lookup_join(occurrences, frequencies, ["trigram"], ["id", "trigram"])
    ranked = with_counts.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("count", "trigram"))).alias("ranked")
    )
    size = F.size("ranked")
    prefix_length = size - _ceil_with_tolerance(size * min_similarity) + 1
    return ranked.select(
        "id", F.explode(F.slice("ranked.trigram", 1, prefix_length)).alias("trigram")
    )


def _find_candidate_pairs(blocks: DataFrame, min_similarity: float) -> DataFrame:
    """Return the distinct id pairs that share a block and pass the bitmap and length filters."""
    sides = [
        blocks.select(
            "block",
            *[F.col(name).alias(f"{name}_{side}") for name in _FINGERPRINT_COLUMNS],
        )
        for side in "ab"
    ]
    pairs = grid_join(*sides, ["block"], ["id_a", "block"], ["id_b", "block"])
    size_a, size_b = F.col("size_a"), F.col("size_b")
    min_distance = F.greatest(
        F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b"))),
        F.abs(size_a - size_b),
    )
    min_overlap = _ceil_with_tolerance(
        (size_a + size_b) * (min_similarity / (1 + min_similarity))
    )
    is_candidate = min_distance <= size_a + size_b - 2 * min_overlap
    return (
        pairs.filter((F.col("id_a") < F.col("id_b")) & is_candidate)
        .select("id_a", "id_b")
        .distinct()
    )


def _ceil_with_tolerance(value: Column) -> Column:
    """Round `value` up to an integer, allowing for floating-point error."""
    return F.ceil(value - 1e-9).cast("int")
