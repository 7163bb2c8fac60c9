"""Join a corpus to a narrow lookup table while avoiding a shuffle of unmatched documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.frames import null_safe_join
from ledgerflow.operators.skew import lookup_join
from ledgerflow.scratch import materialize_with_count

BROADCAST_ROWS_SETTING = "ledgerflow.llm.maxBroadcastRows"
FILTER_WORDS_SETTING = "ledgerflow.llm.maxFilterWords"

_KEYS_PER_FILTER_WORD = 4
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BoundedLookup:
    """A materialized lookup table with fixed-width columns, so its row count bounds its size."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame) -> BoundedLookup:
        return cls(*materialize_with_count(df))

    def applied_to(
        self,
        corpus: DataFrame,
        join_keys: Sequence[str],
        salt_cols: Sequence[str],
        how: str,
        measured_on: DataFrame | None = None,
    ) -> DataFrame:
        """Join `corpus` to this table, with the same result as `lookup_join`.

        By default, tables of up to 200,000 rows are broadcast. Larger tables use a salted join on only the `corpus`
        rows that pass a Bloom filter of the join keys.
        """
        if self.count <= int(
            corpus.sparkSession.conf.get(BROADCAST_ROWS_SETTING, "200000")
        ):
            return null_safe_join(corpus, F.broadcast(self.rows), join_keys, how)
        candidates, unmatched = self.sift(corpus, join_keys)
        joined = lookup_join(
            candidates, self.rows, join_keys, salt_cols, how, measured_on
        )
        if how in ("inner", "left_semi"):
            return joined
        null_columns = [
            F.lit(None).cast(field.dataType)
            for field in joined.schema[len(corpus.columns) :]
        ]
        return joined.union(unmatched.select("*", *null_columns))

    def sift(
        self, corpus: DataFrame, join_keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `corpus` into possible matches and definite non-matches with a Bloom filter, without shuffling it.

        Each key sets four bits in one 64-bit word, and by default at most a million words are broadcast. The false
        positive rate is under 1% for up to four million keys and rises beyond that. There are no false negatives.
        """
        max_words = int(corpus.sparkSession.conf.get(FILTER_WORDS_SETTING, "1000000"))
        key_hash = F.xxhash64(*join_keys)
        word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % min(
            self.count // _KEYS_PER_FILTER_WORD + 1, max_words
        )
        bit_positions = [
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        ]
        mask = reduce(
            Column.bitwiseOR,
            [
                F.call_function("shiftleft", F.lit(1).cast("long"), pos)
                for pos in bit_positions
            ],
        )

        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        joined = corpus.join(
            F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
        )
        might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
            ~might_match
        ).drop(*bloom_filter.columns)
