"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "naïve café 東京 🙂",
    "a" * 200_000,
    "one line\n" * 30_000,
]

# Column names that operators use for output and intermediate results, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"score size row key count digest document copies taken label draw entry partition host shard n_chars".split(),
    "level",
    "_block",
    "_lane",
    "a.b",
    "c d",
]

_SYLLABLES = "ba ke li mo nu ra se ti vo zu".split()


def prose(generator: random.Random, words: int) -> str:
    """Generate sentences of random pseudo-words, three sentences per line."""
    parts = []
    for i in range(words):
        word = "".join(generator.choices(_SYLLABLES, k=generator.randint(1, 3)))
        separator = ".\n" if i % 24 == 23 else ". " if i % 8 == 7 else " "
        parts.append((word.capitalize() if i % 8 == 0 else word) + separator)
    return "".join(parts).strip()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    struct_array = pa.array(
        [tuple(row) for row in rows], pa.struct(to_arrow_schema(spark_schema))
    )
    return spark.createDataFrame(
        pa.Table.from_struct_array(struct_array), spark_schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )
