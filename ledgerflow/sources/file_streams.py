"""Shared configuration for file-based streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.filesystem import resolve_stream_path

BATCH_BYTES_PER_CORE = 256 << 20

# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "4000000d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    whole_backlog: bool = False,
) -> DataFrame:
    """Stream the Parquet files that arrive at `path`, regardless of modification time.

    Each micro-batch is limited to `files_per_batch` files or, if unset, to a byte limit scaled to the cluster size,
    so a backlog is processed in checkpointed increments. `whole_backlog` disables the byte limit.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not whole_backlog:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return reader.parquet(resolve_stream_path(spark, path))
