"""Readers for the corpus tables, each stored as `<name>.parquet` in one directory.

- `documents`: `doc_id, text, source`
- `labels`: `doc_id, quality, toxic`, with 0/1 labels for a subset of the documents
- `embeddings`: `vec_id, embedding`
- `pages`: `page_id, url, html`
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.filesystem import get_folder_size, is_file, escape_glob_path

# A Parquet file smaller than a typical row group is read by a single task, regardless of the available cores.
_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{table_name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning a single small file across all cores because text processing is CPU-heavy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    path = f"{data_dir}/documents.parquet"
    is_small_file = (
        is_file(spark, path) and get_folder_size(spark, path) < _ROW_GROUP_BYTES
    )
    return (
        documents.repartition(spark.sparkContext.defaultParallelism)
        if is_small_file
        else documents
    )
