"""Readers for a snapshot: a folder that stores each of the bank's tables as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.filesystem import escape_glob_path
from ledgerflow.sources.file_streams import read_parquet_stream
from ledgerflow.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "statement_files": schemas.BINARY_FILES,
    "statement_rows": schemas.STATEMENT_ROWS,
    "staging_transactions": schemas.LEDGER,
    "warehouse_transactions": schemas.LEDGER,
    "transaction_labels": schemas.LABELS,
    "record_files": schemas.TEXT_FILES,
    "transaction_messages": schemas.MESSAGES,
    "statement_messages": schemas.MESSAGES,
    "event_messages": schemas.MESSAGES,
    "streamed_transactions": schemas.TRANSACTION_SINK,
    "keyed_ledger": schemas.KEYED_LEDGER,
    "amount_updates": schemas.AMOUNT_UPDATES,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema from `TABLE_SCHEMAS`, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        escape_glob_path(table_path(data_dir, table_name))
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table as a file stream."""
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def read_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_transactions")


def read_archived_files(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table of files. Parsing them is CPU-intensive, so repartition if needed to use all cores."""
    files = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        files.repartition(num_cores, "path")
        if files.rdd.getNumPartitions() < num_cores
        else files
    )


def read_archived_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived statement files that a landing folder scan would match."""
    return read_archived_files(spark, data_dir, "statement_files").filter(
        F.col("path").endswith(".xlsx")
    )


def get_archived_topic(data_dir: str, table_name: str) -> FolderTopic:
    """Return a message table as a topic for batch or streaming reads."""
    return FolderTopic(table_path(data_dir, table_name))
