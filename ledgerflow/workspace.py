"""Isolated workspaces for trial runs: jobs read a snapshot and write to new tables, leaving the snapshot unchanged."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerflow.scratch import new_folder_path
from ledgerflow.sinks import ParquetTable
from ledgerflow.sources.folders import WORKBOOK_PATTERN, FileFolder, restore_files
from ledgerflow.sources.snapshot import read_table, table_path
from ledgerflow.sources.topics import FolderTopic
from ledgerflow.streaming.runtime import StreamSettings


class Workspace:
    """A per-run directory on the cluster's shared storage for tables, topics and checkpoints.

    The directory is kept after the run because results are read lazily and auxiliary tables are useful to inspect.
    """

    def __init__(self, spark: SparkSession, data_dir: str, job_name: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.root = new_folder_path(spark, job_name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.path(name))

    def topic(self) -> FolderTopic:
        return FolderTopic(self.path("topic"))

    def stream_settings(self) -> StreamSettings:
        """Return settings for a stream that stops after draining its input, so its state needs no headroom."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return StreamSettings(
            self.path("checkpoint"), drain=True, state_partitions=num_cores
        )

    def source(self, name: str) -> ParquetTable:
        """Return the original snapshot table, for read-only use."""
        return ParquetTable(table_path(self.data_dir, name))

    def copy_of(self, name: str) -> ParquetTable:
        """Copy a snapshot table into the workspace and return the copy."""
        table = self.table(name)
        table.append(read_table(self.spark, self.data_dir, name))
        return table

    def landed_workbooks(self) -> FileFolder:
        """Restore the snapshot's archived statement files to a landing folder."""
        archive_df = read_table(self.spark, self.data_dir, "statement_files")
        return restore_files(archive_df, self.path("statements"), WORKBOOK_PATTERN)

    def landed_record_files(self) -> FileFolder:
        """Restore the snapshot's archived JSON exports to a landing folder."""
        return restore_files(
            read_table(self.spark, self.data_dir, "record_files"), self.path("exports")
        )
