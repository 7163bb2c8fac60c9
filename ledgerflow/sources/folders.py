"""Read landing folders as one `path, content` row per file.

Spark's file sources hold the entire listing on the driver, and skip files that are empty or whose names start
with a dot or an underscore. A bank statement may be any of those, so this module lists and reads files on the
executors using Arrow's file systems: local or mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.filesystem import get_fs_and_path
from ledgerflow.scratch import materialize_with_metrics

WORKBOOK_PATTERN = "*.xlsx"
RECORD_FILE_PATTERN = "*.json"

_LISTING_SCHEMA = "path string, location string, size long"
_PARALLEL_LISTING_DEPTH = 2
_BYTES_PER_TASK = 32 << 20
_FILE_OPEN_COST_BYTES = 16 << 10

# Codes that follow the percent sign in an escaped name: a character's hex code, or two dashes for an empty name.
_ESCAPE_CODES = "00|25|2E|3A|--"


@dataclass(frozen=True)
class FileListing:
    """A materialized listing with each file's relative `path`, `location` in the `folder` and `size`."""

    folder: FileFolder
    files: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, folder: FileFolder, files: DataFrame) -> FileListing:
        files, (file_count, total_bytes) = materialize_with_metrics(
            files, F.count("*"), F.sum("size")
        )
        return cls(folder, files, file_count, total_bytes or 0)

    def parts(self, num_parts: int) -> Iterator[FileListing]:
        """Hash-partition the files by path into `num_parts` listings (at least one) of roughly equal size."""
        if num_parts <= 1:
            return iter([self])
        bucket = F.pmod(F.xxhash64("path"), F.lit(num_parts))
        return (
            FileListing.of(self.folder, self.files.filter(bucket == bucket_id))
            for bucket_id in range(num_parts)
        )

    def read(self, done: DataFrame | None = None) -> DataFrame:
        """Read the files as `path, content`, skipping those whose `path` and SHA-256 `file_digest` are in `done`."""

        def read_file(
            file_info: dict, handle: pa.NativeFile
        ) -> Iterator[pa.RecordBatch]:
            content = handle.read()
            if (
                not file_info.get("done")
                or hashlib.sha256(content).hexdigest() not in file_info["done"]
            ):
                yield pa.record_batch(
                    {"path": [file_info["path"]], "content": [content]}
                )

        files = self.files
        if done is not None:
            files = files.join(
                done.groupBy("path").agg(F.collect_set("file_digest").alias("done")),
                "path",
                "left",
            )
        return replace(self, files=files).map_files(
            read_file, "path string, content binary"
        )

    def map_files(
        self,
        func: Callable[[dict, pa.NativeFile], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func` to each file on the executors, passing its row from `files` and an open file handle."""
        spark = self.files.sparkSession
        if not self.count:
            return spark.createDataFrame([], schema).limit(0)
        uri = _arrow_uri(spark, self.folder.path)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrow_fs, _ = FileSystem.from_uri(uri)
            for file_info in (row for batch in batches for row in batch.to_pylist()):
                with arrow_fs.open_input_file(file_info["location"]) as handle:
                    yield from func(file_info, handle)

        num_partitions = (
            self.size + self.count * _FILE_OPEN_COST_BYTES
        ) // _BYTES_PER_TASK
        num_partitions = min(
            max(num_partitions, spark.sparkContext.defaultParallelism), self.count
        )
        return self.files.repartition(num_partitions, "path").mapInArrow(
            process_partition, schema
        )


@dataclass(frozen=True)
class FileFolder:
    """The files in a folder and its subfolders whose names match `pattern`, identified by relative path.

    Set `escaped_names` for a folder written by `restore_files`.
    """

    path: str
    pattern: str = "*"
    escaped_names: bool = False

    def read(
        self,
        spark: SparkSession,
        first_only: bool = False,
        done: DataFrame | None = None,
    ) -> DataFrame:
        """Read all matching files, or only the first by path; see `FileListing.read`. Raise if none match."""
        files = self.files(spark)
        listing = FileListing.of(
            self, files.orderBy("path").limit(1) if first_only else files
        )
        if not listing.count:
            raise FileNotFoundError(f"No file in {self.path} matches {self.pattern}")
        return listing.read(done)

    def read_if_any(
        self, spark: SparkSession, done: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the folder is missing or has no matching files."""
        return FileListing.of(self, self.files(spark)).read(done)

    def files(self, spark: SparkSession) -> DataFrame:
        """List the matching files as `path, location, size`. The top levels of subfolders are listed in parallel."""
        hadoop_fs, hadoop_path = get_fs_and_path(spark, self.path)
        entries = spark.range(1, numPartitions=1).selectExpr(
            "'' AS path", "'' AS location", "bigint(NULL) AS size"
        )
        if not hadoop_fs.isDirectory(hadoop_path):
            return entries.limit(0)
        uri = _arrow_uri(spark, self.path)
        pattern = self.pattern
        escaped_names = self.escaped_names

        def unescape_path(path: str) -> str:
            if not escaped_names:
                return path
            return re.sub(
                f"%({_ESCAPE_CODES})",
                lambda match: bytes.fromhex(match[1].strip("-")).decode(),
                path,
            )

        def expand_folders(
            batches: Iterator[pa.RecordBatch], recursive: bool
        ) -> Iterator[pa.RecordBatch]:
            """Replace each folder entry, identified by a null size, with its contents."""
            arrow_fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(batch["size"].is_valid())
                for folder in batch.filter(batch["size"].is_null())[
                    "location"
                ].to_pylist():
                    children = [
                        (
                            unescape_path(entry.path[len(root) :].lstrip("/")),
                            entry.path,
                            entry.size,
                        )
                        for entry in arrow_fs.get_file_info(
                            FileSelector(folder or root, True, recursive)
                        )
                        if (entry.is_file and fnmatchcase(entry.base_name, pattern))
                        or (entry.type == FileType.Directory and not recursive)
                    ]
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(children, pa.struct(batch.schema))
                    )

        for _ in range(_PARALLEL_LISTING_DEPTH):
            entries = entries.mapInArrow(
                lambda batches: expand_folders(batches, False), _LISTING_SCHEMA
            )
            entries = entries.repartition(
                spark.sparkContext.defaultParallelism, "location"
            )
        return entries.mapInArrow(
            lambda batches: expand_folders(batches, True), _LISTING_SCHEMA
        )


def restore_files(archive: DataFrame, folder: str, pattern: str = "*") -> FileFolder:
    """Write each `path, content` row to a file from the executors.

    Only characters that the file system would reject or that would allow path traversal out of `folder` are
    escaped, to keep names within the file system's length limit.
    """
    hadoop_fs, hadoop_path = get_fs_and_path(archive.sparkSession, folder)
    hadoop_fs.mkdirs(hadoop_path)
    uri = _arrow_uri(archive.sparkSession, folder)
    unsafe_chars = re.compile(
        rf"%(?={_ESCAPE_CODES})|\0|^\.(?=\.?\Z)"
        + ("|:" if uri.startswith("hdfs:") else "")
    )

    def escape_name(name: str) -> str:
        return unsafe_chars.sub(lambda match: f"%{ord(match[0]):02X}", name) or "%--"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target_path = "/".join([root, *map(escape_name, path.split("/"))])
                arrow_fs.create_dir(target_path.rpartition("/")[0])
                with arrow_fs.open_output_stream(
                    target_path, compression=None
                ) as handle:
                    handle.write(content.as_buffer())
            yield batch.select(["path"])

    written_paths = archive.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    written_paths.write.format("noop").mode("append").save()
    return FileFolder(folder, pattern, escaped_names=True)


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the Arrow URI of an existing folder, resolving Hadoop's default file system and mount tables."""
    hadoop_fs, hadoop_path = get_fs_and_path(spark, folder)
    return re.sub(
        "^s3[an]:", "s3:", hadoop_fs.resolvePath(hadoop_path).toUri().toASCIIString()
    )
