"""File utilities built on the Hadoop FileSystem API, so they support every URI scheme that Spark can read."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape characters that Spark and Hadoop interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Escape `path` and convert a single file to a glob, since file streams accept only folders or globs."""
    folder, separator, name = escape_glob_path(path).rpartition("/")
    return (
        f"{folder}{separator}{{{name}}}"
        if is_file(spark, path)
        else escape_glob_path(path)
    )


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of `folder`, or an empty list if it is not a directory."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Fetch all paths as a single string: one Py4J call per path would take longer than the listing itself.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return (
        sorted(
            f",{listing}".split(f",{paths[0].getParent().toString().rstrip('/')}/")[1:]
        )
        if listing
        else []
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file and any missing parent directories. The file must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(text.encode())
