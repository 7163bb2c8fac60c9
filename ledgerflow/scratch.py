"""Helpers for materializing intermediate results so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.filesystem import get_fs_and_path, escape_glob_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet splits only at row group boundaries, so small row groups let one task's large output be read in parallel.
_SCRATCH_ROW_GROUP_BYTES = 4 << 20

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/ledgerflow/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint to truncate lineage in iterative jobs."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and return a DataFrame that reads it back.

    Unlike a checkpoint, the copy has size statistics for join planning, supports column pruning and lets
    readers split a single task's large output. It is deleted when the process or enclosing `scratch_scope`
    exits. The `partition_by` columns come last in the result, and filters on them use partition pruning.
    """
    folder = _create_scoped_folder(rows.sparkSession)
    _write_scratch(rows, folder, partition_by)
    return _read_scratch(rows, folder)


def count_during_write(
    rows: DataFrame,
    write: Callable[[DataFrame], object],
    condition: Column | None = None,
) -> int:
    """Count `rows`, or only those matching `condition`, during the single Spark action that `write` runs."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    write(rows.observe(observation, count_expr.alias("rows")))
    return observation.get["rows"]


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize `rows` and compute `aggregates` in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *[expr.alias(str(i)) for i, expr in enumerate(aggregates)]
        )
    )
    return df, [observation.get[str(i)] for i in range(len(aggregates))]


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them, or only those matching `condition`, in the same pass."""
    df, (count,) = materialize_with_metrics(
        rows, F.count("*") if condition is None else F.count_if(condition)
    )
    return df, count


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized in the block on exit. Long-running jobs need this to avoid leaking storage."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


@contextmanager
def scratch_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the block exits."""
    folder, cleanup = _create_scratch_folder(rows.sparkSession)
    try:
        _write_scratch(rows, folder)
        yield _read_scratch(rows, folder)
    finally:
        cleanup()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_scratch_folder(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    """Return a unique scratch path and a cleanup callback that deletes only that path."""
    folder = new_folder_path(spark, "scratch")
    fs, hadoop_path = get_fs_and_path(spark, folder)

    def cleanup() -> None:
        # Cleanup is best effort: a leftover folder must not fail an otherwise successful job.
        with suppress(Py4JError, OSError):
            fs.delete(hadoop_path, True)

    return folder, cleanup


def _create_scoped_folder(spark: SparkSession) -> str:
    folder, cleanup = _create_scratch_folder(spark)
    if scope := _scope.get():
        scope.callback(cleanup)
    else:
        atexit.register(cleanup)
    return folder


def _write_scratch(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    rows.write.option("parquet.block.size", _SCRATCH_ROW_GROUP_BYTES).partitionBy(
        *partition_by
    ).parquet(folder)


def _read_scratch(rows: DataFrame, folder: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(folder))
