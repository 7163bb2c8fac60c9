"""Table sink backed by a folder of Parquet files.

Each write is a regular Spark write to a new numbered subfolder and is committed once its `_SUCCESS` marker
exists. Nothing is overwritten, renamed or deleted, so a job can safely stop at any point, even on an
object store, and writes appear atomic to readers. Concurrent writers are not supported.

Commits are grouped into `shelf=` folders of a few hundred each. A write lists only the latest commit group, so
its cost stays constant however long a stream has been running.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.filesystem import (
    child_names,
    create_file,
    get_folder_size,
    is_file,
    escape_glob_path,
)
from ledgerflow.scratch import count_during_write
from ledgerflow.session import LISTING_PARALLELISM_SETTING, default_settings
from ledgerflow.sinks.table import DELETED, Table

WRITES_PER_SHELF = 200

_WRITE_NO = "_write_no"
_MAX_WRITE_NO = 10**10 - 1
_GUARD_FILE = "shelf=-/write=-/holds-superseded-rows.read-it-with-ledgerflow.parquet"


class _Commit(NamedTuple):
    """Commit metadata, encoded in the commit's folder name.

    A commit supersedes all commits between its parent, `follows`, and itself. A parent of -1 also supersedes
    the initial data.
    """

    number: int
    follows: int
    kind: str
    attempt: str

    @classmethod
    def named(cls, name: str) -> _Commit:
        number, follows, kind, attempt = name.removeprefix("write=").split(".")
        return cls(int(number), int(follows), kind, attempt)

    @property
    def name(self) -> str:
        return f"write={self.number:010d}.{self.follows}.{self.kind}.{self.attempt}"

    @property
    def folder(self) -> str:
        return f"{_commit_group_dir(self.number)}/{self.name}"


@dataclass(frozen=True)
class ParquetTable(Table):
    """A Parquet table. Any Parquet files in `path` before the first write are treated as its initial data.

    Any Parquet reader can read an append-only table. Once rows can be superseded, a deliberately invalid Parquet
    guard file makes direct reads fail, so they cannot double-count amounts.

    Upserts are merge-on-read: only the changes are stored. Once `fold_after` change commits are active, the newest
    commits are compacted, back to the oldest one no larger than all newer ones combined. Each row is therefore
    rewritten a logarithmic number of times.
    """

    path: str
    fold_after: int = field(default=32, repr=False)

    def stored_schema(self, spark: SparkSession) -> StructType | None:
        if latest_commit := next(self._in_force(spark), None):
            return self._scan(spark, [latest_commit]).drop(_WRITE_NO, DELETED).schema
        initial = self._initial_content(spark)
        return None if initial is None else initial.schema

    def exists(self, spark: SparkSession) -> bool:
        return any(self._in_force(spark)) or self._initial_content(spark) is not None

    def read(self, spark: SparkSession) -> DataFrame:
        df = self._content(spark, _MAX_WRITE_NO, F.lit(True))
        if df is None:
            raise FileNotFoundError(f"There is no table in {self.path}")
        return df

    def read_keys(
        self, template_df: DataFrame, wanted: Column, before_load: str | None = None
    ) -> DataFrame:
        """Read rows matching `wanted`, as of just before `before_load` if given, so replays see the same snapshot."""
        load_commit = (
            self._write_of(template_df.sparkSession, before_load)
            if before_load
            else None
        )
        df = self._content(
            template_df.sparkSession,
            load_commit.number - 1 if load_commit else _MAX_WRITE_NO,
            wanted,
        )
        return template_df.limit(0) if df is None else df

    def has_load(self, spark: SparkSession, load: str) -> bool:
        return self._write_of(spark, load) is not None

    def replace(self, df: DataFrame) -> None:
        if self.exists(df.sparkSession):
            self._guard(df.sparkSession)
        self._write(df, "rows", None, follows=-1)

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """List folders whose data new readers no longer need. Their `_SUCCESS` markers still record past loads."""
        active = list(self._in_force(spark))
        all_writes = {
            write
            for shelf in self._shelves(spark)
            for write in self._on_shelf(spark, shelf)
        }
        superseded = [
            write
            for write in all_writes.difference(active)
            if active and write.number < active[0].number
        ]
        return [f"{self.path}/{write.folder}" for write in sorted(superseded)]

    def _append(self, df: DataFrame, key: Sequence[str], load: str | None) -> int:
        return count_during_write(
            df, lambda observed_df: self._write(observed_df, "rows", load)
        )

    def _upsert(self, changes: DataFrame, key: Sequence[str], load: str | None) -> None:
        spark = changes.sparkSession
        self._guard(spark)
        self._write(changes.withMetadata(DELETED, {"key": list(key)}), "changes", load)
        writes = list(self._in_force(spark))
        if sum(write.kind == "changes" for write in writes) >= max(self.fold_after, 2):
            to_compact = self._due_to_fold(spark, writes)
            # Sort by key so that key lookups can skip unrelated row groups.
            compacted_df = self._merged(spark, to_compact, None, F.lit(True)).orderBy(
                *key
            )
            self._write(
                compacted_df.withMetadata(DELETED, {"key": list(key)}),
                "changes",
                None,
                to_compact[-1].follows,
            )

    def _due_to_fold(self, spark: SparkSession, writes: list[_Commit]) -> list[_Commit]:
        """Select commits to compact: the newest, back to the oldest one no larger than all newer ones combined."""
        sizes = [
            get_folder_size(spark, f"{self.path}/{write.folder}") for write in writes
        ]
        eligible_indices = [i for i, size in enumerate(sizes) if size <= sum(sizes[:i])]
        return writes[: max(eligible_indices, default=1) + 1]

    def _write(
        self, df: DataFrame, kind: str, load: str | None, follows: int | None = None
    ) -> None:
        spark = df.sparkSession
        latest_number = next((write.number for write in self._in_force(spark)), 0)
        write = _Commit(
            latest_number + 1,
            latest_number if follows is None else follows,
            kind,
            uuid.uuid4().hex[:8],
        )
        if load:
            create_file(spark, f"{self._attempts(load)}/{write.name}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{write.folder}")

    def _guard(self, spark: SparkSession) -> None:
        if not is_file(spark, f"{self.path}/{_GUARD_FILE}"):
            create_file(
                spark,
                f"{self.path}/{_GUARD_FILE}",
                "Read this table through ledgerflow.sinks.ParquetTable.\n",
            )

    def _attempts(self, load: str) -> str:
        """Return the folder that holds a marker file for each write attempt of `load`."""
        return f"{self.path}/_loads/" + re.sub(
            r"[^A-Za-z0-9-]", lambda match: f"_{ord(match[0]):x}_", load
        )

    def _write_of(self, spark: SparkSession, load: str) -> _Commit | None:
        attempts = map(_Commit.named, child_names(spark, self._attempts(load)))
        return next(
            (write for write in attempts if self._is_complete(spark, write)), None
        )

    def _is_complete(self, spark: SparkSession, write: _Commit) -> bool:
        return is_file(spark, f"{self.path}/{write.folder}/_SUCCESS")

    def _shelves(self, spark: SparkSession) -> list[str]:
        return [
            name
            for name in child_names(spark, self.path)
            if re.fullmatch(r"shelf=\d+", name)
        ]

    def _on_shelf(self, spark: SparkSession, shelf: str) -> list[_Commit]:
        return [
            _Commit.named(name)
            for name in child_names(spark, f"{self.path}/{shelf}")
            if name.startswith("write=")
        ]

    def _in_force(
        self, spark: SparkSession, until: int = _MAX_WRITE_NO
    ) -> Iterator[_Commit]:
        """Yield the active (completed and not superseded) commits as of commit number `until`, newest first.

        A number is reused until a write succeeds, so only the latest and repeated numbers need a `_SUCCESS` check.
        """
        is_latest = True
        for shelf in reversed(self._shelves(spark)):
            writes = (
                self._on_shelf(spark, shelf)
                if until > 0 and shelf <= _commit_group_dir(until)
                else []
            )
            for number, attempt_group in groupby(
                reversed(writes), lambda write: write.number
            ):
                attempts = list(attempt_group) if number <= until else []
                if is_latest or len(attempts) > 1:
                    attempts = [
                        write for write in attempts if self._is_complete(spark, write)
                    ]
                if attempts:
                    yield attempts[0]
                    until, is_latest = attempts[0].follows, False

    def _initial_content(self, spark: SparkSession) -> DataFrame | None:
        if is_file(spark, self.path):
            return spark.read.parquet(escape_glob_path(self.path))
        names = [
            name
            for name in child_names(spark, self.path)
            if not name.startswith(("shelf=", "_", "."))
        ]
        paths = [escape_glob_path(f"{self.path}/{name}") for name in names]
        return (
            spark.read.option("basePath", self.path).parquet(*paths) if paths else None
        )

    def _content(
        self, spark: SparkSession, until: int, wanted: Column
    ) -> DataFrame | None:
        writes = list(self._in_force(spark, until))
        initial = (
            None if writes and writes[-1].follows < 0 else self._initial_content(spark)
        )
        if not writes and initial is None:
            return None
        df = self._merged(spark, writes, initial, wanted)
        return (
            df.filter(~F.col(DELETED).eqNullSafe(True)).drop(DELETED)
            if DELETED in df.columns
            else df
        )

    def _merged(
        self,
        spark: SparkSession,
        writes: list[_Commit],
        initial: DataFrame | None,
        wanted: Column,
    ) -> DataFrame:
        """Return the rows and tombstones that are not superseded by a later change to the same key."""
        dfs = [] if initial is None else [initial.withColumn(_WRITE_NO, F.lit(0))]
        writes_by_kind = {
            kind: [write for write in writes if write.kind == kind]
            for kind in ("rows", "changes")
        }
        dfs += [
            self._scan(spark, kind_writes)
            for kind_writes in writes_by_kind.values()
            if kind_writes
        ]
        df = dfs[0].filter(wanted)
        for other_df in dfs[1:]:
            df = df.unionByName(other_df.filter(wanted), allowMissingColumns=True)
        if writes_by_kind["changes"] and (len(writes) > 1 or initial is not None):
            key = dfs[-1].schema[DELETED].metadata["key"]
            changed_keys_df = (
                dfs[-1]
                .filter(wanted)
                .select(*[F.col(c).alias(f"_later_{c}") for c in (*key, _WRITE_NO)])
            )
            key_matches = [F.col(c).eqNullSafe(F.col(f"_later_{c}")) for c in key]
            df = df.join(
                changed_keys_df,
                [*key_matches, F.col(f"_later_{_WRITE_NO}") > F.col(_WRITE_NO)],
                "left_anti",
            )
        return df.drop(_WRITE_NO)

    def _scan(self, spark: SparkSession, writes: list[_Commit]) -> DataFrame:
        """Read commits of one kind, tagging rows with their commit number. Whole commit groups use a single glob."""
        folders = []
        for shelf, group_writes in groupby(
            writes, lambda write: _commit_group_dir(write.number)
        ):
            paths = [write.folder for write in group_writes]
            use_glob = shelf != _commit_group_dir(writes[0].number) and len(
                paths
            ) == len(self._on_shelf(spark, shelf))
            folders += [f"{shelf}/write=*"] if use_glob else paths
        with default_settings(
            spark, {LISTING_PARALLELISM_SETTING: spark.sparkContext.defaultParallelism}
        ):
            df = spark.read.parquet(
                *[f"{escape_glob_path(self.path)}/{folder}" for folder in folders]
            )
        path_suffix = F.substring_index(F.col("_metadata.file_path"), "/write=", -1)
        return df.withColumn(_WRITE_NO, F.substring(path_suffix, 1, 10).cast("long"))


def _commit_group_dir(number: int) -> str:
    return f"shelf={number // WRITES_PER_SHELF:08d}"
