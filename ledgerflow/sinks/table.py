"""Common table interface for all storage backends."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerflow.functions.dates import cast_in_utc

DELETED = "_deleted"


class Table(ABC):
    """Base class for tables that are created on first write. Appends and upserts never change the schema.

    Writes can be made idempotent in two ways: by `key`, or by a `load` name, which the table records
    atomically with the rows.
    """

    records_loads = True

    @abstractmethod
    def stored_schema(self, spark: SparkSession) -> StructType | None:
        """Return the table's current schema, or None if the table does not exist."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame: ...

    @abstractmethod
    def has_load(self, spark: SparkSession, load: str) -> bool:
        """Return whether a write with this load name has been committed."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`, which may itself be read from this table."""

    def exists(self, spark: SparkSession) -> bool:
        return self.stored_schema(spark) is not None

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table with the schema of `template_df`, or return an empty DataFrame if it does not exist."""
        spark = template_df.sparkSession
        return (
            align_to_target(self.read(spark), template_df.schema)
            if self.exists(spark)
            else template_df.limit(0)
        )

    def read_keys(self, template_df: DataFrame, wanted: Column) -> DataFrame:
        """Like `read_or_empty`, but filter by `wanted`, a predicate on the key columns that may be pushed down."""
        return self.read_or_empty(template_df).filter(wanted)

    def append(
        self, df: DataFrame, key: Sequence[str] = (), load: str | None = None
    ) -> int:
        """Append `df`, skipping rows whose `key` already exists, and return the number of rows inserted."""
        if key and self.exists(df.sparkSession):
            df = df.join(
                self.read(df.sparkSession).select(*key), list(key), "left_anti"
            )
        return self._append_once(df, key, load)

    def append_new(self, df: DataFrame, key: Sequence[str], load: str) -> int:
        """Like `append`, for rows that no other load can have written, such as a topic's next batch of messages.

        If the table tracks loads, the load name alone ensures idempotency, which avoids scanning existing keys.
        """
        return (
            self._append_once(df, key, load)
            if self.records_loads
            else self.append(df, key, load)
        )

    def upsert(
        self, changes: DataFrame, key: Sequence[str], load: str | None = None
    ) -> None:
        """Insert or replace one row per `key`. A row with `DELETED` set to true is a tombstone that deletes its key."""
        spark = changes.sparkSession
        if load and self.has_load(spark, load):
            return
        is_deleted = (
            F.col(DELETED).eqNullSafe(True)
            if DELETED in changes.columns
            else F.lit(False)
        )
        changes = changes.withColumn(DELETED, is_deleted)
        if (schema := self.stored_schema(spark)) is not None:
            changes = align_to_target(
                changes, StructType([*schema, changes.schema[DELETED]])
            )
        self._upsert(changes, key, load)

    def _append_once(self, df: DataFrame, key: Sequence[str], load: str | None) -> int:
        if load and self.has_load(df.sparkSession, load):
            return 0
        schema = self.stored_schema(df.sparkSession)
        return self._append(
            df if schema is None else align_to_target(df, schema), key, load
        )

    @abstractmethod
    def _append(self, df: DataFrame, key: Sequence[str], load: str | None) -> int: ...

    @abstractmethod
    def _upsert(
        self, changes: DataFrame, key: Sequence[str], load: str | None
    ) -> None: ...


def align_to_target(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select and cast columns to `target_schema`, matching names case-insensitively. Missing columns are null."""
    source_fields = {field.name.lower(): field for field in df.schema}

    def align_column(field: StructField) -> Column:
        if (source_field := source_fields.get(field.name.lower())) is None:
            return F.lit(None).cast(field.dataType)
        return cast_in_utc(
            F.col(f"`{source_field.name}`"), source_field.dataType, field.dataType
        )

    return df.select(
        *[align_column(field).alias(field.name) for field in target_schema]
    )
