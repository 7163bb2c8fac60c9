"""Table sink for a Spark catalog, such as the session catalog or the Cassandra connector's catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.scratch import count_during_write
from ledgerflow.sinks.table import DELETED, Table

CASSANDRA = "cassandra"


@dataclass(frozen=True)
class CatalogTable(Table):
    """A Spark catalog table. `name` is `[catalog.][namespace.]table`; `provider` is the format to create it in.

    Catalog tables cannot track completed loads, so only keyed writes are idempotent.
    """

    name: str
    provider: str = "parquet"

    records_loads = False

    def stored_schema(self, spark: SparkSession) -> StructType | None:
        return self.read(spark).schema if spark.catalog.tableExists(self.name) else None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def has_load(self, spark: SparkSession, load: str) -> bool:
        return False

    def replace(self, df: DataFrame) -> None:
        raise NotImplementedError(
            f"{self.name} cannot be replaced in one step; use a Parquet or JDBC table."
        )

    def _append(self, df: DataFrame, key: Sequence[str], load: str | None) -> int:
        return count_during_write(
            df, lambda observed_df: self._insert(observed_df, key)
        )

    def _insert(self, df: DataFrame, key: Sequence[str]) -> None:
        if self.exists(df.sparkSession):
            df.write.insertInto(self.name)
            return
        writer = df.writeTo(self.name).using(self.provider)
        if key and self.provider == CASSANDRA:
            # The Cassandra connector uses the partition columns as the primary key.
            writer = writer.partitionedBy(*map(F.col, key))
        writer.create()

    def _upsert(self, changes: DataFrame, key: Sequence[str], load: str | None) -> None:
        """Upsert into Cassandra, where inserts overwrite by primary key. Deletes are not supported."""
        if self.provider != CASSANDRA or not changes.filter(DELETED).isEmpty():
            raise NotImplementedError(
                f"{self.name} cannot take these changes; use a Parquet or JDBC table."
            )
        self._insert(changes.drop(DELETED), key)
