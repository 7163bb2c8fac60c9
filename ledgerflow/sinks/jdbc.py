"""Table sink for relational databases. Executors read and write rows over JDBC.

Keyed appends without a load name write directly to the target table. All other writes fill a staging table,
then apply its rows and record the load name in one transaction. Timestamps without a time zone are stored in UTC.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerflow.functions.dates import cast_in_utc
from ledgerflow.scratch import scratch_copy
from ledgerflow.sinks.table import DELETED, Table, align_to_target

log = logging.getLogger(__name__)

_ROW_NO = "_row_no"

# Types that support range-partitioned reads, and the high-cardinality sink columns to prefer for them.
_RANGE_TYPES = ("string", "int", "bigint", "date", "timestamp_ntz")
_PREFERRED_PARTITION_COLUMNS = ("topic_offset", "transaction_date", "event_timestamp")

# Spark type -> SQL column type. Strings and unlisted types are stored as text.
SQL_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific column types and DDL generation."""

    text: str
    key_text: str
    max_precision: int
    compares_text: bool = True

    def column_type(self, data_type: DataType, is_key: bool) -> str:
        if isinstance(data_type, DecimalType):
            return f"NUMERIC({min(data_type.precision, self.max_precision)}, {data_type.scale})"
        return SQL_TYPES.get(
            data_type.simpleString(), self.key_text if is_key else self.text
        )

    def comparable(self, column: str) -> str:
        return (
            _quote_identifier(column)
            if self.compares_text
            else f"CAST({_quote_identifier(column)} AS {self.key_text})"
        )

    def create_table(
        self, name: str, schema: StructType, key: Sequence[str] = ()
    ) -> str:
        """Build a CREATE TABLE statement, since Spark's JDBC writer cannot declare a primary key."""
        definitions = [
            f"{_quote_identifier(c.name)} {self.column_type(c.dataType, c.name in key)}"
            for c in schema
        ]
        if key:
            definitions.append(f"PRIMARY KEY ({_join_identifiers(key)})")
        return f"CREATE TABLE {name} ({', '.join(definitions)})"


POSTGRESQL = Dialect(text="TEXT", key_text="TEXT", max_precision=38)
# Spark can write null strings to Derby only as CLOBs, which Derby can neither index nor compare.
DERBY = Dialect(
    text="CLOB", key_text="VARCHAR(1000)", max_precision=31, compares_text=False
)


@dataclass(frozen=True)
class JdbcTable(Table):
    """A JDBC table. `options` are Spark's JDBC options, such as `user`, `password` and `batchsize`.

    `connections` caps the number of concurrent read or write tasks. Reads are range-partitioned on `uuid_column`.
    If it is absent, another column is used, with at least `rows_per_task` rows per partition. Key columns form
    the primary key, so they cannot be null.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    uuid_column: str = "transaction_id"
    connections: int = 16
    rows_per_task: int = 100_000

    @property
    def dialect(self) -> Dialect:
        return DERBY if self.url.startswith("jdbc:derby:") else POSTGRESQL

    def stored_schema(self, spark: SparkSession) -> StructType | None:
        return (
            self._scan(spark, self.name).schema
            if self._has_table(spark, self.name)
            else None
        )

    def read(self, spark: SparkSession) -> DataFrame:
        df = self._scan(spark, self.name)
        if "partitionColumn" not in self.options:
            df = self._scan(spark, self.name, self._shares(spark, df.schema))
        ntz_columns = [
            column.name for column in df.schema if column.dataType == TimestampNTZType()
        ]
        return df.withColumns(
            {
                name: cast_in_utc(F.col(name), TimestampNTZType(), TimestampType())
                for name in ntz_columns
            }
        )

    def has_load(self, spark: SparkSession, load: str) -> bool:
        query = f"SELECT 1 FROM {self._loads} WHERE load_name = {_quote_literal(load)}"
        return self._has_table(spark, self._loads) and self._finds_row(spark, query)

    def replace(self, df: DataFrame) -> None:
        self._create_if_absent(df, ())
        self._move_in(
            df,
            (),
            None,
            lambda staging_table: [
                f"DELETE FROM {self.name}",
                self._copy(staging_table, df),
            ],
        )

    def _append(self, df: DataFrame, key: Sequence[str], load: str | None) -> int:
        self._create_if_absent(df, key)
        if key and not load:
            return self._insert(df, self.name, key)
        return self._move_in(
            df, key, load, lambda staging_table: [self._copy(staging_table, df)]
        )

    def _upsert(self, changes: DataFrame, key: Sequence[str], load: str | None) -> None:
        df = changes.drop(DELETED)
        self._create_if_absent(df, key)
        key_match = " AND ".join(
            f"w.{_quote_identifier(name)} = {self.name}.{_quote_identifier(name)}"
            for name in key
        )

        def build_statements(staging_table: str) -> list[str]:
            return [
                f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging_table} w WHERE {key_match})",
                f"{self._copy(staging_table, df)} WHERE NOT {_quote_identifier(DELETED)}",
            ]

        self._move_in(changes, key, load, build_statements)

    @property
    def _loads(self) -> str:
        return f"{self.name}_loads"

    def _properties(self) -> dict[str, str]:
        defaults = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        return {
            **defaults,
            "pushDownPredicate": str(self.dialect.compares_text),
            **self.options,
        }

    def _scan(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def _shares(self, spark: SparkSession, schema: StructType) -> list[str] | None:
        """Build predicates for evenly sized read partitions. Without a UUID column, query the database for bounds."""
        if self.uuid_column in schema.names:
            prefixes = [
                f"{i * 0x10000 // self.connections:04x}"
                for i in range(1, self.connections)
            ]
            bounds_sql = [
                f"'{prefix}0000-0000-0000-0000-000000000000'" for prefix in prefixes
            ]
            return _build_range_predicates(
                self.dialect.comparable(self.uuid_column), bounds_sql
            )
        candidates = [
            column
            for column in schema
            if column.dataType.simpleString() in _RANGE_TYPES
        ]
        [row_count] = map(int, self._texts(spark, f"SELECT COUNT(*) FROM {self.name}"))
        if (
            not candidates
            or (num_tasks := min(row_count // self.rows_per_task, self.connections)) < 2
        ):
            return None
        column = next(
            (
                column
                for column in candidates
                if column.name in _PREFERRED_PARTITION_COLUMNS
            ),
            candidates[0],
        )
        expr = (
            self.dialect.comparable(column.name)
            if column.dataType == StringType()
            else _quote_identifier(column.name)
        )
        values_sql = (
            f"SELECT {expr} AS v FROM {self.name} WHERE {expr} IS NOT NULL ORDER BY 1"
        )
        ranked_sql = f"SELECT v, ROW_NUMBER() OVER () AS n FROM ({values_sql}) s"
        bounds_sql = f"SELECT DISTINCT v FROM ({ranked_sql}) r WHERE MOD(n, {row_count // num_tasks + 1}) = 0 ORDER BY 1"
        sql_type = self.dialect.column_type(column.dataType, is_key=True)
        return _build_range_predicates(
            expr,
            [
                f"CAST({_quote_literal(bound)} AS {sql_type})"
                for bound in self._texts(spark, bounds_sql)
            ],
        )

    def _create_if_absent(self, df: DataFrame, key: Sequence[str]) -> None:
        if not self._has_table(df.sparkSession, self.name):
            self._execute(
                df.sparkSession, [self.dialect.create_table(self.name, df.schema, key)]
            )

    def _insert(self, df: DataFrame, table: str, key: Sequence[str]) -> int:
        """Insert `df`, materializing it first at full parallelism because it may read from the target table."""
        target_df = self._scan(df.sparkSession, table)
        with scratch_copy(align_to_target(df, target_df.schema)) as source_df:
            try:
                self._send(source_df, table)
            except Py4JJavaError:
                if source_df.select(*key).distinct().count() < source_df.count():
                    raise
                # If an executor is lost just after committing, the retried task hits primary key violations.
                log.warning(
                    "A write to %s failed; sending the rows that it still lacks", table
                )
                with scratch_copy(
                    source_df.join(target_df, list(key), "left_anti")
                ) as missing_df:
                    self._send(missing_df, table)
            return source_df.count()

    def _send(self, df: DataFrame, table: str) -> None:
        df.coalesce(self.connections).write.jdbc(
            self.url, table, "append", self._properties()
        )

    def _copy(self, staging_table: str, df: DataFrame) -> str:
        columns = _join_identifiers(df.columns)
        return (
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
        )

    def _move_in(
        self,
        df: DataFrame,
        key: Sequence[str],
        load: str | None,
        build_statements: Callable[[str], list[str]],
    ) -> int:
        spark = df.sparkSession
        staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
        statements = build_statements(staging_table)
        if load:
            if not self._has_table(spark, self._loads):
                self._execute(
                    spark,
                    [
                        f"CREATE TABLE {self._loads} (load_name VARCHAR(1000) PRIMARY KEY)"
                    ],
                )
            statements.append(
                f"INSERT INTO {self._loads} VALUES ({_quote_literal(load)})"
            )
        if not key:
            # Add a surrogate key to the staging table so a task retried after committing cannot insert duplicates.
            df = df.withColumn(_ROW_NO, F.monotonically_increasing_id())
            key = [_ROW_NO]
        self._execute(spark, [self.dialect.create_table(staging_table, df.schema, key)])
        try:
            row_count = self._insert(df, staging_table, key)
            self._execute(spark, statements)
        finally:
            self._execute(spark, [f"DROP TABLE {staging_table}"])
        return row_count

    def _has_table(self, spark: SparkSession, name: str) -> bool:
        try:
            self._finds_row(spark, f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError as error:
            # SQLSTATE codes for a missing table: PostgreSQL, Derby (two codes) and ODBC.
            if error.java_exception.getSQLState() in (
                "42P01",
                "42X05",
                "42Y07",
                "42S02",
            ):
                return False
            raise
        return True

    def _finds_row(self, spark: SparkSession, query: str) -> bool:
        with self._transaction(spark) as statement:
            return statement.executeQuery(query).next()

    def _texts(self, spark: SparkSession, query: str) -> list[str]:
        with self._transaction(spark) as statement:
            result_set = statement.executeQuery(query)
            return [result_set.getString(1) for _ in iter(result_set.next, False)]

    def _execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        with self._transaction(spark) as statement:
            for sql in statements:
                statement.executeUpdate(sql)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        jvm = spark._jvm
        if driver_class := self.options.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _build_range_predicates(name: str, bounds: Sequence[str]) -> list[str]:
    """Build range predicates from ascending `bounds`. Every value, including null, matches exactly one."""
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{name} >= {lower} AND {name} < {upper}"
        for lower, upper in zip(bounds, bounds[1:])
    ]
    return [
        f"{name} IS NULL OR {name} < {bounds[0]}",
        *inner_predicates,
        f"{name} >= {bounds[-1]}",
    ]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _join_identifiers(names: Sequence[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
