"""Contract tests for all table implementations. The JDBC tests use Derby embedded in the Spark process."""

import shutil
import uuid
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow import schemas
from ledgerflow.sinks import DELETED, CatalogTable, JdbcTable, ParquetTable, jdbc
from tests.support import assert_same_rows

WRITE_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def rows(spark):
    def build_df(*values):
        return spark.createDataFrame(values, "id string, amount double").coalesce(2)

    return build_df


def inject_failure(df):
    return df.withColumn(
        "amount",
        F.when(F.col("id") == "b", F.raise_error("planned")).otherwise(F.col("amount")),
    )


def test_first_append_creates_table(spark, new_table, rows):
    table = new_table()
    assert not table.exists(spark)
    assert table.read_or_empty(rows(("a", 1.0))).count() == 0
    assert [table.append(rows(("a", 1.0), (None, None))) for _ in range(2)] == [2, 2]
    assert_same_rows(table.read(spark), [("a", 1.0), (None, None)] * 2)


def test_append_skips_existing_keys(spark, new_table, rows):
    table = new_table()
    assert table.append(rows(("a", 1.0)), ["id"]) == 1
    assert table.append(rows(("a", 9.0), ("A", 2.0)), ["id"]) == 1
    assert table.append(rows(("a", 9.0)), ["id"]) == 0
    assert_same_rows(table.read(spark), [("a", 1.0), ("A", 2.0)])


def test_append_is_idempotent_per_load_id(spark, new_table, rows):
    table = new_table()
    assert [
        table.append(rows(("a", 1.0)), load=load_id)
        for load_id in ("day 1/'a'", "day 1/'a'", "day 2")
    ] == [1, 0, 1]
    table.replace(table.read(spark).distinct())
    assert table.append(rows(("a", 1.0)), load="day 2") == 0
    assert_same_rows(table.read(spark), [("a", 1.0)])


def test_append_preserves_table_schema(spark, new_table, rows):
    table = new_table()
    table.append(rows(("a", 1.0)))
    table.append(
        spark.createDataFrame(
            [(2, "extra", "b")], "amount int, cheque string, id string"
        )
    )
    table.append(spark.createDataFrame([("c",)], "id string"))
    assert table.read(spark).dtypes == [("id", "string"), ("amount", "double")]
    assert_same_rows(table.read(spark), [("a", 1.0), ("b", 2.0), ("c", None)])


def test_upsert_updates_inserts_and_deletes(spark, new_table, rows):
    table = new_table()
    table.append(rows(("a", 1.0), ("b", 2.0), ("c", 3.0)), ["id"])
    table.upsert(rows(("a", None), ("d", 4.0)), ["id"], load="first")
    table.upsert(
        rows(("b", 0.0), ("d", 5.0)).withColumn(DELETED, F.col("id") == "b"), ["id"]
    )
    table.upsert(rows(("a", None), ("d", 4.0)), ["id"], load="first")
    assert_same_rows(table.read(spark), [("a", None), ("c", 3.0), ("d", 5.0)])


@pytest.mark.parametrize("write", ["append", "upsert", "replace"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, new_table, rows, write
):
    table = new_table()
    table.append(rows(("z", 1.0)), ["id"])
    write_kwargs = {} if write == "replace" else {"key": ["id"], "load": "retried"}
    with pytest.raises(WRITE_ERRORS, match="planned"):
        getattr(table, write)(
            inject_failure(rows(("a", 2.0), ("b", 3.0))), **write_kwargs
        )
    assert_same_rows(table.read(spark), [("z", 1.0)])
    getattr(table, write)(rows(("a", 2.0), ("b", 3.0)), **write_kwargs)
    assert table.read(spark).count() == (2 if write == "replace" else 3)


def test_read_ignores_writes_without_success_marker(spark, tmp_path, rows):
    table = ParquetTable(str(tmp_path))
    table.append(rows(("a", 1.0)))
    [committed_dir] = tmp_path.glob("*/write=*")
    uncommitted_dir = committed_dir.with_name(
        committed_dir.name.replace("0000000001.0", "0000000002.1")
    )
    shutil.copytree(
        committed_dir, uncommitted_dir, ignore=shutil.ignore_patterns("*_SUCCESS*")
    )
    assert_same_rows(table.read(spark), [("a", 1.0)])


def test_existing_parquet_data_becomes_initial_table_content(spark, tmp_path, rows):
    rows(("a", 1.0), ("b", 2.0)).write.partitionBy("id").parquet(str(tmp_path / "t"))
    table = ParquetTable(str(tmp_path / "t"))
    assert table.append(rows(("a", 5.0), ("c", 3.0)), ["id"]) == 1
    table.upsert(rows(("b", 4.0)), ["id"])
    assert_same_rows(
        table.read(spark).select("id", "amount"), [("a", 1.0), ("b", 4.0), ("c", 3.0)]
    )


def test_upserts_are_compacted_without_deleting_files(spark, tmp_path, rows):
    table = ParquetTable(str(tmp_path), fold_after=2)
    for i in range(5):
        table.upsert(rows((None, float(i)), (str(i), 0.0)), ["id"], load=str(i))
    assert_same_rows(
        table.read(spark), [(None, 4.0), *[(str(i), 0.0) for i in range(5)]]
    )
    assert_same_rows(
        table.read_keys(rows(), F.lit(True), before_load="1"), [(None, 0.0), ("0", 0.0)]
    )
    superseded = table.superseded_folders(spark)
    assert len(superseded) == 8 and all(Path(folder).is_dir() for folder in superseded)


def test_warehouse_ddl_declares_column_types_and_primary_key(spark):
    schema = StructType.fromDDL(
        f"{schemas.LEDGER}, n int, m bigint, f float, b boolean, tags array<string>"
    )
    assert jdbc.POSTGRESQL.create_table("ledger", schema, ["transaction_id"]) == (
        'CREATE TABLE ledger ("transaction_id" TEXT, "account_number" TEXT, "transaction_date" TIMESTAMP, '
        '"transaction_details" TEXT, "cheque_number" TEXT, "withdrawal_amount" DOUBLE PRECISION, '
        '"deposit_amount" DOUBLE PRECISION, "balance_amount" DOUBLE PRECISION, "n" INTEGER, "m" BIGINT, '
        '"f" REAL, "b" BOOLEAN, "tags" TEXT, PRIMARY KEY ("transaction_id"))'
    )


def test_primary_key_violation_fails_job(database, rows):
    with pytest.raises(WRITE_ERRORS, match="duplicate key"):
        JdbcTable(database, "keyed").append(rows(("a", 1.0), ("a", 2.0)), ["id"])


@pytest.mark.parametrize("key", [["id"], []])
def test_task_retry_after_commit_is_idempotent(spark, database, rows, key):
    failed_attempt_filters = ["id = 'a'"]

    class RetriedTaskTable(JdbcTable):
        def _send(self, df, table):
            if failed_attempt_filters:
                super()._send(df.filter(failed_attempt_filters.pop()), table)
            super()._send(df, table)

    table = RetriedTaskTable(database, f"retried_{len(key)}")
    assert table.append(rows(("a", 1.0), ("b", 2.0), ("c", 3.0)), key) == 3
    assert_same_rows(table.read(spark), [("a", 1.0), ("b", 2.0), ("c", 3.0)])


def test_unknown_types_are_stored_as_text(spark, database):
    table = JdbcTable(database, "tagged")
    table.append(spark.sql("SELECT array(1, 2) AS tags"))
    assert_same_rows(table.read(spark), [("[1, 2]",)])


def test_jdbc_read_is_evenly_partitioned(spark, database):
    ids = [(str(uuid.uuid5(uuid.NAMESPACE_OID, str(n))),) for n in range(200)] + [
        (None,),
        ("",),
        ("zz",),
    ]
    table = JdbcTable(database, "shared_read", connections=5)
    table.append(spark.createDataFrame(ids, "transaction_id string"))
    assert_same_rows(table.read(spark), ids)
    partition_sizes = (
        table.read(spark)
        .groupBy(F.spark_partition_id())
        .count()
        .toArrow()["count"]
        .to_pylist()
    )
    assert len(partition_sizes) == 5 and max(partition_sizes) < 70


def test_jdbc_table_str_hides_credentials():
    # The password is made up for the test.
    assert "made-up" not in str(
        JdbcTable(
            "jdbc:postgresql://db/bank?password=made-up", "t", {"password": "made-up"}
        )
    )


def test_catalog_table_deduplicates_replayed_load_by_key(spark, rows):
    table = CatalogTable(f"staging_{uuid.uuid4().hex}")
    assert [table.append(rows(("a", 1.0)), ["id"], load="first") for _ in range(2)] == [
        1,
        0,
    ]
    assert (
        table.append(
            rows(("b", 2.0)).select("amount", "id", F.lit("x").alias("extra")), ["id"]
        )
        == 1
    )
    assert_same_rows(table.read(spark), [("a", 1.0), ("b", 2.0)])
