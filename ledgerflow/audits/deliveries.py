"""Audit the files in a landing folder and detect changes between deliveries of a statement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import statement_name
from ledgerflow.operators.frames import count_true
from ledgerflow.operators.ordered import last_before, with_running
from ledgerflow.operators.skew import lookup_join
from ledgerflow.schemas import CELL_COLUMN_BY_HEADER, CELL_COLUMNS, SHEET_POSITION
from ledgerflow.scratch import materialize
from ledgerflow.sources import workbooks


def file_inventory(files: DataFrame) -> DataFrame:
    """List each file's size and digest, whether it sorts first by path and, for duplicates, the original's path."""
    digests = materialize(
        files.select(
            "path",
            F.octet_length("content").cast("bigint").alias("size_bytes"),
            F.sha2("content", 256).alias("sha256"),
        )
    )
    originals = digests.groupBy("sha256").agg(F.min("path").alias("original"))
    return lookup_join(digests, originals, ["sha256"], ["path"]).select(
        *digests.columns,
        (F.col("path") == digests.agg(F.min("path")).scalar()).alias("is_first"),
        F.nullif("original", "path").alias("copy_of"),
    )


def header_usage(files: DataFrame) -> DataFrame:
    """For each header in non-empty workbooks, report whether it is loaded and how many files have or lack it.

    Loads treat missing columns as blank and ignore unknown ones, so a renamed header would otherwise go unnoticed.
    """
    cells = workbooks.select_sheet_rows(workbooks.decode_workbooks(files)).select(
        "source_file", F.explode("cells").alias("header", "cell")
    )
    file_headers = materialize(
        cells.groupBy("source_file", "header").agg(
            F.count("cell").alias("filled_cells")
        )
    )
    header_stats = file_headers.groupBy("header").agg(
        F.col("header").isin(*CELL_COLUMN_BY_HEADER).alias("is_read"),
        F.count("*").alias("files"),
        F.sum("filled_cells").alias("filled_cells"),
        F.min("source_file").alias("example_file"),
    )
    return header_stats.withColumn(
        "files_without",
        file_headers.agg(F.count_distinct("source_file")).scalar() - F.col("files"),
    )


def redelivery_changes(cells: DataFrame) -> DataFrame:
    """Return the rows that were `added`, `removed` or `changed` since the previous delivery of the same statement."""
    deliveries = (
        cells.select("source_file")
        .distinct()
        .withColumn("name", statement_name(F.col("source_file")))
    )
    with_previous = with_running(
        deliveries,
        ["name"],
        ["source_file"],
        previous_file=last_before(F.col("source_file")),
    )
    redeliveries = materialize(
        with_previous.select("source_file", "previous_file").dropna()
    )

    def select_delivery_rows(file_column: str, struct_name: str) -> DataFrame:
        rows = cells.select(
            F.col("source_file").alias(file_column),
            "source_row",
            F.struct(*CELL_COLUMNS).alias(struct_name),
        )
        return lookup_join(
            rows, redeliveries, [file_column], [file_column, "source_row"]
        )

    join_keys = [*SHEET_POSITION, "previous_file"]
    joined = select_delivery_rows("source_file", "new").join(
        select_delivery_rows("previous_file", "old"), join_keys, "full"
    )
    new, old = F.col("new"), F.col("old")
    changed_cell_count = count_true(
        [~new[cell].eqNullSafe(old[cell]) for cell in CELL_COLUMNS]
    )
    return joined.filter(~new.eqNullSafe(old)).select(
        *join_keys,
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_type"),
        F.when(old.isNotNull() & new.isNotNull(), changed_cell_count).alias(
            "changed_cells"
        ),
    )
