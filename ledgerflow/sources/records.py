"""Parse JSON export files, each containing one array of transaction records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import json_text


def split_record_files(files: DataFrame) -> DataFrame:
    """Explode `path, content` rows into `path, file_digest, status, record_no, record`, one row per array element.

    `status` is `ok`, `not_array` or `invalid_json`. A file with no elements produces one row with a null
    `record_no`. `record` is the element in the `json_text` tagged format, or null if it is not an object.
    """
    return (
        _with_elements(files)
        .select(
            "path",
            "file_digest",
            "status",
            F.posexplode_outer("elements").alias("position", "element"),
        )
        .select(
            "path",
            "file_digest",
            "status",
            (F.col("position").cast("bigint") + 1).alias("record_no"),
            F.when(_is_record(F.col("element")), F.col("element")).alias("record"),
        )
    )


def validate_record_files(files: DataFrame) -> DataFrame:
    """Return each file's status and, if it is `ok`, its counts of record and non-record elements."""
    record_count = F.size(F.filter("elements", _is_record))
    is_array = F.col("elements").isNotNull()
    return _with_elements(files).select(
        "path",
        "status",
        F.when(is_array, record_count).cast("bigint").alias("records"),
        F.when(is_array, F.size("elements") - record_count)
        .cast("bigint")
        .alias("other_elements"),
    )


def _with_elements(files: DataFrame) -> DataFrame:
    text = F.try_validate_utf8(F.col("content").cast("string"))
    decoded = files.select(
        "path", F.sha2("content", 256).alias("file_digest"), text.alias("text")
    )
    status = (
        F.when(F.col("elements").isNotNull(), "ok")
        .when(json_text.is_json(F.col("text")), "not_array")
        .otherwise("invalid_json")
    )
    elements = json_text.tagged_elements(json_text.tag_scalars(F.col("text")))
    return decoded.withColumn("elements", elements).select(
        "path", "file_digest", status.alias("status"), "elements"
    )


def _is_record(element: Column) -> Column:
    return json_text.tagged_type(element) == "object"
