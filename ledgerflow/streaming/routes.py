"""End-to-end streaming pipelines that publish files to a topic and load it into the transaction sink.

To resume a stopped pipeline, rerun it with the same arguments. It skips fully published files, publishes only
the missing messages from the remaining files, and restarts the stream from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.dates import STATEMENT_FORMATS, DateFormat
from ledgerflow.plans import publishing
from ledgerflow.sinks import Table
from ledgerflow.sources.folders import FileFolder
from ledgerflow.sources.topics import Topic
from ledgerflow.streaming.loads import load_transactions
from ledgerflow.streaming.runtime import StreamSettings


def route_record_files(
    spark: SparkSession,
    exports: FileFolder,
    topic: Topic,
    sink: Table,
    refused: Table,
    settings: StreamSettings,
) -> StreamingQuery:
    """Publish a folder of JSON exports to the topic and stream the topic into the transaction sink."""
    published_files = settings.state_table("published_files")
    publishing.publish_record_files(
        spark,
        exports,
        topic,
        refused,
        skip_published=True,
        published_files=published_files,
    )
    return load_transactions(spark, topic, sink, settings)


def route_workbooks(
    spark: SparkSession,
    landing: FileFolder,
    topic: Topic,
    sink: Table,
    unreadable: Table,
    settings: StreamSettings,
    date_formats: Sequence[DateFormat] = STATEMENT_FORMATS,
) -> StreamingQuery:
    """Publish a landing folder of workbooks to the topic and stream the topic into the transaction sink."""
    published_files = settings.state_table("published_files")
    publishing.publish_workbooks(
        spark,
        landing,
        topic,
        unreadable,
        skip_published=True,
        date_formats=date_formats,
        published_files=published_files,
    )
    return load_transactions(spark, topic, sink, settings)
