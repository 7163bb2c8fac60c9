"""Resolve location strings from the command line or scheduler config to tables and topics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.sinks import CatalogTable, JdbcTable, ParquetTable, Table
from ledgerflow.sinks.catalog import CASSANDRA
from ledgerflow.sources.topics import FolderTopic, KafkaTopic, Topic

LOCATION_SYNTAX_HELP = """\
A TABLE is a Parquet path, jdbc:URL#NAME, catalog:NAME or cassandra:CATALOG.KEYSPACE.NAME.
A TOPIC is a folder or kafka://SERVERS/NAME. A SOURCE is a table or a topic."""

_KAFKA_PREFIX = "kafka://"


@dataclass(frozen=True)
class LocationResolver:
    """Resolves locations, keeping connection options such as credentials out of the location string."""

    jdbc: Mapping[str, str] = field(default_factory=dict, repr=False)
    kafka: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, location: str) -> Table:
        scheme, _, name = location.partition(":")
        if scheme == "jdbc":
            url, _, name = location.rpartition("#")
            if not url or not name:
                raise ValueError("A JDBC table is written jdbc:URL#NAME")
            return JdbcTable(url, name, self.jdbc)
        if scheme == "catalog":
            return CatalogTable(name)
        if scheme == CASSANDRA:
            return CatalogTable(name, CASSANDRA)
        return ParquetTable(location)

    def topic(self, location: str) -> Topic:
        if not location.startswith(_KAFKA_PREFIX):
            return FolderTopic(location)
        servers, _, name = location.removeprefix(_KAFKA_PREFIX).partition("/")
        if not servers or not name:
            raise ValueError("A Kafka topic is written kafka://SERVERS/NAME")
        return KafkaTopic(servers, name, self.kafka)

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        return (self.topic if location.startswith(_KAFKA_PREFIX) else self.table)(
            location
        ).read(spark)
