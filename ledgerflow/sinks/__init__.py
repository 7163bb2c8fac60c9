"""Tables that jobs write to and read back: Parquet folders, JDBC tables and Spark catalog tables."""

from ledgerflow.sinks.catalog import CatalogTable
from ledgerflow.sinks.jdbc import JdbcTable
from ledgerflow.sinks.parquet import ParquetTable
from ledgerflow.sinks.table import DELETED, Table

__all__ = ["DELETED", "CatalogTable", "JdbcTable", "ParquetTable", "Table"]
