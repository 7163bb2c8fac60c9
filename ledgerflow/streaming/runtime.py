"""Helpers for starting streaming queries and writing their micro-batches to tables exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.session import LISTING_PARALLELISM_SETTING, default_settings
from ledgerflow.sinks import ParquetTable, Table

BatchWriter = Callable[[DataFrame, str], object]

# Jobs that accept arbitrarily late messages never evict state, so store it off-heap in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings. With `drain`, the query processes all available data and stops.

    State uses the session's shuffle partition count, or `state_partitions` if the session does not
    set one. The count is fixed on the first run for the lifetime of the checkpoint.
    """

    checkpoint: str
    interval: str = "10 seconds"
    drain: bool = False
    state_partitions: int = 200

    def state_folder(self, name: str) -> str:
        """Return a path for state persisted between batches. It is inside the checkpoint and shares its lifecycle."""
        return f"{self.checkpoint}/tables/{name}"

    def state_table(self, name: str) -> ParquetTable:
        return ParquetTable(self.state_folder(name), fold_after=16)


def start_stream(
    df: DataFrame,
    write_batch: BatchWriter,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and a load ID that is stable across replays."""
    # The query ID is stored in the checkpoint, so load IDs do not collide between queries writing to one table.
    query_id: Future[str] = Future()

    def write_with_load_id(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{query_id.result()}-{batch_id}")

    trigger = (
        {"availableNow": True}
        if settings.drain
        else {"processingTime": settings.interval}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_with_load_id)
        .trigger(**trigger)
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    parallelism_settings = {
        "spark.sql.shuffle.partitions": settings.state_partitions,
        LISTING_PARALLELISM_SETTING: cores,
    }
    # A streaming query captures the session configuration when it starts.
    with default_settings(df.sparkSession, _STATE_SETTINGS | parallelism_settings):
        query = writer.option("checkpointLocation", settings.checkpoint).start()
    query_id.set_result(query.id)
    return query


def append_stream(
    df: DataFrame, sink: Table, settings: StreamSettings, key_cols: Sequence[str] = ()
) -> StreamingQuery:
    """Append each batch to `sink` exactly once. `key_cols` is used if the table is new or cannot track load IDs."""
    return start_stream(
        df,
        _make_idempotent(
            sink, lambda batch, load_id: sink.append_new(batch, key_cols, load_id)
        ),
        settings,
    )


def upsert_stream(
    df: DataFrame, sink: Table, settings: StreamSettings, key_cols: Sequence[str]
) -> StreamingQuery:
    """Keep `sink` in sync with a streaming aggregation by upserting the rows changed in each batch."""
    return start_stream(
        df,
        _make_idempotent(
            sink, lambda batch, load_id: sink.upsert(batch, key_cols, load_id)
        ),
        settings,
        "update",
    )


def _make_idempotent(sink: Table, write_batch: BatchWriter) -> BatchWriter:
    def write_unless_committed(batch: DataFrame, load_id: str) -> None:
        if sink.has_load(batch.sparkSession, load_id):
            # The batch must still execute so that its stateful operators commit their state.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, load_id)

    return write_unless_committed
