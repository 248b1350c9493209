"""Shared streaming utilities for query startup, deduplication and exactly-once writes.

The jobs accept arbitrarily late rows, so none sets a watermark. State is held either in Spark's
on-disk state store or in tables from which each batch reads only the affected parts. Every table
records the IDs of its committed batches, so replaying a batch after a restart is idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wikisift.session import unless_set
from wikisift.sources.stored_tables import StoredTable

# Called with a micro-batch's ID and DataFrame.
BatchHandler = Callable[[str, DataFrame], None]

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob:
    """Base class for streaming jobs. Call ``start`` to run a job and ``read`` to get its output."""

    _table: StoredTable

    def read(self) -> DataFrame:
        """Return the current output. Create a new job instance to see writes from other processes."""
        return self._table.read()


def start(
    rows: DataFrame,
    folder: str,
    handler: BatchHandler,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch of ``rows``, resuming from the checkpoint in ``folder``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query keeps running. If it is
    ``None``, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, epoch_id: handler(f"batch-{epoch_id}", batch_df))
    )
    with unless_set(rows.sparkSession, _ROCKSDB_STATE_CONF):
        return writer.start()


def deduplicate_skewed_stream(rows: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key in a stream that may contain hot keys.

    ``dropDuplicates`` sends all rows for a key to one task with no map-side combine, so each task
    deduplicates its own Arrow batches before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates([key])


def make_idempotent_handler(
    table: StoredTable, write_batch: BatchHandler
) -> BatchHandler:
    """Return a handler that writes each batch to ``table`` unless it is already committed."""

    def handle_batch(batch_id: str, rows: DataFrame) -> None:
        if batch_id in table:
            # Spark updates its state only when a batch is consumed, so replays must still be read.
            rows.write.format("noop").mode("append").save()
        else:
            write_batch(batch_id, rows)

    return handle_batch


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch for handlers that reuse it, and unpersist it on exit."""
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` to disk. Nothing is cached in memory, so the data can be far larger than a batch."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
