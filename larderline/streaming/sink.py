"""Shared ``foreachBatch`` sink that stores a stream's output and checkpoint in a warehouse."""

import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from larderline.concurrency import task_count
from larderline.sources.arrivals import may_have_backlog
from larderline.storage.scratch import temporary_results
from larderline.storage.warehouse import Warehouse

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_active_stream_counts: Counter[SparkSession] = Counter()
_stream_count_lock = threading.Lock()


class LiveTable(Protocol):
    """A stored table that is updated incrementally from streams."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer that applies the streams' rows to the table."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""


def checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location of the named stream."""
    return warehouse.folder(f"checkpoints/{name}")


def batch_writer(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch and its ID.

    The caller sets the trigger and starts the query. After a failure, Spark retries the last batch
    with the same ID, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_results():
            write_batch(batch_df, batch_id)

    checkpoint = checkpoint_folder(warehouse, name)
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch)


def catch_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available input, and stop."""
    start_time = time.time()
    with few_listing_tasks(spark):
        while True:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            if not may_have_backlog(query, start_time):
                return


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing parallelism to one task per core, unless the user has configured it.

    By default Spark launches one listing task per file, which takes far longer than reading small
    files. The setting is session-wide, so it stays in effect until the session's last stream ends.
    """
    with _stream_count_lock:
        owns_setting = (
            spark in _active_stream_counts
            or spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
        )
        if owns_setting:
            _active_stream_counts[spark] += 1
            spark.conf.set(_LISTING_PARALLELISM_KEY, task_count(spark))
    try:
        yield
    finally:
        if owns_setting:
            with _stream_count_lock:
                _active_stream_counts[spark] -= 1
                if not _active_stream_counts[spark]:
                    del _active_stream_counts[spark]
                    spark.conf.unset(_LISTING_PARALLELISM_KEY)
