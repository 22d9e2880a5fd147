"""Backfill a stream from the raw tables: deliver a chunk of input, process it, then stop.

Every chunk after the first restarts the stream from its checkpoint, as a scheduled run would.
Rerunning a backfill in the same namespace is idempotent: no input is delivered twice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from larderline.operators.batches import split_by_arrival
from larderline.sources.archive import read_table, stream_table
from larderline.storage.files import list_names
from larderline.storage.warehouse import Warehouse
from larderline.streaming.sink import LiveTable, catch_up

INSTALMENTS = 3


@dataclass(frozen=True)
class Backlog:
    """A raw table's rows, split into chunks for delivery to a stream's input ``folder``."""

    folder: str
    instalments: Sequence[DataFrame]
    land: Callable[[DataFrame, str], None] | None

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        data_dir: str,
        table: str,
        land: Callable[[DataFrame, str], None] | None = None,
    ) -> "Backlog":
        """Build a backlog from all rows of a raw table, in arrival order."""
        raw_df = read_table(warehouse.spark, data_dir, table)
        chunks = split_by_arrival(raw_df, col("_metadata.row_index"), INSTALMENTS)
        return cls(warehouse.folder(f"inbox/{table}"), chunks, land)

    def deliver(self, index: int) -> None:
        """Write one chunk to the input folder: as named files via ``land`` if set, else Parquet."""
        path = f"{self.folder}/instalment-{index}"
        if self.land:
            self.land(self.instalments[index], self.folder)
        elif "_SUCCESS" not in list_names(path):
            self.instalments[index].write.parquet(path, mode="append")


def replay(spark: SparkSession, writer: DataStreamWriter, *backlogs: Backlog) -> None:
    """Replay the backlogs through a stream that reads from their folders."""
    for index in range(max(len(backlog.instalments) for backlog in backlogs)):
        for backlog in backlogs:
            if index < len(backlog.instalments):
                backlog.deliver(index)
        catch_up(spark, writer)


def replay_tables(
    warehouse: Warehouse,
    data_dir: str,
    job: Callable[[Warehouse], LiveTable],
    *table_names: str,
) -> DataFrame:
    """Replay entire raw tables through a streaming job and return its final table."""
    spark = warehouse.spark
    backlogs = {name: Backlog.of(warehouse, data_dir, name) for name in table_names}
    streams = [
        stream_table(spark, backlog.folder, name) for name, backlog in backlogs.items()
    ]
    live_table = job(warehouse)
    replay(spark, live_table.writer(*streams), *backlogs.values())
    return live_table.read()
