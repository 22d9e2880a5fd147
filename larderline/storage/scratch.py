"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet rather than cached, so they outlive any executor and later steps can
prune their columns.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from larderline import settings
from larderline.session import checkpoint_dir
from larderline.storage.files import qualify_path

# Per-row overhead in a broadcast hash table, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 48

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch folder URI that is accessible to all executors."""
    return f"{qualify_path(spark, checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage."""
    return _store(rows, new_scratch_folder(rows.sparkSession, "rows"))


def materialize_from(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate results it created."""
    outer_context = copy_context()
    with temporary_results():
        return outer_context.run(materialize, build())


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete intermediate results created inside the block when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the enclosing ``temporary_results``, if any, exits."""
    if (cleanup := _cleanup.get()) is not None:
        cleanup.callback(callback)


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the statistics collected while writing it."""

    rows: DataFrame
    _folder: str
    count: int
    size_bytes: int
    metrics: dict[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= settings.BROADCAST_BYTES.get(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the rows with a broadcast hint if small enough, or a sort-merge hint otherwise.

        Without a hint, Spark would decide based on compressed size. Join to this directly if the
        other side has unique keys; use ``join_lookup`` if it may have hot keys.
        """
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")

    def select(self, *expressions: str) -> "Snapshot":
        """Select or rename columns; the measured size remains an upper bound."""
        return replace(self, rows=self.rows.selectExpr(*expressions))

    def where(self, condition: str) -> "Snapshot":
        """Filter rows; the measured count and size remain upper bounds."""
        return replace(self, rows=self.rows.where(condition))

    def release(self) -> None:
        """Delete the snapshot's files. Call only when its rows will not be read again."""
        _delete_scratch_folder(self.rows.sparkSession, self._folder)


def snapshot(rows: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize the DataFrame and collect its row count, size and ``metrics`` in a single pass.

    Metrics are observed in the write stage, where Spark counts each task once even if it is rerun.
    """
    observation = Observation()
    row_size_sql = " + ".join(map(_value_size_sql, rows.schema))
    observed = rows.observe(
        observation,
        expr("count(*) AS row_count"),
        expr(f"coalesce(sum({row_size_sql}), 0) AS value_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    folder = new_scratch_folder(rows.sparkSession, "rows")
    df = _store(observed, folder)
    stats = observation.get
    count = stats["row_count"]
    metric_values = {name: stats[name] for name in metrics}
    return Snapshot(
        df,
        folder,
        count,
        stats["value_bytes"] + count * _ROW_OVERHEAD_BYTES,
        metric_values,
    )


def _value_size_sql(column: StructField) -> str:
    """Return SQL estimating a value's byte size. Arrays, maps and structs are cast to string."""
    if isinstance(column.dataType, (StringType, BinaryType)):
        return f"coalesce(octet_length(`{column.name}`), 0L)"
    if isinstance(column.dataType, AtomicType):
        return "8L"
    return f"coalesce(octet_length(string(`{column.name}`)), 0L)"


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    register_cleanup(lambda: _delete_scratch_folder(rows.sparkSession, folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _delete_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder written by ``_store``, using the same Hadoop file system as the write."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
