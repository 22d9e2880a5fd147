"""Helpers for running NumPy code inside Spark tasks on batches of bounded size."""

import math
import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larderline.llm.corpus import unique_column_name
from larderline.session import limit_arrow_batch_size

_SLICE_BYTES = 2 * 1024 * 1024
_CELL_BYTES = 32

Item = TypeVar("Item")
PartitionFunction = Callable[[Iterator[Any]], Iterable[tuple]]


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def add_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes from ``input_col``, replacing any of the same name.

    Only the input column is sent to Python, and ``func`` receives about 2 MB of it at a time.
    """
    limit_arrow_batch_size(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(added_schema))

    def compute(values: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(
                _to_arrow_arrays(func(chunk), fields), fields=fields
            )
            for chunk in _iter_slices(values)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic, or a filter on an output column would make Spark run it twice.
    compute_udf = arrow_udf(compute, added_schema).asNondeterministic()
    temp_col = unique_column_name(df, "_result")
    result_df = df.withColumn(temp_col, compute_udf(input_col))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in added_schema.names}
    ).drop(temp_col)


def add_large_columns(
    df: DataFrame, input_col: str, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add columns like ``add_columns``, for outputs that are as large as their input.

    Whole rows are sent to Python, so each slice can be returned without buffering its whole batch.
    """
    added_schema = StructType.fromDDL(schema)
    base_df = df.drop(*added_schema.names)
    fields = to_arrow_schema(added_schema)
    output_schema = StructType([*base_df.schema, *added_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_slices(batch):
                columns = chunk.columns + _to_arrow_arrays(
                    func(chunk[input_col]), fields
                )
                yield pa.record_batch(columns, output_schema.names)

    return _map_batches(base_df, process_batches, output_schema)


def map_rows(df: DataFrame, func: PartitionFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each partition. It receives named tuples and yields output tuples.

    Arrays of longs are passed as NumPy arrays, with null arrays converted to empty ones.
    """
    column_names = df.columns
    output_schema = StructType.fromDDL(schema)
    fields = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record_type = namedtuple("Record", column_names)
        records = (
            row
            for batch in batches
            for chunk in _iter_slices(batch)
            for row in map(record_type, *map(_column_to_list, chunk.columns))
        )
        for output_rows in chunk_by_size(
            func(records), _estimate_row_bytes, _SLICE_BYTES
        ):
            yield pa.RecordBatch.from_arrays(
                _to_arrow_arrays(zip(*output_rows), fields), schema=fields
            )

    return _map_batches(df, process_batches, output_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: PartitionFunction,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` as in ``map_rows``, but per group, streaming rows sorted by ``order``."""

    def process_groups(records: Iterator[Any]) -> Iterator[tuple]:
        for _, group in groupby(records, attrgetter(*keys)):
            yield from func(group)

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def chunk_by_size(
    items: Iterable[Item], size_func: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield chunks of consecutive items, flushing each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_func(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def shard_count(df: DataFrame, num_items: int, items_per_shard: int) -> int:
    """Return the shuffle partition count, increased if shards would exceed ``items_per_shard``."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, math.ceil(num_items / items_per_shard))


def split_by_shard(shard_ids: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Yield each non-empty shard's id and its values from every column, preserving row order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for indices in np.split(order, np.flatnonzero(np.diff(shard_ids[order])) + 1):
        if len(indices):
            yield int(shard_ids[indices[0]]), *(column[indices] for column in columns)


class _PickleByValue:
    """Serializes an object with its class via cloudpickle, since broadcasts use plain pickle."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _map_batches(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    """Apply ``func`` via ``mapInArrow``, releasing unused memory because workers are reused."""
    limit_arrow_batch_size(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in func(batches):
            yield batch
            pa.default_memory_pool().release_unused()
        # NumPy also uses the system allocator.
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def _iter_slices(
    values: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    if len(values) <= 1 or values.nbytes <= _SLICE_BYTES:
        yield values
    else:
        yield from _iter_slices(values.slice(0, len(values) // 2))
        yield from _iter_slices(values.slice(len(values) // 2))


def _column_to_list(column: pa.Array) -> list:
    if not (
        pa.types.is_list(column.type) and pa.types.is_int64(column.type.value_type)
    ):
        return column.to_pylist()
    values = column.flatten().to_numpy()
    ends = np.cumsum(column.value_lengths().fill_null(0))
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def _to_arrow_arrays(columns: Iterable, fields: Iterable[pa.Field]) -> list[pa.Array]:
    return [
        pa.array(column, field.type)
        for column, field in zip(columns, fields, strict=True)
    ]


def _estimate_row_bytes(row: tuple) -> int:
    return sum(
        (
            len(cell)
            if isinstance(cell, (bytes, str))
            else getattr(cell, "nbytes", _CELL_BYTES)
        )
        for cell in row
    )
