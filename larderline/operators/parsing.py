"""Apply a small Python parser to a column, for formats with no built-in Spark function."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from larderline.concurrency import task_count
from larderline.session import limit_arrow_batch_size

# A scan with this many splits per core keeps all cores busy, even if many of its splits are empty.
_MIN_SPLITS_PER_CORE = 4
# Parsed values use far more memory than raw ones, so limit the raw bytes parsed per chunk.
_PIECE_BYTES = 1024 * 1024


def repartition_for_parsing(documents: DataFrame, unique_key: str) -> DataFrame:
    """Repartition scanned files or pages across all cores, unless the scan has enough splits.

    Parsing costs far more than reading, and scans with few splits are often skewed: a Parquet row
    group that spans several splits is read by a single task.
    """
    num_cores = task_count(documents.sparkSession)
    num_splits = documents.rdd.getNumPartitions()
    if num_splits >= _MIN_SPLITS_PER_CORE * num_cores:
        return documents
    return documents.repartition(max(num_cores, num_splits), unique_key)


def parse_column(
    df: DataFrame, column: str, parse: Callable[[Any], Any], return_type: str
) -> DataFrame:
    """Replace each value in ``column`` with ``parse(value)``, of SQL type ``return_type``.

    Nulls are preserved and parse failures become null, so a corrupt document cannot fail the job.
    ``ImportError`` and ``MemoryError`` propagate, as treating them as corruption would lose data.

    Rows are transferred in small Arrow batches, then parsed and returned in smaller chunks. Each
    distinct value is parsed once per chunk, and raw values are not sent back to the JVM. Unlike
    with a scalar UDF, a downstream filter cannot make the parser run twice.
    """
    limit_arrow_batch_size(df.sparkSession)
    parsed_field = StructField(column, DataType.fromDDL(return_type))
    arrow_type = to_arrow_type(parsed_field.dataType)

    def parse_or_null(value: pa.Scalar) -> Any:
        try:
            return parse(value.as_py())
        except (ImportError, MemoryError):
            raise
        except Exception:
            return None

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, chunk_bytes = 0, 0
            for stop, length in enumerate(
                pc.binary_length(batch[column]).to_pylist(), 1
            ):
                chunk_bytes += length or 0
                if chunk_bytes >= _PIECE_BYTES or stop == len(batch):
                    yield batch.slice(start, stop - start)
                    start, chunk_bytes = stop, 0

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            values = batch[column].dictionary_encode()
            parsed = pa.array(
                [parse_or_null(value) for value in values.dictionary], arrow_type
            )
            yield batch.drop_columns(column).append_column(
                column, parsed.take(values.indices)
            )

    other_fields = [field for field in df.schema if field.name != column]
    return df.mapInArrow(parse_batches, StructType([*other_fields, parsed_field]))
