"""Helpers for building raw tables and temporarily overriding Spark configuration."""

from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq

from larderline import settings
from larderline.sources.archive import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the raw table's schema. Omitted columns are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    )


def raw_table(spark, table_name, rows):
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_tables(output_dir, tables):
    """Write every raw table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@contextmanager
def session_settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def low_size_thresholds(spark, enabled=True):
    """Disable broadcasts, treat groups of three or more rows as skewed and most files as large."""
    thresholds = {
        settings.BROADCAST_BYTES.key: 0,
        settings.HOT_GROUP_ROWS.key: 2,
        settings.LARGE_FILE_BYTES.key: 100,
    }
    return session_settings(spark, thresholds if enabled else {})
