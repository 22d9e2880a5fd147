"""Last-write-wins deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls first), with per-key ``aggregates``.

    Uses an aggregation rather than a window, so each task pre-aggregates before the shuffle.
    An aggregate replaces any column of the same name.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregates)
    ]
    aggregated = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    passthrough_cols = [name for name in df.columns if name not in aggregates]
    return aggregated.select(*keys, "_latest.*", *aggregates).select(
        *passthrough_cols, *aggregates
    )
