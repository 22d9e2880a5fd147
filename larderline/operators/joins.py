"""Skew-aware many-to-one joins that avoid sending a hot key to a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id, when

from larderline import settings
from larderline.concurrency import task_count_for_rows
from larderline.operators.skew import HotKeys
from larderline.storage.scratch import Snapshot, materialize

# Maximum number of tasks that one hot key is spread across.
_MAX_SALTS = 4_096


def join_lookup(
    df: DataFrame,
    lookup: Snapshot,
    keys: Sequence[str],
    how: str = "left",
    count_keys_in: DataFrame | None = None,
    rows_are_costly: bool = False,
    rows_are_stored: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup that has one row per key. ``how`` is left, inner, semi or anti.

    The lookup is broadcast if its measured size is small enough. Otherwise it is shuffled, and each
    hot key is salted across many tasks with its lookup row replicated to each. Detecting hot keys
    scans ``df``, or ``count_keys_in`` if given as a cheaper source of the same keys. If
    ``rows_are_costly``, ``df`` is materialized to avoid computing it twice. Materialized rows are
    cheap to count, so they are repartitioned to bound the number of rows per join task.
    """
    if lookup.fits_broadcast:
        return df.join(lookup.for_join(), list(keys), how)
    df = materialize(df) if rows_are_costly else df
    num_partitions = None
    if rows_are_costly or rows_are_stored:
        num_partitions = task_count_for_rows(df.sparkSession, df.count() + lookup.count)
    return join_salted(df, lookup.rows, keys, how, count_keys_in, num_partitions)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    count_keys_in: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run the salted shuffle join of ``join_lookup``, for a lookup known to grow with the input."""
    hot_keys = HotKeys.of(df if count_keys_in is None else count_keys_in, keys)
    if not hot_keys:
        return _merge_join(df, lookup, keys, how, num_partitions)
    threshold = settings.HOT_GROUP_ROWS.get(df.sparkSession)
    num_salts = min(math.ceil(max(hot_keys.sizes.values()) / threshold), _MAX_SALTS)
    salts_per_key = when(hot_keys.matches(), num_salts).otherwise(1)
    # Salting by partition ID spreads even identical rows and is deterministic across task retries.
    salted_df = df.withColumn("_salt", spark_partition_id() % salts_per_key)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return _merge_join(
        salted_df, replicated_lookup, [*keys, "_salt"], how, num_partitions
    ).drop("_salt")


def join_null_safe(
    df: DataFrame, lookup: Snapshot, keys: Sequence[str], how: str
) -> DataFrame:
    """Run ``join_lookup`` with null-safe equality on the join keys."""
    join_key = f"struct({', '.join(f'`{name}`' for name in keys)}) AS _key"
    value_cols = [f"`{name}`" for name in lookup.rows.columns if name not in keys]
    joined = join_lookup(
        df.selectExpr("*", join_key),
        lookup.select(join_key, *value_cols),
        ["_key"],
        how,
    )
    return joined.drop("_key")


def semi_join_null_safe(
    df: DataFrame, lookup: Snapshot, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``lookup``, using null-safe equality."""
    return join_null_safe(df, lookup, keys, "left_semi")


def anti_join_null_safe(
    df: DataFrame, lookup: Snapshot, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``lookup``, using null-safe equality."""
    return join_null_safe(df, lookup, keys, "left_anti")


def _merge_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    num_partitions: int | None,
) -> DataFrame:
    if num_partitions:
        df = df.repartition(num_partitions, *keys)
        lookup = lookup.repartition(num_partitions, *keys)
    return df.join(lookup.hint("merge"), list(keys), how)
