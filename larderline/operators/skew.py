"""Skew detection: find hot keys, which have too many rows for a single task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from larderline import settings
from larderline.concurrency import task_count_for_rows

# Only the most frequent keys are treated as hot. Any other key has at most 1/10,000 of the rows,
# which is no more than one task's share on a large cluster, and is processed normally.
_MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key at the hot threshold. This sets the sampling rate.
_HOT_KEY_SAMPLE_HITS = 100


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``keys``. ``sizes`` maps each key hash to its estimated row count.

    This only affects partitioning. A bad estimate or a hash collision may hurt performance but
    cannot change results.
    """

    keys: Sequence[str]
    sizes: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by scanning the key columns. Only a small sample is shuffled."""
        threshold = settings.HOT_GROUP_ROWS.get(df.sparkSession)
        rate = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
        sample_counts = (
            df.select(*keys).sample(rate, seed=0).groupBy(expr(_hash(keys))).count()
        )
        hot_counts = sample_counts.where(col("count") > threshold * rate).orderBy(
            desc("count")
        )
        return cls(
            keys,
            {key: round(count / rate) for key, count in hot_counts.take(_MAX_HOT_KEYS)},
        )

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key, otherwise false; never null."""
        hashes = ", ".join(map(str, self.sizes))
        return expr(f"{_hash(self.keys)} IN ({hashes})" if hashes else "false")


def reduce_in_bounded_tasks(
    df: DataFrame, keys: Sequence[str], reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce`` to a materialized ``df``, first repartitioning by ``keys`` if it is large.

    A split can hold tens of millions of rows. If few keys repeat within it, map-side aggregation
    fills task memory for no benefit, so only hot keys are pre-aggregated. ``reduce`` must therefore
    group by at least ``keys``, preserve the columns, and be safe to reapply to its own output.
    """
    if num_partitions := task_count_for_rows(df.sparkSession, df.count()):
        if hot_keys := HotKeys.of(df, keys):
            df = df.where(~hot_keys.matches()).union(
                reduce(df.where(hot_keys.matches()))
            )
        df = df.repartition(num_partitions, *keys)
    return reduce(df)


def _hash(keys: Sequence[str]) -> str:
    """Build SQL that hashes keys as strings, so both join sides agree even if their types differ."""
    string_keys = ", ".join(f"string(`{name}`)" for name in keys)
    return f"xxhash64({string_keys})"
