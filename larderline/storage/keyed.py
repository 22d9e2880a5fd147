"""Tables updated incrementally by key, at a cost that scales with batch size, not table size."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, xxhash64

from larderline import settings
from larderline.concurrency import run_concurrently, task_count
from larderline.operators.joins import semi_join_null_safe, anti_join_null_safe
from larderline.operators.skew import HotKeys
from larderline.storage.catalog import column_definitions
from larderline.storage.scratch import Snapshot, materialize, snapshot
from larderline.storage.warehouse import BATCH, Table, Warehouse

BUCKET = "bucket"
_COMPACTED_BATCH_ID = -1
_TOUCHED, _STORED, _NEW = range(3)


@dataclass(frozen=True)
class PartitionLayout:
    """A table's partitioning scheme: by ``period``, then by a hash of the ``hashed`` key columns.

    ``period`` is a non-null integer SQL expression over the key, such as its year, that groups keys
    which tend to be updated together. The number of hash ``buckets`` is fixed at table creation
    and defaults to the ``KEY_BUCKETS`` setting.
    """

    hashed: Sequence[str]
    period: str = "0"
    buckets: int | None = None


class KeyedTable:
    """A copy-on-write table that replaces rows by key, rewriting only the affected partitions.

    Keys need not be unique, and key comparison is null-safe. By default all key columns are hashed.

    Buckets use Spark's shuffle hash (Murmur3), so data repartitioned by the hashed keys is written
    to few files without another shuffle. Tables with no hash in their metadata use ``xxhash64``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        schema_ddl: str,
        keys: Sequence[str],
        layout: PartitionLayout | None = None,
    ):
        self._warehouse = warehouse
        self._table = replace(table, partition_column=BUCKET)
        self.keys = list(keys)
        layout = layout or PartitionLayout(keys)
        partition_spec = ", ".join([layout.period, *layout.hashed])
        num_buckets = layout.buckets or settings.KEY_BUCKETS.get(warehouse.spark)
        properties = {
            "buckets": str(num_buckets),
            "layout": partition_spec,
            "hash": "murmur3",
        }
        warehouse.create_if_missing(self._table, schema_ddl, **properties)
        stored_properties = warehouse.notes(self._table)
        if stored_properties.get("layout") != partition_spec:
            raise ValueError(
                f"{table.name} is partitioned another way; use a new namespace"
            )
        self._layout = replace(layout, buckets=int(stored_properties["buckets"]))
        hash_fn = F.hash if "hash" in stored_properties else xxhash64
        self._hash = pmod(hash_fn(*layout.hashed), lit(self._layout.buckets))
        self._part = (
            expr(layout.period).cast("bigint") * self._layout.buckets + self._hash
        )

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._warehouse.read(self._table).drop(BUCKET)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the hash buckets that the keys in ``df`` map to, across all periods."""
        (buckets,) = df.agg(collect_set(self._hash)).first()
        bucket_filter = pmod(BUCKET, lit(self._layout.buckets)).isin(buckets)
        return self._warehouse.read(self._table).where(bucket_filter).drop(BUCKET)

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the partitions that the keys in ``df`` map to."""
        return df.agg(collect_set(self._part)).first()[0]

    def falls_into(self, partitions: Sequence[int]) -> Column:
        """Return a predicate matching rows whose key maps to one of ``partitions``."""
        return self._part.isin(partitions)

    def read_parts(self, partitions: Sequence[int]) -> DataFrame:
        """Read only the given partitions."""
        return (
            self._warehouse.read(self._table)
            .where(col(BUCKET).isin(partitions))
            .drop(BUCKET)
        )

    def load(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        # Rows sorted by key compress much better, both in files and in shuffles.
        staged = snapshot(df.sortWithinPartitions(*self.keys))
        if self._fits_a_task(staged.count):
            self.overwrite(self._gathered(staged.rows))
            return
        hot_keys = HotKeys.of(staged.rows, self._layout.hashed)
        output = self._dealt(
            staged.rows.where(~hot_keys.matches()), self.tasks_for(staged.count)
        )
        output = output.sortWithinPartitions(BUCKET, *self.keys)
        if hot_keys:
            output = output.unionByName(
                self._gathered(staged.rows.where(hot_keys.matches()))
            )
        self.overwrite(output)

    def overwrite(self, df: DataFrame, partitions: Sequence[int] | None = None) -> None:
        """Overwrite the given partitions (all by default) with ``df``, without a shuffle.

        Each task writes one file per table partition present in its data; see ``tasks_for``.
        """
        partitions = (
            self._warehouse.partitions(self._table)
            if partitions is None
            else partitions
        )
        bucketed = df if BUCKET in df.columns else df.withColumn(BUCKET, self._part)
        self._warehouse.replace_partitions(self._table, bucketed, partitions)

    def tasks_for(self, row_count: int) -> int:
        """Return a task count for repartitioning by the hashed keys, with one bucket per task."""
        spark = self._warehouse.spark
        num_buckets = self._layout.buckets
        if self._fits_a_task(row_count):
            return num_buckets
        num_tasks = task_count(spark, row_count, settings.TASK_ROWS.get(spark))
        return math.ceil(num_tasks / num_buckets) * num_buckets

    def touched_by(self, changes: DataFrame) -> Snapshot:
        """Snapshot the distinct keys in ``changes``, for use with ``rows_of`` and ``rewrite``."""
        return self.with_partitions(changes.select(*self.keys).distinct())

    def with_partitions(self, df: DataFrame) -> Snapshot:
        """Like ``touched_by``, but keep all columns. ``df`` must have one row per key."""
        return snapshot(df, parts=collect_set(self._part))

    def rows_of(self, changed_keys: Snapshot) -> DataFrame:
        """Read the existing rows for ``changed_keys``, pruning all other partitions."""
        return semi_join_null_safe(
            self._partitions_of(changed_keys), changed_keys, self.keys
        )

    def rewrite(self, changed_keys: Snapshot, df: DataFrame) -> None:
        """Replace all rows for ``changed_keys`` with ``df``, deleting those keys it omits.

        Other rows in the affected partitions are copied; other partitions are not modified.
        """
        if changed_keys.count == 0:
            return
        target = self._partitions_of(changed_keys)
        row_count = target.count() + changed_keys.count
        if self._fits_a_task(row_count):
            output = self._joined(target, changed_keys, df)
        else:
            output = self._merged(
                target, changed_keys, materialize(df), self.tasks_for(row_count)
            )
        self.overwrite(output, changed_keys.metrics["parts"])

    def upsert(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``changes``, which must have one row per key.

        By default they replace existing rows with the same key. If ``merge_fn`` is given, it gets
        the union of the existing and new rows for those keys, and its result is written instead.
        """
        staged = self.with_partitions(changes)
        df = (
            merge_fn(self.rows_of(staged).unionByName(staged.rows))
            if merge_fn
            else staged.rows
        )
        self.rewrite(staged, df)

    def refresh_from_log(
        self,
        log: Table,
        events: DataFrame,
        batch_id: int,
        derive: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add a batch to the event log, recompute its keys, and return the materialized events.

        The log and table are co-partitioned, so only the batch's partitions are read from each.
        ``derive`` builds rows from the full event history of the changed keys. The result depends
        only on the log, not on batch boundaries, order or retries.
        """
        batch = materialize(events.withColumn(BATCH, lit(batch_id).cast("bigint")))
        schema_ddl = column_definitions(batch)
        event_log = KeyedTable(
            self._warehouse, log, schema_ddl, self.keys, self._layout
        )
        changed_keys = self.touched_by(batch)
        prior_events = event_log.rows_of(changed_keys).where(col(BATCH) != batch_id)
        history = materialize(prior_events.unionByName(batch))
        run_concurrently(
            self._warehouse.spark,
            lambda: event_log.rewrite(changed_keys, history),
            lambda: self.rewrite(changed_keys, derive(history.drop(BATCH))),
        )
        return batch.drop(BATCH)

    def _partitions_of(self, changed_keys: Snapshot) -> DataFrame:
        return self.read_parts(changed_keys.metrics["parts"])

    def _fits_a_task(self, row_count: int) -> bool:
        return row_count <= settings.TASK_ROWS.get(self._warehouse.spark)

    def _joined(
        self, target: DataFrame, changed_keys: Snapshot, updates: DataFrame
    ) -> DataFrame:
        """Anti-join ``target`` against ``changed_keys`` and union the result with ``updates``."""
        return self._gathered(
            anti_join_null_safe(target, changed_keys, self.keys).unionByName(updates)
        )

    def _merged(
        self,
        target: DataFrame,
        changed_keys: Snapshot,
        updates: DataFrame,
        num_tasks: int,
    ) -> DataFrame:
        """Return the same rows as ``_joined`` using one shuffle, however many keys changed.

        Changed keys are unioned in as marker rows and matched in the same sort that orders the
        output files. Hot keys would overload a single task, so they fall back to a join.
        """
        hot_keys = HotKeys.of(target.unionByName(updates), self._layout.hashed)
        keys = changed_keys.rows.select(*self.keys)
        tagged = (
            target.withColumn("_role", lit(_STORED))
            .unionByName(updates.withColumn("_role", lit(_NEW)))
            .unionByName(
                keys.withColumn("_role", lit(_TOUCHED)), allowMissingColumns=True
            )
        )
        merged = (
            self._dealt(tagged.where(~hot_keys.matches()), num_tasks)
            .withColumn(
                "_first", F.min("_role").over(Window.partitionBy(BUCKET, *self.keys))
            )
            .where(f"_role = {_NEW} OR _first = {_STORED}")
            .drop("_role", "_first")
        )
        if not hot_keys:
            return merged
        target, keys, updates = (
            df.where(hot_keys.matches()) for df in (target, keys, updates)
        )
        return merged.unionByName(self._joined(target, snapshot(keys), updates))

    def _dealt(self, df: DataFrame, num_tasks: int) -> DataFrame:
        return df.repartition(num_tasks, *self._layout.hashed).withColumn(
            BUCKET, self._part
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by table partition to avoid small files; Spark splits oversized partitions."""
        return df.withColumn(BUCKET, self._part).hint("rebalance", BUCKET)


@dataclass(frozen=True)
class MergeOnReadTable:
    """An append-only table whose rows are merged by ``resolve`` at read time.

    Suited to keys such as URLs, where every batch would affect every partition. Once there are more
    than ``compact_after`` earlier batches, they are compacted into their resolved rows.
    ``resolve`` must return the same result even if some rows are duplicated or already resolved.
    """

    warehouse: Warehouse
    table: Table
    columns: str
    resolve: Callable[[DataFrame], DataFrame]
    compact_after: int = 32

    def __post_init__(self):
        self.warehouse.create_if_missing(self.table, self.columns)

    def read(self) -> DataFrame:
        """Read the table and merge its rows with ``resolve``."""
        return self.resolve(self.warehouse.read(self.table).drop(BATCH))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Existing rows are read only when compaction is due."""
        self.warehouse.append(self.table, df, batch_id)
        prior_ids = [
            batch
            for batch in self.warehouse.partitions(self.table)
            if batch != batch_id
        ]
        if len(prior_ids) > self.compact_after:
            prior_df = self.warehouse.read(self.table).where(col(BATCH) != batch_id)
            compacted = self.resolve(prior_df.drop(BATCH)).withColumn(
                BATCH, lit(_COMPACTED_BATCH_ID)
            )
            self.warehouse.replace_partitions(self.table, compacted, prior_ids)
