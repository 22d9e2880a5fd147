"""Skew-aware window functions over groups of any size.

A standard window sorts each group in a single task, so it is used only for ordinary groups. Hot
groups are range-partitioned into blocks that are processed in parallel. Each block is padded with
the context it needs from the others: their boundary rows or subtotals. The results are the same.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    asc,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from larderline.concurrency import task_count
from larderline.operators.skew import HotKeys
from larderline.storage.scratch import materialize

_MAX_BLOCK_ROWS = 2_000_000

# ``F.sum``, ``F.min`` or ``F.max``: an aggregate that can be reapplied to its partial results.
Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (null-safe) and sorted ascending by ``order`` (nulls first)."""

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    blocks: DataFrame | None = None
    block_count: int = 0
    blocks_are_stored: bool = True

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Split hot groups into blocks. This scans the keys, so ``df`` should be materialized."""
        hot_keys = HotKeys.of(df, keys)
        if not hot_keys:
            return cls(keys, order, df)
        block_count = task_count(
            df.sparkSession, sum(hot_keys.sizes.values()), _MAX_BLOCK_ROWS
        )
        blocks = _assign_range_blocks(
            df.where(hot_keys.matches()), [*keys, *order], block_count
        )
        return cls(keys, order, df.where(~hot_keys.matches()), blocks, block_count)

    def in_tasks(self, num_partitions: int) -> "OrderedGroups":
        """Repartition the ordinary groups by key, overriding Spark's choice of partition count."""
        return replace(
            self, ordinary=self.ordinary.repartition(num_partitions, *self.keys)
        )

    def with_neighbours(
        self,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> "OrderedGroups":
        """Add window columns that look at most ``before`` rows back and ``after`` rows ahead."""

        def transform_blocks(blocks: DataFrame) -> DataFrame:
            ascending = [asc(name) for name in (*self.order, "_tie")]
            descending = [desc(name) for name in (*self.order, "_tie")]
            boundary_dfs = [
                self._block_ends(blocks, num_rows, sort_order, reverse_order)
                for num_rows, sort_order, reverse_order in [
                    (before, ascending, descending),
                    (after, descending, ascending),
                ]
                if num_rows
            ]
            window = Window.partitionBy(*self.keys, "_block").orderBy(*ascending)
            return self._with_borrowed_rows(blocks, boundary_dfs, build_columns(window))

        return self._step(build_columns(self._group_window()), transform_blocks)

    def with_running(
        self, name: str, aggregate: Aggregate, value: Column
    ) -> "OrderedGroups":
        """Add a running aggregate of ``value`` from the group's first row to the current row."""
        return self._with_aggregate(
            name, aggregate, value, Window.currentRow, [asc("_block")]
        )

    def with_total(
        self, name: str, aggregate: Aggregate, value: Column
    ) -> "OrderedGroups":
        """Add the aggregate of ``value`` over each row's whole group."""
        block_orders = [asc("_block"), desc("_block")]
        return self._with_aggregate(
            name, aggregate, value, Window.unboundedFollowing, block_orders
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.blocks is None:
            return self.ordinary
        return self.ordinary.unionByName(self.blocks.drop("_block", "_tie"))

    def _group_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _step(
        self,
        columns: Mapping[str, Column],
        transform_blocks: Callable[[DataFrame], DataFrame],
    ) -> "OrderedGroups":
        """Add columns to ordinary and hot groups. ``transform_blocks`` rescans its input."""
        ordinary = self.ordinary.withColumns(columns)
        if self.blocks is None:
            return replace(self, ordinary=ordinary)
        materialized = (
            self.blocks if self.blocks_are_stored else materialize(self.blocks)
        )
        return replace(
            self,
            ordinary=ordinary,
            blocks=transform_blocks(materialized),
            blocks_are_stored=False,
        )

    def _block_ends(
        self,
        blocks: DataFrame,
        num_rows: int,
        sort_order: Sequence[Column],
        reverse_order: Sequence[Column],
    ) -> DataFrame:
        """Replicate each block's last rows to every later block whose window frames include them."""
        rank_from_end = row_number().over(
            Window.partitionBy(*self.keys, "_block").orderBy(*reverse_order)
        )
        boundary_df = blocks.withColumn("_from_end", rank_from_end).where(
            f"_from_end <= {num_rows}"
        )
        lookahead = (
            Window.partitionBy(*self.keys).orderBy(*sort_order).rowsBetween(1, num_rows)
        )
        return (
            boundary_df.withColumn("_seen_by", collect_set("_block").over(lookahead))
            .withColumn("_block", expr("explode(array_remove(_seen_by, _block))"))
            .drop("_from_end", "_seen_by")
        )

    def _with_aggregate(
        self,
        name: str,
        aggregate: Aggregate,
        value: Column,
        frame_end: int,
        block_orders: Sequence[Column],
    ) -> "OrderedGroups":
        """Add a window aggregate, giving each block one subtotal of prior blocks per sort order."""

        def transform_blocks(blocks: DataFrame) -> DataFrame:
            preceding = Window.partitionBy(*self.keys).rowsBetween(
                Window.unboundedPreceding, -1
            )
            subtotal_exprs = [
                aggregate("_value").over(preceding.orderBy(order))
                for order in block_orders
            ]
            subtotals = (
                blocks.groupBy(*self.keys, "_block")
                .agg(aggregate(value).alias("_value"))
                .withColumn("_value", array(subtotal_exprs))
                .withColumn("_value", explode("_value"))
            )
            window = (
                Window.partitionBy(*self.keys, "_block")
                .orderBy(desc("_borrowed"), *self.order, "_tie")
                .rowsBetween(Window.unboundedPreceding, frame_end)
            )
            columns = {name: aggregate("_value").over(window)}
            block_values = blocks.withColumn("_value", value)
            return self._with_borrowed_rows(block_values, [subtotals], columns).drop(
                "_value"
            )

        frame = self._group_window().rowsBetween(Window.unboundedPreceding, frame_end)
        return self._step({name: aggregate(value).over(frame)}, transform_blocks)

    def _with_borrowed_rows(
        self,
        blocks: DataFrame,
        context_dfs: Sequence[DataFrame],
        columns: Mapping[str, Column],
    ) -> DataFrame:
        """Pad the blocks with context rows, compute the window columns, then drop the padding."""
        padded = blocks.withColumn("_borrowed", lit(False))
        for context_df in context_dfs:
            flagged = context_df.withColumn("_borrowed", lit(True))
            padded = padded.unionByName(flagged, allowMissingColumns=True)
        # Force one partition per block: sorted blocks compress so well that AQE would coalesce them.
        partitioned = padded.repartitionById(self.block_count, "_block")
        return partitioned.withColumns(columns).where("NOT _borrowed").drop("_borrowed")


def _assign_range_blocks(
    df: DataFrame, order: Sequence[str], block_count: int
) -> DataFrame:
    """Assign ``_block`` IDs to even ranges of ``order``; ``_tie`` lets equal rows span blocks.

    Both IDs are nondeterministic, so each is materialized before it is used.
    """
    with_tiebreaker = materialize(df.withColumn("_tie", monotonically_increasing_id()))
    partitioned = with_tiebreaker.repartitionByRange(block_count, *order, "_tie")
    return materialize(partitioned.withColumn("_block", spark_partition_id()))
