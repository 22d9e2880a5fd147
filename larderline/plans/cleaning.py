"""Validate and deduplicate a feed's observations to one valid value per series and period."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from larderline.concurrency import run_concurrently
from larderline.operators.expectations import Rules, passes, get_rejected_rows
from larderline.operators.skew import reduce_in_bounded_tasks
from larderline.storage.warehouse import Table, Warehouse


@dataclass(frozen=True)
class CleaningSpec:
    """A feed's cleaning config. Keeps the maximum value per key among rows that pass all ``rules``.

    The rules, ``keys`` and ``value`` may reference raw columns or those added by ``parsed``. The
    last key is the period, and the others identify the series.
    """

    table: Table
    parsed: Callable[[], Mapping[str, Column]]
    rules: Rules
    keys: Sequence[str]
    value: str

    @property
    def quarantine_table(self) -> Table:
        name = self.table.name
        return Table(
            f"{name}_quarantine",
            f"Raw rows kept out of {name}, and the rules they broke",
        )

    @property
    def counts_table(self) -> Table:
        name = self.table.name
        return Table(
            f"{name}_counts", f"What became of the raw rows that were taken for {name}"
        )

    def clean(self, observations: DataFrame) -> DataFrame:
        """Return the cleaned keys and values.

        ``observations`` is counted first, so it should be materialized.
        """
        return self._reduce(observations).drop("usable_rows")

    def store(self, warehouse: Warehouse, observations: DataFrame) -> DataFrame:
        """Write the clean rows, the quarantined rows, and counts that reconcile with the input."""
        parsed = observations.withColumns(self.parsed())
        input_metrics = Observation()
        valid_metrics = Observation()
        invalid_metrics = Observation()
        deduplicated = self._reduce(observations).observe(
            valid_metrics,
            expr("count(*) AS kept"),
            expr("coalesce(sum(usable_rows - 1), 0) AS superseded"),
        )
        counted = parsed.observe(input_metrics, expr("count(*) AS taken"))
        quarantined = get_rejected_rows(
            counted, self.rules, observations.columns
        ).observe(invalid_metrics, expr("count(*) AS quarantined"))
        cleaned, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(self.table, deduplicated.drop("usable_rows")),
            lambda: warehouse.replace(self.quarantine_table, quarantined),
        )
        counts = input_metrics.get | valid_metrics.get | invalid_metrics.get
        select_list = ", ".join(f"{count}L AS {name}" for name, count in counts.items())
        warehouse.replace(
            self.counts_table, warehouse.spark.sql(f"SELECT {select_list}")
        )
        return cleaned

    def _reduce(self, observations: DataFrame) -> DataFrame:
        """Return the maximum valid value and the ``usable_rows`` count for each key."""
        parsed = observations.withColumns(self.parsed())
        # Null out invalid values. Filtering first would make Spark parse every row twice: once in
        # the filter and once in the projection.
        validated = parsed.withColumn(
            self.value, when(passes(self.rules), col(self.value))
        )
        valid_flag = isnotnull(self.value).cast("bigint").alias("usable_rows")
        rows = validated.select(*self.keys, self.value, valid_flag)
        # Partition by series so that downstream windows over a series need no extra shuffle.
        deduplicated = reduce_in_bounded_tasks(rows, self.keys[:-1], self._greatest)
        return deduplicated.where(isnotnull(self.value))

    def _greatest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            F.max(self.value).alias(self.value),
            F.sum("usable_rows").alias("usable_rows"),
        )
