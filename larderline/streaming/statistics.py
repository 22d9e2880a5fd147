"""Incrementally update retail and price tables from streams of observations and revisions.

Monthly data may arrive years late, so these jobs use no watermarks and persist their state in
tables rather than on the executors. Each batch recomputes only the affected keys.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit
from pyspark.sql.streaming import DataStreamWriter

from larderline.concurrency import run_concurrently
from larderline.functions.numbers import parse_number, percent_change
from larderline.functions.periods import quarter_ordinal
from larderline.operators.expectations import count_failures
from larderline.plans.medallion import gold, silver, tables
from larderline.plans.prices import clean as prices
from larderline.plans.retail.clean import RETAIL_CLEANING, read_clean_turnover
from larderline.plans.retail.revisions import RevisedTurnover
from larderline.sources.feeds import CPI, RETAIL, filter_headline_rows
from larderline.storage.keyed import KeyedTable, PartitionLayout
from larderline.storage.scratch import materialize, snapshot
from larderline.storage.warehouse import BATCH, Table, Warehouse
from larderline.streaming.ingest import to_live_table
from larderline.streaming.replay import replay_tables
from larderline.streaming.sink import batch_writer

OBSERVED_TURNOVER = to_live_table(tables.RETAIL_TURNOVER, "live_observed_turnover")
LIVE_RETAIL_SUMMARY = Table("live_retail_summary", tables.RETAIL_SUMMARY.comment)
LIVE_YEAR_SIZES = Table(
    "live_retail_year_sizes", "How many rows each series has in each year"
)
LATEST_INFLATION = Table(
    "latest_inflation",
    "The newest index value of each price series, and its change over the year",
)
BATCH_FAILURES = Table(
    "retail_batch_failures",
    "Failures of the retail expectations per batch and region",
    partition_column=BATCH,
)
REGION_FAILURES = Table(
    "retail_region_failures", "Failures of the retail expectations per region"
)

MONITORED_RULES = {
    **tables.RETAIL_TRADE_BRONZE.expectations,
    "valid_industry": "industry IS NOT NULL",
    "valid_turnover": "obs_value >= 0",
}


class LiveRetailSummary:
    """Maintains the gold retail summary. Late data corrects subsequent averages and growth rates.

    A new month affects nearly every series, so the data is partitioned and recomputed by year. A
    small table of yearly row counts determines which years a batch affects. Those partitions must
    be rewritten, so they are read back and fully recomputed in one shuffle, along with the lookback
    years their window frames need. Rows and counts record their batch ID to make retries idempotent.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._summary = KeyedTable(
            warehouse,
            LIVE_RETAIL_SUMMARY,
            "state string, industry string, month date, turnover_millions double, year int, "
            "quarter int, turnover_3m_avg double, turnover_12m_avg double, yoy_growth_pct double, "
            f"{BATCH} bigint",
            keys=[*gold.RETAIL_SERIES_KEYS, "year"],
            layout=PartitionLayout(
                hashed=gold.RETAIL_SERIES_KEYS, period="coalesce(year, 0)"
            ),
        )
        self._sizes = KeyedTable(
            warehouse,
            LIVE_YEAR_SIZES,
            "state string, industry string, year int, size bigint, added bigint, last_batch bigint",
            keys=gold.RETAIL_SERIES_KEYS,
        )

    def read(self) -> DataFrame:
        return self._summary.read().drop(BATCH)

    def writer(self, observations: DataFrame) -> DataStreamWriter:
        decoded = silver.decode_retail(filter_headline_rows(observations, RETAIL))
        return batch_writer(
            self._warehouse, LIVE_RETAIL_SUMMARY.name, decoded, self._apply
        )

    def _apply(self, turnover: DataFrame, batch_id: int) -> None:
        appended_df = self._warehouse.append(OBSERVED_TURNOVER, turnover, batch_id)
        affected_series = self._sizes.touched_by(appended_df)
        sizes = materialize(
            self._sizes_after(
                self._sizes.rows_of(affected_series), appended_df, batch_id
            )
        )
        affected_years = gold.years_to_reprocess(
            sizes.withColumn("has_new", col("added") > 0)
        )
        partitions, _ = run_concurrently(
            self._warehouse.spark,
            lambda: self._summary.parts_of(affected_years.where("changes")),
            lambda: self._sizes.rewrite(affected_series, sizes),
        )
        if partitions:
            self._summarise(partitions, appended_df, batch_id)

    def _summarise(
        self, partitions: Sequence[int], new_df: DataFrame, batch_id: int
    ) -> None:
        is_rewritten = self._summary.falls_into(partitions)
        years = gold.years_with_lookback(self._sizes.read(), is_rewritten)
        required_years = snapshot(years, size=F.sum("size"))
        lookback_keys = self._summary.with_partitions(
            required_years.rows.where(~is_rewritten)
        )
        existing_df = self._summary.read_parts(partitions).unionByName(
            self._summary.rows_of(lookback_keys)
        )
        batch_df = new_df.withColumn(BATCH, lit(batch_id).cast("bigint"))
        combined_df = (
            existing_df.where(col(BATCH) != batch_id)
            .select(*batch_df.columns)
            .union(batch_df)
        )
        summary = gold.summarise_retail(
            combined_df, self._summary.tasks_for(required_years.metrics["size"])
        )
        self._summary.overwrite(summary.where(is_rewritten), partitions)

    def _sizes_after(
        self, sizes: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        keys = self._summary.keys
        previous_sizes = sizes.selectExpr(
            *keys, f"size - IF(last_batch = {batch_id}, added, 0)", "0L"
        )
        combined_sizes = batch_df.selectExpr(*keys, "1L AS size", "1L AS added").union(
            previous_sizes
        )
        return combined_sizes.groupBy(*keys).agg(
            expr("sum(size) AS size"),
            expr("sum(added) AS added"),
            expr(f"{batch_id}L AS last_batch"),
        )


class LatestInflation:
    """Maintains the latest quarter and year-over-year change of each price series.

    A series' latest quarter only moves forward, so data more than a year older is never needed
    again. The table stores the remaining quarters, at most five, in its ``recent`` column.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._latest = KeyedTable(
            warehouse,
            LATEST_INFLATION,
            "region string, index_code string, quarter string, cpi_index double, yoy_pct double, "
            "recent array<struct<quarter: string, cpi_index: double>>",
            keys=prices.SERIES_KEYS,
        )

    def read(self) -> DataFrame:
        return self._latest.read().drop("recent")

    def writer(self, observations: DataFrame) -> DataStreamWriter:
        headline_df = filter_headline_rows(observations, CPI)
        return batch_writer(
            self._warehouse, LATEST_INFLATION.name, headline_df, self._apply
        )

    def _apply(self, observations: DataFrame, _batch_id: int) -> None:
        self._latest.upsert(
            self._newest(prices.PRICE_CLEANING.clean(observations)), self._combine
        )

    def _combine(self, combined_df: DataFrame) -> DataFrame:
        quarters = combined_df.repartition(*prices.SERIES_KEYS).select(
            *prices.SERIES_KEYS, inline("recent")
        )
        max_cpi = expr("max(cpi_index) AS cpi_index")
        return self._newest(
            quarters.groupBy(*prices.SERIES_KEYS, "quarter").agg(max_cpi)
        )

    @staticmethod
    def _newest(clean: DataFrame) -> DataFrame:
        period = quarter_ordinal("quarter")
        age_in_quarters = (
            F.max(period).over(Window.partitionBy(*prices.SERIES_KEYS)) - period
        )
        latest_cpi, prior_year_cpi = (
            expr(f"max(IF(age = {lag}, cpi_index, NULL))") for lag in (0, 4)
        )
        return (
            clean.withColumn("age", age_in_quarters)
            .where("age <= 4")
            .groupBy(*prices.SERIES_KEYS)
            .agg(
                expr("max(quarter) AS quarter"),
                latest_cpi.alias("cpi_index"),
                percent_change(latest_cpi, prior_year_cpi).alias("yoy_pct"),
                expr("collect_list(struct(quarter, cpi_index)) AS recent"),
            )
        )


class ExpectationMonitor:
    """Maintains running totals of retail expectation failures per region, and a per-batch log.

    Each total records the ``last_batch`` applied to it, so a retried batch is not double-counted.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._totals = KeyedTable(
            warehouse,
            REGION_FAILURES,
            "region string, expectation string, total bigint, failed bigint, last_batch bigint",
            keys=["region", "expectation"],
        )

    def read(self) -> DataFrame:
        return self._totals.read().drop("last_batch")

    def writer(self, observations: DataFrame) -> DataStreamWriter:
        headline_df = filter_headline_rows(observations, RETAIL)
        parsed = headline_df.withColumn("obs_value", parse_number("obs_value"))
        return batch_writer(self._warehouse, REGION_FAILURES.name, parsed, self._apply)

    def _apply(self, observations: DataFrame, batch_id: int) -> None:
        counts = count_failures(observations, MONITORED_RULES, by=["region"])
        appended_df = self._warehouse.append(BATCH_FAILURES, counts, batch_id)
        self._totals.upsert(
            appended_df.selectExpr("*", f"{batch_id}L AS last_batch"), self._add_up
        )

    @staticmethod
    def _add_up(combined_df: DataFrame) -> DataFrame:
        totals = [
            expr(
                f"IF(min(last_batch) < max(last_batch), sum({name}), max({name})) AS {name}"
            )
            for name in ("total", "failed")
        ]
        last_batch = expr("max(last_batch) AS last_batch")
        return combined_df.groupBy("region", "expectation").agg(*totals, last_batch)


class LiveRevisions:
    """Maintains turnover with all revisions applied, tolerating late and duplicate revisions.

    The table is initialised from ``clean``, which defaults to the warehouse's stored clean table.
    """

    def __init__(self, warehouse: Warehouse, clean: DataFrame | None = None):
        self._warehouse = warehouse
        self._figures = RevisedTurnover(warehouse, prefix="live_")
        if not self._figures.has_been_revised:
            initial_df = (
                warehouse.read(RETAIL_CLEANING.table) if clean is None else clean
            )
            self._figures.start_from(initial_df)

    def read(self) -> DataFrame:
        return self._figures.read()

    def writer(self, revisions: DataFrame) -> DataStreamWriter:
        return batch_writer(
            self._warehouse, "live_revisions", revisions, self._figures.apply
        )


def stream_retail_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the retail observations through silver and gold and return the gold table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return replay_tables(warehouse, data_dir, LiveRetailSummary, RETAIL.raw_table)


def stream_food_inflation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the price observations and return each series' latest value and annual inflation."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return replay_tables(warehouse, data_dir, LatestInflation, CPI.raw_table)


def stream_expectation_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the retail observations and return expectation failure counts per region."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return replay_tables(warehouse, data_dir, ExpectationMonitor, RETAIL.raw_table)


def stream_revision_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the revision stream into the stored clean turnover and return the revised turnover."""
    warehouse = warehouse or Warehouse.scratch(spark)
    job = partial(LiveRevisions, clean=read_clean_turnover(spark, data_dir))
    return replay_tables(warehouse, data_dir, job, "retail_revisions")
