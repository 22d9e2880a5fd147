"""Quality checks on ingested data: expectations, series coverage, header drift and file audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    transform,
    when,
)

from larderline.concurrency import run_concurrently
from larderline.operators.joins import join_lookup
from larderline.plans.medallion import tables
from larderline.plans.medallion.refresh import RefreshRun
from larderline.sources import feeds, notices, reports
from larderline.sources.archive import read_documents, read_table
from larderline.sources.folders import is_ingestible
from larderline.storage.scratch import materialize, snapshot
from larderline.storage.warehouse import Table, Warehouse

EXPECTATION_REPORT = Table(
    "expectation_report",
    "How many rows of each table fail each of its quality expectations",
)
INCOMPLETE_FEED_FILES = Table(
    "incomplete_feed_files", "CSV answers whose header lacks a required column"
)
SHORT_PAGE_CHARACTERS = 10


def store_expectation_report(warehouse: Warehouse) -> DataFrame:
    """Store the expectation failure counts collected at write time, without rescanning tables."""
    grouped = warehouse.expectation_counts().groupBy("dataset", "expectation")
    totals = grouped.agg(expr("sum(total) AS total"), expr("sum(failed) AS failed"))
    return warehouse.replace(EXPECTATION_REPORT, totals)


def compute_series_coverage(records: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Return one row per requested series, flagging whether it goes back to the start year."""
    allowed_codes = feed.allowed_codes()
    regions = allowed_codes["region"]
    categories = allowed_codes[feed.category]
    valid_records = records.where(
        col("region").isin(regions)
        & col(feed.category).isin(categories)
        & col("time_period").rlike(feed.period_pattern)
        & isnotnull("obs_value")
    ).selectExpr("region", f"{feed.category} AS category", "time_period")
    requested_series = (
        records.sparkSession.range(0, 1, numPartitions=1)
        .select(explode(lit(regions)).alias("region"))
        .withColumn("category", explode(lit(categories)))
    )
    series = valid_records.unionByName(requested_series, allowMissingColumns=True)
    return (
        series.groupBy(lit(feed.name).alias("feed"), "region", "category")
        .agg(
            expr("count(time_period) AS observations"),
            expr("min(time_period) AS first_period"),
            expr("max(time_period) AS last_period"),
        )
        .selectExpr(
            "*",
            f"(left(first_period, 4) <= '{feed.start_period[:4]}') IS TRUE AS passed",
        )
    )


def find_missing_series(warehouse: Warehouse) -> DataFrame:
    """Return the requested series that fail ``compute_series_coverage`` on the bronze tables."""
    retail = compute_series_coverage(
        warehouse.read(tables.RETAIL_TRADE_BRONZE), feeds.RETAIL
    )
    prices = compute_series_coverage(warehouse.read(tables.CPI_FOOD_BRONZE), feeds.CPI)
    return retail.unionByName(prices).where("NOT passed").drop("passed")


def find_conflicting_values(records: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Return the series and periods that have more than one distinct value in a feed's records."""
    keys = ("region", feed.category, "time_period")
    file_ranges = (
        records.groupBy(*keys, "file_id")
        .agg(expr("min(obs_value) AS lowest"), expr("max(obs_value) AS highest"))
        .dropna(subset=[*keys, "lowest"])
    )
    return (
        file_ranges.groupBy(lit(feed.name).alias("feed"), *keys)
        .agg(
            expr("count(*) AS files"),
            expr("min(lowest) AS lowest"),
            expr("max(highest) AS highest"),
        )
        .where("lowest < highest")
        .withColumnRenamed(feed.category, "category")
    )


def extract_file_headers(requests: DataFrame) -> DataFrame:
    """Return the distinct header ``columns`` and the ``required`` ones for each response.

    Failed responses and those without a header are excluded.
    """
    required_columns = coalesce(
        *(
            when(col("feed") == feed.name, lit(feed.required_headers))
            for feed in feeds.FEEDS
        ),
        lit(list(feeds.COMMON_HEADERS)),
    )
    responses = requests.where("http_status = 200").where(feeds.has_header("body"))
    return responses.select(
        "file_id",
        "feed",
        "fetched_at",
        array_distinct(feeds.parse_header_names("body")).alias("columns"),
        required_columns.alias("required"),
    )


def find_incomplete_files(headers: DataFrame) -> DataFrame:
    """Return the files from ``extract_file_headers`` that lack a required column.

    The absent columns are listed in ``missing_columns``.
    """
    missing_columns_sql = "array_except(required, columns) AS missing_columns"
    with_missing_columns = headers.selectExpr(
        "file_id", "feed", "fetched_at", missing_columns_sql
    )
    return with_missing_columns.where("size(missing_columns) > 0")


def summarise_header_drift(headers: DataFrame) -> DataFrame:
    """Return file counts and first and last seen times for each feed and column.

    ``headers`` is the output of ``extract_file_headers``.
    """
    file_counts = snapshot(headers.groupBy("feed").agg(expr("count(*) AS files")))
    column_stats = (
        headers.withColumn("column_name", explode("columns"))
        .groupBy(
            "feed",
            "column_name",
            expr("array_contains(required, column_name) AS required"),
        )
        .agg(
            expr("count(*) AS files_with"),
            expr("min(fetched_at) AS first_seen"),
            expr("max(fetched_at) AS last_seen"),
        )
    )
    return join_lookup(column_stats, file_counts, ["feed"]).selectExpr(
        "feed",
        "column_name",
        "files_with",
        "files - files_with AS files_without",
        "first_seen",
        "last_seen",
        "required",
    )


def audit_notice_files(notice_files: DataFrame) -> DataFrame:
    """Return each file's ingestion outcome, with counts of parsed and retained records."""
    should_ingest = is_ingestible("path", notices.SUFFIX)
    parsed = notices.parse_notice_json(col("body"))
    files = notice_files.select(
        "path", should_ingest.alias("taken"), when(should_ingest, parsed).alias("found")
    )
    record_counts = files.selectExpr(
        "path",
        "taken",
        "array_size(found) AS records",
        "array_size(filter(found, notice -> notice.url IS NOT NULL)) AS kept",
    )
    return record_counts.selectExpr(
        "path",
        """CASE WHEN NOT taken THEN 'skipped' WHEN records IS NULL THEN 'malformed'
                WHEN kept = 0 THEN 'no_url' ELSE 'read' END AS outcome""",
        "coalesce(records, 0) AS records",
        "coalesce(kept, 0) AS kept",
    )


def audit_report_files(report_files: DataFrame) -> DataFrame:
    """Return each file's text extraction outcome, with page and character counts."""
    should_ingest = is_ingestible("path", reports.SUFFIX) & (length("content") > 0)
    files = report_files.select(
        "path",
        should_ingest.alias("taken"),
        when(should_ingest, col("content")).alias("content"),
    )
    page_lengths = reports.extract_pages(files).withColumn(
        "lengths", transform("pages", length)
    )
    return page_lengths.selectExpr(
        "path",
        """CASE WHEN NOT taken THEN 'skipped' WHEN lengths IS NULL THEN 'unreadable'
                WHEN array_max(lengths) > 0 THEN 'ok' ELSE 'no_text' END AS outcome""",
        "array_size(lengths) AS pages",
        "array_size(filter(lengths, n -> n = 0)) AS empty_pages",
        f"array_size(filter(lengths, n -> n BETWEEN 1 AND {SHORT_PAGE_CHARACTERS})) AS short_pages",
        "aggregate(lengths, 0L, (total, n) -> total + n) AS characters",
    )


def expectation_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the bronze and silver tables and report how many rows fail each expectation."""
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh = RefreshRun(warehouse, with_gold=False)
    run_concurrently(
        spark,
        lambda: refresh.retail(
            feeds.read_archived_responses(spark, data_dir, feeds.RETAIL)
        ),
        lambda: refresh.prices(
            feeds.read_archived_responses(spark, data_dir, feeds.CPI)
        ),
        lambda: refresh.recalls(notices.read_archived_notices(spark, data_dir)),
        lambda: refresh.reports(reports.read_archived_reports(spark, data_dir)),
    )
    return store_expectation_report(refresh.warehouse)


def feed_coverage_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every requested series in both feeds exists and goes back to the start year."""
    retail, prices = (
        compute_series_coverage(
            feeds.read_archived_responses(spark, data_dir, feed), feed
        )
        for feed in feeds.FEEDS
    )
    return retail.unionByName(prices)


def feed_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the observations that have conflicting values in each feed's responses."""
    retail, prices = (
        find_conflicting_values(
            feeds.read_archived_responses(spark, data_dir, feed), feed
        )
        for feed in feeds.FEEDS
    )
    return retail.unionByName(prices)


def feed_header_drift(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report each feed's columns over time, and record the files that lack a required column."""
    warehouse = warehouse or Warehouse.scratch(spark)
    headers = materialize(
        extract_file_headers(read_table(spark, data_dir, "feed_files"))
    )
    warehouse.replace(INCOMPLETE_FEED_FILES, find_incomplete_files(headers))
    return summarise_header_drift(headers)


def notice_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed notice file as skipped, malformed, missing a URL, or read."""
    return audit_notice_files(read_documents(spark, data_dir, "notice_files"))


def report_extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed report as skipped, unreadable, missing text, or extracted."""
    return audit_report_files(read_documents(spark, data_dir, "report_files"))
