"""Query the raw observation tables by request key and add labels from the code lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from larderline.operators.joins import join_lookup
from larderline.operators.latest import latest_per_key
from larderline.sources.archive import read_table
from larderline.sources.feeds import CPI, RETAIL, Feed, filter_by_request_key
from larderline.storage.scratch import snapshot


def read_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both code lists. For codes in both, ``is_standard`` flags the row to prefer."""
    standard = read_table(spark, data_dir, "standard_codes").withColumn(
        "is_standard", lit(True)
    )
    detail = read_table(spark, data_dir, "detail_codes").withColumn(
        "is_standard", lit(False)
    )
    return standard.unionByName(detail)


def label_codes(
    observations: DataFrame, codes: DataFrame, **dimensions: str
) -> DataFrame:
    """Add ``<column>_label`` for each ``column=dimension``, falling back to the code itself."""
    labelled = observations
    for column, dimension in dimensions.items():
        label_column = f"{column}_label"
        dimension_codes = codes.where(
            (col("dimension") == dimension) & isnotnull("label")
        )
        lookup = latest_per_key(dimension_codes, ["code"], ["is_standard"]).selectExpr(
            f"code AS {column}", f"label AS {label_column}"
        )
        joined = join_lookup(
            labelled, snapshot(lookup), [column], count_keys_in=observations
        )
        labelled = joined.withColumn(label_column, coalesce(label_column, column))
    return labelled


def retail_slice(
    spark: SparkSession,
    data_dir: str,
    request_key: str = RETAIL.request_key,
    start_period: str = RETAIL.start_period,
) -> DataFrame:
    """Return the raw retail observations matching ``request_key``, from ``start_period`` on."""
    return _read_feed_slice(spark, data_dir, RETAIL, request_key, start_period)


def cpi_slice(
    spark: SparkSession,
    data_dir: str,
    request_key: str = CPI.request_key,
    start_period: str = CPI.start_period,
) -> DataFrame:
    """Return the raw CPI observations matching ``request_key``, from ``start_period`` on."""
    return _read_feed_slice(spark, data_dir, CPI, request_key, start_period)


def decode_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the region and industry of every retail observation from the code lists."""
    observations = read_table(spark, data_dir, RETAIL.raw_table)
    codes = read_code_lists(spark, data_dir)
    return label_codes(
        observations, codes, region="REGION", industry="INDUSTRY"
    ).select(
        "measure",
        "tsest",
        "region",
        "region_label",
        "industry",
        "industry_label",
        "time_period",
        "obs_value",
    )


def _read_feed_slice(
    spark: SparkSession, data_dir: str, feed: Feed, request_key: str, start_period: str
) -> DataFrame:
    observations = filter_by_request_key(
        read_table(spark, data_dir, feed.raw_table), feed, request_key, start_period
    )
    return observations.select(
        "region", feed.category, "time_period", "obs_value", "obs_status"
    )
