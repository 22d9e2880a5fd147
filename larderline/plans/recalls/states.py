"""Affected-state tagging and recall counts by state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    count_distinct,
    explode_outer,
    isnotnull,
    lit,
    trunc,
    when,
)

from larderline.functions.periods import month_ordinal
from larderline.functions.recalls import join_states, extract_states, split_states
from larderline.operators.series import calendar_window, trailing_window
from larderline.plans.medallion.silver import read_recalls
from larderline.storage.warehouse import Warehouse

NO_STATE = "NONE"


def retag_states_by_whole_words(recalls: DataFrame) -> DataFrame:
    """Return each recall's whole-word state matches and the tags that matched only as substrings."""
    false_positives = array_except(split_states("affected_states"), "named")
    return recalls.withColumn(
        "named", extract_states("description", whole_words=True)
    ).select(
        "source_url",
        join_states("named").alias("affected_states"),
        join_states(false_positives).alias("dropped_states"),
    )


def count_monthly_recalls_by_state(recalls: DataFrame) -> DataFrame:
    """Count distinct notices per state and month, with a trailing total over 12 calendar months."""
    exploded = recalls.withColumn(
        "state", explode_outer(split_states("affected_states"))
    )
    counts = exploded.groupBy(
        coalesce("state", lit(NO_STATE)).alias("state"),
        trunc("recall_date", "month").alias("month"),
    ).agg(count_distinct("source_url").alias("recalls"))
    total_12m = F.sum("recalls").over(
        trailing_window(calendar_window(["state"], month_ordinal("month")), 12)
    )
    return counts.withColumn("recalls_12m", when(isnotnull("month"), total_12m))


def recall_states_whole_word(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Tag affected states by whole-word matching, and report substring false positives."""
    return retag_states_by_whole_words(read_recalls(spark, data_dir, upstream))


def recalls_by_state_month(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Count recalls per affected state and month, with a trailing 12-month total."""
    return count_monthly_recalls_by_state(read_recalls(spark, data_dir, upstream))
