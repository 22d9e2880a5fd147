"""Dashboard table combining food turnover, food prices and recalls by state and quarter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from larderline.functions.codes import (
    FOOD_INDEX,
    FOOD_INDUSTRY,
    STATE_ABBREVIATIONS,
    decode,
)
from larderline.functions.periods import quarter_of
from larderline.functions.recalls import split_states
from larderline.plans.medallion.silver import read_recalls
from larderline.plans.prices.clean import read_clean_prices
from larderline.plans.retail.clean import read_clean_turnover
from larderline.storage.warehouse import Warehouse


def build_state_quarter_metrics(
    clean: DataFrame, prices: DataFrame, recalls: DataFrame
) -> DataFrame:
    """Return one row per state and quarter present in any input, using a union instead of joins."""
    is_state = col("region").isin(list(STATE_ABBREVIATIONS))
    state = decode("region", STATE_ABBREVIATIONS).alias("state")
    food_turnover = clean.where(is_state & (col("industry") == FOOD_INDUSTRY)).select(
        state, quarter_of("month").alias("quarter"), "turnover"
    )
    food_cpi = prices.where(is_state & (col("index_code") == FOOD_INDEX)).select(
        state, "quarter", "cpi_index"
    )
    state_recalls = recalls.where("recall_date IS NOT NULL").select(
        explode(split_states("affected_states")).alias("state"),
        quarter_of("recall_date").alias("quarter"),
        "source_url",
    )
    return (
        food_turnover.unionByName(food_cpi, allowMissingColumns=True)
        .unionByName(state_recalls.distinct(), allowMissingColumns=True)
        .groupBy("state", "quarter")
        .agg(
            expr("sum(turnover) AS food_turnover"),
            expr("int(count(turnover)) AS months_reported"),
            expr("max(cpi_index) AS food_cpi"),
            expr("count(source_url) AS recalls"),
        )
    )


def state_quarter_dashboard(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Return food turnover, the food price index and the recall count per state and quarter."""
    return build_state_quarter_metrics(
        read_clean_turnover(spark, data_dir, upstream),
        read_clean_prices(spark, data_dir, upstream),
        read_recalls(spark, data_dir, upstream),
    )
