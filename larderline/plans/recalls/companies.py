"""Company recall histories and fuzzy matching of company names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    count_distinct,
    expr,
    flatten,
    sort_array,
    transform,
)

from larderline.functions.recalls import split_states
from larderline.functions.text import normalize_alphanumeric, normalize_whitespace
from larderline.operators.graph import connected_components
from larderline.operators.joins import join_lookup
from larderline.plans.medallion.silver import read_recalls
from larderline.storage.scratch import materialize, snapshot
from larderline.storage.warehouse import Warehouse


def aggregate_company_recalls(recalls: DataFrame) -> DataFrame:
    """Return each company's recall count, date range, shortest recall interval and affected states.

    Only distinct dates and state lists are collected, so the arrays do not scale with recall count.
    """
    normalized = recalls.withColumn("company", normalize_whitespace("company")).where(
        "company != ''"
    )
    aggregated = normalized.groupBy("company").agg(
        count_distinct("source_url").alias("recalls"),
        expr("sort_array(collect_set(recall_date)) AS dates"),
        expr("collect_set(affected_states) AS state_lists"),
    )
    states = array_distinct(flatten(transform("state_lists", split_states)))
    return aggregated.select(
        "company",
        "recalls",
        expr("array_min(dates) AS first_recall"),
        expr("array_max(dates) AS last_recall"),
        expr(
            "array_min(transform(dates, (day, i) -> datediff(get(dates, i + 1), day)))"
        ).alias("shortest_gap_days"),
        sort_array(states).alias("states"),
    )


def find_similar_name_pairs(names: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect all ``name`` values at edit distance 1.

    Blocking keys are built by replacing one character with a wildcard or inserting a wildcard. Two
    distinct names share a key if and only if they are one edit apart. Linking each name to its
    block's minimum avoids generating all pairs, and block size is bounded by the alphabet size.
    Names must not contain the wildcard, which ``normalize_alphanumeric`` ensures.
    """
    positions = names.selectExpr(
        "name", "explode(sequence(0, 2 * length(name))) AS slot"
    )
    masked = "left(name, slot div 2) || '*' || substr(name, (slot + 1) div 2 + 1)"
    blocking_keys = positions.selectExpr("name", f"unhex(md5({masked})) AS pattern")
    min_name = F.min("name").over(Window.partitionBy("pattern"))
    return blocking_keys.select(expr("name AS a"), min_name.alias("b")).where("a != b")


def cluster_company_names(recalls: DataFrame) -> DataFrame:
    """Assign each company ``name`` to a cluster of spellings connected by single-character edits."""
    normalized = recalls.select(
        normalize_alphanumeric("company").alias("name"), "source_url"
    )
    notices = materialize(normalized.distinct().where("name != ''"))
    names = notices.select("name").distinct()
    components = snapshot(
        connected_components(find_similar_name_pairs(names)).toDF("name", "component")
    )

    def with_component(df: DataFrame) -> DataFrame:
        joined = join_lookup(df, components, ["name"])
        return joined.withColumn("component", coalesce("component", "name"))

    clusters = (
        with_component(notices)
        .groupBy("component")
        .agg(
            expr("min(name) AS group_name"),
            expr("count(DISTINCT name) AS group_size"),
            expr("count(DISTINCT source_url) AS group_recalls"),
        )
    )
    return join_lookup(with_component(names), snapshot(clusters), ["component"]).drop(
        "component"
    )


def company_recall_profile(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Summarise each company's recall history: count, date range, shortest interval and states."""
    return aggregate_company_recalls(read_recalls(spark, data_dir, upstream))


def company_name_groups(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Cluster each company's name variants, so that its recalls are counted together."""
    return cluster_company_names(read_recalls(spark, data_dir, upstream))
