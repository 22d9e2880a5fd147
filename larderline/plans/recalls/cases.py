"""Recall cases: groups of notices that supersede one another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, expr, lit, regexp_extract_all

from larderline.operators.graph import connected_components
from larderline.operators.joins import join_lookup
from larderline.plans.medallion.silver import read_notices
from larderline.storage.scratch import materialize, snapshot
from larderline.storage.warehouse import Warehouse

# Matches a full line and captures the superseded notice's URL. Only LF counts as a line terminator.
REPLACES_PATTERN = r"(?md)^Replaces notice (.*)$"


def assign_recall_cases(notices: DataFrame) -> DataFrame:
    """Return each notice ``url`` with its case's minimum URL and size.

    ``is_current`` is true if no other notice supersedes it.
    """
    old_urls = regexp_extract_all("full_text", lit(REPLACES_PATTERN), 1)
    parsed = materialize(
        notices.select("url", array_remove(old_urls, col("url")).alias("old"))
    )
    references = parsed.selectExpr("url AS a", "explode(old) AS b")
    known_urls = snapshot(
        parsed.selectExpr("url", "true AS landed")
        .unionByName(references.selectExpr("b AS url", "false AS landed"))
        .groupBy("url")
        .agg(
            expr("bool_or(landed) AS is_known"), expr("bool_and(landed) AS is_current")
        )
        .where("is_known")
    )
    edges = join_lookup(references, known_urls.select("url AS b"), ["b"], "left_semi")
    components = materialize(connected_components(edges).toDF("url", "component"))
    cases = components.groupBy("component").agg(
        expr("min(url) AS least"), expr("count(*) AS size")
    )
    case_assignments = join_lookup(components, snapshot(cases), ["component"])
    return known_urls.rows.join(case_assignments, "url", "left").selectExpr(
        "url",
        "coalesce(least, url) AS case_url",
        "coalesce(size, 1) AS case_size",
        "is_current",
    )


def recall_update_chains(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Group notices that supersede one another into cases, and flag the current notices."""
    return assign_recall_cases(read_notices(spark, data_dir, upstream))
