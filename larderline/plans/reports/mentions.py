"""Report pages that mention companies with recalls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, count_distinct, expr

from larderline.functions.text import terms
from larderline.operators.joins import join_lookup
from larderline.plans.medallion.silver import read_pages, read_recalls
from larderline.plans.reports.search import PAGE
from larderline.storage.scratch import materialize, snapshot
from larderline.storage.warehouse import Warehouse


def find_company_mentions(recalls: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the pages that contain the company name as a phrase, per company and report.

    To avoid a cross join of pages and companies, page tokens are looked up in an index of name
    lengths by first token. N-grams of those lengths are then extracted and joined to the names.
    """
    normalized = recalls.select(
        array_join(terms("company"), " ").alias("company"), "source_url"
    )
    companies = snapshot(
        normalized.groupBy("company")
        .agg(count_distinct("source_url").alias("recalls"))
        .where("company != ''")
    )
    first_token_index = snapshot(
        companies.rows.groupBy(expr("substring_index(company, ' ', 1) AS term")).agg(
            expr("collect_set(size(split(company, ' '))) AS lengths")
        )
    )
    tokenized_pages = materialize(
        pages.select(*PAGE, terms("page_text").alias("terms"))
    )
    distinct_tokens = tokenized_pages.selectExpr(
        *PAGE, "explode(array_distinct(terms)) AS term"
    )
    page_ngram_lengths = (
        join_lookup(distinct_tokens, first_token_index, ["term"], "inner")
        .groupBy(*PAGE)
        .agg(expr("map_from_entries(collect_list(struct(term, lengths))) AS lengths"))
    )
    candidate_ngrams = expr(
        """explode(array_distinct(flatten(transform(terms, (term, i) ->
            transform(coalesce(try_element_at(lengths, term), array()),
                      length -> array_join(slice(terms, i + 1, length), ' '))))))"""
    )
    ngram_counts = (
        tokenized_pages.join(page_ngram_lengths, list(PAGE))
        .withColumn("company", candidate_ngrams)
        .groupBy("company", "filename")
        .agg(expr("int(count(*)) AS pages"), expr("min(page_number) AS first_page"))
    )
    return join_lookup(
        ngram_counts, companies, ["company"], "inner", rows_are_costly=True
    )


def company_report_mentions(
    spark: SparkSession, data_dir: str, upstream: Warehouse | None = None
) -> DataFrame:
    """Find the report pages that mention companies with recalls."""
    recalls = read_recalls(spark, data_dir, upstream)
    return find_company_mentions(recalls, read_pages(spark, data_dir, upstream))
