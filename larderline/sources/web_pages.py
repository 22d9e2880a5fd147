"""Extract links from the recall site's listing pages and text from its notice pages."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, lit, transform, when

from larderline.operators.parsing import parse_column
from larderline.sources import html


@dataclass(frozen=True)
class RecallSite:
    """URL and pagination settings for the recall site. A partial listing page ends pagination."""

    base_url: str = "https://recalls.example"
    listing_path: str = "/food-recalls/recalls"
    notice_path: str = "/food-recalls/recall-alert/"
    links_per_page: int = 100

    @property
    def listing_url(self) -> str:
        return self.base_url + self.listing_path


def extract_links(
    listing_pages: DataFrame, site: RecallSite = RecallSite()
) -> DataFrame:
    """Return one row per listing page and notice ``url``, keeping the first link's ``title``.

    ``position`` is the 1-based index within the page, and ``listed_at`` is the page's fetch time.
    Links are deduplicated within each page's array to avoid a shuffle.
    """

    def to_absolute_url(link: Column) -> Column:
        href = link["href"]
        return when(href.startswith("/"), concat(lit(site.base_url), href)).otherwise(
            href
        )

    page_cols = ["listing_id", "crawl_id", "listed_at"]
    pages = listing_pages.withColumnRenamed("fetched_at", "listed_at").select(
        *page_cols, "html"
    )
    parse_links = partial(html.links, marker=site.notice_path)
    parsed = parse_column(
        pages, "html", parse_links, "array<struct<href: string, title: string>>"
    )
    distinct_links = expr(
        "inline(transform(array_distinct(urls), (url, i) -> struct("
        "i + 1 AS position, url AS url, links[array_position(urls, url) - 1].title AS title)))"
    )
    return (
        parsed.withColumnRenamed("html", "links")
        .withColumn("urls", transform("links", to_absolute_url))
        .select(*page_cols, distinct_links)
    )


def fetch_failure_reason() -> Column:
    """Return the failure reason from ``fetch_error`` or ``http_status``, or null on success."""
    return expr(
        "coalesce(fetch_error, IF(http_status >= 400, 'HTTP ' || http_status, NULL))"
    )


def extract_details(fetches: DataFrame) -> DataFrame:
    """Replace the raw response columns with ``full_text``, ``publication_date`` and ``error``.

    Rows for failed fetches and unparseable pages are kept, with empty text.
    """
    passthrough_cols = fetches.drop("http_status", "html", "fetch_error").columns
    pages = fetches.withColumn("error", fetch_failure_reason()).selectExpr(
        *passthrough_cols,
        "error",
        "IF(error IS NULL, coalesce(html, ''), NULL) AS page",
    )
    content_schema = "struct<full_text: string, publication_date: string>"
    return parse_column(pages, "page", html.main_content, content_schema).selectExpr(
        *passthrough_cols,
        "coalesce(page.full_text, '') AS full_text",
        "page.publication_date",
        "coalesce(error, IF(page IS NULL, 'unreadable page', NULL)) AS error",
    )
