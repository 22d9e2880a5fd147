"""HTTP fetching for the collection jobs. Results use the schemas of the raw tables.

Downstream code therefore handles live and archived responses the same way.
"""

import itertools
import time
from functools import reduce
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, max_by

from larderline.plans.collection.scraper import Scraper
from larderline.sources.feeds import Feed
from larderline.sources.http import WebClient
from larderline.sources.web_pages import RecallSite, extract_links, fetch_failure_reason

_CONTENT_TEXT_SQL = "make_valid_utf8(string(content))"


def pull_feed(
    spark: SparkSession, feed: Feed, data_url: str, client: WebClient = WebClient()
) -> DataFrame:
    """Fetch an SDMX feed with one request per region, returning rows in the ``feed_files`` schema.

    ``data_url`` is the URL of the feed's dataflow, without the request key. A region's ``file_id``
    is stable across pulls, so landing a new response overwrites the previous one.
    """
    keys = spark.createDataFrame(
        enumerate(feed.keys_by_region(), 1), "file_id bigint, key string"
    )
    query_string = f"?format=csv&startPeriod={feed.start_period}"
    url = concat(lit(f"{data_url.rstrip('/')}/"), "key", lit(query_string))
    return client.fetch(keys.withColumn("url", url)).selectExpr(
        "file_id",
        f"'{feed.name}' AS feed",
        "fetched_at",
        "http_status",
        f"{_CONTENT_TEXT_SQL} AS body",
    )


def crawl(
    spark: SparkSession, site: RecallSite, client: WebClient = WebClient()
) -> Scraper:
    """Fetch all of a site's listing pages, then fetch each distinct linked notice once."""
    crawl_id = time.time_ns() // 1000
    listings = _fetch_listing_pages(spark, site, client, crawl_id)
    notice_urls = extract_links(listings, site).select("crawl_id", "url").distinct()
    notices = client.fetch(notice_urls).selectExpr(
        "xxhash64(crawl_id, url) AS fetch_id",
        "crawl_id",
        "url",
        "fetched_at",
        "http_status",
        f"{_CONTENT_TEXT_SQL} AS html",
        "fetch_error",
    )
    return Scraper(listings, notices, site)


def download_reports(
    sources: DataFrame, client: WebClient = WebClient()
) -> tuple[DataFrame, DataFrame]:
    """Download the listed reports.

    Returns the sources with a ``fetch_error`` column, and the successful downloads in the
    ``report_files`` schema. If several sources share a filename, the successful download with the
    highest source id is kept.
    """
    responses = client.fetch(sources).withColumn("fetch_error", fetch_failure_reason())
    successful_by_path = responses.where("fetch_error IS NULL").groupBy(
        expr("filename AS path")
    )
    report_files = successful_by_path.agg(
        max_by("fetched_at", "source_id").alias("modified_at"),
        max_by("content", "source_id").alias("content"),
    )
    return responses.select(*sources.columns, "fetch_error"), report_files


def _fetch_listing_pages(
    spark: SparkSession, site: RecallSite, client: WebClient, crawl_id: int
) -> DataFrame:
    """Fetch listing pages in small batches, up to and including the last page.

    Pagination ends at the first page that is not full or that duplicates an earlier one, as some
    sites repeat a page for out-of-range requests. A failed page aborts the crawl, because
    continuing would omit its notices.
    """
    url_prefix = lit(f"{site.listing_url}?items_per_page={site.links_per_page}&page=")
    batches, seen_digests = [], set()
    for start_page in itertools.count(0, client.tasks):
        requests = spark.range(start_page, start_page + client.tasks).select(
            expr(f"{crawl_id} + id AS listing_id"),
            lit(crawl_id).alias("crawl_id"),
            expr("int(id) AS page_no"),
            concat(url_prefix, "id").alias("url"),
        )
        responses = client.fetch(requests).withColumn("html", expr(_CONTENT_TEXT_SQL))
        batches.append(responses.select(*requests.columns, "fetched_at", "html"))
        link_stats = (
            extract_links(batches[-1], site)
            .groupBy("listing_id")
            .agg(expr("count(*) AS links"), expr("bit_xor(xxhash64(url)) AS digest"))
        )
        page_results = responses.join(link_stats, "listing_id", "left").select(
            "page_no",
            "http_status",
            "links",
            "digest",
            fetch_failure_reason().alias("failure"),
        )
        for page in page_results.orderBy("page_no").take(client.tasks):
            is_out_of_range = (
                page.http_status == HTTPStatus.NOT_FOUND and page.page_no > 0
            )
            if page.failure is not None and not is_out_of_range:
                raise ConnectionError(
                    f"Listing page {page.page_no} failed: {page.failure}"
                )
            if (page.links or 0) < site.links_per_page or page.digest in seen_digests:
                return reduce(DataFrame.unionByName, batches).where(
                    f"page_no <= {page.page_no}"
                )
            seen_digests.add(page.digest)
