"""Parse fetched recall pages and land them as JSON notices, without making network requests."""

import json
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, lit, sort_array

from larderline.concurrency import task_count
from larderline.functions.text import slug
from larderline.operators.latest import latest_per_key
from larderline.plans.collection.landing import upsert_by_slug, read_by_slug
from larderline.plans.medallion import tables
from larderline.plans.medallion.refresh import RefreshRun
from larderline.sources.archive import read_documents, read_table
from larderline.sources.notices import NOTICE_FIELDS, read_notices
from larderline.sources.web_pages import (
    RecallSite,
    extract_details,
    extract_links,
    fetch_failure_reason,
)
from larderline.storage import files
from larderline.storage.scratch import materialize, snapshot
from larderline.storage.warehouse import Warehouse

NOT_FETCHED = "not fetched"
_PAGES_PER_TASK = 20_000

LINK_ORDER = ("listed_at", "listing_id", "position")
FETCH_ORDER = ("fetched_at", "fetch_id")
_LISTED_NOTICE_KEYS = ["crawl_id", "url"]


def get_listed_notices(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the latest link and latest fetch result for each crawl and listed URL.

    The ``links`` column counts links to the URL; ``error`` is null if the fetch identified by
    ``fetch_id`` returned a page. Both sides are deduplicated before the join, so a notice pinned to
    every listing page contributes only one row. Page contents are not read.
    """
    latest_links = latest_per_key(
        links, _LISTED_NOTICE_KEYS, LINK_ORDER, links=count("*")
    )
    results = fetches.select(
        *_LISTED_NOTICE_KEYS, *FETCH_ORDER, fetch_failure_reason().alias("error")
    )
    latest_results = latest_per_key(results, _LISTED_NOTICE_KEYS, FETCH_ORDER).drop(
        "fetched_at"
    )
    error = F.expr(f"IF(fetch_id IS NULL, '{NOT_FETCHED}', error)")
    return latest_links.join(latest_results, _LISTED_NOTICE_KEYS, "left").withColumn(
        "error", error
    )


def parse_latest_notices(listed_notices: DataFrame, fetches: DataFrame) -> DataFrame:
    """Parse the most recently listed notice per ``slug`` in the output of ``get_listed_notices``.

    Notices are deduplicated first, so only the retained pages are joined and parsed. Being the
    newest, those pages are clustered in the input, so they are repartitioned to avoid skew.
    """
    records = listed_notices.select("url", "title", "fetch_id", "error", *LINK_ORDER)
    latest_records = latest_per_key(
        records.withColumn("slug", slug("url")), ["slug"], LINK_ORDER
    )
    latest_snapshot = snapshot(latest_records.drop(*LINK_ORDER))
    successful = latest_snapshot.where("error IS NULL").select(
        "fetch_id", "slug", "url", "title"
    )
    responses = fetches.select("fetch_id", "http_status", "html", "fetch_error")
    pages = responses.join(successful.for_join(), "fetch_id")
    num_partitions = task_count(
        pages.sparkSession, latest_snapshot.count, _PAGES_PER_TASK
    )
    parsed = extract_details(pages.repartition(num_partitions, "fetch_id"))
    failed = latest_snapshot.rows.where("error IS NOT NULL").withColumn(
        "full_text", lit("")
    )
    return parsed.unionByName(failed, allowMissingColumns=True).select(
        "slug", *NOTICE_FIELDS
    )


def find_slug_collisions(links: DataFrame) -> DataFrame:
    """Return the slugs shared by multiple ``urls``; ``kept_url`` is the one written last."""
    latest_links = latest_per_key(links.select("url", *LINK_ORDER), ["url"], LINK_ORDER)
    slugs = latest_per_key(
        latest_links.withColumn("slug", slug("url")),
        ["slug"],
        LINK_ORDER,
        urls=sort_array(collect_list("url")),
    )
    return slugs.where("size(urls) > 1").selectExpr("slug", "urls", "url AS kept_url")


def count_new_notices(links: DataFrame) -> DataFrame:
    """Count the distinct and previously unseen notices in each crawl that has links.

    Listings are ordered newest first. A crawl with few previously seen notices may have stopped
    before reaching the point where the previous crawl started.
    """
    listed = links.groupBy(*_LISTED_NOTICE_KEYS).agg(
        F.expr("min(listed_at) AS listed_at")
    )
    crawl_urls = materialize(listed)
    first_seen = crawl_urls.groupBy("url").agg(
        F.expr("min(struct(listed_at, crawl_id)) AS first")
    )
    return (
        crawl_urls.selectExpr("crawl_id", "listed_at", "false AS is_first")
        .unionByName(first_seen.selectExpr("first.*", "true AS is_first"))
        .groupBy("crawl_id")
        .agg(
            F.expr("min(listed_at) AS started_at"),
            F.expr("count_if(NOT is_first) AS notices"),
            F.expr("count_if(is_first) AS new_notices"),
        )
        .selectExpr("*", "1 - new_notices / notices AS known_share")
    )


@dataclass(frozen=True)
class Scraper:
    """Builds notices and manifests from the pages crawled from one site."""

    listing_pages: DataFrame
    notice_pages: DataFrame
    site: RecallSite = RecallSite()

    @classmethod
    def of_archive(
        cls, spark: SparkSession, data_dir: str, site: RecallSite = RecallSite()
    ) -> "Scraper":
        listings = read_documents(spark, data_dir, "listing_pages")
        return cls(listings, read_table(spark, data_dir, "notice_pages"), site)

    def land(self, warehouse: Warehouse, folder: str | None = None) -> str:
        """Write the notices and ``_manifest.json`` to a folder, by default in the namespace.

        A rerun overwrites the same notices; those no longer listed stay. Returns the folder.
        """
        target = (
            files.qualify_path(warehouse.spark, folder)
            if folder
            else warehouse.folder("notices")
        )
        listed = snapshot(self._listed_notices(), **_link_count_exprs())
        landed_count = upsert_by_slug(
            parse_latest_notices(listed.rows, self.notice_pages), target
        )
        manifest = {
            "source": self.site.listing_url,
            **listed.metrics,
            "landed_notices": landed_count,
            "scrape_timestamp": datetime.now(UTC).isoformat(),
        }
        files.write_text(f"{target}/_manifest.json", json.dumps(manifest, indent=2))
        return target

    def write_crawl_manifests(self, folder: str) -> DataFrame:
        """Write ``_manifest-<crawl_id>.json`` for each crawl, and return the manifests."""
        pages = self.listing_pages.select("crawl_id", "page_no")
        manifests = materialize(
            pages.unionByName(self._listed_notices(), allowMissingColumns=True)
            .groupBy("crawl_id")
            .agg(
                lit(self.site.listing_url).alias("source"),
                F.expr("count(page_no) AS pages"),
                *(expr.alias(name) for name, expr in _link_count_exprs().items()),
                F.expr("current_timestamp() AS scrape_timestamp"),
            )
        )
        manifest_files = manifests.selectExpr(
            "concat('_manifest-', crawl_id, '.json') AS path",
            "to_json(struct(*)) AS content",
        )
        files.write_files(manifest_files, folder)
        return manifests

    def _listed_notices(self) -> DataFrame:
        return get_listed_notices(
            extract_links(self.listing_pages, self.site), self.notice_pages
        )


def notice_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recall links and their titles from every listing page, deduplicated per page."""
    return extract_links(read_documents(spark, data_dir, "listing_pages")).drop(
        "listed_at"
    )


def notice_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text and publication date of every notice page, or its fetch error."""
    return extract_details(read_documents(spark, data_dir, "notice_pages"))


def recall_scrape(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land one JSON notice per slug along with a manifest, and read the notices back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    folder = Scraper.of_archive(spark, data_dir).land(warehouse)
    return read_by_slug(spark, folder).drop("source_file")


def scraped_recalls_to_silver(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the recall pipeline end to end: fetched pages to landed JSON, bronze and silver."""
    warehouse = warehouse or Warehouse.scratch(spark)
    folder = Scraper.of_archive(spark, data_dir).land(warehouse)
    RefreshRun(warehouse).recalls(read_notices(spark, folder))
    return warehouse.read(tables.FOOD_RECALLS)


def scrape_manifest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one manifest per crawl with counts of listing pages, notices and failed notices."""
    warehouse = warehouse or Warehouse.scratch(spark)
    folder = warehouse.folder("notices")
    return Scraper.of_archive(spark, data_dir).write_crawl_manifests(folder)


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct notice URLs that share a slug and so overwrite each other when landed."""
    return find_slug_collisions(
        extract_links(read_documents(spark, data_dir, "listing_pages"))
    )


def crawl_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each crawl's overlap with earlier crawls to detect possible coverage gaps."""
    return count_new_notices(
        extract_links(read_documents(spark, data_dir, "listing_pages"))
    )


def _link_count_exprs() -> dict[str, Column]:
    """Return manifest aggregates over ``get_listed_notices``: total and failed link counts."""
    return {
        "total_recalls": F.expr("coalesce(sum(links), 0)"),
        "errors": F.expr("coalesce(sum(IF(error IS NULL, 0, links)), 0)"),
    }
