"""Streaming jobs that monitor the scraper's fetches.

Fetches can be logged weeks late and must still be counted, so these jobs use no watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window
from pyspark.sql.streaming import DataStreamWriter

from larderline.operators.joins import join_lookup
from larderline.operators.latest import latest_per_key
from larderline.operators.ordered_groups import OrderedGroups
from larderline.operators.parsing import repartition_for_parsing
from larderline.plans.collection.scraper import FETCH_ORDER
from larderline.sources.web_pages import (
    RecallSite,
    extract_details,
    extract_links,
    fetch_failure_reason,
)
from larderline.storage.keyed import (
    BUCKET,
    KeyedTable,
    PartitionLayout,
    MergeOnReadTable,
)
from larderline.storage.scratch import materialize, snapshot
from larderline.storage.warehouse import BATCH, Table, Warehouse
from larderline.streaming.replay import replay_tables
from larderline.streaming.sink import batch_writer

LAST_GOOD_NOTICES = Table(
    "last_good_notices",
    "Each notice's last good text in each batch, if any; the latest of them counts",
    partition_column=BATCH,
)
BAD_FETCHES = Table(
    "bad_fetches", "Fetches that failed or brought no text", partition_column=BATCH
)
HOURLY_FETCH_ERRORS = Table(
    "hourly_fetch_errors", "The scraper's fetches and errors per UTC hour"
)
CRAWL_EVENTS = Table(
    "crawl_events",
    "When each crawl saw a notice listed, and fetched it",
    partition_column=BUCKET,
)
LINK_FETCHES = Table(
    "link_fetches",
    "Every listed link with the first fetch that collected it in time, if any",
)


class LastGoodNotices:
    """Maintains the last good text of each notice. A failed fetch never overwrites it.

    Each batch appends its own last good texts and failures without reading stored data. A
    late-arriving good fetch may fall between failures, so later failures are counted at read time.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._notices = MergeOnReadTable(
            warehouse,
            LAST_GOOD_NOTICES,
            "url string, fetch_id bigint, full_text string, publication_date string, "
            "fetched_at timestamp",
            lambda fetches: latest_per_key(fetches, ["url"], FETCH_ORDER),
        )
        schema = "url string, fetched_at timestamp, fetch_id bigint"
        warehouse.create_if_missing(BAD_FETCHES, schema)

    def read(self) -> DataFrame:
        last_good = self._notices.read()
        cutoffs = snapshot(
            last_good.selectExpr("url", "struct(fetched_at, fetch_id) AS last_good")
        )
        failure_counts = (
            join_lookup(self._warehouse.read(BAD_FETCHES), cutoffs, ["url"], "inner")
            .groupBy("url")
            .agg(
                expr("count_if(struct(fetched_at, fetch_id) > last_good) AS bad_since")
            )
        )
        return (
            last_good.join(failure_counts, "url", "left")
            .fillna(0, "bad_since")
            .drop("fetched_at")
        )

    def writer(self, fetches: DataFrame) -> DataStreamWriter:
        return batch_writer(
            self._warehouse, LAST_GOOD_NOTICES.name, fetches, self._apply
        )

    def _apply(self, fetches: DataFrame, batch_id: int) -> None:
        parsed = extract_details(repartition_for_parsing(fetches, "fetch_id"))
        details = materialize(parsed.drop("crawl_id", "error"))
        bad_fetches = details.where("full_text = ''").select("url", *FETCH_ORDER)
        good_fetches = details.where("full_text != ''")
        all_fetches = good_fetches.unionByName(
            bad_fetches.select("url"), allowMissingColumns=True
        )
        self._warehouse.append(BAD_FETCHES, bad_fetches, batch_id)
        self._notices.append(self._notices.resolve(all_fetches), batch_id)


class HourlyFetchErrors:
    """Maintains the fetch error rate per one-hour tumbling window. State is one row per hour."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        schema = (
            "window_start timestamp, fetches bigint, errors bigint, error_rate double"
        )
        keys = ["window_start"]
        yearly_layout = PartitionLayout(
            keys, period="unix_seconds(window_start) div (365 * 86400)", buckets=1
        )
        self._hours = KeyedTable(
            warehouse, HOURLY_FETCH_ERRORS, schema, keys, yearly_layout
        )

    def read(self) -> DataFrame:
        return self._hours.read()

    def writer(self, fetches: DataFrame) -> DataStreamWriter:
        counts = fetches.groupBy(window("fetched_at", "1 hour")).agg(
            count("*").alias("fetches"), count(fetch_failure_reason()).alias("errors")
        )
        rates = counts.selectExpr(
            "window.start AS window_start",
            "fetches",
            "errors",
            "errors / fetches AS error_rate",
        )
        return batch_writer(
            self._warehouse, HOURLY_FETCH_ERRORS.name, rates, self._apply
        )

    def _apply(self, updated_windows: DataFrame, _batch_id: int) -> None:
        self._hours.upsert(updated_windows)


class LinkFetches:
    """Matches each listed link to its first subsequent successful fetch within a time limit.

    A stream-stream join would pair every link for a URL with every fetch of it, and would never
    emit the latest unmatched links. Instead, both streams are unioned into one event log, where
    each link is matched to the next fetch. The log and the result are partitioned into ranges of
    ``crawl_span`` crawl IDs, and a batch reads and rewrites only the partitions for its crawls.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        site: RecallSite = RecallSite(),
        limit_seconds: int = 3600,
        crawl_span: int = 16,
    ):
        self._warehouse = warehouse
        self._site = site
        self._limit_seconds = limit_seconds
        self._links = KeyedTable(
            warehouse,
            LINK_FETCHES,
            "listing_id bigint, url string, listed_at timestamp, fetch_id bigint, "
            "delay_seconds double, crawl_id bigint",
            keys=["crawl_id", "url"],
            layout=PartitionLayout(hashed=["url"], period=f"crawl_id div {crawl_span}"),
        )

    def read(self) -> DataFrame:
        return self._links.read().drop("crawl_id")

    def writer(self, listing_pages: DataFrame, fetches: DataFrame) -> DataStreamWriter:
        links = extract_links(listing_pages, self._site).selectExpr(
            "crawl_id", "url", "listed_at AS happened_at", "listing_id"
        )
        successful_fetches = fetches.where(fetch_failure_reason().isNull()).selectExpr(
            "crawl_id", "url", "fetched_at AS happened_at", "fetch_id"
        )
        events = links.unionByName(successful_fetches, allowMissingColumns=True)
        return batch_writer(self._warehouse, LINK_FETCHES.name, events, self._apply)

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        self._links.refresh_from_log(CRAWL_EVENTS, events, batch_id, self._match)

    def _match(self, events: DataFrame) -> DataFrame:
        """Find each link's next fetch using a running minimum in reverse chronological order.

        On equal timestamps, fetches sort before links so that they still match.
        """
        events_with_age = events.withColumn("age", expr("-unix_micros(happened_at)"))
        fetch = expr("IF(fetch_id IS NULL, NULL, struct(-age AS micros, fetch_id))")
        ordered_events = OrderedGroups.of(
            events_with_age, self._links.keys, ["age", "listing_id"]
        )
        links = (
            ordered_events.with_running("next", F.min, fetch)
            .rows()
            .where("listing_id IS NOT NULL")
        )
        within_limit = f"delay <= {self._limit_seconds}"
        return links.withColumn("delay", expr("(next.micros + age) / 1e6")).selectExpr(
            "crawl_id",
            "listing_id",
            "url",
            "happened_at AS listed_at",
            f"IF({within_limit}, next.fetch_id, NULL) AS fetch_id",
            f"IF({within_limit}, delay, NULL) AS delay_seconds",
        )


def stream_notice_last_good(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the fetches and return each notice's last good text and subsequent failure count."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return replay_tables(warehouse, data_dir, LastGoodNotices, "notice_pages")


def stream_fetch_error_windows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream the fetches and return the scraper's hourly error rate."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return replay_tables(warehouse, data_dir, HourlyFetchErrors, "notice_pages")


def stream_link_fetch_join(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream listings and fetches and return each link with its fetch within an hour, if any."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return replay_tables(
        warehouse, data_dir, LinkFetches, "listing_pages", "notice_pages"
    )
