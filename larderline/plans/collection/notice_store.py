"""Track notices across crawls: the latest record per slug and each notice's version history."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, when

from larderline.concurrency import run_concurrently
from larderline.functions.text import slug
from larderline.operators.batches import split_by_arrival
from larderline.operators.latest import latest_per_key
from larderline.operators.ordered_groups import OrderedGroups
from larderline.plans.collection.scraper import FETCH_ORDER
from larderline.sources.archive import read_documents, read_table
from larderline.sources.web_pages import extract_details
from larderline.storage.keyed import MergeOnReadTable
from larderline.storage.scratch import materialize
from larderline.storage.warehouse import BATCH, Table, Warehouse

NOTICES_BY_SLUG = Table(
    "notices_by_slug",
    "The last fetch of every notice slug in each batch, good or failed; the latest of them counts",
    partition_column=BATCH,
)
SLUG_WRITES = Table(
    "slug_writes",
    "How often each crawl fetched each notice slug",
    partition_column=BATCH,
)


class SlugStore:
    """A merge-on-read store of the latest fetch per slug, whatever order crawls are applied in.

    Each batch appends only its own latest records, so text from earlier batches is never copied.
    """

    def __init__(self, warehouse: Warehouse):
        self._notices = MergeOnReadTable(
            warehouse,
            NOTICES_BY_SLUG,
            "slug string, fetch_id bigint, url string, full_text string, publication_date string, "
            "error string, fetched_at timestamp",
            lambda fetches: latest_per_key(fetches, ["slug"], FETCH_ORDER),
        )
        schema = (
            "slug string, crawl_id bigint, first_fetched_at timestamp, writes bigint"
        )
        self._writes = MergeOnReadTable(
            warehouse, SLUG_WRITES, schema, lambda df: df.distinct()
        )

    def read(self) -> DataFrame:
        totals = (
            self._writes.read()
            .groupBy("slug")
            .agg(
                expr("min(first_fetched_at) AS first_fetched_at"),
                expr("sum(writes) AS writes"),
            )
        )
        return self._notices.read().drop("fetched_at").join(totals, "slug")

    def apply(self, fetches: DataFrame, batch_id: int) -> None:
        """Upsert the fetches of complete crawls. Reapplying a crawl is idempotent."""
        with_slug = fetches.withColumn("slug", slug("url"))
        write_counts = with_slug.groupBy("slug", "crawl_id").agg(
            expr("min(fetched_at) AS first_fetched_at"), expr("count(*) AS writes")
        )
        latest = extract_details(
            latest_per_key(with_slug.drop("crawl_id"), ["slug"], FETCH_ORDER)
        )
        run_concurrently(
            fetches.sparkSession,
            lambda: self._writes.append(write_counts, batch_id),
            lambda: self._notices.append(latest, batch_id),
        )


def build_text_history(details: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) history of each URL's text.

    Consecutive successful fetches with identical text become one row with a validity interval.
    """

    def detect_version_boundaries(window: WindowSpec) -> dict[str, Column]:
        text = col("full_text")
        next_text_differs = lead(text).over(window) != text
        return {
            "starts": ~text.eqNullSafe(lag(text).over(window)),
            "replaced_at": when(next_text_differs, lead("fetched_at").over(window)),
        }

    valid_fetches = details.where("error IS NULL AND full_text != ''")
    materialized = materialize(valid_fetches.select("url", *FETCH_ORDER, "full_text"))
    versioned = (
        OrderedGroups.of(materialized, ["url"], FETCH_ORDER)
        .with_neighbours(detect_version_boundaries, before=1, after=1)
        .with_running("version", F.sum, expr("int(starts)"))
        .rows()
    )
    return versioned.groupBy("url", expr("int(version) AS version"), "full_text").agg(
        expr("min(fetched_at) AS valid_from"),
        expr("max(replaced_at) AS valid_to"),
        expr("count(*) AS fetches"),
    )


def notice_slug_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the crawls into a slug-keyed store in two batches, and return its contents."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store = SlugStore(warehouse)
    fetches = read_table(spark, data_dir, "notice_pages")
    for batch_id, batch in enumerate(split_by_arrival(fetches, col("crawl_id"), 2)):
        store.apply(batch, batch_id)
    return store.read()


def notice_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how each notice's text changed from crawl to crawl."""
    return build_text_history(
        extract_details(read_documents(spark, data_dir, "notice_pages"))
    )
