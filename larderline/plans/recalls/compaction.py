"""Small-file compaction of recall notices into JSON Lines files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from larderline.functions.periods import utc_year
from larderline.sources.notices import parse_notices, read_archived_notice_files
from larderline.storage.warehouse import Table, Warehouse

COMPACTED_NOTICES = Table(
    "compacted_notices",
    "All landed recall notices as JSON lines, in one folder per year of landing",
    partition_column="landed_year",
    format="json",
)


def compact_notices(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Compact the notices in ``files`` (as returned by ``read_folder``) and verify the row count.

    Rebalancing lets Spark size output files by coalescing small partitions and splitting large ones.
    """
    notices = parse_notices(files, utc_year("modified_at").alias("landed_year"))
    metrics = Observation()
    observed = notices.hint("rebalance", "landed_year").observe(
        metrics, expr("count(*) AS rows")
    )
    compacted = warehouse.replace(COMPACTED_NOTICES, observed)
    read_count = compacted.where("url IS NOT NULL").count()
    if read_count != metrics.get["rows"]:
        raise RuntimeError(
            f"Compacted {metrics.get['rows']} notices but read back {read_count}"
        )
    return compacted


def notice_compaction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compact the notice files into JSON Lines partitioned by landing year, and read them back."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return compact_notices(warehouse, read_archived_notice_files(spark, data_dir))
