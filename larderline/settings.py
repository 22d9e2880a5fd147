"""Performance tuning settings. Each is set like any Spark config; none affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A lookup table is broadcast only if its measured size is at most this many bytes.
BROADCAST_BYTES = Setting("spark.larderline.broadcastBytes", 32 * 1024 * 1024)

# A group with more rows than this counts as skewed: windows split it into blocks and joins salt it.
HOT_GROUP_ROWS = Setting("spark.larderline.hotGroupRows", 100_000)

# Steps that hold a partition in memory repartition larger inputs to about this many rows per task.
TASK_ROWS = Setting("spark.larderline.taskRows", 1_000_000)

# Records from CSV files larger than this many bytes are repartitioned across tasks.
LARGE_FILE_BYTES = Setting("spark.larderline.largeFileBytes", 4 * 1024 * 1024)

# Number of hash buckets per year (or other period) in a newly created merge target table.
KEY_BUCKETS = Setting("spark.larderline.keyBuckets", 4)

# Maximum bytes of input files per micro-batch, which bounds the reprocessing after a failure.
STREAM_BATCH_BYTES = Setting("spark.larderline.streamBatchBytes", 256 * 1024**3)
