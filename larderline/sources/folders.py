"""Select and read whole files from landing folders, in batch or streaming mode."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_like, translate
from pyspark.sql.streaming import DataStreamReader

from larderline import settings
from larderline.concurrency import task_count
from larderline.functions.text import last_path_segment
from larderline.storage.files import COLON_PLACEHOLDER, SCHEME_AND_HOST, qualify_path

# A file stream stops tracking, and skips, files that are this much older than its newest file.
_MAX_FILE_AGE = "36500d"

# Spark's default file open cost of 4 MB limits a task to 32 files, however small they are.
_SMALL_FILE_BYTES = 16 * 1024


def is_ingestible(path_col: str, suffix: str) -> Column:
    """Return whether the file at a relative path is eligible for ingestion.

    Eligible files are directly in the folder and have the suffix (case-sensitive). Manifests and
    hidden files, whose names start with ``_`` or ``.``, are excluded.
    """
    return regexp_like(path_col, lit(rf"\A[^_./][^/]*{re.escape(suffix)}\z"))


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that processes each file once, regardless of age, in size-limited batches."""
    batch_bytes = settings.STREAM_BATCH_BYTES.get(spark)
    return spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=batch_bytes
    )


def read_folder(
    spark: SparkSession, folder: str, suffix: str, stream: bool = False
) -> DataFrame:
    """Read a folder into one row per non-empty, ingestible file.

    The columns are ``path``, ``filename``, ``length``, ``modified_at`` and ``content``.
    """
    uri = qualify_path(spark, folder)
    depth = re.sub(SCHEME_AND_HOST, "", uri, count=1).count("/") + 1
    direct_child_pattern = rf"\A{SCHEME_AND_HOST}(?:/[^/]+){{{depth}}}\z"
    reader = file_stream_reader(spark) if stream else spark.read
    # Recursive lookup stops Spark from inferring a partition from a subfolder like "year=2024".
    raw_files = reader.load(
        uri,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary",
        pathGlobFilter=f"[!_.]*{suffix}",
        recursiveFileLookup=True,
    ).where(regexp_like("_metadata.file_path", lit(direct_child_pattern)))
    path = translate("path", COLON_PLACEHOLDER, ":")
    files = raw_files.select(
        path.alias("path"),
        last_path_segment(path).alias("filename"),
        expr("_metadata.file_size AS length"),
        expr("modificationTime AS modified_at"),
        "content",
    )
    return _coalesce_small_files(files)


def _coalesce_small_files(files: DataFrame) -> DataFrame:
    """Coalesce small files to one partition per core, for fewer output files without a shuffle.

    Spark orders files by size, so coalescing them all would put the largest into one task. The
    filters on ``length`` use only listing metadata and do not open any files.
    """
    small_files = files.where(col("length") <= _SMALL_FILE_BYTES)
    coalesced = small_files.coalesce(task_count(files.sparkSession))
    return files.where(col("length") > _SMALL_FILE_BYTES).unionByName(coalesced)
