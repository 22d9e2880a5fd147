"""Upsert notices by slug into JSON array files of a few megabytes each.

One file per notice would produce too many files to list. A slug stays in the file it was first
written to, and each file is replaced atomically, so an interrupted job neither loses nor duplicates
notices.
"""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
)

from larderline.functions.text import slug
from larderline.operators.latest import latest_per_key
from larderline.sources.notices import NOTICE_FIELDS, read_notices
from larderline.storage import files
from larderline.storage.scratch import snapshot

FILE_BYTES = 8 * 1024 * 1024
_FILE_NAME_TEMPLATE = "notices-%05d.json"
_FILE_NUMBER_PATTERN = r"^notices-(\d+)\.json$"


def upsert_by_slug(notices: DataFrame, folder: str) -> int:
    """Upsert notices into ``folder`` and return the total number of notices it then holds.

    ``notices`` must have one row per ``slug``. Each replaces any existing notice with the same
    slug; other existing notices are retained.
    """
    spark = notices.sparkSession
    matches = (
        re.match(_FILE_NUMBER_PATTERN, name) for name in files.list_names(folder)
    )
    next_file_number = max((int(match[1]) + 1 for match in matches if match), default=0)
    current = notices.selectExpr("*", "true AS is_fresh", "string(NULL) AS source_file")
    if next_file_number:
        combined = current.unionByName(
            read_by_slug(spark, folder).withColumn("is_fresh", lit(False))
        )
        current = latest_per_key(
            combined, ["slug"], ["is_fresh"], source_file=F.max("source_file")
        )
    merged = snapshot(current, new_slugs=expr("count_if(source_file IS NULL)"))

    new_bytes = merged.size_bytes * merged.metrics["new_slugs"] / max(merged.count, 1)
    num_new_files = max(1, math.ceil(new_bytes / FILE_BYTES))
    new_file_number = expr(
        f"{next_file_number} + pmod(xxhash64(slug), {num_new_files})"
    )
    path = coalesce("source_file", format_string(_FILE_NAME_TEMPLATE, new_file_number))
    files.write_files(_changed_files(merged.rows.withColumn("path", path)), folder)
    return merged.count


def read_by_slug(spark: SparkSession, folder: str) -> DataFrame:
    """Read the notices written by ``upsert_by_slug``, with their ``slug`` and ``source_file``."""
    notices = read_notices(spark, folder).where(
        col("source_file").rlike(_FILE_NUMBER_PATTERN)
    )
    return notices.select(slug("url").alias("slug"), "*")


def _changed_files(notices: DataFrame) -> DataFrame:
    """Return the ``path`` and ``content`` of each file that contains an upserted notice."""
    records = sort_array(collect_list(to_json(struct("slug", *NOTICE_FIELDS))))
    content = format_string("[\n%s\n]\n", array_join(records, ",\n"))
    grouped = notices.groupBy("path").agg(
        content.alias("content"), expr("any(is_fresh) changed")
    )
    return grouped.where("changed")
