"""Read recall notices from JSON files, each containing one object or an array of objects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    forall,
    from_json,
    inline,
    isnotnull,
    json_array_length,
    lit,
    transform,
    when,
)

from larderline.sources.archive import read_documents
from larderline.sources.arrivals import stream_new_files
from larderline.sources.folders import is_ingestible, read_folder
from larderline.storage.files import is_safe_relative_path, write_files

SUFFIX = ".json"
NOTICE_FIELDS = ("url", "title", "full_text", "publication_date", "error")

_NOTICE_TYPE = f"struct<{', '.join(f'{name}: string' for name in NOTICE_FIELDS)}>"
# Strict JSON, with strings of any length.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_notice_json(body: Column) -> Column:
    """Parse JSON text into an array of notices with the declared schema, or null if malformed.

    Spark ignores anything after the first JSON value. To detect trailing content, the text is
    wrapped in an envelope whose final sentinel field is reached only if the value is followed by
    nothing, or by extra fields. To reject those, the text must also parse as a single element when
    wrapped in an array.
    """
    object_envelope = concat(lit('{"one":'), body, lit(',"whole":true}'))
    array_envelope = concat(lit('{"many":'), body, lit(',"whole":true}'))
    envelope = from_json(
        when(body.rlike(r"\A\s*\{"), object_envelope).otherwise(array_envelope),
        f"one {_NOTICE_TYPE}, many array<{_NOTICE_TYPE}>, whole boolean",
        _JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        objects = coalesce(parsed["many"], array(parsed["one"]))
        return when(parsed["whole"] & forall(objects, isnotnull), objects)

    is_single_value = json_array_length(concat(lit("["), body, lit("]"))) == 1
    return when(is_single_value, transform(array(envelope), unwrap)[0])


def parse_notices(files: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse ``content`` into one row per notice with a non-null URL, adding ``source_file``."""
    notices = inline(parse_notice_json(col("content").cast("string")))
    return files.select(notices, expr("filename AS source_file"), *extra_cols).where(
        "url IS NOT NULL"
    )


def read_notices(
    spark: SparkSession, folder: str, stream: bool = False, ledger: str | None = None
) -> DataFrame:
    """Read notices from a landing folder, skipping manifests and malformed files.

    Streaming with a ``ledger`` folder uses ``stream_new_files``, which is much faster when there
    are many files.
    """
    if stream and ledger:
        return parse_notices(stream_new_files(spark, folder, SUFFIX, ledger))
    return parse_notices(read_folder(spark, folder, SUFFIX, stream))


def read_archived_notice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingestible files archived in the ``notice_files`` table."""
    files = read_documents(spark, data_dir, "notice_files").where(
        is_ingestible("path", SUFFIX)
    )
    return files.selectExpr("path AS filename", "modified_at", "body AS content")


def read_archived_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the archived notice files, without landing them."""
    return parse_notices(read_archived_notice_files(spark, data_dir))


def land_notice_files(notice_files: DataFrame, folder: str) -> None:
    """Restore archived notice files to a landing folder."""
    files = notice_files.where(is_safe_relative_path("path")).withColumnRenamed(
        "body", "content"
    )
    write_files(files, folder)
