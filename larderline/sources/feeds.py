"""Request definitions and CSV response parsing for the two statistical feeds."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    map_from_arrays,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from larderline import settings
from larderline.concurrency import task_count
from larderline.functions.numbers import parse_number
from larderline.functions.periods import MONTH_PATTERN, QUARTER_PATTERN
from larderline.sources.archive import read_table
from larderline.sources.folders import read_folder
from larderline.storage.files import write_files

# Columns required in every feed's responses.
COMMON_HEADERS = ("REGION", "TIME_PERIOD", "OBS_VALUE")


@dataclass(frozen=True)
class Feed:
    """A statistical feed whose series are keyed by ``region`` and the ``category`` column."""

    name: str
    raw_table: str
    category: str
    category_header: str
    period_pattern: str
    request_key: str
    start_period: str
    attributes: Sequence[str]

    @property
    def dimensions(self) -> list[str]:
        """The dimension columns, in request key order."""
        return ["measure", self.category, "tsest", "region", "freq"]

    @property
    def headers(self) -> dict[str, str]:
        """The mapping from each declared response column to its CSV header name."""
        columns = [
            "dataflow",
            *self.dimensions,
            "time_period",
            "obs_value",
            *self.attributes,
        ]
        return {name: name.upper() for name in columns} | {
            self.category: self.category_header
        }

    @property
    def required_headers(self) -> list[str]:
        return [*COMMON_HEADERS, self.category_header]

    def allowed_codes(self, request_key: str | None = None) -> dict[str, list[str]]:
        """Return the codes a request key allows per dimension; an empty position allows all."""
        key_parts = (request_key or self.request_key).split(".")
        if len(key_parts) != len(self.dimensions):
            raise ValueError(
                f"A {self.name} request key reads {'.'.join(self.dimensions)}"
            )
        return {
            name: codes.split("+")
            for name, codes in zip(self.dimensions, key_parts)
            if codes
        }

    def keys_by_region(self) -> list[str]:
        """Split the request key into one key per region, so regions can be fetched in parallel."""
        allowed = self.allowed_codes()
        return [
            ".".join(
                "+".join((allowed | {"region": [region]}).get(d, []))
                for d in self.dimensions
            )
            for region in allowed["region"]
        ]


# Each request key selects the feed's headline series for the eight states.
RETAIL = Feed(
    name="retail",
    raw_table="retail_obs",
    category="industry",
    category_header="INDUSTRY",
    period_pattern=MONTH_PATTERN,
    request_key="M1.20+41+42+43+44+45.20.1+2+3+4+5+6+7+8.M",
    start_period="2010-01",
    attributes=("unit_measure", "unit_mult", "obs_status", "obs_comment"),
)
CPI = Feed(
    name="cpi",
    raw_table="cpi_obs",
    category="index_code",
    category_header="INDEX",
    period_pattern=QUARTER_PATTERN,
    request_key="1.10001+20001.10.1+2+3+4+5+6+7+8.Q",
    start_period="2010-Q1",
    attributes=("unit_measure", "obs_status", "obs_comment"),
)
FEEDS = (RETAIL, CPI)

# A CSV field may start with a quoted part, which can contain commas, newlines and doubled quotes.
_QUOTED = r'"(?:[^"]++|"")*+"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
# Fast path: most records are a line without quotes, matched whole instead of field by field.
_PLAIN_LINE = r'[^"\r\n]*+(?=\r?\n|\z)'
_BOM_AND_BLANK_LINES = r"(?:\A\x{FEFF})?+(?:[ \t]*+\r?\n)*+(?![ \t]*+\z)"
_RECORD = rf"\G{_BOM_AND_BLANK_LINES}({_PLAIN_LINE}|{_FIELD}(?:,{_FIELD})*+)"
_RECORDS_PER_CHUNK = 2_000


def filter_headline_rows(observations: DataFrame, feed: Feed) -> DataFrame:
    """Filter to the feed's default measure, estimate type and frequency, across all series."""
    allowed = feed.allowed_codes()
    for dimension in ("measure", "tsest", "freq"):
        observations = observations.where(col(dimension).isin(allowed[dimension]))
    return observations


def read_headline_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the headline rows from the feed's raw observations table."""
    return filter_headline_rows(read_table(spark, data_dir, feed.raw_table), feed)


def filter_by_request_key(
    observations: DataFrame, feed: Feed, request_key: str, start: str
) -> DataFrame:
    """Return observations matching a request key, in well-formed periods from ``start`` onward."""
    if not re.fullmatch(feed.period_pattern.replace(r"\z", ""), start):
        raise ValueError(f"{start!r} is not a period of the {feed.name} feed")
    for dimension, codes in feed.allowed_codes(request_key).items():
        observations = observations.where(col(dimension).isin(codes))
    period = col("time_period")
    return observations.where((period >= start) & period.rlike(feed.period_pattern))


def build_response_files(requests: DataFrame, feed: Feed) -> DataFrame:
    """Convert the feed's successful responses to file rows named ``<file_id>.csv``."""
    successful = requests.where(
        f"feed = '{feed.name}' AND http_status = 200 AND body IS NOT NULL"
    )
    return successful.selectExpr(
        "concat(file_id, '.csv') AS filename",
        "octet_length(body) AS length",
        "body AS content",
    )


def get_failed_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a non-200 status or no response. Their bodies are never ingested."""
    return requests.where("http_status IS DISTINCT FROM 200").drop("body")


def land_responses(requests: DataFrame, feed: Feed, folder: str) -> None:
    """Write the feed's successful responses to a landing folder."""
    write_files(
        build_response_files(requests, feed).withColumnRenamed("filename", "path"),
        folder,
    )


def read_responses(
    spark: SparkSession, folder: str, feed: Feed, stream: bool = False
) -> DataFrame:
    """Read the CSV files in a landing folder, with the same output as ``parse_responses``.

    The listing provides file sizes without opening the files, so only large ones are shuffled.
    """
    chunks = _split_record_chunks(read_folder(spark, folder, ".csv", stream))
    is_large = col("length") > settings.LARGE_FILE_BYTES.get(spark)
    large_file_chunks = chunks.where(is_large).repartition(task_count(spark))
    return _parse_chunks(chunks.where(~is_large).unionByName(large_file_chunks), feed)


def read_archived_responses(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    """Read and parse the feed's responses archived in ``feed_files``, without landing them."""
    return parse_responses(
        build_response_files(read_table(spark, data_dir, "feed_files"), feed), feed
    )


def parse_responses(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse CSV responses into one row per record, with the feed's declared columns.

    Spark's CSV reader assigns fields by position, but the service reorders, adds and drops columns,
    so each file is parsed using its own header. Empty and missing fields are null. ``obs_value`` is
    numeric, with the raw text in ``obs_value_text``; undeclared columns go in ``other_columns``.
    The files are scanned once, and their records are rebalanced in chunks for parallel parsing.
    """
    return _parse_chunks(_split_record_chunks(files).hint("rebalance"), feed)


def has_header(body_col: str) -> Column:
    """Return whether the CSV text has a non-blank line."""
    return regexp_like(body_col, lit(_RECORD))


def parse_header_names(body_col: str) -> Column:
    """Parse column names from the first CSV record. The text must satisfy ``has_header``."""
    return _split_fields(regexp_extract(body_col, _RECORD, 1))


def _split_record_chunks(files: DataFrame) -> DataFrame:
    """Split files into chunks of raw ``records``, each with its filename, length and ``header``."""
    lines = regexp_extract_all(col("content").cast("string"), lit(_RECORD), 1)
    file_records = files.withColumn("lines", lines).select(
        "filename",
        "length",
        _split_fields(get("lines", 0)).alias("header"),
        expr("slice(lines, 2, size(lines)) AS records"),
    )
    chunks = expr(
        f"explode(transform(sequence(1, size(records) + 1, {_RECORDS_PER_CHUNK}), "
        f"start -> slice(records, start, {_RECORDS_PER_CHUNK})))"
    )
    return file_records.withColumn("records", chunks)


def _parse_chunks(chunks: DataFrame, feed: Feed) -> DataFrame:
    declared_headers = lit(list(feed.headers.values()))
    undeclared_headers = array_except("header", declared_headers)
    with_positions = chunks.withColumns(
        {
            "positions": transform(declared_headers, _position_in_header),
            "other_names": undeclared_headers,
            "other_positions": transform(undeclared_headers, _position_in_header),
            "file_id": expr(
                "try_cast(regexp_extract(filename, '^(-?[0-9]+).csv$') AS BIGINT)"
            ),
        }
    )
    # Split inside the generator so that Spark does not repeat the split in every downstream filter.
    records = with_positions.withColumn(
        "fields", explode(transform("records", _split_fields))
    )
    declared_cols = [
        expr(f"nullif(try_element_at(fields, positions[{index}]), '') AS {name}")
        for index, name in enumerate(feed.headers)
    ]
    other_values = transform(
        "other_positions", lambda pos: nullif(try_element_at("fields", pos), lit(""))
    )
    other_cols = when(
        size("other_names") > 0, map_from_arrays("other_names", other_values)
    )
    return records.select(
        "file_id",
        *declared_cols,
        other_cols.alias("other_columns"),
        expr("filename AS source_file"),
    ).withColumns(
        {"obs_value_text": col("obs_value"), "obs_value": parse_number("obs_value")}
    )


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?+', "$1")
        unescaped = replace(unquoted, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def _position_in_header(name: Column) -> Column:
    return nullif(array_position("header", name), lit(0)).cast("int")
