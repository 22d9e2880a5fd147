"""URL allowlist and blocklist matching by hash prefix, implemented entirely in Spark SQL.

Each URL is expanded into every host suffix and path prefix that a rule could match. These
expressions are equi-joined to the rules on the first four bytes of their SHA-256 digest. Candidate
matches are verified against the full digest, and the longest matching rule sets the verdict.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    inline,
    left,
    lit,
    regexp_extract,
    sha2,
    substring,
    unhex,
)

from larderline.llm.corpus import ascii_lower, salt
from larderline.operators.joins import join_lookup
from larderline.storage.scratch import Snapshot, snapshot

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SALTED_URL_KEYS = ["host", "path", "salt"]


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block, and may be of any size. A
    rule matches its host and all subdomains if the URL's path starts with the rule's path. The
    longest rule takes precedence, with ties broken by longer host and then block over allow. If no
    rule matches, ``default`` applies.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate pages and null IDs are
    preserved, other columns are ignored, and empty input gives empty output. A rule without a host
    or verdict is ignored, and one without a path covers the whole host. URLs are expanded only to
    the lengths that occur in the rules, regardless of their own length.
    """
    valid_rules = rules.where("host != '' AND verdict IS NOT NULL").select(
        ascii_lower(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
        "verdict",
    )
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        "url",
        ascii_lower(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        salt("page_id").alias("salt"),
    )
    url_digests = _url_expression_digests(parsed, valid_rules).withColumn(
        "prefix", _digest_prefix(prefix_bytes)
    )
    candidates = join_lookup(
        url_digests, _rules_by_prefix(valid_rules, prefix_bytes), ["prefix"], "inner"
    )
    matches = candidates.select(*_SALTED_URL_KEYS, "digest", inline("rules")).where(
        "digest = rule_digest"
    )
    best_matches = matches.groupBy(*_SALTED_URL_KEYS).agg(
        F.max("precedence").alias("winner")
    )
    return parsed.join(best_matches.hint("merge"), _SALTED_URL_KEYS, "left").select(
        "page_id",
        "url",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _url_expression_digests(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute a ``digest`` for each combination of a URL's host suffixes and path prefixes."""
    label_counts, dir_lengths, non_dir_lengths = rules.selectExpr(
        r"collect_set(size(split(host, '\\.')))",
        "collect_set(length(path)) FILTER (WHERE endswith(path, '/'))",
        "collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/'))",
    ).first()
    suffixes = f"array_distinct(transform({_int_array_sql(label_counts)}, n -> substring_index(host, '.', -n)))"
    prefix_lengths = (
        f"array_union(filter({_int_array_sql(dir_lengths)}, n -> substr(path, n, 1) = '/'), "
        f"filter({_int_array_sql(non_dir_lengths)}, n -> n <= length(path)))"
    )
    return (
        parsed.selectExpr(*_SALTED_URL_KEYS, f"explode({suffixes}) AS suffix")
        .selectExpr("*", f"explode({prefix_lengths}) AS length")
        .select(
            *_SALTED_URL_KEYS,
            _host_path_digest(col("suffix"), left("path", "length")).alias("digest"),
        )
    )


def _rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> Snapshot:
    precedence = (
        "struct(length(host || path) AS length, length(host) AS host_length, "
        "verdict = 'block' AS blocks, host || path AS rule, verdict)"
    )
    rule_set = expr(
        f"collect_set(struct(digest AS rule_digest, {precedence} AS precedence))"
    )
    hashed_rules = rules.withColumn(
        "digest", _host_path_digest(col("host"), col("path"))
    )
    by_prefix = hashed_rules.groupBy(_digest_prefix(prefix_bytes).alias("prefix"))
    return snapshot(by_prefix.agg(rule_set.alias("rules")))


def _host_path_digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of host and path, delimited by ``#`` because neither can contain it."""
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _digest_prefix(length: int) -> Column:
    return substring("digest", 1, length)


def _int_array_sql(values: list[int]) -> str:
    return f"CAST(array({', '.join(map(str, sorted(values)))}) AS array<int>)"
