"""Column expressions and joins shared by the corpus operators."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_count,
    row_number,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from larderline.operators.joins import join_lookup
from larderline.storage.scratch import snapshot

# Number of salt buckets used to spread a group of any size across tasks.
NUM_SALTS = 4_096


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def text_hash() -> Column:
    """Hash ``text`` to distinguish documents with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def document_key() -> Column:
    """Return a non-null composite key of ``doc_id`` and ``text_hash``."""
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash())


def salt(*columns: str | Column) -> Column:
    """Return a deterministic salt below ``NUM_SALTS`` that is stable across recomputation."""
    return pmod(xxhash64(*columns), lit(NUM_SALTS))


def uniform(column: str) -> Column:
    """Return a uniform pseudorandom value in [0, 1) determined only by the column's value."""
    return pmod(xxhash64(column), lit(1 << 52)) / (1 << 52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, using a salted join to avoid skew.

    Groups are partially aggregated before the shuffle, and the results are replicated for each salt
    in the group. Null keys form a group. ``df`` is read twice, so materialize it if it is expensive.
    """
    salted = df.withColumns({"_group": struct(*keys), "_salt": salt(salt_by)})
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = salted.groupBy("_group").agg(
        collect_set("_salt").alias("_salt"), *agg_exprs
    )
    replicated = groups.withColumn("_salt", explode("_salt"))
    return salted.join(replicated.hint("merge"), ["_group", "_salt"]).drop(
        "_group", "_salt"
    )


def filter_documents(docs: DataFrame, decisions: DataFrame, keep_col: str) -> DataFrame:
    """Return the rows of ``docs`` flagged by ``keep_col`` in ``decisions``, with all their columns.

    ``decisions`` has one row per document, keyed by ``doc_id`` and ``text_hash``. Rows sharing a key
    are deduplicated, keeping the one whose other columns sort first as JSON. Only dropped or
    duplicate keys are joined, so no text is shuffled when there are few of them.
    """
    key = unique_column_name(docs, "_key")
    rank = unique_column_name(docs, "_rank")
    by_key = decisions.groupBy(struct("doc_id", "text_hash").alias(key))
    key_stats = by_key.agg(bool_or(keep_col).alias("kept"), count("*").alias("repeats"))
    affected_keys = snapshot(
        key_stats.where("NOT kept OR repeats > 1"), repeated=count_if("kept")
    )
    keyed = docs.withColumn(key, document_key())
    unique_docs = join_lookup(
        keyed, affected_keys.select(key), [key], "left_anti"
    ).drop(key)
    if not affected_keys.metrics["repeated"]:
        return unique_docs
    duplicates = join_lookup(
        keyed, affected_keys.where("kept").select(key), [key], "left_semi"
    )
    sort_key = to_json(
        struct(*(_quoted_column(name) for name in docs.columns if name != "text"))
    )
    ranked = duplicates.withColumn(
        rank, row_number().over(Window.partitionBy(key).orderBy(sort_key))
    )
    return unique_docs.union(ranked.where(col(rank) == 1).drop(key, rank))


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
