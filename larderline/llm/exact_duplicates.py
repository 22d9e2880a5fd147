"""Exact duplicate detection using content-defined chunking, implemented entirely in Spark SQL.

Each text is split at content-defined boundaries. Every chunk gets an identifier that is checked for
hash collisions, and the text is represented by its recipe: the ordered list of those identifiers.
Equal recipes imply equal texts. Chunks are shuffled once for the collision check; full documents
are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from larderline.llm.corpus import ascii_lower, text_hash, with_group_aggregates
from larderline.operators.joins import join_lookup
from larderline.storage.scratch import materialize, snapshot

# Candidate chunk boundaries: the end of a sentence or line, or 1,024 characters without either.
_PHRASE_PATTERN = r"[^.\n]{1,1024}+[.\n]?|[.\n]{1,1024}+"
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "text_sha256"]


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 2_048, digest_bits: int = 64
) -> DataFrame:
    """Group identical texts, ignoring ASCII case, and mark the largest ``doc_id`` in each as kept.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``text_sha256`` (of the lowercased
    text), ``keep_id``, ``group_size`` and ``kept``. The mean chunk size and digest length affect
    performance but never the result.

    Null text is treated as empty. Duplicate rows count toward the group size, and exactly one row
    per group is kept. A null id ranks below any other. Texts are compared without truncation, other
    columns are ignored, and empty input yields an empty result.
    """
    recipes = materialize(build_chunk_recipes(docs, chunk_bytes, digest_bits))
    doc_key = struct("doc_id", "text_hash")
    grouped = with_group_aggregates(
        recipes,
        ["recipe"],
        "doc_id",
        keeper=F.max(doc_key),
        group_size=F.sum("repeats"),
    )
    return grouped.withColumn("repeat", explode(sequence(lit(1), "repeats"))).select(
        *_DOCUMENT_COLUMNS,
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((col("keeper") == doc_key) & (col("repeat") == 1)).alias("kept"),
    )


def build_chunk_recipes(
    docs: DataFrame, chunk_bytes: int, digest_bits: int
) -> DataFrame:
    """Return the ``recipe`` and row count (``repeats``) of each distinct document.

    A chunk is identified by its digest and its rank among the distinct chunks with that digest.
    """
    chunks = content_defined_chunks(docs, chunk_bytes).withColumn(
        "digest", shiftrightunsigned(xxhash64("chunk"), 64 - digest_bits)
    )
    by_digest = chunks.groupBy("digest").agg(
        sort_array(collect_set("chunk")).alias("contents")
    )
    collisions = snapshot(by_digest.where("size(contents) > 1"))
    chunk_ids = join_lookup(chunks, collisions, ["digest"]).selectExpr(
        *_DOCUMENT_COLUMNS,
        "position",
        "struct(digest, coalesce(array_position(contents, chunk), 1L) AS variant) AS identifier",
    )
    return chunk_ids.groupBy(*_DOCUMENT_COLUMNS).agg(
        expr(
            "sort_array(collect_set(struct(position, identifier))).identifier AS recipe"
        ),
        expr("count_if(position = 0) AS repeats"),
    )


def content_defined_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each lowercased text into ``position`` and ``chunk`` rows; empty text yields one row.

    A phrase's hash determines whether it ends a chunk, with probability proportional to its length.
    An edit therefore changes only the chunks it overlaps.
    """
    lowercased = docs.select(
        "doc_id", text_hash(), ascii_lower(coalesce("text", lit(""))).alias("folded")
    )
    phrases = lowercased.select(
        "doc_id",
        "text_hash",
        sha2("folded", 256).alias("text_sha256"),
        regexp_extract_all("folded", lit(_PHRASE_PATTERN), 0).alias("phrases"),
    )
    is_boundary = f"pmod(xxhash64(phrase), {chunk_bytes}) < octet_length(phrase)"
    boundaries = f"transform(phrases, (phrase, i) -> IF({is_boundary}, i + 1, NULL))"
    ends = f"array_append(filter({boundaries}, stop -> stop < size(phrases)), size(phrases))"
    start = "coalesce(get(ends, i - 1), 0)"
    chunk = f"array_join(slice(phrases, {start} + 1, stop - {start}), '')"
    return phrases.withColumn("ends", expr(ends)).selectExpr(
        *_DOCUMENT_COLUMNS,
        f"posexplode_outer(transform(ends, (stop, i) -> {chunk})) AS (position, chunk)",
    )
