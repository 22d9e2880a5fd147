"""Queries that run the operators with production parameters on a directory of corpus tables.

Where a query has an equivalent DuckDB statement, it is defined right after the query.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from larderline.concurrency import task_count
from larderline.llm import (
    bpe,
    exact_duplicates,
    language,
    mixing,
    near_duplicates,
    quality,
    repeats,
    search,
    toxicity,
    url_filter,
)
from larderline.llm.corpus import word_count
from larderline.operators.joins import join_lookup
from larderline.storage.scratch import materialize, snapshot

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are fewer partitions than cores."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = task_count(spark)
    return (
        docs
        if docs.rdd.getNumPartitions() >= num_cores
        else docs.repartition(num_cores, "doc_id")
    )


def read_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Read the multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def source_weights(sources: Sequence[mixing.Source]) -> dict[mixing.Source, int]:
    """Assign the weights 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle((5, 2, 1))))


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of comma-joined ``token_ids`` and ``decoded``."""
    return [
        expr("bigint(size(token_ids)) AS n_tokens"),
        expr(
            "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256"
        ),
        expr("sha2(decoded, 256) AS decoded_sha256"),
    ]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing every copy of repeated 200-byte substrings."""
    docs = read_documents(spark, data_dir)
    return repeats.remove_duplicate_substrings(
        docs, min_bytes=200, keep_first=False
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = read_documents(spark, data_dir).withColumn("held_out", is_in_fold(0, 5))
    model = language.fit_language_model(docs.where("NOT held_out"))
    predictions = language.identify_languages(
        docs.select("doc_id", "held_out", "text"), model
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_family")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules = spark.sql(
        f"VALUES {', '.join(map(repr, URL_RULES))} AS rules(host, path, verdict)"
    )
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules).drop(
        "url"
    )


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, parsed.host, parsed.path, rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1) ON true
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    train_labels = read_table(spark, data_dir, "labels").where(~is_in_fold(1, 3))
    model = toxicity.fit_toxicity_model(docs, train_labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_in_fold(1, 3).alias("held_out"),
        "score",
        expr("int(score >= 0.7D) AS predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix the size of the corpus."""
    docs = read_documents(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return mixing.mix_sources(
        doc_sizes, source_weights, share=1.0, max_repeats=3
    ).selectExpr(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        "size * mix.copies AS taken",
        "source",
        "mix.copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, training on those labelled high quality."""
    docs = read_documents(spark, data_dir)
    train_ids = (
        read_table(spark, data_dir, "labels")
        .where("quality = 1")
        .select("doc_id")
        .distinct()
    )
    train_docs = join_lookup(
        docs.select("doc_id", "text"), snapshot(train_ids), ["doc_id"], "left_semi"
    )
    return quality.score_quality(docs, train_docs, keep_quantile=0.9).drop("text_hash")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize("embedding", 64).alias("vector")
    )
    return search.top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity of at least 0.75."""
    groups = near_duplicates.find_near_duplicates(
        read_documents(spark, data_dir), 5, 0.75
    )
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks = read_vocabulary(tokenizer_dir)
    encoded = bpe.encode_texts(
        read_documents(spark, data_dir).select("doc_id", "text"), ranks
    )
    return bpe.decode_tokens(encoded.drop("text"), ranks).select(
        "doc_id", *token_digests()
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained after case-insensitive exact deduplication."""
    groups = exact_duplicates.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY folded ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(folded) AS text_sha256
FROM (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""
