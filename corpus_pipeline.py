"""A five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the previous stage's output.
All stages except the last preserve the input schema, including extra columns. Every stage handles
texts of any length without truncation and returns an empty result for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from larderline.llm import (
    bpe,
    exact_duplicates,
    language,
    mixing,
    near_duplicates,
    queries,
)
from larderline.llm.corpus import filter_documents, text_bytes, text_hash, word_count
from larderline.storage.scratch import materialize_from

# Below this score, the predicted language family or the language within it is ambiguous.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents with low-confidence predictions.

    Null texts and texts without letters are dropped, as are all rows if none has a ``lang`` label.
    Duplicate rows are kept or dropped together. A null ``lang`` is filled with the prediction.
    """
    model = language.fit_language_model(docs.where(~queries.is_in_fold(0, 5)))
    scored = language.identify_languages(
        docs.select(struct("*").alias("doc"), "text"), model
    )
    confident = scored.where(col("score") >= MIN_LANGUAGE_SCORE)
    doc_with_lang = col("doc").withField("lang", coalesce("doc.lang", "lang_pred"))
    return confident.select(doc_with_lang.alias("doc")).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case, and keep the row with the largest id.

    Null text is treated as empty and a null id as the smallest. Duplicate rows collapse to one.
    """
    return filter_documents(docs, exact_duplicates.find_exact_duplicates(docs), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    A text without words forms its own cluster. Null ids sort last. Duplicate rows collapse to one.
    """
    clusters = near_duplicates.find_near_duplicates(docs, width=5, threshold=0.75)
    return filter_documents(docs, clusters, "first")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source weights, emitting each row 0 to 3 times.

    A null source counts as a separate source, texts without words are dropped, and duplicate rows
    are sampled individually.
    """
    size = word_count("text").alias("size")
    sized = docs.select(struct("*").alias("doc"), "doc_id", "source", size, text_hash())
    mixed = mixing.mix_sources(sized, queries.source_weights, share=1.0, max_repeats=3)
    return mixed.selectExpr("doc", "explode(array_repeat(0, mix.copies))").select(
        "doc.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether ``token_ids`` decode to its text.

    A null text has no tokens. Only ``doc_id``, ``lang`` and ``source`` are passed through.
    """
    texts = docs.select("doc_id", "lang", "source", "text")
    return bpe.encode_and_decode(texts, queries.read_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        *queries.token_digests(),
        (col("decoded") == text_bytes()).alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each intermediate result."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize_from(partial(stage, spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
