"""A quality filter that rejects documents with unusually high perplexity under a reference model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exp, expr, log

from larderline.llm import kneser_ney
from larderline.operators.joins import join_null_safe
from larderline.storage.scratch import materialize, snapshot

# Log perplexities are compared in buckets of width 0.001, about 0.1 percent in perplexity.
_STEPS = 1_000


def score_quality(
    docs: DataFrame, reference_docs: DataFrame, keep_quantile: float = 0.9
) -> DataFrame:
    """Score ``docs`` with a Kneser-Ney model of all ``reference_docs``, using per-language cutoffs.

    Returns one row per document: ``doc_id``, ``text_hash``, ``lang``, ``n_words``, ``perplexity``,
    the ``threshold`` at the ``keep_quantile`` of all documents in its language, and a ``kept``
    flag. Documents also in ``reference_docs`` were seen in training, which lowers their perplexity.

    Texts that are null or have no words get null perplexity and are not kept. Long texts are not
    truncated. Null is treated as its own language. Ties at the threshold are all kept, and
    duplicate rows count separately. With no reference text all words are equally likely, so every
    document with words is kept. Other columns are ignored, and empty input gives empty output.
    """
    scored_docs = materialize(
        kneser_ney.compute_perplexity(docs, kneser_ney.train(reference_docs))
    )
    bucketed_docs = scored_docs.withColumn("step", ceil(log("perplexity") * _STEPS))
    lang_window = Window.partitionBy("lang")
    cumulative_fraction = F.sum("count").over(lang_window.orderBy("step")) / F.sum(
        "count"
    ).over(lang_window)
    cutoffs = (
        bucketed_docs.where("step IS NOT NULL")
        .groupBy("lang", "step")
        .count()
        .withColumn("share", cumulative_fraction)
        .where(col("share") >= keep_quantile)
        .groupBy("lang")
        .agg(F.min("step").alias("cut"))
    )
    return join_null_safe(bucketed_docs, snapshot(cutoffs), ["lang"], "left").select(
        *scored_docs.columns,
        exp(col("cut") / _STEPS).alias("threshold"),
        expr("coalesce(step <= cut, false) AS kept"),
    )
