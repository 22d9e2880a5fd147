"""An interpolated modified Kneser-Ney bigram model (Chen and Goodman, 1998) with sharded counts.

    P(w | v) = (count(v w) - discount) / count(v .) + backoff(v) * P(w)

There are three discounts, for counts of 1, 2 and 3+, and P(w) is smoothed in the same way from
the number of distinct words that precede w. Per-word statistics are bounded in size and broadcast.
Bigram counts grow with the training corpus, so they stay sharded and are looked up with a join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, monotonically_increasing_id

from larderline.llm.corpus import text_bytes, text_hash
from larderline.llm.hashing import run_starts, hash_words
from larderline.llm.sharded_counts import (
    BLOCK_PAIRS,
    PairShards,
    pack_columns,
    pair_keys,
    unpack_columns,
)
from larderline.llm.tasks import chunk_by_size, map_groups, map_rows, shard_count, share
from larderline.storage.scratch import materialize

UNKNOWN, BOUNDARY = 0, 1

_SHARD_TEXT_BYTES = 8 * 1024 * 1024
# Log probabilities are summed in fixed point, so results do not depend on summation order.
_LOG_PROB_RESOLUTION = 2.0**-16
# Fallback for when the counts of counts are too sparse to estimate discounts.
_DEFAULT_DISCOUNTS = np.array([0, 0.5, 1, 1.5])


@dataclass(frozen=True)
class WordTables:
    """Per-word lookup tables, plus the bigram counts among the most frequent words."""

    ids: np.ndarray
    discounts: np.ndarray
    # Indexed by word id: the count mass freed by discounting its bigrams, backoff(v), and P(w).
    freed: np.ndarray
    backoff: np.ndarray
    unigram: np.ndarray
    common_counts: np.ndarray

    def log_floor(self, bigrams: np.ndarray) -> np.ndarray:
        """Return each bigram's fixed-point backoff log probability, as if it were unseen."""
        return _to_fixed_point(
            np.log(self.backoff[bigrams[0]].astype(float) * self.unigram[bigrams[1]])
        )

    def log_gain(self, bigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the amount to add to ``log_floor`` for bigrams observed ``counts`` times."""
        backoff_mass = self.freed[bigrams[0]].astype(float) * self.unigram[bigrams[1]]
        return _to_fixed_point(
            np.log1p((counts - self.discounts[np.minimum(counts, 3)]) / backoff_mass)
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model: broadcast ``WordTables`` and bigram counts with one row per shard."""

    words: Broadcast
    counts: DataFrame
    shards: PairShards


def train(
    reference_docs: DataFrame, hash_bits: int = 22, common_words: int = 1_024
) -> KneserNeyModel:
    """Train a model by counting all unigrams and bigrams in the ``text`` column.

    Words are split on ASCII whitespace and keep their case and punctuation. They are hashed into
    ``2 ** hash_bits`` buckets, so none are dropped. Bigrams among the ``common_words`` most
    frequent words would be hot join keys, so their counts are also broadcast; that setting does
    not affect results.
    """
    texts = reference_docs.select(text_bytes().alias("data"))
    total_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    shards = PairShards(shard_count(reference_docs, total_bytes, _SHARD_TEXT_BYTES))

    def emit_bucket_counts(row: tuple) -> np.ndarray:
        buckets = _word_buckets(row.data, 1 << hash_bits)
        return np.stack([np.zeros_like(buckets), buckets, np.ones_like(buckets)])

    (frequency,) = shards.to_matrix(
        shards.sum_pairs(texts, emit_bucket_counts), (1, 1 << hash_bits)
    )
    by_frequency = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    word_ids = np.full(len(frequency), UNKNOWN, np.int32)
    vocab_size = len(by_frequency) + 2
    word_ids[by_frequency] = np.arange(2, vocab_size)
    word_ids_bc = share(reference_docs.sparkSession, word_ids)
    counts = materialize(
        shards.sum_pairs(
            texts, lambda row: _extract_bigrams(row.data, word_ids_bc.value, 1)
        )
    )

    def filter_common_bigrams(row: tuple) -> np.ndarray:
        bigrams = shards.open(*row)
        return bigrams[:, bigrams[:2].max(axis=0) < common_words]

    common_counts = shards.to_matrix(
        shards.sum_pairs(counts, filter_common_bigrams), (common_words, common_words)
    )
    word_stats = shards.sum_pairs(
        counts, lambda row: _word_statistics(shards.open(*row))
    )
    tables = _build_word_tables(
        word_ids, shards.to_matrix(word_stats, (7, vocab_size)), common_counts
    )
    return KneserNeyModel(share(reference_docs.sparkSession, tables), counts, shards)


def compute_perplexity(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``n_words`` and ``perplexity`` per document.

    The end-of-text token is also scored. Texts with no words have null perplexity. Documents are
    processed in blocks: less frequent bigrams are sent to the shards that hold their counts, which
    return one partial sum per document and shard, so the text itself is never shuffled.
    """
    tables_bc, shards = model.words, model.shards

    def build_requests(rows: Iterator) -> Iterator[tuple]:
        for block in chunk_by_size(
            rows, lambda row: len(row.data) + 256, 8 * BLOCK_PAIRS
        ):
            yield from _build_shard_requests(block, tables_bc.value, shards)

    def score_requests(rows: Iterator) -> Iterator[tuple]:
        keys, counts = np.array([-1]), np.array([0])
        for row in rows:
            if row.documents is not None:
                yield row.block, None, row.documents
            elif row.block is None:
                shard_bigrams = shards.open(row.shard, row.packed)
                keys = pair_keys(shard_bigrams)
                counts = shard_bigrams[2]
            else:
                bigrams = shards.open(row.shard, row.packed)
                positions = np.searchsorted(keys, pair_keys(bigrams)).clip(
                    max=len(keys) - 1
                )
                matched = keys[positions] == pair_keys(bigrams)
                gains = tables_bc.value.log_gain(
                    bigrams[:, matched], counts[positions[matched]]
                )
                starts = run_starts(doc_indices := bigrams[2, matched])
                yield row.block, pack_columns(
                    doc_indices[starts], np.add.reduceat(gains, starts)
                ), None

    def aggregate_scores(rows: Iterator) -> Iterator[tuple]:
        documents = next(rows).documents
        log_probs = np.array([document.pop("log") for document in documents])
        for row in rows:
            doc_indices, gains = unpack_columns(row.packed)
            log_probs[doc_indices] += gains
        for document, log_prob in zip(documents, log_probs * _LOG_PROB_RESOLUTION):
            n_words = document["n_words"]
            yield *document.values(), (
                np.exp(-log_prob / (n_words + 1)) if n_words else None
            )

    # Sort so that a retried task builds the same blocks.
    texts = docs.select(
        col("doc_id").cast("long"), text_hash(), "lang", text_bytes().alias("data")
    ).sortWithinPartitions("doc_id", "text_hash", "lang")
    doc_schema = "doc_id long, text_hash long, lang string, n_words long"
    message_schema = (
        f"block long, packed binary, documents array<struct<{doc_schema}, log long>>"
    )
    indexed_texts = texts.withColumn("number", monotonically_increasing_id())
    requests = map_rows(indexed_texts, build_requests, f"shard long, {message_schema}")
    shard_inputs = requests.unionByName(model.counts, allowMissingColumns=True)
    responses = map_groups(
        shard_inputs, ["shard"], score_requests, message_schema, order=["block"]
    )
    return map_groups(
        responses,
        ["block"],
        aggregate_scores,
        f"{doc_schema}, perplexity double",
        order=["packed"],
    )


def estimate_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    n = np.array(counts_of_counts, float)
    if not n.all():
        return _DEFAULT_DISCOUNTS
    counts = np.arange(1, 4)
    discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    return np.append(0, discounts) if (discounts > 0).all() else _DEFAULT_DISCOUNTS


def _build_shard_requests(
    block: Sequence, tables: WordTables, shards: PairShards
) -> Iterator[tuple]:
    """Yield a block's partial scores from the broadcast tables, then its lookups for each shard."""
    bigrams_by_doc = [
        _extract_bigrams(row.data, tables.ids, index) for index, row in enumerate(block)
    ]
    bigrams = np.concatenate(bigrams_by_doc, axis=1)
    is_common = bigrams[:2].max(axis=0) < len(tables.common_counts)
    log_probs = tables.log_floor(bigrams)
    log_probs[is_common] += tables.log_gain(
        bigrams[:, is_common], tables.common_counts[*bigrams[:2, is_common]]
    )
    doc_log_probs = np.bincount(bigrams[2], log_probs, len(block)).astype(np.int64)
    documents = [
        (
            row.doc_id,
            row.text_hash,
            row.lang,
            max(0, doc_bigrams.shape[1] - 1),
            log_prob,
        )
        for row, doc_bigrams, log_prob in zip(block, bigrams_by_doc, doc_log_probs)
    ]
    block_id = block[0].number
    yield hash((block_id,)) % shards.count, block_id, None, documents
    for shard, packed in shards.deal(
        bigrams[:, ~is_common & (bigrams[:2].min(axis=0) != UNKNOWN)]
    ):
        yield shard, block_id, packed, None


def _word_buckets(data: bytes, n_buckets: int) -> np.ndarray:
    return hash_words(data).view(np.int64) & (n_buckets - 1)


def _extract_bigrams(data: bytes, word_ids: np.ndarray, value: int) -> np.ndarray:
    """Return word id bigrams, boundaries included, tagged with ``value``; empty if no words."""
    tokens = word_ids[_word_buckets(data, len(word_ids))]
    bigrams = np.full((3, len(tokens) + bool(len(tokens))), BOUNDARY, np.int32)
    bigrams[0, 1:], bigrams[1, :-1], bigrams[2] = tokens, tokens, value
    return bigrams


def _word_statistics(bigrams: np.ndarray) -> np.ndarray:
    """Return (statistic, word id, value) entries to sum. Statistic 0 counts distinct predecessors,
    1 to 4 successors seen exactly that often, 5 those seen more often, and 6 totals their counts.
    """
    prev_ids, next_ids, counts = bigrams
    ones = np.ones_like(counts)
    predecessors = [0 * ones, next_ids, ones]
    successors = [np.minimum(counts, 5), prev_ids, ones]
    totals = [6 * ones, prev_ids, counts]
    return np.concatenate([predecessors, successors, totals], axis=1)


def _build_word_tables(
    word_ids: np.ndarray, word_stats: np.ndarray, common_counts: np.ndarray
) -> WordTables:
    predecessors = word_stats[0]
    successors = word_stats[1:6]
    totals = word_stats[6]
    unigram_discounts = estimate_discounts(
        [np.count_nonzero(predecessors == count) for count in range(1, 5)]
    )
    word_discounts = unigram_discounts[np.minimum(predecessors, 3)]
    unigram = (
        predecessors - word_discounts + (word_discounts.sum() or 1) / len(predecessors)
    )
    discounts = estimate_discounts(successors[:4].sum(axis=1))
    discount_mass = sum(
        discounts[min(count, 3)] * n_words
        for count, n_words in enumerate(successors, 1)
    )
    # Words never seen as a context back off entirely to the unigram distribution.
    discount_mass[totals == 0] = 1
    tables = np.array(
        [discount_mass, discount_mass / np.maximum(totals, 1), unigram / unigram.sum()],
        np.float32,
    )
    return WordTables(word_ids, discounts, *tables, common_counts)


def _to_fixed_point(log_probs: np.ndarray) -> np.ndarray:
    return np.rint(log_probs / _LOG_PROB_RESOLUTION).astype(np.int64)
