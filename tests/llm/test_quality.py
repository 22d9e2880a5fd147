import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from larderline.llm import kneser_ney, queries
from larderline.llm.quality import score_quality
from larderline.llm.sharded_counts import PairShards
from tests.llm.support import index_by_doc_id, documents, edge_case_rows, generate_text
from tests.support.compare import rows_of


def reference_perplexities(train_texts, texts):
    """Compute interpolated modified Kneser-Ney bigram perplexities using in-memory dictionaries."""

    def extract_bigrams(text):
        return list(pairwise(["<s>", *text.split(), "<s>"]))

    def estimate_discounts(counts):
        n = Counter(counts)
        return [
            0,
            *(
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ),
        ]

    def interpolate(word, counts, discounts, lower_order_prob):
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        discounted_count = counts[word] - discounts[min(counts[word], 3)]
        return (
            (discounted_count + discount_mass * lower_order_prob) / counts.total()
            if counts
            else lower_order_prob
        )

    bigram_counts = Counter(
        bigram for text in train_texts for bigram in extract_bigrams(text)
    )
    counts_by_context = defaultdict(Counter)
    for (context, word), count in bigram_counts.items():
        counts_by_context[context][word] = count
    continuation_counts = Counter(word for _, word in bigram_counts)
    bigram_discounts = estimate_discounts(bigram_counts.values())
    unigram_discounts = estimate_discounts(continuation_counts.values())

    def log_prob(context, word):
        unigram_prob = interpolate(
            word,
            continuation_counts,
            unigram_discounts,
            1 / (len(continuation_counts) + 1),
        )
        return math.log(
            interpolate(
                word, counts_by_context[context], bigram_discounts, unigram_prob
            )
        )

    return [
        math.exp(-np.mean([log_prob(*bigram) for bigram in extract_bigrams(text)]))
        for text in texts
    ]


@given(st.lists(st.tuples(*[st.integers(0, 2**31)] * 3)), st.integers(1, 300))
def test_sharding_round_trip_preserves_pairs(pairs, num_shards):
    shards = PairShards(num_shards)
    decoded_shards = [
        shards.open(*shard)
        for shard in shards.deal(np.array(pairs, int).reshape(-1, 3).T)
    ]
    assert sorted(
        tuple(pair) for shard in decoded_shards for pair in shard.T.tolist()
    ) == sorted(pairs)


@pytest.mark.parametrize("common_words", [1, 12])
def test_perplexities_match_reference(spark, common_words):
    rng = random.Random(3)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(40))
        for _ in range(90)
    ]
    docs = documents(spark, list(enumerate(texts)))
    model = kneser_ney.train(docs.where("doc_id < 60"), common_words=common_words)
    results = index_by_doc_id(kneser_ney.compute_perplexity(docs, model))
    expected = reference_perplexities(texts[:60], texts)
    assert [results[doc_id]["perplexity"] for doc_id in range(90)] == pytest.approx(
        expected, rel=1e-4
    )


def test_quantile_cutoff_is_per_language_and_keeps_ties(spark):
    trusted_df = documents(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100, 140)]
    )
    rows = [(doc_id, generate_text(doc_id, 80), "en") for doc_id in range(9)] + [
        (9, generate_text(9, 80, "fr"), "en")
    ]
    rows += [(doc_id, generate_text(9, 80, "fr"), None) for doc_id in range(10, 20)]
    results = index_by_doc_id(
        score_quality(documents(spark, rows), trusted_df, keep_quantile=0.9)
    )
    assert [doc_id for doc_id, row in results.items() if not row["kept"]] == [9]


@pytest.mark.parametrize("trusted", [edge_case_rows(), []], ids=["odd", "nothing"])
def test_handles_edge_case_rows(spark, trusted):
    docs = documents(spark, edge_case_rows(), clashing=True)
    results = rows_of(score_quality(docs, documents(spark, trusted, clashing=True)))
    expected_word_counts = sorted(
        len((row[1] or "").split()) for row in edge_case_rows()
    )
    assert sorted(row["n_words"] for row in results) == expected_word_counts
    assert all(
        row["kept"] == bool(row["perplexity"]) == (row["n_words"] > 0)
        for row in results
    )


def test_handles_empty_input(spark):
    assert (
        score_quality(documents(spark, []), documents(spark, [(1, "word")])).count()
        == 0
    )


def test_query_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, sample_dir
):
    results = index_by_doc_id(queries.quality_verdicts(spark, sample_dir))
    labels = index_by_doc_id(queries.read_table(spark, sample_dir, "labels"))
    low_quality_keep_rate, high_quality_keep_rate = (
        np.mean(
            [
                results[doc_id]["kept"]
                for doc_id, row in labels.items()
                if row["quality"] == label
            ]
        )
        for label in (0, 1)
    )
    assert low_quality_keep_rate < 0.4 and high_quality_keep_rate > 0.98
