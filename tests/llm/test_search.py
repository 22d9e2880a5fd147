import math
import random

import pytest

from larderline.llm import queries
from larderline.llm.search import quantize, top_inner_products
from tests.llm.support import assert_equals_sql
from tests.support.compare import collect_sorted_tuples


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    return df.selectExpr("*", "'extra' AS score", "'extra' AS shard")


def reference_top_k_search(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        negated_scores = [
            (-math.sumprod(query, vector), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(negated_scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("largest", [1, 10**9])
def test_ties_and_large_scores_stay_exact_across_tiles_and_merges(spark, largest):
    rng = random.Random(largest)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(4)])
        for vec_id in range(150)
    ]
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::7]),
        make_vectors_df(spark, rows),
        k=9,
        block_rows=8,
        shard_rows=20,
        fan_in=2,
    )
    assert collect_sorted_tuples(result_df) == sorted(
        reference_top_k_search(rows[::7], rows, 9)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [2, 3]),
        (0, [2, 3]),
        (1, [5]),
        (2, []),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
    ]
    rows += [(5, [1] * 100_000), (6, [-1, 0]), (6, [-1, 0]), (7, [2**62, 2**62])]
    vectors_df = make_vectors_df(spark, rows)
    result_df = top_inner_products(
        vectors_df.where("vec_id IN (0, 3)"), vectors_df, k=20, shard_rows=1
    )
    expected_hits = [(7, 2**63 - 1), (1, 10), (5, 5), (2, 0), (6, -2), (6, -2)]
    assert collect_sorted_tuples(result_df) == [
        (0, rank, *hit) for rank, hit in enumerate(expected_hits, 1)
    ]


def test_quantize_floors_components_and_maps_non_finite_values_to_null(spark):
    embedding = [-0.01, 0.99, None, math.nan, -math.inf]
    df = spark.createDataFrame([(embedding,)], "embedding array<float>")
    assert df.select(quantize("embedding", 64)).first()[0] == [-1, 63, None, None, None]


def test_handles_empty_queries_or_candidates(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert top_inner_products(vectors_df, empty_df, 3).count() == 0
    assert top_inner_products(empty_df, vectors_df, 3).count() == 0


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    embeddings = queries.read_table(spark, sample_dir, "embeddings")
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_equals_sql(result_df, queries.NEAREST_VECTORS_SQL, embeddings=embeddings)
