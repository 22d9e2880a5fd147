import random
from collections import namedtuple
from fractions import Fraction

import numpy as np
import pytest

from larderline.llm import queries
from larderline.llm.metric_join import MatchRule, Region, join_regions, voronoi_cells
from larderline.llm.near_duplicates import jaccard_join, find_near_duplicates
from tests.llm.support import (
    index_by_doc_id,
    documents,
    replace_words,
    edge_case_rows,
    reference_connected_components,
    reference_similar_pairs,
    reference_shingles,
    generate_text,
)
from tests.support.compare import rows_of, collect_sorted_tuples
from tests.support.tables import low_size_thresholds

Member = namedtuple("Member", "node shingles")


def make_near_duplicate_groups():
    """Build near-duplicates of varying similarity, a chain of small edits, and texts sharing a long passage."""
    texts = [replace_words(generate_text(i % 4, 120), i, i % 5) for i in range(60)]
    texts += [generate_text("chain", 100)]
    for step in range(15):
        texts.append(replace_words(texts[-1], step, 2))
    texts += [
        f"{generate_text('passage', 60)} {generate_text(i, i - 96)}"
        for i in range(100, 125)
    ]
    return dict(
        enumerate([*texts, "Two words", "two  WORDS", "two words more", "Éa", "éa"])
    )


def make_clustered_sets():
    """Build overlapping integer ranges in six clusters so that pivots can partition them."""
    rng = random.Random(1)
    starts = [1_000 * (i % 6) + rng.randrange(50) for i in range(90)]
    return {
        bytes([i]): frozenset(range(start, start + 20 + i % 3))
        for i, start in enumerate(starts)
    }


def test_member_near_boundary_is_replicated_to_lower_index_cell():
    distances = np.array([[0.1, 0.2], [0.6, 0.1], [0.61, 0.1], [1.0, 1.0]])
    home_cells, membership = voronoi_cells(distances, Fraction(3, 4))
    assert home_cells.tolist() == [0, 1, 1, 0]
    assert membership.tolist() == [
        [True, False],
        [True, True],
        [False, True],
        [True, False],
    ]


@pytest.mark.parametrize("every_link", [True, False])
def test_recursive_join_within_task_preserves_connectivity(every_link):
    shingle_sets = make_clustered_sets()
    members = [
        Member(node, np.array(sorted(shingles)))
        for node, shingles in shingle_sets.items()
    ]
    region = Region(members, MatchRule(Fraction(3, 4), every_link))
    actual = {
        tuple(sorted(edge)) for edge in region.join(np.arange(90), np.zeros(90, bool))
    }
    expected = reference_similar_pairs(shingle_sets)
    assert actual == expected if every_link else actual < expected
    assert reference_connected_components(
        shingle_sets, actual
    ) == reference_connected_components(shingle_sets, expected)


def test_recursive_join_across_tasks_finds_all_similar_pairs(spark):
    shingle_sets = make_clustered_sets()
    rows = [(node, sorted(shingles)) for node, shingles in shingle_sets.items()]
    shingles_df = spark.createDataFrame(
        rows, "node binary, shingles array<long>"
    ).coalesce(2)
    members_df = shingles_df.selectExpr(
        "'all' AS region", "node", "size(shingles) AS n_shingles"
    )
    edges_df = join_regions(
        members_df, shingles_df, MatchRule(Fraction(3, 4), True), task_shingles=32_000
    )
    assert collect_sorted_tuples(edges_df) == sorted(
        reference_similar_pairs(shingle_sets)
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.75), (2, 0.4)])
def test_jaccard_join_matches_all_pairs_reference(spark, width, threshold):
    texts = make_near_duplicate_groups()
    joined = jaccard_join(documents(spark, list(texts.items())), width, threshold)
    shingle_sets = {
        row.node: reference_shingles(texts[row.doc_id], width)
        for row in joined.members.collect()
    }
    assert collect_sorted_tuples(joined.links) == sorted(
        reference_similar_pairs(shingle_sets, threshold)
    )


def test_components_match_reference_when_regions_exceed_task_limit(spark):
    shingle_sets = {
        doc_id: reference_shingles(text)
        for doc_id, text in make_near_duplicate_groups().items()
    }
    with low_size_thresholds(spark):
        docs = documents(spark, list(make_near_duplicate_groups().items()))
        results = index_by_doc_id(find_near_duplicates(docs, task_shingles=8_000))
    expected = reference_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets)
    )
    assert {doc_id: row["component_id"] for doc_id, row in results.items()} == expected
    assert all(
        row["n_shingles"] == len(shingle_sets[doc_id])
        for doc_id, row in results.items()
    )


def test_handles_edge_case_rows_and_similarity_exactly_at_threshold(spark):
    rows = [
        *edge_case_rows(),
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "b c d e f g i"),
    ]
    rows += [
        (4, generate_text(909, 60, "fr")),
        (5, replace_words(generate_text(905, 40_000), 0, 300)),
    ]
    groups_df = find_near_duplicates(documents(spark, rows, clashing=True))
    assert collect_sorted_tuples(
        groups_df.select("doc_id", "component_id", "group_size", "first")
    ) == [
        (None, None, 1, True),
        (None, 4, 2, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 5, 2, True),
        *((doc_id, doc_id, 1, True) for doc_id in (901, 902, 903, 904)),
        (905, 5, 2, False),
        *[(906, 906, 2, True)] * 2,
        *[(907, 907, 1, True)] * 2,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = rows_of(queries.read_documents(spark, sample_dir))
    shingle_sets = {
        doc["doc_id"]: frozenset(map(hash, reference_shingles(doc["text"])))
        for doc in docs
    }
    components = reference_connected_components(
        shingle_sets, reference_similar_pairs(shingle_sets)
    )
    result_df = queries.near_duplicate_documents(spark, sample_dir).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    )
