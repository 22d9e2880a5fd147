import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larderline.llm import queries
from larderline.llm.hashing import Commonness, hash_byte_windows
from larderline.llm.repeats import (
    AnchorSelector,
    longest_previous_factors,
    remove_duplicate_substrings,
)
from tests.llm.support import (
    index_by_doc_id,
    documents,
    edge_case_rows,
    reference_substring_dedup,
    generate_text,
)
from tests.support.compare import rows_of


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    def common_prefix_length(a, b):
        return len(os.path.commonprefix([text[a:], text[b:]]))

    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_array = np.array(
        [common_prefix_length(a, b) for a, b in zip(suffix_array, suffix_array[1:])],
        int,
    )
    factors, sources = longest_previous_factors(np.array(suffix_array), lcp_array)
    for start, factor, source in zip(suffix_array, factors, sources):
        assert factor == max(
            (common_prefix_length(start, earlier) for earlier in range(start)),
            default=0,
        )
        assert factor == 0 or (
            suffix_array[source] < start
            and common_prefix_length(start, suffix_array[source]) == factor
        )


def test_removes_duplicate_substrings_and_keeps_first_occurrence(spark):
    rows = [
        (2, "one, shared text; two"),
        (1, "a shared text."),
        (3, "abcdefghij-abcdefghij"),
    ]
    results = index_by_doc_id(
        remove_duplicate_substrings(documents(spark, rows), min_bytes=10)
    )
    deduplicated = [results[doc_id]["kept"] for doc_id in (1, 2, 3)]
    assert deduplicated == [b"a shared text.", b"one,; two", b"abcdefghij-"]
    assert results[2]["spans"] == [{"start": 4, "stop": 16}]


@pytest.mark.parametrize("keep_first", [True, False])
def test_passage_deduplication_matches_reference(spark, keep_first):
    passage = generate_text("passage", 70, "fr")
    min_length_passage = generate_text("exact", 50)[:200]
    texts = [
        f"{generate_text(i, 30)} {passage} {generate_text(-i, 30)}"
        for i in range(1, 40)
    ]
    texts += [
        f"<{min_length_passage}>",
        f"[{min_length_passage}]",
        f"({min_length_passage[::-1][:199]})",
        f"/{min_length_passage[::-1][:199]}/",
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "xyz" * 50_000,
        passage[:150],
        passage[150:],
        None,
        "",
    ]
    # The passage spans a chunk boundary where a long text is split for hashing.
    texts += [
        generate_text("long", 12_000)[:65_400] + passage,
        generate_text("twice", 50) * 2,
    ]
    # One anchor has more windows than fit in a single sort batch.
    texts += ["zxy" * 15_000, "yzx" * 12_000]
    results = index_by_doc_id(
        remove_duplicate_substrings(
            documents(spark, list(enumerate(texts))), keep_first=keep_first
        )
    )
    assert [results[i]["kept"] for i in range(len(texts))] == reference_substring_dedup(
        texts, 200, keep_first
    )


@pytest.mark.parametrize(("width", "keep_first"), [(1, True), (13, True), (14, False)])
def test_deduplication_matches_reference_on_binary_alphabet(spark, width, keep_first):
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)]
    results = index_by_doc_id(
        remove_duplicate_substrings(
            documents(spark, list(enumerate(texts))), width, keep_first
        )
    )
    assert [results[i]["kept"] for i in range(len(texts))] == reference_substring_dedup(
        texts, width, keep_first
    )


def test_boilerplate_line_is_not_selected_as_anchor(spark):
    boilerplate = generate_text("line", 20)
    texts = [
        f"{generate_text(i, 40)} {boilerplate} {generate_text(-i, 40)}"
        for i in range(1, 200)
    ]
    docs = documents(spark, list(enumerate(texts)))
    selector = AnchorSelector(
        200, 32, Commonness.estimate(docs, lambda data: hash_byte_windows(data, 32))
    )
    anchors = [
        next(selector.segments(text.encode(), 0, len(text) - 199))[0] for text in texts
    ]
    assert np.unique(np.concatenate(anchors), return_counts=True)[1].max() < 5


@pytest.mark.parametrize("keep_first", [True, False])
def test_handles_edge_case_rows(spark, keep_first):
    rows = [*edge_case_rows(), (1, generate_text(909, 60, "fr"))]
    results = rows_of(
        remove_duplicate_substrings(
            documents(spark, rows, clashing=True), keep_first=keep_first
        )
    )
    emptied_doc_ids = [
        row["doc_id"] for row in results if row["n_bytes"] and not row["kept"]
    ]
    assert len(results) == len(rows)
    assert sorted(emptied_doc_ids, key=str) == (
        [1] if keep_first else [1, 906, 906, None]
    )
    assert all(len(row["kept"]) in (0, row["n_bytes"]) for row in results)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_query_matches_reference_on_sample_data(spark, small_dir):
    docs = rows_of(queries.read_documents(spark, small_dir))
    results = index_by_doc_id(queries.repeated_passages(spark, small_dir))
    for doc, expected_bytes in zip(
        docs, reference_substring_dedup([doc["text"] for doc in docs], 200, False)
    ):
        row = results[doc["doc_id"]]
        assert row["kept_sha256"] == hashlib.sha256(expected_bytes).hexdigest()
        assert (
            row["n_removed"]
            == len(doc["text"].encode()) - len(expected_bytes)
            >= 200 * row["n_spans"]
        )
