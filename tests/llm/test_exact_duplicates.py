import pytest

from larderline.llm import queries
from larderline.llm.exact_duplicates import (
    content_defined_chunks,
    find_exact_duplicates,
)
from tests.llm.support import (
    assert_equals_sql,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import collect_sorted_tuples


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_edge_case_rows_match_sql_despite_hash_collisions(spark, digest_bits):
    lines = [generate_text(i, 8) + ".\n" for i in range(6)]
    texts = [
        "".join(lines),
        "".join(lines).upper(),
        "".join(lines[::-1]),
        "".join(lines * 2),
    ]
    rows = [
        *edge_case_rows(),
        *enumerate([*texts, "ÉA", "Éa", "éa", "." * 3_000, "x" * 3_000]),
    ]
    docs = documents(spark, rows, clashing=True)
    actual = find_exact_duplicates(docs, chunk_bytes=64, digest_bits=digest_bits)
    assert_equals_sql(actual, queries.EXACT_DUPLICATE_DOCUMENTS_SQL, documents=docs)


def test_insertion_changes_only_the_containing_chunk(spark):
    sentences = [generate_text(i, 12) + ". " for i in range(300)]
    texts = ["".join(sentences), "".join([*sentences[:20], "news. ", *sentences[20:]])]
    chunks = content_defined_chunks(documents(spark, list(enumerate(texts))), 512)
    chunk_rows = collect_sorted_tuples(chunks.select("doc_id", "position", "chunk"))
    before, after = (
        [chunk for doc_id, _, chunk in chunk_rows if doc_id == i] for i in (0, 1)
    )
    assert ["".join(before), "".join(after)] == texts
    assert len(before) > 20 and len(set(after) - set(before)) <= 2


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_sql_on_sample_data(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    actual = queries.exact_duplicate_documents(spark, sample_dir)
    assert_equals_sql(actual, queries.EXACT_DUPLICATE_DOCUMENTS_SQL, documents=docs)
