import hashlib
import sys
import tracemalloc
import weakref

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from larderline.llm import bpe, queries
from tests.llm.support import index_by_doc_id, documents, edge_case_rows, generate_text
from tests.support.compare import rows_of


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(queries.read_vocabulary())


@pytest.fixture(scope="module")
def expected_ids(encoder):
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=encoder.ranks,
        special_tokens={},
    ).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("ab s't\n\t 01é豆😀\0\x1c\x85\xa0!=-"))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoder, expected_ids, text):
    assert encoder.encode(text).tolist() == expected_ids(text)


def test_splitting_matches_tiktoken_across_unicode(encoder, expected_ids):
    code_points = [
        code for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    text = "".join(
        f"{chr(code)}'s" for code in code_points[:0x34000] + code_points[0x34000::97]
    )
    assert encoder.encode(text).tolist() == expected_ids(text)


@pytest.mark.parametrize(
    "text", ["a" * 20_001, "=" * 5_000, " " * 5_000 + "x", "<|endoftext|>"]
)
def test_long_pieces_and_special_tokens(encoder, expected_ids, text):
    assert encoder.encode(text).tolist() == expected_ids(text)


def test_token_unreachable_by_merges_only_matches_whole_piece():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    assert bpe.Encoder(ranks).encode("abc abc").tolist() == [256, *b" abc"]


@settings(deadline=None)
@given(st.integers(0, 500), st.integers(0, 20), st.text("aehnrt", max_size=9))
def test_incremental_prefix_table_updates_match_full_rebuild(
    encoder, start, length, replacement
):
    data = generate_text(start, 100).replace(" ", "").encode().ljust(520, b"a")
    table = bpe.PrefixTable(encoder, data[:start])
    table.append(data[start:])
    assert table.last == bpe.PrefixTable(encoder, data).last
    table.replace(start, start + length, replacement.encode())
    rebuilt = bpe.PrefixTable(
        encoder, data[:start] + replacement.encode() + data[start + length :]
    )
    assert (table.data, table.last) == (rebuilt.data, rebuilt.last)


def test_edit_reencodes_only_nearby_bytes(encoder, monkeypatch):
    table = bpe.PrefixTable(encoder, generate_text(1, 5_000).replace(" ", "").encode())
    appended = []
    original_append = table.append
    monkeypatch.setattr(
        table, "append", lambda data: (appended.extend(data), original_append(data))
    )
    table.replace(100, 105, b"edit")
    assert len(appended) < 4 * encoder.longest


def test_memory_per_cached_piece_is_bounded():
    encoder = bpe.Encoder({bytes([byte]): byte for byte in range(256)})
    encoder.encode("first use")
    text = " ".join(map(str, range(20_000)))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(text)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert retained_bytes < 60 * 20_000


def test_encoder_is_freed_when_last_reference_is_dropped():
    encoder = bpe.Encoder({bytes([byte]): byte for byte in range(256)})
    encoder.encode("some words")
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


@pytest.mark.parametrize("limit", ["_KNOWN_PIECE_BYTES", "_KNOWN_PAIRS", "_MAX_CHUNKS"])
def test_token_ids_are_independent_of_cache_limits(
    encoder, expected_ids, monkeypatch, limit
):
    monkeypatch.setattr(bpe, limit, 2)
    monkeypatch.setattr(bpe, "_PIECES_AT_ONCE", 50)
    fresh_encoder = bpe.Encoder(encoder.ranks)
    for texts in (
        [],
        [""],
        *(
            [generate_text(seed, 80), "", generate_text(seed + 1, 30), ""]
            for seed in range(4)
        ),
    ):
        assert fresh_encoder.encode_all(texts).to_pylist() == list(
            map(expected_ids, texts)
        )


@pytest.mark.parametrize("in_one_step", [False, True])
def test_edge_case_rows_round_trip(spark, encoder, expected_ids, in_one_step):
    docs = documents(spark, edge_case_rows(), clashing=True)
    ranks = encoder.ranks
    if in_one_step:
        rows = rows_of(bpe.encode_and_decode(docs, ranks))
    else:
        rows = rows_of(bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks))
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert (row["decoded"].decode(), row["_result"]) == (row["text"] or "", "extra")


def test_unknown_ids_decode_to_null(spark, encoder):
    id_lists = [[encoder.ranks[b"a"]], [], None, [None], [-1], [10**6]]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in bpe.decode_tokens(df, encoder.ranks).collect()]
    assert decoded == [b"a", b"", None, None, None, None]


def test_empty_input(spark, encoder):
    assert rows_of(bpe.encode_texts(documents(spark, []), encoder.ranks)) == []


def test_query_matches_tiktoken_on_sample_data(spark, small_dir, expected_ids):
    actual = index_by_doc_id(queries.token_round_trip(spark, small_dir))
    for doc in rows_of(queries.read_documents(spark, small_dir)):
        ids = expected_ids(doc["text"])
        assert actual[doc["doc_id"]] == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
