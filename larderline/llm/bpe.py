"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible,
meaning that the pair is the encoding of its own bytes. So of all tokens that end a prefix, exactly
one is compatible with the last token of the preceding prefix. Storing that token for every prefix
lets us recover the encoding by backtracking. Appending computes entries only for the new bytes, and
an edit preserves all earlier entries.
"""

import base64
import re
from collections.abc import Iterable, Mapping
from functools import cached_property
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larderline.llm.tasks import add_columns, add_large_columns, chunk_by_size, share

# Standard byte-level pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of letters and numbers added after Unicode 16. The ``regex`` package recognizes
# them, but tiktoken splits them as symbols, and our token ids must match tiktoken's.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
    1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_RE = re.compile(
    "[%s]"
    % re.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
)
_ABOVE_CYRILLIC_RE = re.compile("[^\0-\u052f]")

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Per-worker cache limits: about 500,000 pieces, and a similar amount of memory for token pairs.
_KNOWN_PIECE_BYTES = 16 * 1024 * 1024
_KNOWN_PAIRS = 340_000
_MAX_CHUNKS = 256
# Approximate batch size for converting pieces from Python strings to Arrow.
_PIECES_AT_ONCE = 20_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def encode_texts(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncation or special tokens.

    Each match of ``pattern`` is encoded independently in linear time. A null or empty text has no
    tokens. Encoding is row-wise, so duplicate rows and nulls in other columns are preserved, and
    empty input yields an empty result. An existing ``token_ids`` column is replaced.
    """
    encoder = share(docs.sparkSession, Encoder(ranks, pattern))

    def encode(texts: pa.Array) -> list[pa.Array]:
        return [_encode_batch(texts, encoder.value)]

    return add_columns(docs, col("text"), encode, "token_ids array<int>")


def decode_tokens(rows: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into ``decoded`` bytes; null for a null list or a null or unknown id."""
    tokens = share(rows.sparkSession, _tokens_by_rank(ranks))

    def decode(lists: pa.Array) -> list[pa.Array]:
        return [_decode_batch(lists, tokens.value)]

    return add_columns(rows, col("token_ids"), decode, "decoded binary")


def encode_and_decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Encode and decode in one pass, using a single Python worker per task and far less memory."""
    shared = share(docs.sparkSession, (Encoder(ranks), _tokens_by_rank(ranks)))

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        encoder, tokens = shared.value
        token_ids = _encode_batch(texts, encoder)
        return [token_ids, _decode_batch(token_ids, tokens)]

    return add_large_columns(
        docs, "text", round_trip, "token_ids array<int>, decoded binary"
    )


def _encode_batch(texts: pa.Array, encoder: "Encoder") -> pa.Array:
    return encoder.encode_all(text.as_py() or "" for text in texts)


def _decode_batch(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy().astype(np.uint32)
    token_bytes = tokens.take(np.minimum(ids, len(tokens) - 1))
    offsets = np.append(0, lists.value_lengths().fill_null(0).to_numpy().cumsum())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=lists.is_null()), b""
    )


def _tokens_by_rank(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return the tokens indexed by rank, with a trailing null sentinel for invalid ids."""
    by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(map(by_rank.get, range(max(by_rank) + 2)))


class Encoder:
    """BPE encoder holding a vocabulary and the lazily built lookups used by ``PrefixTable``."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        self.longest = max(map(len, ranks))
        # Sentinel id used as the last token of the empty prefix.
        self.nothing = max(ranks.values()) + 1
        # Cache pieces and their ids in Arrow, which uses a sixth of the memory of a dict.
        self._known = pa.schema(
            {"piece": pa.string(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text."""
        return self.encode_all([text]).flatten().to_numpy()

    def encode_all(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text, looking up all pieces in one batch."""
        piece_counts, chunks = [0], []
        for batch in chunk_by_size(map(self.split, texts), len, _PIECES_AT_ONCE):
            piece_counts += map(len, batch)
            chunks.append(pa.array(chain.from_iterable(batch), pa.string()))
        ids = self._ids_of(pa.chunked_array(chunks, pa.string()).combine_chunks())
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum(piece_counts)), ids.values
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize a text into the pieces matched by the pattern."""
        if text.isascii() or not (
            _ABOVE_CYRILLIC_RE.search(text) and _NEWER_UNICODE_RE.search(text)
        ):
            return self.pattern.findall(text, concurrent=False)
        masked_text = _NEWER_UNICODE_RE.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(masked_text)
        ]

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()} | {self.nothing: b""}

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Automaton that yields (rank, length) for all tokens ending at a byte, longest first."""
        matcher = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            matcher.add_word(token.decode("latin-1"), (rank, len(token)))
        matcher.make_automaton()
        return matcher

    @cached_property
    def fits(self) -> Mapping[int, bool]:
        """Map ``left << 32 | right`` to whether the pair's bytes encode to the same two tokens."""
        return _CompatibilityCache(self.ranks, self.tokens, self.nothing)

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return ids per piece, encoding only cache misses. A full cache retains only this batch."""
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        hits = self._known.filter(pc.is_in(self._known["piece"], distinct))
        misses = distinct.filter(pc.invert(pc.is_in(distinct, hits["piece"])))
        ids = [
            PrefixTable(self, piece.encode()).token_ids()
            for piece in misses.to_pylist()
        ]
        new_entries = pa.table({"piece": misses, "ids": pa.array(ids, _TOKEN_IDS_TYPE)})
        batch_entries = pa.concat_tables([hits, new_entries]).combine_chunks()
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known.nbytes > _KNOWN_PIECE_BYTES:
            self._known = batch_entries
        elif self._known["piece"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        indices = pc.index_in(distinct, batch_entries["piece"]).take(
            dict_encoded.indices
        )
        return batch_entries["ids"].combine_chunks().take(indices)


class PrefixTable:
    """Dynamic programming table storing the last token of each prefix's encoding for one piece."""

    def __init__(self, encoder: Encoder, data: bytes = b""):
        self.encoder = encoder
        self.data = bytearray()
        self.last = [encoder.nothing]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Append bytes, evaluating only the tokens that end within them."""
        matcher = self.encoder.matcher
        compatible = self.encoder.fits
        last_tokens = self.last
        start = max(0, len(self.data) - self.encoder.longest)
        self.data += data
        next_end = len(last_tokens) - 1 - start
        for end, (token, length) in matcher.iter(self.data[start:].decode("latin-1")):
            if end == next_end and compatible[last_tokens[-length] << 32 | token]:
                last_tokens.append(token)
                next_end += 1

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Replace the bytes from ``start`` to ``stop`` with ``new``.

        An entry depends only on earlier entries within the maximum token length, so recomputation
        stops once that many consecutive entries after the edit match their previous values.
        """
        tail = self.data[stop:]
        old_entries = self.last[stop + 1 :]
        step = self.encoder.longest
        del self.data[start:], self.last[start + 1 :]
        self.append(new)
        for offset in range(step, len(tail) + step, step):
            self.append(tail[offset - step : offset])
            if self.last[-step:] == old_entries[offset - step : offset]:
                self.data += tail[offset:]
                self.last += old_entries[offset:]
                break

    def token_ids(self) -> list[int]:
        """Return the token ids of the piece. A piece that is itself a token is never split."""
        end, ids = len(self.data), []
        if end and (token_id := self.encoder.ranks.get(bytes(self.data))) is not None:
            return [token_id]
        while end:
            ids.append(self.last[end])
            end -= len(self.encoder.tokens[ids[-1]])
        return ids[::-1]


class _CompatibilityCache(dict):
    """Token pair compatibility cache for ``Encoder.fits``, filled on demand and cleared when full.

    It holds no reference to its encoder, so both are freed as soon as a worker releases the encoder.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], tokens: Mapping[int, bytes], sentinel_id: int
    ):
        self.ranks = ranks
        self.tokens = tokens
        self.nothing = sentinel_id

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _KNOWN_PAIRS:
            self.clear()
        is_compatible = self[pair] = self._merges_into_itself(pair)
        return is_compatible

    def _merges_into_itself(self, pair: int) -> bool:
        expected = [
            self.tokens[rank] for rank in divmod(pair, 1 << 32) if rank != self.nothing
        ]
        parts = [bytes([byte]) for token in expected for byte in token]
        while len(parts) > 1:
            merge_ranks = [
                self.ranks.get(a + b, self.nothing) for a, b in zip(parts, parts[1:])
            ]
            if (min_rank := min(merge_ranks)) == self.nothing:
                break
            index = merge_ranks.index(min_rank)
            parts[index : index + 2] = [self.tokens[min_rank]]
        return parts == expected
