"""64-bit hashing of words and byte strings, with frequency estimates for rarest-first ordering."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, octet_length
from xxhash import xxh3_64_intdigest

from larderline.llm.corpus import text_bytes

_PIECES = 4_096
_PIECE_BYTES = 2_048
_CELL_BITS = 20


def hash_words(data: bytes) -> np.ndarray:
    """Split on ASCII whitespace and hash each word."""
    words = data.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_byte_windows(data: bytes, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` bytes."""
    base_width = min(width, 8)
    windows = np.ndarray(
        max(0, len(data) - base_width + 1), "<u8", data + bytes(8), strides=(1,)
    )
    return mix_bits(
        extend_window_hashes(
            windows << np.uint64(64 - 8 * base_width), base_width, width
        )
    )


def extend_window_hashes(
    hashes: np.ndarray, current_width: int, target_width: int
) -> np.ndarray:
    """Extend sliding window hashes from ``current_width`` items to ``target_width`` items."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        current_width += step
        hashes = mix_bits(hashes[:-step] + np.uint64(current_width)) + hashes[step:]
    return hashes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every input bit affects the whole result."""
    mixed = values ^ (values >> np.uint64(32))
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


@dataclass(frozen=True)
class Commonness:
    """A fixed 1 MB sketch of hash frequencies in a corpus, on a log scale from 0 to 15.

    Operators that partition text by its rarest hash use it to avoid skew from boilerplate. Their
    results do not depend on the sketch's accuracy, so it is estimated from an 8 MB sample of text.
    """

    table: np.ndarray

    @classmethod
    def estimate(
        cls, docs: DataFrame, hash_fn: Callable[[bytes], np.ndarray]
    ) -> "Commonness":
        chunk_count = (
            docs.agg(F.sum(ceil(octet_length("text") / _PIECE_BYTES))).first()[0] or 1
        )
        sampled_chunks = (
            docs.select(text_bytes().alias("data"))
            .selectExpr(
                "data", f"explode(sequence(0, length(data), {_PIECE_BYTES})) AS start"
            )
            .sample(min(1.0, _PIECES / chunk_count), seed=0)
            .selectExpr(f"substring(data, start + 1, {_PIECE_BYTES})")
        )
        hashes = [
            sorted_distinct(hash_fn(chunk)) for (chunk,) in sampled_chunks.collect()
        ]
        hashes = np.sort(np.concatenate([np.empty(0, np.uint64), *hashes]))
        table = np.zeros(1 << _CELL_BITS, np.uint8)
        for level in range(1, 16):
            # After this pass, a hash that occurred n times has n + 1 - 2 ** level copies left.
            step = 1 << (level - 1)
            hashes = hashes[step:][hashes[step:] == hashes[:-step]]
            table[hashes >> np.uint64(64 - _CELL_BITS)] = level
        return cls(table)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return self.table[(hashes >> np.uint64(64 - _CELL_BITS)).view(np.int64)]
