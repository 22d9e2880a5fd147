"""Sharded count tables keyed by integer pairs and shuffled as compressed columns.

Shuffling a corpus's n-grams as Spark rows would take several times its size. Instead, each task
pre-aggregates its counts and emits one row of packed columns per shard, at 2-3 bytes per pair.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from larderline.llm.hashing import run_starts
from larderline.llm.tasks import chunk_by_size, map_groups, map_rows, split_by_shard

# Approximate number of pairs a task processes at a time.
BLOCK_PAIRS = 1 << 19

_SCHEMA = "shard long, packed binary"


@dataclass(frozen=True)
class PairShards:
    """Partitions pairs by the sum of their keys, so that frequent words do not cause skew.

    Each pair is a matrix column: the first two rows hold its keys and the third holds its value.
    """

    count: int

    def deal(self, pairs: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Partition the pairs and yield ``(shard, packed)``, preserving order within each shard."""
        first, second, value = pairs
        shard_ids = (first + second) % self.count
        for shard, *columns in split_by_shard(
            shard_ids, first, second // self.count, value
        ):
            yield shard, pack_columns(*columns)

    def open(self, shard: int, packed: bytes) -> np.ndarray:
        """Decode the pairs that ``deal`` packed for a shard."""
        pairs = unpack_columns(packed)
        pairs[1] = pairs[1] * self.count + (shard - pairs[0]) % self.count
        return pairs

    def sum_pairs(
        self, df: DataFrame, extract_pairs: Callable[[tuple], np.ndarray]
    ) -> DataFrame:
        """Extract pairs from each row and sum them by key into one ``packed`` row per ``shard``."""

        def pre_aggregate(records: Iterator) -> Iterator[tuple]:
            for block in chunk_by_size(
                map(extract_pairs, records), _pair_count, BLOCK_PAIRS
            ):
                yield from self.deal(_sum_by_pair(block))

        def merge_partial_sums(rows: Iterator) -> Iterator[tuple]:
            total = []
            for block in chunk_by_size(
                (self.open(*row) for row in rows), _pair_count, BLOCK_PAIRS
            ):
                total = [_sum_by_pair(chain(total, block))]
            yield from self.deal(*total)

        return map_groups(
            map_rows(df, pre_aggregate, _SCHEMA), ["shard"], merge_partial_sums, _SCHEMA
        )

    def to_matrix(self, table: DataFrame, shape: tuple[int, int]) -> np.ndarray:
        """Collect a table as a dense matrix. All keys must fit ``shape``, which bounds its size."""
        matrix = np.zeros(shape, np.int64)
        for row in table.collect():
            first, second, value = self.open(*row)
            matrix[first, second] = value
        return matrix


def pair_keys(pairs: np.ndarray) -> np.ndarray:
    """Encode each pair as a single integer key. Aggregated shards are sorted by this key."""
    return pairs[0] << 32 | pairs[1]


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress non-negative integer columns by byte plane, delta-encoding non-decreasing ones."""
    deltas = [np.diff(column, prepend=0) for column in columns]
    delta_flags = [bool((delta >= 0).all()) for delta in deltas]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [bytes([len(columns), *delta_flags])]
    for column, delta, use_delta in zip(columns, deltas, delta_flags):
        for plane in (
            (delta if use_delta else column)
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        ):
            parts += compressor.compress(plane.tobytes()), compressor.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, compressor.flush()])


def unpack_columns(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_columns`` into a matrix with one row per original column."""
    num_columns = packed[0]
    data = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(packed[1 + num_columns :])
    )
    planes = np.frombuffer(data, np.uint8).reshape(
        num_columns, 8, len(data) // (8 * num_columns)
    )
    columns = planes.transpose(0, 2, 1).copy().view("<i8")[:, :, 0]
    for column, use_delta in zip(columns, packed[1 : 1 + num_columns]):
        if use_delta:
            column.cumsum(out=column)
    return columns


def _sum_by_pair(parts: Iterable[np.ndarray]) -> np.ndarray:
    pairs = np.concatenate(list(parts), axis=1, dtype=np.int64)
    keys = pair_keys(pairs)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return np.vstack(
        [pairs[:2, order[starts]], np.add.reduceat(pairs[2][order], starts)]
    )


def _pair_count(pairs: np.ndarray) -> int:
    return pairs.shape[1]
