"""Word shingle sets and prefix filtering to generate near-duplicate candidates.

Most document pairs share no shingles, so they are at distance 1 from each other and from every
pivot, and the triangle inequality prunes nothing. Pivots are therefore chosen from documents that
do overlap. Under a global shingle ordering, two similar sets must share several of their leading
shingles, their *prefixes*. Each shingle is assigned a pivot from the sets whose prefix contains
it, and a pivot's candidate region holds the sets with such a shingle.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, monotonically_increasing_id

from larderline.llm.hashing import (
    Commonness,
    run_starts,
    sorted_distinct,
    extend_window_hashes,
    hash_words,
)
from larderline.llm.sharded_counts import pack_columns, unpack_columns
from larderline.llm.tasks import (
    chunk_by_size,
    map_groups,
    map_rows,
    shard_count,
    split_by_shard,
)
from larderline.operators.joins import join_salted
from larderline.storage.scratch import materialize

# Extend prefixes by this fraction of the set size, so that chance overlaps do not pass the filter.
_SLACK = Fraction(1, 16)
_BLOCK_TEXT_BYTES = 8 * 1024 * 1024
_SHARD_TEXT_BYTES = 16 * 1024 * 1024


def build_shingle_set(data: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of ``width``-word shingles, using all words if fewer."""
    word_hashes = hash_words(data.lower())
    return sorted_distinct(
        extend_window_hashes(word_hashes, 1, min(width, len(word_hashes)))
    )


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a digest that identifies a shingle set across documents."""
    return hashlib.blake2b(shingles, digest_size=16).digest()


def short_digest(digest: bytes) -> int:
    """Truncate a set digest to a 64-bit integer. Collisions affect performance, not results."""
    return int.from_bytes(digest[:8], signed=True)


@dataclass(frozen=True)
class PrefixFilter:
    """Selects the prefix of a shingle set: rarest shingles first, with ties broken by hash."""

    width: int
    threshold: Fraction
    commonness: Commonness

    def of(self, shingles: np.ndarray) -> np.ndarray:
        order = np.argsort(self.commonness.of(shingles), kind="stable")
        return shingles[order[: self.length(len(shingles))]].view(np.int64)

    def length(self, size: int) -> int:
        return min(size, size - math.ceil(self.threshold * size) + self._extra(size))

    def overlap(self, size: int) -> int:
        """Return the minimum overlap between a set's prefix and the prefix of any similar set."""
        return self._extra(math.ceil(self.threshold * size))

    def _extra(self, size: int) -> int:
        return math.ceil(min(_SLACK, self.threshold) * size)


def compute_set_metadata(texts: DataFrame, prefix_filter_bc: Broadcast) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``node`` and ``may_link`` for each text.

    ``may_link`` is true if enough of a text's prefix occurs in other prefixes for a match to be
    possible. Texts are processed in blocks, whose prefix shingles are deduplicated and sharded by
    hash. Each shard then counts the shingles that are unique to each text's prefix.
    """
    total_bytes = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    num_shards = shard_count(texts, total_bytes, _SHARD_TEXT_BYTES)

    def build_requests(rows: Iterator) -> Iterator[tuple]:
        for block in chunk_by_size(
            rows, lambda row: len(row.data) + 256, _BLOCK_TEXT_BYTES
        ):
            yield from _build_shard_requests(block, prefix_filter_bc.value, num_shards)

    def count_unique_shingles(rows: Iterator) -> Iterator[tuple]:
        rows = list(rows)
        distinct_indices, is_unique = _distinct_shingle_indices(
            np.concatenate([row.shingles for row in rows])
        )
        unique_mask = np.zeros(sum(len(row.shingles) for row in rows), bool)
        unique_mask[distinct_indices] = is_unique
        for row, row_mask in zip(
            rows, np.split(unique_mask, np.cumsum([len(r.shingles) for r in rows]))
        ):
            if row.documents is not None:
                yield row.block, None, row.documents
            else:
                (doc_indices,) = unpack_columns(row.packed)
                yield row.block, pack_columns(
                    *np.unique(doc_indices[row_mask], return_counts=True)
                ), None

    def merge_counts(rows: Iterator) -> Iterator[tuple]:
        documents = next(rows).documents
        unique_budget = np.array(
            [*(document.pop("spare") for document in documents), 0]
        )
        for row in rows:
            doc_indices, counts = unpack_columns(row.packed)
            unique_budget[doc_indices] -= counts
        for document, remaining in zip(documents, unique_budget.tolist()):
            yield *document.values(), remaining >= 0

    # Sort so that a retried task produces the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text_hash")
    numbered_texts = sorted_texts.withColumn("number", monotonically_increasing_id())
    doc_fields = "doc_id long, text_hash long, n_shingles long, node binary"
    message_schema = (
        f"block long, packed binary, documents array<struct<{doc_fields}, spare long>>"
    )
    requests = map_rows(
        numbered_texts,
        build_requests,
        f"shard long, shingles array<long>, {message_schema}",
    )
    responses = map_groups(requests, ["shard"], count_unique_shingles, message_schema)
    return map_groups(
        responses,
        ["block"],
        merge_counts,
        f"{doc_fields}, may_link boolean",
        order=["packed"],
    )


def build_candidate_regions(sets: DataFrame) -> DataFrame:
    """Return ``region`` and ``lot`` rows such that any two similar sets share a region.

    ``sets`` needs ``lot``, ``prefix`` and ``overlap``. Similar sets share at least ``overlap``
    prefix shingles, so each can drop just under half that many and still have one in common. This
    allows each set to be pruned from the regions it overlaps least.
    """
    entries = sets.select("lot", "overlap", explode("prefix").alias("shingle"))
    pivots = entries.groupBy("shingle").agg(
        F.min("lot").alias("pivot"), count("*").alias("sets")
    )
    shared_shingles = materialize(pivots.where("sets > 1").drop("sets"))
    candidates = join_salted(entries, shared_shingles, ["shingle"], "inner")
    pivot_counts = candidates.groupBy("lot", "overlap", "pivot").count()
    running_count = expr(
        "sum(count) OVER (PARTITION BY lot ORDER BY count, pivot DESC)"
    )
    assignments = pivot_counts.withColumn("weaker", running_count).where(
        "2 * weaker >= overlap"
    )
    return assignments.selectExpr("string(pivot) AS region", "lot")


def _build_shard_requests(
    block: Sequence, prefix_filter: PrefixFilter, num_shards: int
) -> Iterator[tuple]:
    """Yield a block's document metadata, followed by its prefix shingles grouped by shard.

    The metadata includes how many unshared prefix shingles each document can have and still match.
    """
    documents = []
    prefixes = []
    block_id = block[0].number
    for row in block:
        shingle_set = build_shingle_set(row.data, prefix_filter.width)
        prefixes.append(prefix_filter.of(shingle_set))
        node = set_digest(shingle_set) if len(shingle_set) else None
        unique_budget = len(prefixes[-1]) - prefix_filter.overlap(len(shingle_set))
        documents.append(
            (row.doc_id, row.text_hash, len(shingle_set), node, unique_budget)
        )
    yield hash((block_id,)) % num_shards, None, block_id, None, documents

    shingles = np.concatenate(prefixes)
    distinct_indices, is_unique = _distinct_shingle_indices(shingles)
    doc_indices = np.repeat(np.arange(len(block)), [len(prefix) for prefix in prefixes])
    # Shingles shared within the block get a sentinel index, so they count against no document.
    doc_indices = np.where(is_unique, doc_indices[distinct_indices], len(block))
    order = np.argsort(doc_indices)
    distinct_shingles = shingles[distinct_indices[order]]
    for shard, shard_shingles, shard_doc_indices in split_by_shard(
        distinct_shingles % num_shards, distinct_shingles, doc_indices[order]
    ):
        yield shard, shard_shingles, block_id, pack_columns(shard_doc_indices), None


def _distinct_shingle_indices(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct shingle, and a mask of those that occur exactly once."""
    order = np.argsort(shingles)
    starts = run_starts(shingles[order])
    return order[starts], np.diff(starts, append=len(order)) == 1
