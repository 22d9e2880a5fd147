"""Substring deduplication using longest-previous-factor arrays over a distributed suffix array.

A *window* is the first ``min_bytes`` bytes of a suffix, and its *anchor* (minimizer) is the lowest
hash among its short substrings. Equal windows have equal anchors, so the suffix array can be
partitioned by anchor. Adjacent windows usually share an anchor and are shuffled as one *segment*.

1. Count the anchors. Windows with a unique anchor have no duplicates, so they skip steps 2 and 3.
2. Shuffle the other segments by anchor, deduplicating identical ones to their first occurrence.
3. Sort their suffixes. The nearest suffixes on either side that start earlier in the corpus give
   each suffix its longest previous factor; if that covers the window, the window is a duplicate.
4. Join the retained windows back to each document and remove the bytes covered by the others.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from larderline.llm.corpus import document_key, text_bytes
from larderline.llm.hashing import Commonness, run_starts, hash_byte_windows
from larderline.llm.tasks import chunk_by_size, map_rows, share, split_by_shard

_ANCHOR_BYTES = 32
# Approximate maximum number of windows to hash or sort per batch.
_BATCH_WINDOWS = 1 << 16
# Small anchor groups are batched for sorting until they reach this many windows.
_MAX_SORT_WINDOWS = 1 << 11
_DOCUMENT_KEY_SCHEMA = "doc struct<doc_id: long, text_hash: long>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by offset. If ``keep_first`` is false, the first
    occurrence is removed too. Texts are compared as UTF-8 bytes and matches never cross documents.
    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_bytes``, the maximal removed
    ``spans`` as ``start`` and exclusive ``stop``, and the ``kept`` bytes, which may be invalid
    UTF-8 if a span boundary splits a character.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Long texts
    are not truncated. Null ids sort first, and texts with the same id are ordered by hash. Rows
    with the same id and text are duplicates that tie in this ordering. Other columns are ignored,
    and an empty input produces an empty result.
    """
    width = min(_ANCHOR_BYTES, (min_bytes + 1) // 2)
    commonness = Commonness.estimate(docs, lambda data: hash_byte_windows(data, width))
    selector_bc = share(docs.sparkSession, AnchorSelector(min_bytes, width, commonness))
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("data"))
    unique_ranges = _ranges_by_document(
        _unique_anchor_segments(texts, selector_bc), "lone"
    )
    # Both consumers of this join reuse the same shuffle files, so the texts are shuffled once.
    annotated_texts = texts.join(unique_ranges, "doc", "left")
    retained = _retained_windows(
        _shared_anchor_segments(annotated_texts, selector_bc), min_bytes, keep_first
    )

    def remove_spans(rows: Iterator) -> Iterator[tuple]:
        for doc, data, *retained_ranges in rows:
            duplicate_windows = _find_gaps(
                np.concatenate(retained_ranges).tolist(), len(data) - min_bytes + 1
            )
            byte_ranges = [
                _pack_range(start, stop + min_bytes - 1)
                for start, stop in duplicate_windows
            ]
            kept_spans = _find_gaps(byte_ranges, len(data))
            removed_spans = _find_gaps(
                [_pack_range(*span) for span in kept_spans], len(data)
            )
            yield *doc.values(), len(data), removed_spans, b"".join(
                data[slice(*span)] for span in kept_spans
            )

    return map_rows(
        annotated_texts.join(_ranges_by_document(retained, "cleared"), "doc", "left"),
        remove_spans,
        "doc_id long, text_hash long, n_bytes long, spans array<struct<start: int, stop: int>>, "
        "kept binary",
    )


@dataclass(frozen=True)
class AnchorSelector:
    """Selects a substring of ``width`` bytes as the anchor of each ``min_bytes`` window."""

    min_bytes: int
    width: int
    commonness: Commonness

    def segments(
        self, data: bytes, start: int, stop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Split the windows from ``start`` to ``stop`` into runs that share an anchor.

        Yields arrays of anchors, starts, stops, and whether the anchor recurs within the run.
        """
        for offset in range(start, stop, _BATCH_WINDOWS):
            chunk = data[
                offset : min(offset + _BATCH_WINDOWS, stop) + self.min_bytes - 1
            ]
            hashes = hash_byte_windows(chunk, self.width)
            levels = self.commonness.of(hashes).astype(np.int64)
            ranks = levels << 59 | hashes.view(np.int64) & ((1 << 59) - 1)
            anchors = _sliding_minimum(ranks, self.min_bytes - self.width + 1)
            starts = run_starts(anchors)
            # If the minimum is unchanged after the anchor slides out, the anchor must occur again.
            window_recurs = (ranks[: len(anchors) - 1] == anchors[:-1]) & (
                anchors[1:] == anchors[:-1]
            )
            recurs = np.logical_or.reduceat(np.append(window_recurs, False), starts)
            stops = np.append(starts[1:], len(anchors))
            yield anchors[starts], starts + offset, stops + offset, recurs


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, at_least: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and index of the longest earlier match for each suffix, in sorted order.

    ``lcp[i]`` is the longest common prefix length of suffixes ``i`` and ``i + 1``. The best earlier
    suffix is the previous or the next one with a smaller position (Crochemore and Ilie, 2008).
    Matches shorter than ``at_least`` are reported as 0.
    """
    prev_lengths, prev_indices = _previous_smaller(positions, lcp, at_least)
    next_lengths, next_indices = np.flip(
        _previous_smaller(positions[::-1], lcp[::-1], at_least), axis=1
    )
    sources = np.where(
        prev_lengths >= next_lengths, prev_indices, len(positions) - 1 - next_indices
    )
    return np.maximum(prev_lengths, next_lengths), sources


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the match length and index of each previous smaller position by pointer jumping."""
    lengths = np.append(0, lcp)
    pointers = np.arange(-1, len(positions) - 1)
    active = np.flatnonzero(lengths >= at_least)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
        active = active[lengths[active] >= at_least]
    return np.where(lengths >= at_least, lengths, 0), pointers


def _unique_anchor_segments(texts: DataFrame, selector_bc: Broadcast) -> DataFrame:
    """Return ``doc`` and ``windows`` for segments whose anchor occurs only once in the corpus."""

    def list_segments(rows: Iterator) -> Iterator[tuple]:
        selector = selector_bc.value
        for doc, data in rows:
            for anchors, *bounds, recurs in selector.segments(
                data, 0, len(data) - selector.min_bytes + 1
            ):
                yield doc, anchors, _pack_range(*bounds), recurs

    schema = f"{_DOCUMENT_KEY_SCHEMA}, anchor array<long>, windows array<long>, recurs array<boolean>"
    return (
        map_rows(texts, list_segments, schema)
        .selectExpr("doc.*", "inline(arrays_zip(anchor, windows, recurs))")
        .groupBy("anchor")
        .agg(
            expr("sum(IF(recurs, 2, 1)) AS occurrences"),
            *(F.min(name).alias(name) for name in ("doc_id", "text_hash", "windows")),
        )
        .where("occurrences = 1")
        .selectExpr("struct(doc_id, text_hash) AS doc", "windows")
    )


def _shared_anchor_segments(
    annotated_texts: DataFrame, selector_bc: Broadcast
) -> DataFrame:
    """Return distinct segments with non-unique anchors, with ``copies`` and first occurrence."""

    def extract_segments(rows: Iterator) -> Iterator[tuple]:
        selector = selector_bc.value
        for doc, data, unique_ranges in rows:
            for gap in _find_gaps(
                unique_ranges.tolist(), len(data) - selector.min_bytes + 1
            ):
                for *segments, _ in selector.segments(data, *gap):
                    for anchor, start, stop in np.column_stack(segments).tolist():
                        yield anchor, data[
                            start : stop + selector.min_bytes - 1
                        ], *doc.values(), start

    schema = "anchor long, data binary, doc_id long, text_hash long, start int"
    return (
        map_rows(annotated_texts, extract_segments, schema)
        .groupBy("anchor", "data")
        .agg(
            expr("count(*) AS copies"),
            expr("min(struct(doc_id, text_hash, start)) AS first"),
        )
        .select("anchor", "data", "copies", "first.*")
    )


def _retained_windows(
    segments: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return ``doc`` and ``windows`` for the ranges retained in each segment's first occurrence."""

    def count_windows(group: Sequence) -> int:
        return sum(len(segment.data) - min_bytes + 1 for segment in group)

    def deduplicate_partition(rows: Iterator) -> Iterator[tuple]:
        groups = (list(group) for _, group in groupby(rows, attrgetter("anchor")))
        for chunk in chunk_by_size(groups, count_windows, _MAX_SORT_WINDOWS):
            yield from _deduplicate_segments(
                sorted(chain(*chunk), key=_segment_sort_key), min_bytes, keep_first
            )

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    return map_rows(
        by_anchor, deduplicate_partition, f"{_DOCUMENT_KEY_SCHEMA}, windows long"
    )


def _deduplicate_segments(
    segments: Sequence, min_bytes: int, keep_first: bool
) -> Iterator[tuple]:
    """Yield the window ranges to retain. Expects complete anchor groups, in corpus order."""
    sizes = np.array([len(segment.data) - min_bytes + 1 for segment in segments])
    segment_ids = np.repeat(np.arange(len(segments)), sizes)
    text = b"".join(segment.data for segment in segments)
    is_duplicate, has_duplicate = _find_duplicate_windows(
        text, np.arange(len(segment_ids)) + segment_ids * (min_bytes - 1), min_bytes
    )
    has_duplicate |= np.repeat([segment.copies > 1 for segment in segments], sizes)
    drop_mask = is_duplicate if keep_first else is_duplicate | has_duplicate

    starts = run_starts(2 * segment_ids + drop_mask)
    offsets = (sizes.cumsum() - sizes).tolist()
    runs = np.column_stack([starts, np.append(starts[1:], len(segment_ids))])
    for start, stop in runs[~drop_mask[starts]].tolist():
        segment = segments[segment_ids[start]]
        shift = segment.start - offsets[segment_ids[start]]
        yield (segment.doc_id, segment.text_hash), _pack_range(
            start + shift, stop + shift
        )


def _find_duplicate_windows(
    text: bytes, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows at ``starts`` that have an earlier copy and a later copy.

    If there are too many windows to sort at once, they are first partitioned by content hash.
    """
    is_duplicate, has_duplicate = np.zeros((2, len(starts)), bool)
    shards = [(0, np.arange(len(starts)))]
    if (num_shards := len(starts) // _BATCH_WINDOWS) > 1:
        shards = split_by_shard(
            hash_byte_windows(text, width)[starts] % num_shards, np.arange(len(starts))
        )
    for _, indices in shards:
        order, lcp = _build_suffix_array(
            np.frombuffer(text, np.uint8), starts[indices], width
        )
        factors, sources = longest_previous_factors(order, lcp, at_least=width)
        is_duplicate[indices[order[factors > 0]]] = True
        has_duplicate[indices[order[sources[factors > 0]]]] = True
    return is_duplicate, has_duplicate


def _build_suffix_array(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Sort the given suffixes by their first ``depth`` bytes and return the order and LCP array."""
    windows = sliding_window_view(text, depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(windows)]
    )
    order = pc.sort_indices(keys).to_numpy().astype(np.int64)
    windows = windows[order]
    mismatches = np.ones((len(order) - 1, depth + 1), bool)
    np.not_equal(windows[1:], windows[:-1], out=mismatches[:, :depth])
    return order, mismatches.argmax(axis=1)


def _segment_sort_key(segment: tuple) -> tuple:
    return segment.doc_id is not None, segment.doc_id, segment.text_hash, segment.start


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _ranges_by_document(ranges: DataFrame, output_col: str) -> DataFrame:
    by_document = ranges.repartition("doc").groupBy("doc")
    return by_document.agg(collect_list("windows").alias(output_col)).hint("merge")


def _pack_range(start, stop):
    """Pack a range into one integer that sorts by start. Also works element-wise on arrays."""
    return start << 32 | stop


def _find_gaps(ranges: Iterable[int], end: int) -> list[tuple[int, int]]:
    """Return the maximal ranges between 0 and ``end`` not covered by any packed range."""
    gaps, cursor = [], 0
    for packed in sorted(ranges):
        start, stop = divmod(packed, 1 << 32)
        if start > cursor:
            gaps.append((cursor, start))
        cursor = max(cursor, stop)
    return [*gaps, (cursor, end)] if cursor < end else gaps
