"""Toxicity scoring by compression distance, using two Zstandard dictionaries.

One dictionary is trained on toxic text and one on ordinary text. Every window of a document is
compressed with both. Features are built from the bytes saved by the toxic dictionary in windows
where the savings reach a calibrated threshold, and a logistic regression maps them to a score.

A few words make a document toxic, and they save only a few bytes. With dictionaries of each class's
most frequent content, random noise would exceed that signal on any text. Each dictionary therefore
holds only the discriminative fragments of its class; shared fragments would cancel out anyway.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, row_number, struct

from larderline.llm.corpus import salt, text_bytes, text_hash, uniform
from larderline.llm.hashing import sorted_distinct
from larderline.llm.shingles import build_shingle_set
from larderline.llm.tasks import add_columns, chunk_by_size, map_rows, share
from larderline.operators.joins import join_lookup
from larderline.operators.latest import latest_per_key
from larderline.storage.scratch import materialize, snapshot

_FRAGMENT_BYTES = 6
_WINDOW_BYTES = 192
# Zstandard stores incompressible input raw, which hides small savings, and uses such a small hash
# table for short input that matches are missed. Padding each window prevents both.
_WINDOW_PADDING = b"\1" * 4_096
_DICTIONARY_FRAGMENTS = 1_000
# Each pair is the minimum frequency ratio between the classes and the minimum G-test statistic for
# a fragment to count as discriminative. Cross-validation selects the best pair.
_SELECTION_CRITERIA = [(5, 12), (5, 24), (20, 24), (80, 24)]
_NUM_FOLDS = 5
_MAX_BYTES_SAVED = 63
_WINDOW_THRESHOLDS = range(1, 9)
_SEPARATORS = (string.punctuation + "".join(map(chr, range(32)))).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


class CompressionDictionaries:
    """The ordinary and toxic compression dictionaries, built from each class's fragments."""

    def __init__(self, ordinary: Sequence[bytes], toxic: Sequence[bytes]):
        self.contents = [
            _merge_overlapping_fragments(ordinary),
            _merge_overlapping_fragments(toxic),
        ]

    def savings(self, text: str | None) -> np.ndarray:
        """Return a histogram of the bytes saved per window by the toxic dictionary.

        Negative savings count as 0. Zstandard's match search is greedy and hash-based, so it
        occasionally misses an isolated fragment.
        """
        data = _normalize_text(text)
        starts = range(0, len(data), _WINDOW_BYTES - _FRAGMENT_BYTES + 1)
        windows = (
            data[start : start + _WINDOW_BYTES] + _WINDOW_PADDING for start in starts
        )
        compress_ordinary, compress_toxic = (
            compressor.compress for compressor in self._compressors
        )
        bytes_saved = np.array(
            [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]
        )
        return np.bincount(
            bytes_saved.clip(0, _MAX_BYTES_SAVED), minlength=_MAX_BYTES_SAVED + 1
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """Compressors that match only whole fragments and store literals raw, at one byte each."""
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            min_match=_FRAGMENT_BYTES,
            target_length=1,
            window_log=18,
            hash_log=18,
        )
        # Zstandard sizes its hash table by the dictionary, so pad it to avoid fragment collisions.
        padded = (
            content.rjust(1 << 17, b"\0") + bytes(16) for content in self.contents
        )
        return [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(
                    content, zstandard.DICT_TYPE_RAWCONTENT
                ),
                compression_params=params,
            )
            for content in padded
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the minimum bytes saved per toxic window, and regression weights."""

    dictionaries: CompressionDictionaries
    window_threshold: int
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_000
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1; conflicts resolve to 1.

    At most ``max_examples`` labels are used, sampled by hash and roughly balanced across classes.
    Calibration is cross-validated: each example is measured with out-of-fold dictionaries.
    """
    examples, sampling_rates = _sample_training_examples(docs, labels, max_examples)
    dictionaries = _train_dictionaries(examples)
    shared_dictionaries = share(docs.sparkSession, dictionaries)

    def compute_savings(rows: Iterator) -> Iterator[tuple]:
        for text, toxic, fold in rows:
            yield toxic, np.stack(
                [pair.savings(text) for pair in shared_dictionaries.value[fold]]
            ).tobytes()

    savings_rows = sorted(
        map_rows(examples, compute_savings, "toxic int, savings binary").collect()
    )
    toxic = np.array([row.toxic for row in savings_rows], int)
    savings = np.frombuffer(b"".join(row.savings for row in savings_rows), np.int64)
    savings = savings.reshape(-1, len(_SELECTION_CRITERIA), _MAX_BYTES_SAVED + 1)
    fits = {
        (criterion, min_savings): _fit_logistic_regression(
            _build_features(savings[:, criterion], min_savings), toxic
        )
        for criterion in range(len(_SELECTION_CRITERIA))
        for min_savings in _WINDOW_THRESHOLDS
    }
    (criterion, threshold), (_, weights) = min(
        fits.items(), key=lambda item: item[1][0]
    )
    # Correct the intercept: sampling the classes at different rates scaled the odds by their ratio.
    weights[0] += np.log(sampling_rates[0] / sampling_rates[1])
    return ToxicityModel(dictionaries[_NUM_FOLDS][criterion], threshold, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``toxic_windows`` count, based only on the text.

    Null or empty text has no toxic windows and scores like any other text without them. Long texts
    are not truncated. A model trained on no examples scores 0.5. Rows are scored independently, so
    identical texts get the same score, duplicates are preserved and empty input gives empty output.
    Existing columns with either name are overwritten.
    """
    shared_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        dictionaries = shared_model.value.dictionaries
        min_savings = shared_model.value.window_threshold
        savings = [dictionaries.savings(text) for text in texts.to_pylist()]
        savings = np.reshape(savings, (-1, _MAX_BYTES_SAVED + 1))
        scores = _sigmoid(
            _build_features(savings, min_savings) @ shared_model.value.weights
        )
        return scores.round(9), savings[:, min_savings:].sum(axis=1)

    return add_columns(
        docs, col("text"), score_batch, "score double, toxic_windows long"
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, list[float]]:
    """Return sampled texts with ``toxic`` and ``fold`` columns, and each class's sampling rate.

    Duplicates of a text would make all its words look typical of its class, so texts are
    deduplicated on their minimum and maximum shingle, which near-duplicates usually share.
    """
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    rates = [min(1.0, limit / 2 / class_counts.get(toxic, 1)) for toxic in (0, 1)]
    sample_key = uniform("doc_id") / lit(rates)[col("toxic")]
    sampled_labels = snapshot(
        valid_labels.withColumn("draw", sample_key).where("draw < 1")
    )
    texts = join_lookup(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], "inner"
    )

    def get_min_max_shingles(values: pa.Array) -> np.ndarray:
        shingle_sets = (
            build_shingle_set(data, 5).view(np.int64) for data in values.to_pylist()
        )
        return np.reshape(
            [
                shingles[[0, -1]] if len(shingles) else (0, 0)
                for shingles in shingle_sets
            ],
            (-1, 2),
        ).T

    fingerprinted = add_columns(
        texts, text_bytes(), get_min_max_shingles, "lowest long, highest long"
    )
    candidates = materialize(
        fingerprinted.withColumn("lot", struct("draw", text_hash()))
    )
    dedup_keys = candidates.select("lot", "lowest", "highest")
    for shingle_col in ("lowest", "highest"):
        dedup_keys = latest_per_key(dedup_keys, [shingle_col], ["lot"])
    deduplicated = candidates.join(
        broadcast(dedup_keys.select("lot").orderBy("lot").limit(limit)), "lot"
    )
    examples = deduplicated.select(
        "text", "toxic", (salt("text") % _NUM_FOLDS).alias("fold")
    )
    return materialize(examples.distinct()), rates


def _train_dictionaries(examples: DataFrame) -> list[list[CompressionDictionaries]]:
    """Train dictionaries indexed by held-out fold, then criterion. The last entry uses all folds."""
    criteria_sql = ", ".join(
        f"struct({n}, {ratio}, {g})" for n, (ratio, g) in enumerate(_SELECTION_CRITERIA)
    )
    dictionary_keys = ["left_out", "criterion", "toxic"]
    rank_window = Window.partitionBy(*dictionary_keys).orderBy(desc("g"), "fragment")
    top_fragments = (
        _fragment_class_stats(examples)
        .selectExpr("*", f"inline(array({criteria_sql})) AS (criterion, ratio, min_g)")
        .where(
            "counts[toxic] * sizes[1 - toxic] >= ratio * counts[1 - toxic] * sizes[toxic]"
        )
        .where("g >= min_g")
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= _DICTIONARY_FRAGMENTS)
        .select("rank", *dictionary_keys, "fragment")
    )
    fragments = [[([], []) for _ in _SELECTION_CRITERIA] for _ in range(_NUM_FOLDS + 1)]
    for _, held_out_fold, criterion, toxic, fragment in sorted(top_fragments.collect()):
        fragments[held_out_fold][criterion][toxic].append(
            fragment.to_bytes(_FRAGMENT_BYTES, "little")
        )
    return [
        [CompressionDictionaries(*by_class) for by_class in by_criterion]
        for by_criterion in fragments
    ]


def _fragment_class_stats(examples: DataFrame) -> DataFrame:
    """Compute per-class document ``counts`` for each ``fragment`` and held-out fold (``left_out``).

    Also includes the class ``sizes``, whether the fragment is relatively more frequent in ``toxic``
    text, and the G-test statistic ``g``.
    """

    def count_fragments(rows: Iterator) -> Iterator[tuple]:
        packed_keys = (
            _extract_fragments(text) << 8 | fold << 1 | toxic
            for text, toxic, fold in rows
        )
        for chunk in chunk_by_size(packed_keys, len, 1 << 20):
            yield np.unique(np.concatenate(chunk), return_counts=True)

    def sum_excluding_each_fold(df: DataFrame, *keys: str) -> DataFrame:
        sum_sql = "sum(IF(fold != {} AND toxic = {}, count, 0))".format
        folds_sql = ", ".join(
            f"array({sum_sql(n, 0)}, {sum_sql(n, 1)})" for n in range(_NUM_FOLDS + 1)
        )
        totals = df.groupBy(*keys).agg(expr(f"array({folds_sql}) AS folds"))
        return totals.selectExpr(*keys, "posexplode(folds) AS (left_out, counts)")

    fragment_counts = (
        map_rows(examples, count_fragments, "key array<long>, count array<long>")
        .selectExpr("inline(arrays_zip(key, count))")
        .selectExpr(
            "key div 256 fragment", "key % 256 div 2 fold", "key % 2 toxic", "count"
        )
    )
    class_sizes = sum_excluding_each_fold(examples.withColumn("count", lit(1))).toDF(
        "left_out", "sizes"
    )
    expected = "(counts[0] + counts[1]) * sizes[{0}] / (sizes[0] + sizes[1])"
    g_term = f"IF(counts[{{0}}] > 0, 2 * counts[{{0}}] * ln(counts[{{0}}] / ({expected})), 0)".format
    return (
        sum_excluding_each_fold(fragment_counts, "fragment")
        .join(broadcast(class_sizes), "left_out")
        .withColumn("toxic", expr("int(counts[1] * sizes[0] > counts[0] * sizes[1])"))
        .withColumn("g", expr(f"{g_term(0)} + {g_term(1)}"))
    )


def _normalize_text(text: str | None) -> bytes:
    """Lowercase the text and give each word an uppercase start marker and a trailing space.

    The marker is derived from the word's first byte. A marker shared by all words would be consumed
    by any match ending just before it, so the word's first fragment would be missed.
    """
    words = (
        (text or "")
        .lower()
        .encode()
        .translate(_SEPARATORS_TO_SPACES)
        .replace(b" ", b"  ")
    )
    marked = np.frombuffer(b" %b " % words, np.uint8).copy()
    is_space = marked == ord(" ")
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    marked[starts] = ord("A") + marked[starts + 1] % 26
    return marked.tobytes()


def _extract_fragments(text: str | None) -> np.ndarray:
    """Return the distinct word fragments, including boundary markers, encoded as integers."""
    data = _normalize_text(text)
    count = max(0, len(data) - _FRAGMENT_BYTES + 1)
    encoded = np.ndarray(count, "<i8", data + bytes(8), strides=(1,)) & (
        256**_FRAGMENT_BYTES - 1
    )
    space_counts = np.append(0, np.cumsum(np.frombuffer(data, np.uint8) == ord(" ")))
    return sorted_distinct(
        encoded[space_counts[_FRAGMENT_BYTES - 1 :][:count] == space_counts[:count]]
    )


def _merge_overlapping_fragments(fragments: Sequence[bytes]) -> bytes:
    """Join the fragments into one byte string, merging those that overlap in all but one byte."""
    unused = dict.fromkeys(fragments)
    by_prefix = defaultdict(list)
    chains = []
    for fragment in fragments:
        by_prefix[fragment[:-1]].append(fragment)
    suffixes = {fragment[1:] for fragment in fragments}
    for start in sorted(fragments, key=lambda fragment: fragment[:-1] in suffixes):
        chain, candidates = start[:-1], [start]
        while successor := next(
            (candidate for candidate in candidates if candidate in unused), None
        ):
            del unused[successor]
            chain, candidates = chain + successor[-1:], by_prefix[successor[1:]]
        if len(chain) >= _FRAGMENT_BYTES:
            chains.append(chain)
    # Matches near the end of a dictionary are cheapest to encode, so top-ranked fragments go last.
    return b"\0".join(reversed(chains))


def _build_features(savings: np.ndarray, min_savings: int) -> np.ndarray:
    """Build per-text features: intercept and log1p of toxic windows, their savings, all windows."""
    toxic_bins = savings[:, min_savings:]
    totals = (
        toxic_bins.sum(axis=1),
        toxic_bins @ np.arange(min_savings, _MAX_BYTES_SAVED + 1),
        savings.sum(axis=1),
    )
    return np.column_stack([np.ones(len(savings)), *np.log1p(totals)])


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit by Newton's method with a small L2 penalty, and return the log loss and weights."""
    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - toxic) + ridge @ weights
        )
    return np.logaddexp(0, (1 - 2 * toxic) * (features @ weights)).sum(), weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
