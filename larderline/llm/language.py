"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs over hashed byte n-grams of the full text. Each second-stage
classifier is trained only on the two related languages it separates, so its weights focus on the
features that distinguish them.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larderline.llm.corpus import uniform
from larderline.llm.tasks import add_columns, share
from larderline.operators.joins import join_lookup
from larderline.storage.scratch import materialize, snapshot

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 12
_BATCH_BYTES = 1 << 18
_BATCH_TEXTS = 256
# Maps the SVM's target margin of 1 to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0
_SEPARATORS = (string.punctuation + string.digits + string.whitespace).encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


@dataclass(frozen=True)
class OneVersusOne:
    """One linear SVM per pair of ``classes``, stored as the columns of ``weights``."""

    classes: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, classes: set[str]
    ) -> "OneVersusOne":
        pair_weights = [
            _fit_linear_svm(
                features, np.flatnonzero(labels == a), np.flatnonzero(labels == b)
            )
            for a, b in combinations(sorted(classes), 2)
        ]
        return cls(sorted(classes), np.reshape(pair_weights, (-1, features.shape[1])).T)

    def vote(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and a confidence based on its smallest margin."""
        votes = np.zeros((len(features), len(self.classes)))
        min_margins = np.full(votes.shape, np.inf)
        pairs = combinations(range(len(self.classes)), 2)
        for (a, b), margins in zip(pairs, (features @ self.weights).T):
            for class_index, class_margins in ((a, margins), (b, -margins)):
                votes[:, class_index] += class_margins > 0
                min_margins[:, class_index] = np.minimum(
                    min_margins[:, class_index], class_margins
                )
        confidence = 0.5 + 0.5 * np.tanh(_CONFIDENCE_SLOPE * min_margins / 2)
        best = np.argmax(votes + confidence / 2, axis=1)
        return (
            np.array(self.classes, object)[best],
            confidence[np.arange(len(best)), best],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, plus one language classifier per family."""

    among_families: OneVersusOne
    within: Mapping[str, OneVersusOne]

    def predict(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's family, language and the product of their confidences."""
        families, scores = self.among_families.vote(features)
        languages = families.copy()
        for family in set(families):
            in_family = families == family
            languages[in_family], confidence = self.within[family].vote(
                features[in_family]
            )
            scores[in_family] *= confidence
        return families, languages, scores.round(6)


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 4_000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Samples at most ``max_examples`` distinct texts by hash, roughly balanced across languages.
    Only their feature vectors (8 kB each) are collected to the driver.
    """
    valid_docs = labelled_docs.where("lang IS NOT NULL").select("lang", "text")
    lang_counts = snapshot(valid_docs.groupBy("lang").count())
    sample_rank = uniform("text") * col("count")
    sampled_docs = (
        join_lookup(valid_docs, lang_counts, ["lang"], "inner")
        .select("lang", "text", sample_rank.alias("place"))
        .where(
            (col("place") * lang_counts.count < max_examples)
            & col("text").rlike(_LETTER_PATTERN)
        )
        .distinct()
    )

    def featurize(texts: pa.Array) -> list[list[bytes]]:
        return [
            [
                extract_text_features(text).astype(np.float16).tobytes()
                for text in texts.to_pylist()
            ]
        ]

    featurized_docs = materialize(
        add_columns(sampled_docs, col("text"), featurize, "x binary").drop("text")
    )
    examples = featurized_docs.orderBy("place", "lang").take(max_examples)
    features = np.frombuffer(b"".join(row.x for row in examples), np.float16)
    features = features.reshape(-1, 1 << _FEATURE_BITS).astype(np.float32)
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    lang_labels = np.array([row.lang for row in examples], object)
    family_labels = np.array(
        [family_by_lang.get(language, language) for language in lang_labels], object
    )
    classifiers_by_family = {
        family: OneVersusOne.fit(
            features, lang_labels, set(lang_labels[family_labels == family])
        )
        for family in set(family_labels)
    }
    return LanguageModel(
        OneVersusOne.fit(features, family_labels, set(family_labels)),
        classifiers_by_family,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_family``, ``lang_pred`` and a ``score`` from 0 to 1, based only on ``text``.

    Texts that are null or have no letters get ``und``, a null family and a score of 0, as do all
    texts if the model had no training examples. Long texts are not truncated. Ties are broken by
    the highest minimum margin, then by class name. Rows are classified independently, so duplicates
    are preserved and empty input gives empty output. Existing output columns are overwritten.
    """
    model_bc = share(docs.sparkSession, model)

    def predict(texts: pa.Array) -> tuple[np.ndarray, ...]:
        families = np.full(len(texts), None)
        scores = np.zeros(len(texts))
        languages = np.full(len(texts), UNDETERMINED, object)
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        for start in range(
            0, len(valid_indices) if model_bc.value.within else 0, _BATCH_TEXTS
        ):
            batch = valid_indices[start : start + _BATCH_TEXTS]
            features = np.stack(
                [extract_text_features(text) for text in texts.take(batch).to_pylist()]
            )
            families[batch], languages[batch], scores[batch] = model_bc.value.predict(
                features
            )
        return families, languages, scores

    schema = "lang_family string, lang_pred string, score double"
    return add_columns(docs, col("text"), predict, schema)


def extract_text_features(text: str) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte 2-, 3- and 4-grams."""
    data = b" %b   " % b" ".join(
        text.lower().encode().translate(_SEPARATORS_TO_SPACES).split()
    )
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    masks = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
    counts = np.zeros(1 << _FEATURE_BITS)
    for start in range(0, len(windows), _BATCH_BYTES):
        ngrams = windows[start : start + _BATCH_BYTES].copy() & masks
        buckets = ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
        counts += np.bincount(buckets.ravel(), minlength=len(counts))
    return np.sqrt(counts / counts.sum())


def _fit_linear_svm(
    features: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    cost: float = 10,
    epochs: int = 20,
) -> np.ndarray:
    """Fit hinge-loss SVM weights by dual coordinate descent (Hsieh et al., 2008)."""
    rows = np.concatenate([positives, negatives])
    labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    weights = np.zeros(features.shape[1])
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for index in rng.permutation(len(rows)):
            example = features[rows[index]]
            # Feature vectors have unit norm, so the optimal step is 1 minus the margin.
            dual = min(
                cost, max(0.0, duals[index] + 1 - labels[index] * (weights @ example))
            )
            if dual != duals[index]:
                weights += (dual - duals[index]) * labels[index] * example
                duals[index] = dual
    return weights
