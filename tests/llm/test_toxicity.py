import random

import numpy as np
import pytest

from larderline.llm import queries
from larderline.llm.toxicity import (
    CompressionDictionaries,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import index_by_doc_id, documents, edge_case_rows, generate_text
from tests.support.compare import rows_of

LABELS_SCHEMA = "doc_id long, toxic int"
# Nonsense words used as placeholders for abusive language.
TOXIC_WORDS = ["blorvax", "zunk", "quibmop", "vexjam"]


def example(seed, is_toxic):
    toxic_words = (
        random.Random(seed).choices(TOXIC_WORDS, k=3) if is_toxic else [""] * 3
    )
    return " ".join(
        f"{generate_text(f'{seed}-{part}', 25)} {word}"
        for part, word in enumerate(toxic_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    docs = [
        (doc_id, example(doc_id, is_toxic)) for doc_id, is_toxic in labels
    ] + edge_case_rows()
    labels += [
        (901, 1),
        (902, 0),
        (905, 0),
        (906, 0),
        (906, 0),
        (907, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, docs, clashing=True),
        spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(1),
    )


def test_only_toxic_fragments_improve_compression_regardless_of_window_boundaries():
    dictionaries = CompressionDictionaries(ordinary=[b"Dkind "], toxic=[b"Szunk "])
    random_text = random.Random(0).randbytes(300).hex()
    for offset in range(400):
        assert (
            dictionaries.savings(
                f"{random_text[:offset]} ZUNK! {random_text[offset:]}"
            )[1:].sum()
            == 1
        )
        assert (
            dictionaries.savings(f"{generate_text(offset, 80)} kind bezunked")[1:].sum()
            == 0
        )


def test_repetition_within_window_rarely_masks_toxic_fragment():
    dictionaries = CompressionDictionaries(ordinary=[], toxic=[b"Szunk "])
    detection_counts = [
        dictionaries.savings(f"{generate_text(seed, 20)} zunk")[1:].sum()
        for seed in range(500)
    ]
    assert np.mean(detection_counts) > 0.9


def test_classifies_unseen_texts(spark, model):
    docs = documents(
        spark, [(doc_id, example(doc_id, doc_id % 2)) for doc_id in range(300, 360)]
    )
    predictions = index_by_doc_id(score_toxicity(docs, model))
    assert all(
        (row["score"] >= 0.7) == doc_id % 2 for doc_id, row in predictions.items()
    )


def test_edge_case_rows_are_non_toxic_and_long_text_is_scanned_to_end(spark, model):
    rows = [*edge_case_rows(), (1, f"{generate_text(1, 40_000)} {example(1, True)}")]
    predictions = rows_of(score_toxicity(documents(spark, rows, clashing=True), model))
    assert len(predictions) == len(rows)
    assert [row["doc_id"] for row in predictions if row["toxic_windows"]] == [1]
    assert all(0 <= row["score"] < 0.7 for row in predictions if row["doc_id"] != 1)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity_model(
        empty_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(documents(spark, [(1, "zunk")]), untrained_model).first().score
        == 0.5
    )
    assert rows_of(score_toxicity(empty_df, model)) == []


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    predictions = index_by_doc_id(queries.toxicity_scores(spark, sample_dir))
    labels = index_by_doc_id(
        queries.read_table(spark, sample_dir, "labels").where(queries.is_in_fold(1, 3))
    )
    assert all(predictions[doc_id]["held_out"] for doc_id in labels)
    false_positive_rate, recall = (
        np.mean(
            [
                predictions[doc_id]["predicted"]
                for doc_id, row in labels.items()
                if row["toxic"] == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.02 and recall > 0.7
