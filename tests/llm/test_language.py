import numpy as np
import pytest

from larderline.llm import queries
from larderline.llm.language import OneVersusOne, fit_language_model, identify_languages
from tests.llm.support import (
    LANGUAGES,
    index_by_doc_id,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support.compare import rows_of, collect_sorted_tuples


def make_labelled_documents(seeds):
    return [
        (seed, generate_text(seed, 40, lang), lang)
        for lang in LANGUAGES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark, make_labelled_documents(range(30)) + edge_case_rows(), clashing=True
        )
    )


def test_each_family_has_one_classifier_per_language_pair(model):
    assert model.among_families.classes == ["germanic", "romance"]
    assert model.within["germanic"].classes == ["de", "en", "nl"]
    assert [
        model.within[family].weights.shape[1] for family in ("germanic", "romance")
    ] == [3, 1]


def test_predicts_language_of_unseen_texts(spark, model):
    rows = rows_of(
        identify_languages(
            documents(spark, make_labelled_documents(range(100, 120))), model
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in rows
    )


def test_handles_edge_case_rows_and_long_text_starting_in_another_language(
    spark, model
):
    rows = [
        *edge_case_rows(),
        (1, f"{generate_text(1, 45_000)} {generate_text(2, 150_000, 'es')}", "es"),
    ]
    predictions = rows_of(
        identify_languages(documents(spark, rows, clashing=True), model)
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] == row["lang"]
        else:
            assert (row["lang_family"], row["lang_pred"], row["score"]) == (
                None,
                "und",
                0,
            )


def test_tied_vote_selects_first_class():
    winners, confidence = OneVersusOne(["a", "b"], np.zeros((2, 1))).vote(
        np.ones((1, 2))
    )
    assert (winners.tolist(), confidence.tolist()) == (["a"], [0.5])


def test_handles_single_language_empty_training_set_and_empty_input(spark, model):
    docs = documents(spark, [(1, "word", "xx")])
    empty_df = documents(spark, [])
    for train_df, expected in [(docs, ("xx", 1)), (empty_df, ("und", 0))]:
        result_df = identify_languages(docs, fit_language_model(train_df))
        assert collect_sorted_tuples(result_df.select("lang_pred", "score")) == [
            expected
        ]
    assert rows_of(identify_languages(empty_df, model)) == []


def test_query_is_accurate_without_leaking_held_out_labels(spark, sample_dir, tmp_path):
    docs = queries.read_documents(spark, sample_dir)
    predictions = index_by_doc_id(queries.document_languages(spark, sample_dir))
    ground_truth = index_by_doc_id(docs)
    held_out_ids = [doc_id for doc_id, row in predictions.items() if row["held_out"]]
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == ground_truth[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        > 0.95
    )

    relabelled_df = docs.where(queries.is_in_fold(0, 5)).replace("en", "xx", "lang")
    modified_df = relabelled_df.union(docs.where(~queries.is_in_fold(0, 5)))
    modified_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        index_by_doc_id(queries.document_languages(spark, str(tmp_path))) == predictions
    )
