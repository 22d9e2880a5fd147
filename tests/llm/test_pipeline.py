from collections import Counter

import pytest

import corpus_pipeline
from larderline.storage.scratch import materialize
from tests.llm.support import documents, replace_words, edge_case_rows, generate_text
from tests.support.compare import rows_of


def ids_of(frame):
    return Counter(row["doc_id"] for row in rows_of(frame.select("doc_id")))


def test_each_stage_transforms_previous_stage_output(spark):
    rows = [
        (doc_id, generate_text(doc_id, 100, "fr"), "fr", "rare") for doc_id in range(10)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 100), "en", "usual") for doc_id in range(10, 70)
    ]
    rows += [
        (70, "1 2 3", "en", "usual"),
        (71, generate_text(11, 100).upper(), None, "usual"),
    ]
    rows += [(72, replace_words(generate_text(12, 100), 0, 1), "en", "usual")]
    docs, stage_outputs = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        stage_outputs.append(docs)
    identified_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = map(
        ids_of, stage_outputs
    )
    assert identified_ids == Counter({*range(73)} - {70})
    assert stage_outputs[0].where("doc_id = 71").first().lang == "en"
    assert (identified_ids - exact_dedup_ids, exact_dedup_ids - near_dedup_ids) == (
        {11: 1},
        {72: 1},
    )
    assert [mixed_ids[doc_id] for doc_id in range(10)] == [
        3
    ] * 10 and mixed_ids.total() == 70
    assert (
        encoded_ids == mixed_ids
        and docs.where("round_trip AND n_tokens > 100").count() == 70
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [905, 906, 906, 907, 907, None]),
        ("exact_dedup", [902, 903, 904, 905, 906, 907, 907, None]),
        ("jaccard_join", [901, 902, 903, 904, 905, 906, 907, 907, None, None]),
        ("source_mixing", [905, *[904, 906, 906, 907, 907] * 3]),
        ("byte_bpe", [row[0] for row in edge_case_rows()]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, name, expected):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, edge_case_rows(), clashing=True)
    result_df = materialize(stage(spark, docs, "unused"))
    assert ids_of(result_df) == Counter(expected)
    if name != "byte_bpe":
        assert (
            result_df.columns == docs.columns and result_df.subtract(docs).count() == 0
        )
    assert rows_of(stage(spark, documents(spark, []), "unused")) == []


def test_pipeline_runs_end_to_end_on_sample_data(spark, small_dir):
    rows = rows_of(corpus_pipeline.run(spark, small_dir))
    assert len(rows) > 100 and all(row["round_trip"] for row in rows)
