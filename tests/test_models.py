"""Tests for ML models and heuristics, using synthetic data with known expected results."""

import itertools
import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import spark_partition_id

from larderline.plans.recalls import hazards
from larderline.plans.recalls.companies import find_similar_name_pairs
from larderline.plans.retail import forecast, seasons
from larderline.plans.retail.clean import RETAIL_CLEANING, read_clean_turnover
from tests.support import awkward
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import raw_table


def test_forecast_recovers_trend_and_seasonality_despite_outlier(spark, warehouse):
    rows = [
        awkward.retail(
            "1", "20", period, 1.01**index * (2 + math.sin(index * math.pi / 6)) * scale
        )
        for index, period in enumerate(awkward.months(2020, 2025))
        for scale in [10 if period == "2024-11" else 1]
    ]
    clean_df = RETAIL_CLEANING.clean(raw_table(spark, "retail_obs", rows))
    forecasts = forecast.store_forecast(warehouse, clean_df, 2025).collect()
    assert len(forecasts) == 12
    assert [row.forecast for row in forecasts] == pytest.approx(
        [row.actual for row in forecasts]
    )
    errors = warehouse.read(forecast.FORECAST_ERRORS).first()
    assert errors.forecast_error < 1e-9 and errors.baseline_error > 0.1


def test_forecasts_do_not_depend_on_holdout_year(spark, awkward_dir):
    clean_df = read_clean_turnover(spark, awkward_dir)
    with_holdout, without_holdout = (
        collect_sorted_tuples(forecast.forecast_year(df, 2025).drop("actual"))
        for df in (clean_df, clean_df.where("year(month) < 2025"))
    )
    assert with_holdout and with_holdout == without_holdout


def test_clustering_recovers_seasonal_patterns_regardless_of_partitioning(
    spark, warehouse, monkeypatch
):
    partition_counts, original_fit = [], KMeans.fit

    def fit_spy(kmeans, features_df):
        partition_counts.append(
            features_df.select(spark_partition_id()).distinct().count()
        )
        return original_fit(kmeans, features_df)

    monkeypatch.setattr(KMeans, "fit", fit_spy)
    rng = random.Random(6)
    rows = [
        (
            f"peak {peak}",
            str(i),
            [1 + (month == peak) + rng.gauss(0, 0.02) for month in range(12)],
        )
        for peak in (0, 3, 5, 8, 11)
        for i in range(20)
    ]
    profiles_df = spark.createDataFrame(
        rows, "region string, industry string, profile array<double>"
    )
    first, second = (
        collect_sorted_tuples(
            seasons.cluster_seasonal_profiles(warehouse, df).drop("distance")
        )
        for df in (profiles_df, profiles_df.repartition(3))
    )
    assert first == second and partition_counts == [8, 8]
    assert len({(region, cluster) for region, _, cluster in first}) == 5
    assert [
        row.size for row in warehouse.read(seasons.SEASONAL_CLUSTERS).collect()
    ] == [20] * 5


@pytest.mark.parametrize("copies", [1, 3])
def test_identical_profiles_share_one_cluster(spark, warehouse, copies):
    rows = [("1", str(i), [1.0] * 12) for i in range(copies)]
    profiles_df = spark.createDataFrame(
        rows, "region string, industry string, profile array<double>"
    )
    assignments_df = seasons.cluster_seasonal_profiles(warehouse, profiles_df).select(
        "cluster", "distance"
    )
    assert collect_sorted_tuples(assignments_df) == [(0, 0.0)] * copies


def classify(spark, warehouse, examples):
    schema = "url string, full_text string, hazard string, fold string"
    examples_df = spark.createDataFrame(
        [(str(i), *example) for i, example in enumerate(examples)], schema
    )
    predictions_df = hazards.classify_hazards(
        warehouse, examples_df, examples_df.dropna()
    )
    return [row.predicted_hazard for row in predictions_df.orderBy("url").collect()]


def test_hazard_model_uses_only_training_fold_and_is_saved(spark, warehouse):
    examples = [
        ("Undeclared peanut", "allergen", "train"),
        ("Glass pieces", "foreign_matter", "train"),
        ("Has PEANUT", "allergen", "test"),
        ("Has glass", "chemical", "test"),
        ("Has glass", None, None),
    ]
    assert classify(spark, warehouse, examples)[2:] == [
        "allergen",
        *["foreign_matter"] * 2,
    ]
    report = warehouse.read(hazards.HAZARD_MODEL_ACCURACY).first()
    assert (report.test_notices, report.accuracy) == (2, 0.5)
    new_notice_df = spark.createDataFrame([("peanut",)], "text string")
    assert (
        PipelineModel.load(report.model_path).transform(new_notice_df).first()[-1]
        == "allergen"
    )


def test_hazard_classifier_handles_empty_vocabulary_and_empty_training_set(
    spark, warehouse
):
    tokenless_examples = [("1 2", "chemical", "train"), ("x", None, None)]
    assert classify(spark, warehouse, tokenless_examples) == ["chemical"] * 2
    assert classify(spark, warehouse, [("x", "chemical", "test")]) == [None]


def test_hazard_model_keeps_rarest_token_in_large_vocabulary(spark):
    filler = " ".join(
        map("".join, itertools.product("abcdefghijklmnopqrstuvw", repeat=4))
    )
    examples = [(filler, "chemical"), (f"{filler} peanut", "allergen")]
    model = hazards.train_hazard_model(
        spark.createDataFrame(examples, "text string, label string")
    )
    prediction = model.transform(
        spark.createDataFrame([("peanut",)], "text string")
    ).first()
    assert prediction.features.numNonzeros() == 1 and prediction.words == ["peanut"]


def test_fuzzy_matching_pairs_only_names_at_edit_distance_one(spark):
    expected_pairs = [
        ("cat", "cut"),
        ("dog", "dogs"),
        ("émus", "mus"),
        ("bird", "bid"),
        ("x", "y"),
    ]
    unmatched_names = ["form", "from", "abcde", "bcdea", "long", "longer"]
    names_df = spark.createDataFrame(
        [(name,) for name in [*sum(expected_pairs, ()), *unmatched_names]],
        "name string",
    )
    assert set(map(frozenset, find_similar_name_pairs(names_df).collect())) == set(
        map(frozenset, expected_pairs)
    )
