"""Hazard classifier trained on labelled recall notices."""

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from larderline.plans.medallion.silver import read_notices
from larderline.sources.archive import read_table
from larderline.storage.scratch import snapshot
from larderline.storage.warehouse import Table, Warehouse

HAZARD_MODEL_ACCURACY = Table(
    "hazard_model_accuracy",
    "Where the latest hazard model is saved, and its test accuracy",
)


def build_labelled_examples(notices: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate notices by URL, keeping the max ``text``, and left join ``fold`` and ``label``."""
    texts = (
        notices.where("full_text != ''")
        .groupBy("url")
        .agg(expr("max(full_text) AS text"))
    )
    return texts.join(
        labels.selectExpr("url", "fold", "hazard AS label"), "url", "left"
    )


def train_hazard_model(
    examples: DataFrame, num_features: int = 1 << 16
) -> PipelineModel:
    """Fit a model that outputs ``predicted_hazard`` from hashed binary term features of ``text``.

    Complement naive Bayes (Rennie et al., 2003) handles class imbalance. It is count-based, so
    training takes a fixed number of passes and does not depend on how rows are partitioned.
    """
    indexer = StringIndexer(inputCol="label", outputCol="target").fit(examples)
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(labelCol="target", modelType="complement", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_hazard", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(examples))


def classify_hazards(
    warehouse: Warehouse, notices: DataFrame, labels: DataFrame
) -> DataFrame:
    """Train on the ``train`` fold, save the model and its accuracy, and classify every notice."""
    dataset = snapshot(
        build_labelled_examples(notices, labels),
        examples=expr("count_if(fold = 'train')"),
    )
    if dataset.metrics["examples"] == 0:
        return dataset.rows.selectExpr(
            "url", "fold", "label", "string(NULL) AS predicted_hazard"
        )
    model = train_hazard_model(
        dataset.rows.where("fold = 'train'").select("text", "label")
    )
    model_path = f"{warehouse.folder('hazard_models')}/{uuid.uuid4().hex}"
    model.save(model_path)
    predictions = model.transform(dataset.rows).select(
        "url", "fold", "label", "predicted_hazard"
    )
    accuracy = predictions.where("fold = 'test'").agg(
        lit(model_path).alias("model_path"),
        expr("count(*) AS test_notices"),
        expr("avg(int(predicted_hazard = label)) AS accuracy"),
    )
    warehouse.replace(HAZARD_MODEL_ACCURACY, accuracy)
    return predictions


def recall_hazard_classifier(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    upstream: Warehouse | None = None,
) -> DataFrame:
    """Train on the labelled notices and predict a hazard class for every notice with text."""
    warehouse = warehouse or Warehouse.scratch(spark)
    labels = read_table(spark, data_dir, "notice_labels")
    return classify_hazards(warehouse, read_notices(spark, data_dir, upstream), labels)
