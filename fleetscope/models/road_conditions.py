"""Road-condition classifier: predict the observed condition from the weather.

Observers label roads dry, wet, icy or snowy; the label depends, noisily, on
temperature and humidity. A random forest (Spark ML, trained across the
cluster) learns the label from those two measures on documents before a
cut-off time and predicts it for the documents of the following period. The
accuracy on the held-out labelled documents is reported with the predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.documents import unique_documents
from fleetscope.functions.time import InstantLike, instant
from fleetscope.session import saved

# The four road-condition labels observers use.
ROAD_CONDITIONS = ["dry", "wet", "icy", "snowy"]
FEATURES = ["temperature", "humidity"]
TRAIN_BEFORE = "2024-03-25T00:00:00Z"
PREDICT_UNTIL = "2024-04-01T00:00:00Z"


@dataclass
class RoadConditionResult:
    model: PipelineModel
    predictions: DataFrame
    holdout_accuracy: float | None


def _observations(env_readings: DataFrame) -> DataFrame:
    return unique_documents(env_readings.select(
        "_id", "ts",
        F.col("readings.road_condition").alias("road_condition"),
        *[F.col(f"readings.{f}").alias(f) for f in FEATURES],
    )).where(F.col("temperature").isNotNull() & F.col("humidity").isNotNull())


def road_condition_classifier(env_readings: DataFrame, train_before: InstantLike = TRAIN_BEFORE,
                              predict_until: InstantLike = PREDICT_UNTIL, *,
                              num_trees: int = 40, max_depth: int = 6,
                              seed: int = 7) -> RoadConditionResult:
    """Train on labelled documents before ``train_before``; predict the rest.

    Predictions cover every document from ``train_before`` up to
    ``predict_until`` (exclusive) with both measures, labelled or not.
    """
    docs = saved(_observations(env_readings), "road-observations")
    labelled = docs.where(F.col("road_condition").isin(ROAD_CONDITIONS))
    cut, end = instant(train_before), instant(predict_until)
    train = labelled.where(F.col("ts") < cut)
    indexer = StringIndexer(inputCol="road_condition", outputCol="label",
                            stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label",
                                    numTrees=num_trees, maxDepth=max_depth, seed=seed)
    pipeline = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        forest,
    ])
    if train.limit(1).count() == 0:
        raise ValueError("no labelled road observation before the training cut-off")
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_condition", labels=labels)
    assembler = model.stages[1]
    forest_model = model.stages[2]
    target = docs.where((F.col("ts") >= cut) & (F.col("ts") < end))
    scored = to_label.transform(forest_model.transform(assembler.transform(target)))
    predictions = scored.select("_id", "predicted_condition")
    checked = scored.where(F.col("road_condition").isin(ROAD_CONDITIONS)).agg(
        F.avg((F.col("predicted_condition") == F.col("road_condition")).cast("double")).alias("acc")
    ).first()
    accuracy = checked["acc"] if checked is not None else None
    return RoadConditionResult(model, predictions, accuracy)
