"""Classify lines as incident-related or benign from their text, using labels from on-call staff."""

import logging
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.functions.ticks import at, epoch_ms
from changewatch.sources.folders import materialize, resolve_target_folder
from changewatch.sources.inputs import read_table

logger = logging.getLogger(__name__)

_NUM_FEATURES = 2**16
_TOLERANCE = 1e-6
_NEUTRAL_PROBABILITY = 0.5

# Extract distinct alphabetic words. Numbers and codes vary between incidents, so they have no predictive value.
_TOKENIZE_SQL = r"""
SELECT *, array_distinct(regexp_extract_all(coalesce(line, ''), '\\b\\p{L}{2,}\\b', 0)) AS words
FROM __THIS__
"""


def train(examples: DataFrame, max_iterations: int) -> PipelineModel:
    """Fit a sparse bag-of-words logistic regression on ``(line, is_incident)`` examples.

    The L1 penalty selects the few words that indicate an incident and drops those supported only by label
    noise. Unless both classes are present, the pipeline has no classifier and gives all lines the same score.
    Training runs until the loss converges; a warning is logged if it reaches ``max_iterations`` first.
    """
    stages = [SQLTransformer(statement=_TOKENIZE_SQL)]
    labelled = materialize(
        examples.select("line", F.col("is_incident").cast("double").alias("label")),
        "examples",
    )
    if labelled.select("label").distinct().count() == 2:
        stop_criteria = {"tol": _TOLERANCE, "maxIter": max_iterations}
        stages.append(
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=_NUM_FEATURES,
                binary=True,
            )
        )
        stages.append(
            LogisticRegression(
                regParam=0.002,
                elasticNetParam=0.8,
                standardization=False,
                **stop_criteria,
            )
        )
    model = Pipeline(stages=stages).fit(labelled)
    if len(stages) > 1 and model.stages[-1].summary.totalIterations >= max_iterations:
        logger.warning(
            "the classifier has not converged in %d iterations", max_iterations
        )
    return model


def score(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Add ``score``, the predicted probability that the line belongs to an incident."""
    scored = model.transform(lines)
    probability = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else F.lit(_NEUTRAL_PROBABILITY)
    )
    # Round because the least significant digits depend on task completion order during training.
    return scored.select(*lines.columns, F.round(probability, 6).alias("score"))


def incident_line_classifier(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    train_until: datetime = datetime(2025, 2, 4, 0, 5, tzinfo=UTC),
    max_iterations: int = 500,
) -> DataFrame:
    """Train an incident classifier on labels from on-call staff and score every line.

    Trains on the labelled lines before ``train_until``, saves ``model`` and scores with the saved copy.
    Later labelled lines are marked ``test``, for evaluating the model on unseen incidents.
    """
    labels = read_table(spark, source, "line_labels")
    lines = read_table(spark, source, "feed_lines").withColumn(
        "is_early", F.col("ts") < at(epoch_ms(train_until))
    )
    model_path = f"{resolve_target_folder(spark, target)}/model"
    train(
        lines.filter("is_early").join(labels, "line_id"), max_iterations
    ).write().overwrite().save(model_path)

    # Score before joining the labels to avoid shuffling the line text.
    scored = score(PipelineModel.load(model_path), lines).join(
        labels, "line_id", "left"
    )
    subset = (
        F.when(F.col("is_incident").isNull(), "unlabelled")
        .when(F.col("is_early"), "train")
        .otherwise("test")
    )
    return scored.select("line_id", subset.alias("subset"), "is_incident", "score")
