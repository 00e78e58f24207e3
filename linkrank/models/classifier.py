"""Training, saving, scoring and evaluating a binary classifier on numeric columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.plans.checkpoints import checkpoint_and_count
from linkrank.plans.ordering import running_total
from linkrank.plans.skew import partitions_for
from linkrank.session import literal_frame

MISSING_FEATURE_VALUE = -1.0
"""Sentinel for missing feature values. Trees can isolate it, since real values are non-negative."""


class ScoringResult(NamedTuple):
    """A model's scores and their ROC AUC, which is None unless both classes are present."""

    scores: DataFrame
    area_under_roc: float | None


def feature_columns(features: dict[str, Column]) -> list[Column]:
    """Cast the named features to double, replacing nulls with ``MISSING_FEATURE_VALUE``."""
    return [
        F.coalesce(value.cast("double"), F.lit(MISSING_FEATURE_VALUE)).alias(name)
        for name, value in features.items()
    ]


def train(
    examples: DataFrame, key_column: str, feature_names: Sequence[str], path: str
) -> None:
    """Fit a random forest to the boolean ``label`` of ``examples`` and save it to a new directory.

    Rows are partitioned and sorted by the unique ``key_column`` to make training deterministic.
    """
    examples, num_examples = checkpoint_and_count(
        examples.select(key_column, F.col("label").cast("double"), *feature_names)
    )
    spark = examples.sparkSession
    # One placeholder row per class keeps the model well defined with few labels or a single class.
    placeholders = literal_frame(spark, [(0.0,), (1.0,)], "label DOUBLE")
    training_df = (
        examples.unionByName(placeholders, allowMissingColumns=True)
        .fillna(MISSING_FEATURE_VALUE, list(feature_names))
        .repartition(partitions_for(spark, num_examples), key_column)
        .sortWithinPartitions(key_column, "label")
    )
    assembler = VectorAssembler(inputCols=list(feature_names), outputCol="features")
    forest = RandomForestClassifier(
        numTrees=30, maxDepth=7, minInstancesPerNode=5, seed=0
    )
    Pipeline(stages=[assembler, forest]).fit(training_df).save(path)


def score(df: DataFrame, path: str, output_column: str) -> DataFrame:
    """Add ``output_column`` with the positive-class probability from the model at ``path``."""
    predictions = PipelineModel.load(path).transform(df)
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )


def area_under_roc(labeled: DataFrame, score_column: str) -> float | None:
    """Compute the exact ROC AUC against the boolean ``label``, counting tied scores as half."""
    counts_by_score = labeled.groupBy(score_column).agg(
        F.count_if("label").cast("double").alias("true"),
        F.count_if(~F.col("label")).alias("false"),
    )
    positives = F.col("true")
    negatives = F.col("false")
    cumulative = running_total(
        counts_by_score, [], [score_column], negatives, "false_so_far"
    )
    u_statistic = F.sum(positives * (F.col("false_so_far") - negatives / 2))
    return cumulative.agg(
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).first()[0]
