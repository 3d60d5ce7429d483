"""Shared helpers for binary classifiers."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fallback score for every row when no model could be trained.
NEUTRAL_SCORE = 0.5


def has_both_classes(df: DataFrame, label_column: str) -> bool:
    """Return whether ``label_column`` contains both positive and negative labels."""
    return bool(df.agg(F.min(label_column) != F.max(label_column)).first()[0])


def area_under_roc(
    scored: DataFrame, score_column: str, label_column: str
) -> float | None:
    """Return the ROC AUC of ``score_column``, or None if either class is missing."""
    if not has_both_classes(scored, label_column):
        return None
    labelled = scored.select(
        score_column, F.col(label_column).cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol=score_column).evaluate(
        labelled
    )
