"""Detect faulty trackers from ping patterns, using workshop inspection results as labels."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.fleet.movement import MAX_STEP_SECONDS, compute_steps
from milepost.fleet.trackers import IS_ZERO_POSITION, IS_POSITION_JUMP, IS_SAME_POSITION
from milepost.functions.clock import seconds_between
from milepost.models.classifier import NEUTRAL_SCORE, area_under_roc, has_both_classes
from milepost.operators.joins import join_lookup
from milepost.sources.scratch import materialize

# Predicates on a ping, its step and its ingestion lag. Each feature is based on the match rate of a truck's pings.
FEATURES = {
    "jumps": IS_POSITION_JUMP,
    "freezes": IS_SAME_POSITION,
    "zeroes": IS_ZERO_POSITION,
    "dropouts": f"seconds > {MAX_STEP_SECONDS} AND seconds < 4 * 3600",
    "delays": "lag > 1800",
    "long_delays": "lag > 4 * 3600",
    "fast_clock": "lag < 0",
}


def compute_fault_features(pings: DataFrame) -> DataFrame:
    # The square root keeps a few extreme outliers from dominating the fit.
    features = [
        F.expr(f"sqrt(count_if({condition}) / count(*)) AS {name}")
        for name, condition in FEATURES.items()
    ]
    pings_with_lag = pings.withColumn(
        "lag", seconds_between("event_ts", "_ingested_at")
    )
    return compute_steps(pings_with_lag).groupBy("truck_id").agg(*features)


def compute_fault_scores(
    pings: DataFrame, inspections: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each truck's ``fault_score`` from 0 to 1, using a model trained on inspections before ``cutoff``."""
    trucks = materialize(compute_fault_features(pings))
    examples = materialize(
        join_lookup(
            _inspection_labels(inspections, cutoff).filter("early"),
            trucks,
            ["truck_id"],
        )
    )
    train_ids = examples.selectExpr("truck_id", "true AS in_training").distinct()
    scored = trucks.withColumn("fault_score", _fit_score_expression(examples)).join(
        train_ids, "truck_id", "left"
    )
    return scored.selectExpr(
        "truck_id", "coalesce(in_training, false) AS in_training", "fault_score"
    )


def held_out_auc(
    scores: DataFrame, inspections: DataFrame, cutoff: datetime
) -> float | None:
    """Return the ROC AUC on inspections at or after ``cutoff``, excluding trucks in the training set."""
    test_df = _inspection_labels(inspections, cutoff).filter("NOT early")
    return area_under_roc(
        join_lookup(test_df, scores.filter("NOT in_training"), ["truck_id"]),
        "fault_score",
        "faulty",
    )


def _inspection_labels(inspections: DataFrame, cutoff: datetime) -> DataFrame:
    labelled = inspections.filter(
        "faulty IS NOT NULL AND truck_id IS NOT NULL"
    ).distinct()
    return labelled.withColumn("early", F.col("inspected_at") < F.lit(cutoff))


def _fit_score_expression(examples: DataFrame) -> Column:
    """Fit a logistic regression of ``faulty`` on ``FEATURES`` and return its probability as a column expression."""
    if not has_both_classes(examples, "faulty"):
        return F.lit(NEUTRAL_SCORE)
    train_df = examples.select(
        array_to_vector(F.array(*FEATURES)), F.col("faulty").cast("double")
    )
    model = LogisticRegression(regParam=0.05, tol=1e-4).fit(
        train_df.toDF("features", "label")
    )
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    log_odds = sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))
