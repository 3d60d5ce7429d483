"""Predict a truck's next map cell with a first-order Markov model."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.cells import get_cell_transitions
from milepost.fleet.movement import IS_OBSERVED, compute_steps


def predict_next_cells(
    pings: DataFrame, cutoff: datetime, cells_per_degree: int = 100
) -> DataFrame:
    """Return each cell's most frequent next cell in transitions ending before ``cutoff``, with held-out hit counts."""
    is_training = F.col("event_ts") < F.lit(cutoff)
    return (
        get_cell_transitions(compute_steps(pings).filter(IS_OBSERVED), cells_per_degree)
        .groupBy("from_y", "from_x", "to_y", "to_x")
        .agg(
            F.count_if(is_training).alias("trained"),
            F.count_if(~is_training).alias("tested"),
        )
        .groupBy("from_y", "from_x")
        .agg(
            F.sum("trained").alias("train_moves"),
            F.sum("tested").alias("test_moves"),
            F.expr("min(struct(-trained, to_y, to_x, trained, tested)) AS best"),
        )
        .filter("train_moves > 0")
        .selectExpr(
            "from_y AS cell_y",
            "from_x AS cell_x",
            "train_moves",
            "best.to_y AS next_y",
            "best.to_x AS next_x",
            "best.trained / train_moves AS probability",
            "test_moves",
            "best.tested AS test_hits",
        )
    )
