"""Infer missing truck regions from labelled trucks that operate in the same area.

A k-nearest-neighbours vote needs no extra parameters as regions and depots are added, and handles regions whose
depots are far apart.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.fleet.trucks import with_details
from milepost.functions.geo import map_cell
from milepost.operators.nearest import find_nearest_neighbours
from milepost.operators.ranking import first_per_key
from milepost.sources.scratch import materialize

CELLS_PER_DEGREE = 50


def infer_regions(
    pings: DataFrame, details: DataFrame, cutoff: datetime, n_neighbours: int = 7
) -> DataFrame:
    """Return each truck's ``listed_region``, ``role`` and ``predicted_region``.

    Trucks labelled before ``cutoff`` form the training set, other labelled ones the test set; the rest are unlabelled.
    """
    role = (
        F.when(F.isnull("region"), "unlabelled")
        .when(F.col("updated_at") < F.lit(cutoff), "train")
        .otherwise("test")
    )
    trucks = materialize(
        with_details(
            _median_positions(pings), details, "region", "updated_at"
        ).withColumn("role", role)
    )
    train_df = trucks.filter("role = 'train'").selectExpr(
        "truck_id AS voter", "region AS predicted_region", "latitude", "longitude"
    )
    votes = (
        find_nearest_neighbours(trucks, "truck_id", train_df, "voter", n_neighbours)
        .groupBy("truck_id", "predicted_region")
        .agg(F.expr("-sum(1 / (km + 5)) AS standing"))
    )
    predictions = trucks.join(
        first_per_key(votes, ["truck_id"], ["standing"]), "truck_id", "left"
    )
    return predictions.selectExpr(
        "truck_id", "region AS listed_region", "role", "predicted_region"
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of test trucks whose region was predicted correctly, or None if the test set is empty."""
    return (
        predictions.filter("role = 'test'")
        .selectExpr("avg(if(predicted_region = listed_region, 1, 0))")
        .first()[0]
    )


def _median_positions(pings: DataFrame) -> DataFrame:
    """Return each truck's median position at map cell resolution; a mean would be skewed by GPS spikes and zeros.

    The median is computed from a per-axis histogram, which has at most one bin per grid row or column.
    """
    cell = F.array(*map_cell(CELLS_PER_DEGREE).values())
    axis_window = Window.partitionBy("truck_id", "axis")
    reaches_median = 2 * F.sum("count").over(axis_window.orderBy("index")) >= F.sum(
        "count"
    ).over(axis_window)
    return (
        pings.select("truck_id", F.posexplode(cell).alias("axis", "index"))
        .groupBy("truck_id", "axis", "index")
        .count()
        .withColumn(
            "degrees", F.when(reaches_median, (F.col("index") + 0.5) / CELLS_PER_DEGREE)
        )
        .groupBy("truck_id")
        .agg(
            F.expr("min(degrees) FILTER (WHERE axis = 0)"),
            F.expr("min(degrees) FILTER (WHERE axis = 1)"),
        )
        .toDF("truck_id", "latitude", "longitude")
    )
