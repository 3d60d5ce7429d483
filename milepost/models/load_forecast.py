"""Forecast a day's hourly ping volume per region from the preceding days."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.fleet.regions import compute_hourly_volume
from milepost.functions.clock import is_weekend, utc_hour
from milepost.sources.scratch import materialize

# Weight of the less noisy fleet-wide hourly profile when blended with a region's own profile.
FLEET_WEIGHT = 0.3


def forecast_hourly_load(
    pings: DataFrame, details: DataFrame, day: datetime, training_days: int = 6
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` ping counts for each region and hour of the UTC ``day``.

    The forecast is the mean for that hour over training days of the same type (weekday or weekend), shrunk toward
    the region's share of the fleet-wide mean. Regions with no pings in the training period are omitted.
    """
    volume = compute_hourly_volume(
        pings, details, day - timedelta(days=training_days), (training_days + 1) * 24
    )
    train_volume = F.when(F.col("hour_start") < F.lit(day), F.col("pings"))
    is_same_day_type = is_weekend("hour_start") == is_weekend(F.lit(day))
    hourly_stats = materialize(
        volume.groupBy("region", utc_hour("hour_start").cast("int").alias("hour")).agg(
            F.max("hour_start").alias("hour_start"),
            F.max_by("pings", "hour_start").alias("actual"),
            F.sum(train_volume).alias("seen"),
            F.coalesce(
                F.avg(F.when(is_same_day_type, train_volume)), F.avg(train_volume)
            ).alias("own"),
        )
    )
    region_window = Window.partitionBy("region")
    share = F.coalesce(
        F.try_divide(
            F.sum("own").over(region_window), F.sum("fleet").over(region_window)
        ),
        F.lit(0),
    )
    forecast = (1 - FLEET_WEIGHT) * F.col("own") + FLEET_WEIGHT * share * F.col("fleet")
    return (
        hourly_stats.join(
            hourly_stats.groupBy("hour").agg(F.sum("own").alias("fleet")), "hour"
        )
        .withColumns({"forecast": forecast, "seen": F.sum("seen").over(region_window)})
        .filter("seen > 0")
        .select("region", "hour_start", "actual", "forecast")
    )
