"""The telemetry job: ingest landed files and truck updates, then update current positions and region counts.

Schedule it as often as data freshness requires, without overlapping runs. Each run processes available data and exits.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from milepost.fleet.regions import validate_window_minutes
from milepost.functions.geo import Box
from milepost.session import run_concurrently
from milepost.streaming.bronze import ingest_files
from milepost.streaming.positions import PositionReport, update_positions
from milepost.streaming.region_windows import WindowReport, update_region_windows
from milepost.streaming.silver import update_silver
from milepost.warehouse.details import DetailsReport, upsert_details
from milepost.warehouse.migrations import migrate
from milepost.warehouse.tables import Warehouse


@dataclass(frozen=True)
class JobConfig:
    """The storage paths, window duration and geofence of a deployment. All fields are required."""

    landing: str
    tables: str
    checkpoints: str
    window_minutes: int
    geofence: Box

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if not isinstance(value, field.type) or not str(value).strip():
                raise ValueError(
                    f"{field.name} needs a value of type {field.type.__name__}, got {value!r}"
                )
        validate_window_minutes(self.window_minutes)
        for path in (self.tables, self.checkpoints):
            if f"{path}/".startswith(f"{self.landing.rstrip('/')}/"):
                raise ValueError(
                    f"{path} lies in the landing folder and would be ingested"
                )

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, self.tables, self.checkpoints)


@dataclass(frozen=True)
class JobReport:
    migrations: list[str]
    details: DetailsReport | None
    positions: PositionReport
    windows: WindowReport


def run_job(
    spark: SparkSession,
    config: JobConfig,
    truck_updates: DataFrame | None = None,
    after_rejects: Callable[[], None] | None = None,
) -> JobReport:
    """Run every stage once; independent stages run concurrently.

    If a stage fails, downstream stages are skipped and the next run resumes from the checkpoints.
    The ``after_rejects`` callback is passed to the silver stage.
    """
    warehouse = config.warehouse(spark)
    migrations = migrate(warehouse)

    def ingest_pings() -> None:
        ingest_files(warehouse, config.landing)
        update_silver(warehouse, after_rejects=after_rejects)

    def upsert_truck_updates() -> DetailsReport | None:
        return (
            None if truck_updates is None else upsert_details(warehouse, truck_updates)
        )

    details, _ = run_concurrently(spark, upsert_truck_updates, ingest_pings)
    return JobReport(
        migrations,
        details,
        *update_gold(warehouse, config.window_minutes, config.geofence),
    )


def update_gold(
    warehouse: Warehouse, window_minutes: int, geofence: Box
) -> tuple[PositionReport, WindowReport]:
    """Update both gold tables with new pings from silver."""
    positions, windows = run_concurrently(
        warehouse.spark,
        lambda: update_positions(warehouse, geofence),
        lambda: update_region_windows(warehouse, window_minutes),
    )
    return positions, windows
