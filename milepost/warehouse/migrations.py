"""Migrate existing tables to the current schemas.

Migrations are additive, so an older release still runs on newer tables. Each is idempotent and resumable, and is
recorded on completion. To change a table, append a function to ``MIGRATIONS``; never edit a released one.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, StructField

from milepost.fleet.positions import DOWNTOWN
from milepost.fleet.validation import extract_rescued_number
from milepost.session import run_concurrently
from milepost.sources.table import Table
from milepost.warehouse import layouts
from milepost.warehouse.tables import Warehouse, update_rows

log = logging.getLogger(__name__)


def add_and_backfill(
    table: Table, column: str, data_type: DataType, value: Column
) -> int:
    """Add a column if it is missing and backfill its nulls. Returns the number of rows backfilled."""
    if column in table.schema.names:
        return update_rows(table, F.isnull(column) & value.isNotNull(), {column: value})
    table.add_column(StructField(column, data_type), value)
    return table.read().filter(F.isnotnull(column)).count()


def promote_rescued_numeric_field(table: Table, field_name: str) -> int:
    """Promote a numeric field from the rescued data to its own column."""
    return add_and_backfill(
        table, field_name, DoubleType(), extract_rescued_number(field_name)
    )


def create_first_tables(warehouse: Warehouse) -> None:
    positions = warehouse.table(warehouse.positions.name, layouts.UNFLAGGED_POSITIONS)
    tables = (
        warehouse.details,
        warehouse.bronze,
        warehouse.silver,
        warehouse.quarantine,
        positions,
    )
    run_concurrently(warehouse.spark, *(table.create for table in tables))


def add_geofence_flag(warehouse: Warehouse) -> None:
    add_and_backfill(
        warehouse.positions, "in_geofence", BooleanType(), DOWNTOWN.contains()
    )


def create_region_windows(warehouse: Warehouse) -> None:
    warehouse.region_windows.create()


MIGRATIONS = (create_first_tables, add_geofence_flag, create_region_windows)


def migrate(warehouse: Warehouse, up_to: int = len(MIGRATIONS)) -> list[str]:
    """Apply pending migrations through version ``up_to``, and return their names."""
    history = warehouse.table("schema_migrations", layouts.SCHEMA_MIGRATIONS)
    recorded_versions = {
        row.version for row in history.read().select("version").collect()
    }
    applied = []
    try:
        for version, migration in enumerate(MIGRATIONS[:up_to], start=1):
            if version not in recorded_versions:
                migration(warehouse)
                applied.append((version, migration.__name__))
    finally:
        if applied:
            entries = F.array(
                *(F.struct(F.lit(version), F.lit(name)) for version, name in applied)
            )
            single_row_df = warehouse.spark.range(1, numPartitions=1)
            history.append(
                single_row_df.select(F.inline(entries), F.current_timestamp()).toDF(
                    *history.schema.names
                )
            )
    log.info("migrations applied: %s", applied)
    return [name for _, name in applied]


def applied_migrations(warehouse: Warehouse) -> DataFrame:
    """Return the migration history, oldest first."""
    return (
        warehouse.table("schema_migrations", layouts.SCHEMA_MIGRATIONS)
        .read()
        .orderBy("version")
    )
