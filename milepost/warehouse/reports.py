"""Dashboard and audit reports built from a deployment's warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from milepost.fleet import audits, dashboard
from milepost.warehouse.migrations import applied_migrations
from milepost.warehouse.tables import Warehouse


def layers(warehouse: Warehouse) -> DataFrame:
    """Count the ingested files and the rows in each core table."""
    bronze = warehouse.bronze.read()
    return audits.count_rows_by_layer(
        {
            "landing_files": bronze.select("_source_file").distinct(),
            "bronze": bronze,
            "silver": warehouse.silver.read(),
            "quarantine": warehouse.quarantine.read(),
            "positions": warehouse.positions.read(),
            "region_windows": warehouse.region_windows.read(),
            "truck_details": warehouse.details.read(),
        }
    )


def reconciliation(warehouse: Warehouse) -> DataFrame:
    """Reconcile each truck's bronze rows against the downstream tables."""
    tables = (
        warehouse.bronze,
        warehouse.quarantine,
        warehouse.silver,
        warehouse.positions,
    )
    return audits.reconcile_trucks(*(table.read() for table in tables))


def create_views(warehouse: Warehouse) -> None:
    """Register current snapshots of the core tables and ``schema_migrations`` as temporary views."""
    for table in warehouse.core_tables():
        table.read().createOrReplaceTempView(table.name)
    applied_migrations(warehouse).createOrReplaceTempView("schema_migrations")


REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "positions": lambda warehouse: dashboard.build_fleet_table(
        warehouse.positions.read()
    ).orderBy("row_no"),
    "map": lambda warehouse: dashboard.sample_trucks_by_region(
        warehouse.positions.read()
    ),
    "counters": lambda warehouse: dashboard.count_trucks_by_geofence_status(
        warehouse.positions.read()
    ),
    "geofence": lambda warehouse: dashboard.list_trucks_geofence_first(
        warehouse.positions.read()
    ).orderBy("row_no"),
    "region-chart": lambda warehouse: dashboard.build_region_chart(
        warehouse.region_windows.read()
    ),
    "newest-windows": lambda warehouse: dashboard.get_latest_windows(
        warehouse.region_windows.read()
    ),
    "quality": lambda warehouse: dashboard.build_quality_tile(
        warehouse.silver.read(), warehouse.quarantine.read()
    ),
    "rejects": lambda warehouse: audits.count_rejects_by_reason(
        warehouse.quarantine.read()
    ),
    "rescued-fields": lambda warehouse: audits.summarize_rescued_fields(
        warehouse.bronze.read()
    ),
    "coverage": lambda warehouse: audits.coverage(
        warehouse.silver.read(), warehouse.details.read()
    ),
    "outdated-details": lambda warehouse: audits.find_stale_details(
        warehouse.positions.read(), warehouse.details.read()
    ),
    "window-totals": lambda warehouse: audits.reconcile_window_totals(
        warehouse.region_windows.read(), warehouse.silver.read()
    ),
    "position-check": lambda warehouse: audits.find_position_mismatches(
        warehouse.positions.read(), warehouse.silver.read()
    ),
    "layers": layers,
    "reconciliation": reconciliation,
    "migrations": applied_migrations,
}
