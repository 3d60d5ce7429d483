"""Table and streaming checkpoint locations for a deployment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from milepost.operators.merge import update_where, upsert
from milepost.sources.batch import Batch
from milepost.sources.scratch import cached, new_scratch_path
from milepost.sources.table import TableLayout, Table
from milepost.warehouse import layouts


class Warehouse:
    """The core tables and their streaming checkpoints, stored under separate root directories."""

    def __init__(self, spark: SparkSession, tables: str, checkpoints: str):
        self.spark = spark
        self.tables = tables
        self.checkpoints = checkpoints
        self.bronze = self.table("bronze_pings", layouts.BRONZE)
        self.silver = self.table("silver_pings", layouts.SILVER)
        self.quarantine = self.table("silver_pings_quarantine", layouts.QUARANTINE)
        self.details = self.table("truck_details", layouts.TRUCK_DETAILS)
        self.positions = self.table("gold_truck_position", layouts.POSITIONS)
        self.region_windows = self.table("gold_region_pings", layouts.REGION_WINDOWS)
        self.withdrawn_runs = self.table("withdrawn_runs", layouts.WITHDRAWN_RUNS)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        root_dir = new_scratch_path(spark, "warehouse")
        return cls(spark, f"{root_dir}/tables", f"{root_dir}/checkpoints")

    def core_tables(self) -> list[Table]:
        return [
            self.bronze,
            self.silver,
            self.quarantine,
            self.details,
            self.positions,
            self.region_windows,
        ]

    def table(self, name: str, layout: TableLayout) -> Table:
        return Table(self.spark, f"{self.tables}/{name}", layout)

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.checkpoints}/{stream_name}"


def update_rows(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Update the rows matching ``condition`` and return the number updated.

    Only directories containing matching rows are rewritten. Nothing is written if no rows match.
    """
    return table.rewrite(
        lambda df: df.filter(condition),
        lambda df: update_where(df, condition, assignments),
    )


def delete_stored(
    table: Table, condition: Column, found: DataFrame | None = None
) -> int:
    """Delete the rows matching ``condition``, rewriting only the affected directories, and return the number deleted.

    To avoid a full table scan, pass all matching rows, including their ``load`` column, as ``found``.
    """

    def select_rows_to_delete(df: DataFrame) -> DataFrame:
        return df.filter(condition) if found is None else found

    should_keep = ~condition.eqNullSafe(True)
    return table.rewrite(
        select_rows_to_delete, lambda df: df.filter(should_keep), arrange=False
    )


def upsert_rows(
    table: Table, updates: DataFrame, keys: Sequence[str], batch: Batch | None = None
) -> None:
    """Upsert rows by key, rewriting only the affected partitions. The key must determine the partition."""
    with cached(updates):
        partitions = table.partition_sizes(updates)
        if partitions:
            table.replace(
                upsert(table.read(partitions), updates, keys), partitions, batch
            )
