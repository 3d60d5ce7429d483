"""Upsert changes into the truck details table."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.fleet.trucks import ATTRIBUTES, get_latest_records
from milepost.operators.merge import INSERTED, UPDATED, any_column_differs, upsert
from milepost.sources.scratch import materialize
from milepost.warehouse.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DetailsReport:
    """Upsert result: inserted and updated row counts, and every truck in the merged table with its ``action``."""

    inserted: int
    updated: int
    trucks: DataFrame = field(repr=False)


def upsert_details(warehouse: Warehouse, updates: DataFrame) -> DetailsReport:
    """Upsert the latest record for each truck. Unchanged rows keep their ``updated_at``, and no rows are deleted."""
    latest_records = get_latest_records(updates).withColumn(
        "updated_at", F.current_timestamp()
    )
    merged = materialize(
        upsert(
            warehouse.details.read(),
            latest_records,
            ["truck_id"],
            any_column_differs(ATTRIBUTES),
        )
    )
    action_counts = dict(merged.groupBy("action").count().collect())
    report = DetailsReport(
        action_counts.get(INSERTED, 0), action_counts.get(UPDATED, 0), merged
    )
    if report.inserted or report.updated:
        warehouse.details.replace(merged)
    log.info("%s", report)
    return report
