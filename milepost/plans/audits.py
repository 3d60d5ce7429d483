"""Data quality checks for rejected, duplicate, missing, late and unexpected records."""

from pyspark.sql import DataFrame, SparkSession

from milepost.fleet import audits
from milepost.fleet.arrivals import (
    summarize_lateness_by_truck,
    count_drops_by_lateness_limit,
)
from milepost.fleet.regions import region_windows
from milepost.fleet.validation import select_valid_pings, classify, rejected
from milepost.sources.inputs import load, load_all


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected backlog rows by reason.

    Each row is counted once, under the first validation rule it fails, which shows what to fix first.
    """
    return audits.count_rejects_by_reason(
        rejected(_load_classified_backlog(spark, data_dir))
    )


def ingest_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ingest run's rows as quarantined, inserted, already stored or duplicates.

    The four counts sum to the number of rows received, confirming that none were lost.
    """
    return audits.reconcile_runs(
        load(spark, data_dir, "bronze_backlog"), load(spark, data_dir, "ping_history")
    )


def source_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, reject and truck counts and the event-time range for each source file in the backlog.

    Files map to gateways, so this identifies the source of a burst of invalid pings.
    """
    return audits.summarize_file_quality(_load_classified_backlog(spark, data_dir))


def key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that silver is unique by truck and event time, and count the duplicates a plain backlog append would add.

    Parquet does not enforce key constraints, so uniqueness is checked against the data.
    """
    return audits.check_key_uniqueness(
        load(spark, data_dir, "ping_history"),
        select_valid_pings(_load_classified_backlog(spark, data_dir)),
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pings in the history and backlog with the same truck and event time but different positions.

    Deduplication silently keeps one of them, but they may indicate that two trackers share an ID.
    """
    backlog = select_valid_pings(_load_classified_backlog(spark, data_dir))
    return audits.find_conflicting_duplicates(
        load(spark, data_dir, "ping_history"), backlog
    )


def window_totals_check(
    spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (5, 7, 10, 1440)
) -> DataFrame:
    """Check that the region window counts sum to the total ping count for each window size.

    The defaults include a size that does not divide a day evenly, to catch windows aligned to the wrong origin.
    """
    pings, details = load_all(spark, data_dir, "ping_history", "truck_details")
    return audits.reconcile_window_totals(region_windows(pings, details, *sizes), pings)


def position_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trucks whose stored position does not match their latest ping in the history.

    Positions with a newer or null timestamp matter most, since no ping in the history can overwrite them.
    """
    return audits.find_position_mismatches(
        *load_all(spark, data_dir, "position_store", "ping_history")
    )


def rescued_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile unexpected fields in the backlog to detect schema drift early.

    A field that many trucks have sent for a while is a candidate for adding to the schema.
    """
    return audits.summarize_rescued_fields(load(spark, data_dir, "bronze_backlog"))


def bus_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and redeliveries for each message bus partition.

    Offsets are consecutive, so every skipped offset is a missing message.
    """
    return audits.find_offset_gaps(load(spark, data_dir, "bus_records"))


def out_of_order_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each truck's pings arrive, to help choose a lateness limit.

    A ping is out of order if an earlier ingest run already delivered a newer ping for the same truck.
    """
    return summarize_lateness_by_truck(load(spark, data_dir, "ping_history"))


def fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every truck in the details or ping history as unlisted, never seen, silent or reporting.

    The first three statuses need follow-up: register the truck, install a tracker, or check on it.
    """
    return audits.coverage(*load_all(spark, data_dir, "ping_history", "truck_details"))


def lateness_limit_losses(
    spark: SparkSession,
    data_dir: str,
    limits_minutes: tuple[int, ...] = (15, 30, 60, 180, 720, 1440, 10080),
) -> DataFrame:
    """Count the dropped pings and affected trucks for each candidate lateness limit.

    The job itself has no such limit, but a consumer with a watermark has to choose one.
    """
    return count_drops_by_lateness_limit(
        load(spark, data_dir, "ping_history"), limits_minutes
    )


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that a gateway uploaded again under a different name.

    Silver deduplicates their pings, but rejects are recorded twice, and a resend indicates missed acknowledgements.
    """
    return audits.find_duplicate_uploads(load(spark, data_dir, "landing_lines"))


def outdated_position_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored positions whose driver, depot or other attributes no longer match the truck details table.

    Details refresh only on a new ping, so dispatch may be calling the wrong driver about a silent truck.
    """
    return audits.find_stale_details(
        *load_all(spark, data_dir, "position_store", "truck_details")
    )


def _load_classified_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify(load(spark, data_dir, "bronze_backlog"))
