"""End-to-end job runs from landing files to gold: a single run, scheduled runs and a restart after failure."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.fleet.positions import DOWNTOWN
from milepost.functions.clock import utc
from milepost.job import JobConfig, run_job
from milepost.operators.joins import join_lookup
from milepost.plans.staging import interrupted
from milepost.sources.inputs import load_all
from milepost.sources.landing import has_content, write_landing_files
from milepost.sources.scratch import materialize, new_scratch_path
from milepost.warehouse import reports

SECOND_DELIVERY = utc("2025-11-07 14:00")


def telemetry_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all landing files, run the job once, and return the position table.

    This mirrors a deployment's initial load: run migrations, merge the truck updates, then build bronze, silver and
    both gold tables.
    """
    lines, details, updates = load_all(
        spark, data_dir, "landing_lines", "truck_details", "truck_updates"
    )
    config = _create_deployment(details)
    write_landing_files(lines, config.landing)
    run_job(spark, config, updates)
    return config.warehouse(spark).positions.read().drop("updated_at")


def telemetry_scheduled_runs(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_DELIVERY
) -> DataFrame:
    """Count rows per layer for four runs: before any files, after each of two deliveries, and with no new files.

    This shows that the job is safe to schedule: each run is incremental, and a run with no new files is a no-op.
    """
    lines, details, updates = load_all(
        spark, data_dir, "landing_lines", "truck_details", "truck_updates"
    )
    config = _create_deployment(details)
    warehouse = config.warehouse(spark)
    layer_counts = []
    for run_number, delivery in enumerate(
        [None, *_split_deliveries(lines, split_at), None], start=1
    ):
        if delivery is not None:
            write_landing_files(delivery, config.landing)
        run_job(spark, config, updates)
        layer_counts.append(
            materialize(
                reports.layers(warehouse).select(F.lit(run_number).alias("run"), "*")
            )
        )
    return reduce(DataFrame.union, layer_counts)


def telemetry_restart_after_stop(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_DELIVERY
) -> DataFrame:
    """Fail the second run midway through a silver batch, restart it, and reconcile row counts per truck.

    The failure is injected between the batch's two writes, which is the worst case. The result must match that of an
    uninterrupted run.
    """
    lines, details, updates = load_all(
        spark, data_dir, "landing_lines", "truck_details", "truck_updates"
    )
    config = _create_deployment(details)
    first_delivery, second_delivery = _split_deliveries(lines, split_at)
    write_landing_files(first_delivery, config.landing)
    run_job(spark, config, updates)
    write_landing_files(second_delivery, config.landing)
    with interrupted(second_delivery.filter(has_content("raw_line"))) as inject_failure:
        run_job(spark, config, updates, after_rejects=inject_failure)
    report = run_job(spark, config, updates)

    warehouse = config.warehouse(spark)
    if report.windows.pings != warehouse.silver.read().count():
        raise RuntimeError(
            "after the restart, the region windows do not add up to silver"
        )
    return reports.reconciliation(warehouse)


def _create_deployment(details: DataFrame) -> JobConfig:
    """Return a job config with fresh scratch directories and only the truck details table populated."""
    spark = details.sparkSession
    base_dir = new_scratch_path(spark, "deployment")
    config = JobConfig(
        f"{base_dir}/landing",
        f"{base_dir}/tables",
        f"{base_dir}/checkpoints",
        5,
        DOWNTOWN,
    )
    config.warehouse(spark).details.replace(details)
    return config


def _split_deliveries(
    lines: DataFrame, split_at: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those from files that started arriving before ``split_at`` and the rest."""
    file_flags = lines.groupBy("source_file").agg(
        (F.min("landed_at") < F.lit(split_at)).alias("early")
    )
    flagged_lines = join_lookup(lines, file_flags, ["source_file"])
    return flagged_lines.filter("early"), flagged_lines.filter("NOT early")
