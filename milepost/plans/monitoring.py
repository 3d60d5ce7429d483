"""Streaming alerts and live views, replayed over a dataset. The stream is restarted after each load."""

from pyspark.sql import DataFrame, SparkSession

from milepost.fleet.positions import DOWNTOWN
from milepost.plans.staging import create_warehouse_with_details
from milepost.sources.inputs import load, load_stream
from milepost.sources.replay import replay_loads
from milepost.streaming.closed_windows import publish_closed_windows
from milepost.streaming.crossings import announce_crossings
from milepost.streaming.monitors import monitor_lag, monitor_rejects
from milepost.streaming.recovery import update_recoveries
from milepost.streaming.sessions import update_sessions
from milepost.streaming.silence import update_silence_alerts
from milepost.streaming.silver import update_silver
from milepost.streaming.sliding_load import update_sliding_load
from milepost.warehouse.tables import Warehouse


def stream_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingest run's lag behind event time, alerting if more than 25% of its pings are delayed.

    A ping counts as delayed after 30 minutes. Many delayed pings at once mean that the dashboard is stale.
    """
    return monitor_lag(
        Warehouse.in_scratch(spark), load_stream(spark, data_dir, "ping_history")
    ).read()


def stream_quarantine_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly reject rate, alerting when it exceeds 10%.

    Rejects never fail the job, so they would otherwise go unnoticed.
    """
    return monitor_rejects(
        Warehouse.in_scratch(spark), load_stream(spark, data_dir, "bronze_backlog")
    ).read()


def stream_geofence_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every geofence entry and exit event, as emitted when the ping arrived.

    Dispatch acts on these immediately, so out-of-order pings are ignored rather than used to revise past events.
    """
    warehouse = Warehouse.in_scratch(spark)
    history = load(spark, data_dir, "ping_history")
    return replay_loads(
        history, warehouse.silver, lambda: announce_crossings(warehouse, DOWNTOWN)
    ).read()


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each truck's pings, extending and merging sessions as late pings arrive.

    A session ends after an inactivity gap of more than 30 minutes, which makes it a proxy for a shift.
    """
    warehouse = Warehouse.in_scratch(spark)
    history = load(spark, data_dir, "ping_history")
    return replay_loads(
        history, warehouse.silver, lambda: update_sessions(warehouse)
    ).read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every gap of more than two hours in a truck's pings, and when reporting resumed.

    The current time is derived from the rest of the feed, so an alert opens while the truck is still silent.
    """
    warehouse = Warehouse.in_scratch(spark)
    history = load(spark, data_dir, "ping_history")
    return replay_loads(
        history, warehouse.silver, lambda: update_silence_alerts(warehouse)
    ).read()


def stream_sliding_region_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trucks per region in 15-minute windows that slide every 5 minutes.

    Overlapping windows smooth the counts for trucks that ping only every few minutes.
    """
    warehouse = create_warehouse_with_details(spark, data_dir)
    history = load(spark, data_dir, "ping_history")
    return replay_loads(
        history, warehouse.silver, lambda: update_sliding_load(warehouse, DOWNTOWN)
    ).read()


def stream_closed_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized region windows, each published once, an hour after it ends.

    This serves consumers such as billing, which need immutable results even at the cost of dropping late pings.
    """
    warehouse = create_warehouse_with_details(spark, data_dir)
    history = load(spark, data_dir, "ping_history")
    return replay_loads(
        history, warehouse.silver, lambda: publish_closed_windows(warehouse)
    ).published.read()


def stream_reject_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ping with missing coordinates, and whether its tracker recovered within 10 minutes.

    A quick recovery suggests signal loss in a tunnel or under a roof; no recovery suggests a faulty tracker.
    """
    warehouse = Warehouse.in_scratch(spark)

    def process_load() -> DataFrame:
        update_silver(warehouse)
        return update_recoveries(warehouse).read()

    return replay_loads(
        load(spark, data_dir, "bronze_backlog"), warehouse.bronze, process_load
    )
