"""Run the telemetry job, maintain its tables, or query fleet data."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from milepost.fleet.positions import DOWNTOWN
from milepost.fleet.regions import validate_window_minutes
from milepost.functions.clock import utc
from milepost.functions.geo import Box
from milepost.job import JobConfig, run_job
from milepost.plans.catalog import PLANS
from milepost.session import build_session
from milepost.sources.inputs import INPUT_COLUMNS
from milepost.sources.table import Table
from milepost.streaming.bus import ingest_bus
from milepost.streaming.closed_windows import publish_closed_windows
from milepost.streaming.crossings import announce_crossings
from milepost.streaming.monitors import monitor_lag, monitor_rejects
from milepost.streaming.recovery import update_recoveries
from milepost.streaming.sessions import update_sessions
from milepost.streaming.silence import update_silence_alerts
from milepost.streaming.sliding_load import update_sliding_load
from milepost.warehouse.aliases import merge_aliases
from milepost.warehouse.reports import REPORTS, create_views
from milepost.warehouse.tables import Warehouse
from milepost.warehouse.upkeep import archive_history, repair_quarantine, withdraw_runs

MONITORS: dict[str, Callable[[Warehouse, Box], Table]] = {
    "lag": lambda warehouse, _: monitor_lag(warehouse),
    "rejects": lambda warehouse, _: monitor_rejects(warehouse),
    "crossings": announce_crossings,
    "sessions": lambda warehouse, _: update_sessions(warehouse),
    "silence": lambda warehouse, _: update_silence_alerts(warehouse),
    "sliding-load": update_sliding_load,
    "closed-windows": lambda warehouse, _: publish_closed_windows(warehouse).published,
    "recoveries": lambda warehouse, _: update_recoveries(warehouse),
}


def _make_argument_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap ``parse`` as an argparse type that shows its ``ValueError`` message to the user."""

    def convert(text: str) -> object:
        try:
            return parse(text)
        except ValueError as exc:
            raise ArgumentTypeError(str(exc)) from exc

    return convert


_MINUTES_OPTION = {
    "type": _make_argument_type(lambda text: validate_window_minutes(int(text))),
    "default": 5,
}
_TIMESTAMP_OPTION = {
    "type": _make_argument_type(utc),
    "required": True,
    "metavar": "UTC_TIME",
}
_OPTIONS = {
    "--landing": {
        "required": True,
        "help": "folder into which gateways upload JSON lines",
    },
    "--tables": {"required": True, "help": "folder of the stored tables"},
    "--checkpoints": {"required": True, "help": "folder of the streams' checkpoints"},
    "--records": {
        "required": True,
        "help": "folder into which a bus connector writes records as Parquet",
    },
    "--truck-updates": {
        "help": "Parquet table of truck records to merge into the truck list"
    },
    "--window-minutes": _MINUTES_OPTION
    | {"help": "size of the region windows (default: 5)"},
    "--geofence": {
        "type": _make_argument_type(Box.parse),
        "default": DOWNTOWN,
        "help": "'lat_min lat_max lon_min lon_max'",
    },
    "--data": {
        "required": True,
        "help": "folder that holds the input tables as <name>.parquet",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet; without it, the first rows are printed"
    },
    "--start": _TIMESTAMP_OPTION | {"help": "first instant of ingestion to withdraw"},
    "--end": _TIMESTAMP_OPTION | {"help": "first instant of ingestion to keep again"},
    "--keep-from": _TIMESTAMP_OPTION
    | {"help": "pings from this instant on are all kept"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    options.action(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="milepost", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Namespace], None], *flags: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    warehouse_flags = ("--tables", "--checkpoints")
    add_command(
        "run",
        _cmd_run,
        "--landing",
        *warehouse_flags,
        "--truck-updates",
        "--window-minutes",
        "--geofence",
    )
    add_command("bus", _cmd_bus, "--records", *warehouse_flags)
    add_command("sql", _cmd_sql, *warehouse_flags, "--output").add_argument("statement")
    add_command("report", _cmd_report, *warehouse_flags, "--output").add_argument(
        "name", choices=REPORTS
    )
    add_command(
        "monitor", _cmd_monitor, *warehouse_flags, "--geofence", "--output"
    ).add_argument("name", choices=MONITORS)
    add_command(
        "withdraw", _cmd_withdraw, *warehouse_flags, "--start", "--end", "--geofence"
    )
    add_command("repair", _cmd_repair, *warehouse_flags, "--output")
    add_command(
        "merge-aliases", _cmd_merge_aliases, *warehouse_flags, "--geofence", "--output"
    )
    add_command("archive", _cmd_archive, *warehouse_flags, "--keep-from")
    add_command("plans", _cmd_plans)
    add_command("plan", _cmd_plan, "--data", "--output").add_argument(
        "name", choices=PLANS, metavar="NAME"
    )
    return parser


def _cmd_run(options: Namespace) -> None:
    """Process landing files through the bronze, silver and gold layers."""
    config = JobConfig(
        options.landing,
        options.tables,
        options.checkpoints,
        options.window_minutes,
        options.geofence,
    )
    spark = build_session()
    run_job(
        spark,
        config,
        spark.read.parquet(options.truck_updates) if options.truck_updates else None,
    )


def _cmd_bus(options: Namespace) -> None:
    """Ingest new message bus records into silver; the next run propagates them to the gold tables."""
    warehouse = _open_warehouse(options)
    ingest_bus(
        warehouse,
        warehouse.spark.readStream.schema(INPUT_COLUMNS["bus_records"]).parquet(
            options.records
        ),
    )


def _cmd_sql(options: Namespace) -> None:
    """Query the warehouse tables with Spark SQL."""
    warehouse = _open_warehouse(options)
    create_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options.output)


def _cmd_report(options: Namespace) -> None:
    """Run a dashboard report or data quality check against the warehouse tables."""
    _write_or_show(REPORTS[options.name](_open_warehouse(options)), options.output)


def _cmd_monitor(options: Namespace) -> None:
    """Refresh an alert table or live view."""
    _write_or_show(
        MONITORS[options.name](_open_warehouse(options), options.geofence).read(),
        options.output,
    )


def _cmd_withdraw(options: Namespace) -> None:
    """Remove bad ingest runs from silver and repair the gold tables."""
    withdraw_runs(
        _open_warehouse(options), options.start, options.end, options.geofence
    )


def _cmd_repair(options: Namespace) -> None:
    """Repair quarantined rows that only have known format errors and move them to silver."""
    _write_or_show(repair_quarantine(_open_warehouse(options)), options.output)


def _cmd_merge_aliases(options: Namespace) -> None:
    """Merge misspelled truck ids into their canonical ids from the truck list."""
    _write_or_show(
        merge_aliases(_open_warehouse(options), options.geofence), options.output
    )


def _cmd_archive(options: Namespace) -> None:
    """Archive a downsampled copy of silver as long-term history."""
    warehouse = _open_warehouse(options)
    archive_history(warehouse, warehouse.silver.read(), options.keep_from)


def _cmd_plans(_: Namespace) -> None:
    """List the predefined jobs."""
    for name, plan in PLANS.items():
        print(f"{name}: {' '.join(plan.__doc__.split())}")


def _cmd_plan(options: Namespace) -> None:
    """Run a predefined job on a dataset."""
    _write_or_show(PLANS[options.name](build_session(), options.data), options.output)


def _open_warehouse(options: Namespace) -> Warehouse:
    """Open an existing warehouse. Exit if silver is missing, so a mistyped path is not read as an empty warehouse."""
    warehouse = Warehouse(build_session(), options.tables, options.checkpoints)
    if not warehouse.silver.exists():
        raise SystemExit(f"no tables in {options.tables}; the run command creates them")
    return warehouse


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
