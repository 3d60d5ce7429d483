"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import (
    audits,
    dashboard,
    estimates,
    gold,
    ingest,
    learning,
    monitoring,
    movement,
    places,
    telemetry,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    telemetry,
    ingest,
    gold,
    upkeep,
    dashboard,
    audits,
    monitoring,
    movement,
    places,
    estimates,
    learning,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in PLAN_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
