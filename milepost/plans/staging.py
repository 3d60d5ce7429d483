"""Set a scratch warehouse up for a plan, and interrupt its streams."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from milepost.sources.inputs import load
from milepost.warehouse.tables import Warehouse


class DeliberateStop(Exception):
    """Raised inside a batch to rehearse a failure."""


def create_warehouse_with_details(spark: SparkSession, data_dir: str) -> Warehouse:
    """A new warehouse that holds the data set's truck list and nothing else."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.details.replace(load(spark, data_dir, "truck_details"))
    return warehouse


@contextmanager
def interrupted(waiting: DataFrame) -> Iterator[Callable[[], None]]:
    """Give a function that kills the stream which calls it, leaving its batch uncommitted, and survive that.

    Any other failure still ends the plan, and so does a stream that is never stopped although rows were ``waiting``.
    """

    def stop() -> None:
        raise DeliberateStop("stopped on purpose, to rehearse a restart")

    try:
        yield stop
    except StreamingQueryException as failure:
        if DeliberateStop.__name__ not in str(failure):
            raise
    else:
        if not waiting.isEmpty():
            raise RuntimeError(
                "the stream was not stopped, so no restart was rehearsed"
            )
