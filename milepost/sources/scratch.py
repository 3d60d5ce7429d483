"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.folders import NO_SUCCESS_MARKER_OPTIONS

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. In local mode, fall back to a subdirectory of the SQL warehouse."""
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return checkpoint_dir
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path. All of an application's paths share a parent directory named after its id."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/milepost-{spark.conf.get('spark.app.id')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across jobs and unpersist on exit. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
