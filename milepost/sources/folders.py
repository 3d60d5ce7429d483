"""Directory I/O through Spark's readers and writers, which support any file system as well as remote sessions."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Skip the _SUCCESS marker for directories that are only read after the write has returned.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Dynamic partition overwrite: only the partitions that receive rows are replaced.
DYNAMIC_OVERWRITE_OPTIONS = {
    "mode": "overwrite",
    "partitionOverwriteMode": "dynamic",
    **NO_SUCCESS_MARKER_OPTIONS,
}

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Late-arriving pings and clock errors make a task write to many date partitions, most with few rows.
_MAX_OPEN_FILES = 64


def write_partitions(
    df: DataFrame, path: str, file_format: str, partition_cols: Sequence[str]
) -> None:
    """Overwrite the partitions present in ``df``, using concurrent output file writers.

    By default, Spark first sorts all of a task's rows by partition, uncompressed. With concurrent writers it only sorts
    the rows remaining once the open file limit is reached. A limit already set on the session takes precedence.
    """
    conf = df.sparkSession.conf
    limit_was_unset = conf.get(MAX_OPEN_FILES_KEY, None) is None
    if limit_was_unset:
        conf.set(MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)
    try:
        df.write.save(
            path,
            file_format,
            partitionBy=list(partition_cols),
            **DYNAMIC_OVERWRITE_OPTIONS
        )
    finally:
        if limit_was_unset:
            conf.unset(MAX_OPEN_FILES_KEY)


def read_if_present(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
) -> DataFrame | None:
    """Recursively read all files under a path or glob pattern, or return ``None`` if nothing is found."""
    return try_read(
        lambda: spark.read.load(path, file_format, schema, recursiveFileLookup=True)
    )


def try_read(read_fn: Callable[[], DataFrame]) -> DataFrame | None:
    """Return the result of ``read_fn``, or ``None`` if its path is missing or has no files to infer a schema from."""
    try:
        df = read_fn()
        # A Spark Connect session does not resolve the path until the columns are requested.
        return df if df.columns else None
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
