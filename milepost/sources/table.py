"""Tables stored as partitioned Parquet directories, where any reader sees exactly the current rows::

    silver_pings/event_date=2025-11-04/load=<batch>/part-*.parquet
    gold_truck_position/load=all/part-*.parquet

Every write is a dynamic partition overwrite. Each append writes to its own ``load`` directories, so a replayed batch
only overwrites its own output. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from milepost.limits import tasks_for
from milepost.operators.conform import create_null_row, conformed_columns
from milepost.sources.batch import Batch
from milepost.sources.folders import (
    NO_SUCCESS_MARKER_OPTIONS,
    read_if_present,
    write_partitions,
)
from milepost.sources.rereads import skip_rewritten_folders
from milepost.sources.scratch import materialize

LOAD = "load"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableLayout:
    """Schema, partitioning and sort order of a table.

    ``columns`` is a DDL string, where ``NOT NULL`` marks a required column. ``partition_by`` maps each partition column
    to the expression that computes it. A partition is identified by its slash-separated values, such as ``2025-11-04``
    or ``5/2025-11-04``. The files of each write are range-partitioned by ``sort_by``.
    """

    columns: str
    partition_by: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()


class Table:
    """A Parquet table. Until it is created or written, reads return an empty DataFrame with the layout's schema."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self.name = path.rpartition("/")[2]
        self._levels = [*layout.partition_by, LOAD]
        self._stored_schema: StructType | None = None

    def exists(self) -> bool:
        if (
            self._stored_schema is None
            and (df := read_if_present(self.spark, self.path, "parquet")) is not None
        ):
            self._stored_schema = df.schema
        return self._stored_schema is not None

    @property
    def schema(self) -> StructType:
        """The stored schema, which may include columns that this release's layout does not declare."""
        declared = StructType.fromDDL(self.layout.columns)
        stored = self._stored_schema if self.exists() else declared
        return StructType(
            [
                declared[column.name] if column.name in declared.names else column
                for column in stored
            ]
        )

    def partitions(self) -> set[str]:
        folders = self._folders_of(self.read())
        return {
            _parse_partition(folder)
            for folder in folders
            if _NULL_PARTITION_VALUE not in folder
        }

    def partition_sizes(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of ``df`` for each partition it would be written to."""
        counts_df = df.groupBy(*self._partition_columns()).count().filter("count > 0")
        return dict(
            counts_df.select(
                F.concat_ws("/", *self.layout.partition_by), "count"
            ).collect()
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the others. Trailing partition values may be
        omitted. Consume or materialize the result before the underlying files are overwritten.
        """
        schema, df = self.schema, None
        if self._stored_schema and (partitions is None or partitions):
            path = (
                self.path
                if partitions is None
                else f"{self.path}/{{{','.join(map(self._folder, partitions))}}}"
            )
            df = read_if_present(self.spark, path, "parquet", schema)
        # A relation known to be empty at planning time lets Spark optimize away joins with it.
        return create_null_row(self.spark, schema).limit(0) if df is None else df

    def read_with_load(self) -> DataFrame:
        """Read the whole table, including the ``load`` partition column."""
        return self._with_load(self.read())

    def stream(self, checkpoint: str) -> DataFrame:
        """Return a streaming DataFrame that delivers each row once to the query using ``checkpoint``."""
        glob = f"{self.path}/{self._levels[0]}=*"
        df = self.spark.readStream.load(
            glob, "parquet", self.schema, recursiveFileLookup=True, maxFileAge="36500d"
        )
        return skip_rewritten_folders(df, self.path, checkpoint)

    def create(self) -> None:
        """If the table has no files, write an empty one so that readers can infer the schema."""
        if not self.read().inputFiles():
            self._blank(
                self._folder(
                    "/".join(
                        [
                            *(_NULL_PARTITION_VALUE for _ in self.layout.partition_by),
                            "all",
                        ]
                    )
                ),
                self.schema,
            )

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        arrange: bool = True,
        max_rows: int | None = None,
    ) -> None:
        """Append ``df``. If a required column contains a null, the write fails and stores nothing.

        Pass ``arrange=False`` for data that is already roughly in time order to skip a shuffle and a sort.
        ``max_rows`` is a known upper bound on the row count, used to choose the number of sort tasks.
        """
        schema = self.schema
        df = self._fitted(
            df, schema, F.lit(batch.name if batch else f"once-{uuid.uuid4()}")
        )
        self._write(df, schema, arrange, tasks_for(self.spark, max_rows or 0))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``, or only ``partitions``, which must cover every row of ``df``.

        A replayed batch writes the rows of its first attempt, and must not list more partitions than that attempt did.
        """
        schema = self.schema
        df = self._fitted(df, schema, F.lit("all"))
        if partitions is not None:
            in_partitions = F.concat_ws("/", *self.layout.partition_by).isin(
                *partitions
            )
            error = F.raise_error(
                f"some rows belong to a partition of {self.name} that is not being replaced"
            )
            df = df.withColumn(
                LOAD, F.when(in_partitions, F.col(LOAD)).otherwise(error)
            )
        old_folders = self._folders_of(self.read(partitions))
        if batch:
            df = batch.keep(self.name, df)
        elif old_folders:
            df = materialize(df)
        self._swap(old_folders, df, schema)

    def rewrite(
        self, row_filter: Transform, transform: Transform, arrange: bool = True
    ) -> int:
        """Apply ``transform`` to the directories with rows matching ``row_filter``, and return the matching row count.

        Both functions must preserve all columns and keep each row in its partition. Rewritten rows are not redelivered
        to streams. A delete-only transform can use ``arrange=False``, as the remaining rows are read in stored order.
        """
        counts_df = (
            row_filter(self._with_load(self.read()))
            .groupBy(*self._partition_columns(), LOAD)
            .count()
        )
        values = (
            F.coalesce(F.col(level).cast("string"), F.lit(_NULL_PARTITION_VALUE))
            for level in self._levels
        )
        match_counts = dict(
            counts_df.select(F.concat_ws("/", *values), "count").collect()
        )
        if match_counts:
            self._change(self.read(match_counts), transform, self.schema, arrange)
        return sum(match_counts.values())

    def add_column(self, column: StructField, value: Column) -> None:
        """Add a column and backfill it by rewriting the table, so that it is present in every file."""
        self._change(
            self.read(),
            lambda df: df.withColumn(column.name, value),
            self.schema.add(column),
        )

    def _change(
        self,
        stored_df: DataFrame,
        transform: Transform,
        schema: StructType,
        arrange: bool = True,
    ) -> None:
        transformed_df = materialize(
            self._fitted(transform(self._with_load(stored_df)), schema, F.col(LOAD))
        )
        self._swap(self._folders_of(stored_df), transformed_df, schema, arrange)

    def _swap(
        self,
        old_folders: Mapping[str, str],
        df: DataFrame,
        schema: StructType,
        arrange: bool = True,
    ) -> None:
        self._write(df, schema, arrange)
        # Dynamic partition overwrite leaves stale files in directories that received no rows.
        current_files = set(
            self.read(
                [_strip_partition_keys(folder) for folder in old_folders]
            ).inputFiles()
        )
        for folder in (
            folder for folder, file in old_folders.items() if file in current_files
        ):
            self._blank(folder, schema)

    def _write(
        self,
        df: DataFrame,
        schema: StructType,
        arrange: bool = True,
        num_tasks: int = 1,
    ) -> None:
        if arrange and self.layout.sort_by:
            keys = [*self._levels, *self.layout.sort_by]
            partitioned_df = (
                df.repartitionByRange(num_tasks, *keys)
                if num_tasks > 1
                else df.repartitionByRange(*keys)
            )
            df = partitioned_df.sortWithinPartitions(*keys)
        write_partitions(df, self.path, "parquet", self._levels)
        self._stored_schema = schema

    def _blank(self, folder: str, schema: StructType) -> None:
        empty_df = create_null_row(self.spark, schema).limit(0)
        empty_df.write.save(
            f"{self.path}/{folder}", "parquet", "overwrite", **NO_SUCCESS_MARKER_OPTIONS
        )
        self._stored_schema = schema

    def _fitted(self, df: DataFrame, schema: StructType, load_id: Column) -> DataFrame:
        columns = conformed_columns(df.schema, schema, enforce_required=True)
        return df.select(*columns, *self._partition_columns(), load_id.alias(LOAD))

    def _partition_columns(self) -> list[Column]:
        return [
            build_expr().alias(name)
            for name, build_expr in self.layout.partition_by.items()
        ]

    def _with_load(self, stored_df: DataFrame) -> DataFrame:
        path = (
            stored_df.metadataColumn("_metadata")["file_path"]
            if stored_df.inputFiles()
            else F.lit("")
        )
        return stored_df.withColumn(
            LOAD, F.substring_index(F.substring_index(path, f"/{LOAD}=", -1), "/", 1)
        )

    def _folder(self, partition: str) -> str:
        return "/".join(
            f"{level}={value}"
            for level, value in zip(self._levels, partition.split("/"), strict=False)
        )

    def _folders_of(self, stored_df: DataFrame) -> dict[str, str]:
        """Map each input directory of ``stored_df``, relative to the table path, to one of its files."""
        return {
            "/".join(file.split("/")[-len(self._levels) - 1 : -1]): file
            for file in stored_df.inputFiles()
        }


def _strip_partition_keys(folder: str) -> str:
    return re.sub(r"\w+=", "", folder)


def _parse_partition(folder: str) -> str:
    return _strip_partition_keys(folder).rpartition("/")[0]
