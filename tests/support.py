"""Helpers for building small tables and comparing results. Timestamps in results are returned as naive UTC datetimes."""

import math
from collections import namedtuple
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.plans.sql import with_shared_ctes
from milepost.sources.inputs import INPUT_COLUMNS

NOON = datetime(2025, 11, 3, 12)
INSIDE, OUTSIDE = (41.9, -87.6), (40.0, -87.6)

Ping = namedtuple(
    "Ping", "truck_id event_ts latitude longitude source_file ingested_at"
)


def at_minute(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_ping(
    truck_id: str,
    minute: float,
    position: tuple[float, float] = INSIDE,
    arrives: float | None = None,
) -> Ping:
    """Build a ping ``minute`` minutes after noon. ``arrives`` is the ingestion minute and defaults to the event time."""
    return Ping(
        truck_id,
        at_minute(minute),
        *position,
        "upload.json",
        at_minute(minute if arrives is None else arrives),
    )


def make_bronze_row(
    truck_id="A",
    latitude="41.9",
    longitude="-87.6",
    event_ts="2025-11-03T12:00:00Z",
    extra=None,
    run=0,
):
    """Build a bronze row with valid default values."""
    return (
        truck_id,
        latitude,
        longitude,
        event_ts,
        extra,
        f"upload-{run}.json",
        at_minute(run),
    )


def listed(
    truck_id: str,
    region: str | None = "North",
    driver: str | None = "Kim",
    depot: str = "Yard",
) -> tuple:
    return (
        truck_id,
        "Make",
        "Model",
        30_000,
        depot,
        region,
        driver,
        datetime(2025, 1, 1),
    )


def create_arrow_table(ddl_or_table: str, rows) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(INPUT_COLUMNS.get(ddl_or_table, ddl_or_table))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, ddl_or_table: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. ``ddl_or_table`` is a DDL schema string or the name of an input table."""
    return spark.createDataFrame(create_arrow_table(ddl_or_table, rows))


def write_data_set(data_dir: Path, **tables) -> str:
    """Write the given input tables as Parquet. Omitted tables are written empty."""
    for name in INPUT_COLUMNS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def arrow_to_rows(table: pa.Table) -> list[Row]:
    naive_timestamp = pa.timestamp("us")
    fields = [
        field.with_type(naive_timestamp) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return [Row(**row) for row in table.cast(pa.schema(fields)).to_pylist()]


def collect_sorted(df: DataFrame, *columns: str) -> list[Row]:
    """Collect all rows in a deterministic order, optionally selecting only ``columns``."""
    return sorted(
        arrow_to_rows((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def list_data_files(*tables) -> set[Path]:
    """Return the paths of the tables' data files. Every write produces new file names."""
    return {
        file for table in tables for file in Path(table.path).rglob("part-*.parquet")
    }


def run_duckdb_query(data_dir: str, query: str) -> list[Row]:
    """Run a DuckDB query against a data set. The query can reference the plans' shared CTEs."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_COLUMNS:
            # Parquet statistics exclude NaN; without can_have_nan, DuckDB would use them to evaluate range predicates.
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet', can_have_nan=true)"
            )
        result = connection.sql(with_shared_ctes(query))
        make_row = Row(*result.columns)
        return [make_row(*values) for values in result.fetchall()]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def parametrize_plan(plan: str, *data_sets: str):
    """Run a test once for each data set, with the plan's result in the fixtures ``outcome`` and ``rows``."""
    return pytest.mark.parametrize(
        ("plan", "data_set"), [(plan, name) for name in data_sets], ids=data_sets
    )


def great_circle_km(one: tuple[float, float], other: tuple[float, float]) -> float:
    (lat1, lon1), (lat2, lon2) = (map(math.radians, point) for point in (one, other))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def _sort_key(row) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot order matching rows differently."""
    exact_key = [
        (value is not None, value) if not isinstance(value, float) else (True, 0)
        for value in row
    ]
    return exact_key, [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if isinstance(value, float)
    ]
