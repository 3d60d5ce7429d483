"""Conform DataFrames to a target schema: column names, order, types and nullability."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conformed_columns(
    source_schema: StructType, target_schema: StructType, enforce_required: bool = False
) -> list[Column]:
    """Build the projection from ``source_schema`` to ``target_schema``.

    Columns are matched by name: extra columns are dropped and missing ones become typed nulls. With
    ``enforce_required``, a null in a non-nullable column fails the job when that value is evaluated.
    """
    columns = []
    for field in target_schema:
        source = (
            f"`{field.name}`" if field.name in source_schema.fieldNames() else "NULL"
        )
        expr = f"CAST({source} AS {field.dataType.simpleString()})"
        if enforce_required and not field.nullable:
            expr = (
                f"coalesce({expr}, raise_error('required column {field.name} is null'))"
            )
        columns.append(F.expr(f"{expr} AS `{field.name}`"))
    return columns


def with_violations(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Conform ``df`` and add ``violations``: a comma-separated list of null required columns, or null if none."""
    null_checks = [
        F.when(F.isnull(field.name), field.name)
        for field in target_schema
        if not field.nullable
    ]
    conformed = df.select(*conformed_columns(df.schema, target_schema))
    return conformed.withColumn(
        "violations", F.nullif(F.concat_ws(",", *null_checks), F.lit(""))
    )


def create_null_row(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a single-row DataFrame of nulls with the columns of ``schema``."""
    return spark.range(1, numPartitions=1).select(
        *conformed_columns(StructType(), schema)
    )
