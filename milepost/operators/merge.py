"""Common SQL MERGE and UPDATE patterns as idempotent DataFrame transformations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"


def is_newer(column: str) -> Column:
    """Update condition: the incoming value is strictly greater, so a tie or a null keeps the stored row."""
    return F.expr(f"incoming.{column} > stored.{column}")


def any_column_differs(columns: Sequence[str]) -> Column:
    """Update condition: any of the columns differs, using null-safe comparison."""
    return F.expr(
        " OR ".join(
            f"incoming.{column} IS DISTINCT FROM stored.{column}" for column in columns
        )
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_if: Column | None = None,
) -> DataFrame:
    """Insert new keys, and update matched ones where ``update_if`` is true (always, by default).

    Each side must have one row per key. The condition references the rows as the structs ``stored`` and ``incoming``.
    Only the columns in ``incoming`` are written, so a writer on an older schema preserves columns added since.
    The result has the stored columns and ``action``: inserted, updated, unchanged (matched but not updated) or
    kept (not among the incoming rows).
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys,
            F.struct(*(column for column in df.columns if column not in keys)).alias(
                name
            ),
        )

    def merged_column_sql(column: str) -> str:
        if column in keys:
            return column
        if column not in incoming.columns:
            return f"stored.{column}"
        return f"if(action IN ('{INSERTED}', '{UPDATED}'), incoming.{column}, stored.{column}) AS {column}"

    action = (
        F.when(F.isnull("incoming"), KEPT)
        .when(F.isnull("stored"), INSERTED)
        .when(F.lit(True) if update_if is None else update_if, UPDATED)
        .otherwise(UNCHANGED)
    )
    joined = pack_values(stored, "stored").join(
        pack_values(incoming, "incoming"), list(keys), "full"
    )
    return joined.withColumn("action", action).selectExpr(
        *map(merged_column_sql, stored.columns), "action"
    )


def absent_from(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``, i.e. those an insert-only merge would add."""
    return incoming.join(stored.select(*keys), list(keys), "left_anti")


def replace_where(
    stored: DataFrame, incoming: DataFrame, condition: Column
) -> DataFrame:
    """Replace the stored rows matching ``condition`` with the incoming rows that match it."""
    retained = stored.filter(~F.coalesce(condition, F.lit(False)))
    return retained.unionByName(incoming.filter(condition), allowMissingColumns=True)


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Update columns on rows matching ``condition``; all expressions are evaluated against the original row."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )
