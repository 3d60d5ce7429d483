"""Parse raw JSON into typed pings, validate them and deduplicate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.json_text import parse_json_object_verbatim, parse_json_object
from milepost.functions.parsing import (
    parse_decimal,
    parse_instant,
    parse_number,
    respell_decimal_comma,
    respell_epoch_millis,
)
from milepost.operators.ranking import first_per_key

PING_KEY = ("truck_id", "event_ts")
PING_COLUMNS = (*PING_KEY, "latitude", "longitude")

MISSING_COORDINATES = "missing coordinates"
OUT_OF_RANGE = "coordinates out of range"

# Maps each reject reason to a SQL predicate on the typed columns. The first matching rule sets the row's reason.
REJECT_RULES = {
    "missing truck_id": "truck_id IS NULL",
    "unparseable event_ts": "typed_event_ts IS NULL",
    MISSING_COORDINATES: "typed_latitude IS NULL OR typed_longitude IS NULL",
    OUT_OF_RANGE: "abs(typed_latitude) > 90 OR abs(typed_longitude) > 180",
}

_FIELD_PARSERS = {
    "event_ts": parse_instant,
    "latitude": parse_number,
    "longitude": parse_number,
}


def unpack_json(df: DataFrame, json_column: str) -> DataFrame:
    """Replace ``json_column`` with the four raw ping fields and ``_rescued_data``.

    Extra top-level fields are rescued as a JSON object, so new tracker fields never change a table's schema. Input
    that is not one complete JSON object gets null fields and is rescued in full. A typical line is parsed only once.
    """
    line = F.col(json_column)
    fields = F.col("_fields")

    def extract_raw_field(name: str) -> Column:
        # Verbatim parsing also quotes numbers inside nested values, so read those values from the original line.
        is_nested = fields[name].startswith("{") | fields[name].startswith("[")
        return F.when(is_nested, F.get_json_object(line, f"$.{name}")).otherwise(
            fields[name]
        )

    def serialize_extras(field_map: Column) -> Column:
        return F.to_json(
            F.map_filter(field_map, lambda name, _: ~name.isin(*PING_COLUMNS))
        )

    # A variant preserves JSON types but does not allow duplicate keys; in that case, rescue the values as strings.
    extras = F.coalesce(
        serialize_extras(F.try_parse_json(line).try_cast("map<string,variant>")),
        serialize_extras(fields),
    )
    has_extras = (
        F.size(F.array_except(F.map_keys(fields), F.lit(list(PING_COLUMNS)))) > 0
    )
    return (
        df.withColumn("_fields", parse_json_object_verbatim(line))
        .withColumns({name: extract_raw_field(name) for name in PING_COLUMNS})
        .withColumn(
            "_rescued_data", F.when(fields.isNull(), line).when(has_extras, extras)
        )
        .drop(json_column, "_fields")
    )


def extract_rescued_number(name: str) -> Column:
    """Return a top-level ``_rescued_data`` field if it is a number, quoted or not; otherwise null."""
    return parse_decimal(parse_json_object(F.col("_rescued_data"))[name])


def classify(raw_df: DataFrame) -> DataFrame:
    """Add ``typed_*`` columns alongside the raw strings, and a reject ``reason`` that is null for valid rows."""
    reason = F.coalesce(
        *(F.when(F.expr(condition), name) for name, condition in REJECT_RULES.items())
    )
    typed_values = F.struct(
        *(
            parse(F.col(name)).alias(f"typed_{name}")
            for name, parse in _FIELD_PARSERS.items()
        )
    )
    # Spark would copy a plain projection into every filter on the reason, parsing each value several times.
    return raw_df.select("*", F.inline(F.array(typed_values))).withColumn(
        "reason", reason
    )


def clear_raw_text_on_valid_rows(classified_df: DataFrame) -> DataFrame:
    """Null out quarantine-only columns on valid rows, since rescued data can be large."""
    required = {
        "truck_id",
        "_source_file",
        "_ingested_at",
        "reason",
        *(f"typed_{name}" for name in _FIELD_PARSERS),
    }
    quarantine_columns = [
        name for name in classified_df.columns if name not in required
    ]
    return classified_df.withColumns(
        {
            name: F.when(F.isnotnull("reason"), F.col(name))
            for name in quarantine_columns
        }
    )


def select_typed_columns(classified_df: DataFrame) -> DataFrame:
    """Replace the raw string columns with their typed values."""
    return classified_df.drop(*_FIELD_PARSERS).withColumnsRenamed(
        {f"typed_{name}": name for name in _FIELD_PARSERS}
    )


def select_valid_pings(classified_df: DataFrame) -> DataFrame:
    """Return the valid rows with typed columns. Duplicates are not removed."""
    return select_typed_columns(classified_df).filter("reason IS NULL").drop("reason")


def rejected(classified_df: DataFrame) -> DataFrame:
    """Return the rejected rows with their raw values and ``reason``."""
    return classified_df.filter("reason IS NOT NULL").drop(
        *(f"typed_{name}" for name in _FIELD_PARSERS)
    )


def deduplicate_pings(pings_df: DataFrame) -> DataFrame:
    """Keep the earliest ingested row for each truck and event timestamp."""
    return first_per_key(
        pings_df.select(*PING_COLUMNS, "_source_file", "_ingested_at"),
        PING_KEY,
        ["_ingested_at"],
    )


def repair_and_reclassify(rejected_df: DataFrame) -> DataFrame:
    """Reclassify rejected rows, accepting the nonstandard formats that some trackers are known to send.

    These are epoch-millisecond timestamps and coordinates with a decimal comma. The raw values are preserved.
    """
    repairs = {
        "event_ts": respell_epoch_millis,
        "latitude": respell_decimal_comma,
        "longitude": respell_decimal_comma,
    }
    repaired_df = rejected_df.withColumn("_received", F.struct(*repairs)).withColumns(
        {name: repair(F.col(name)) for name, repair in repairs.items()}
    )
    return (
        classify(repaired_df)
        .withColumns({name: F.col(f"_received.{name}") for name in repairs})
        .drop("_received")
    )
