"""Feed completeness checks and reconciliation across the bronze, silver and gold layers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.fleet.positions import get_latest_pings
from milepost.fleet.trucks import ATTRIBUTES
from milepost.fleet.validation import (
    PING_COLUMNS,
    PING_KEY,
    select_valid_pings,
    classify,
    select_typed_columns,
)
from milepost.functions.clock import HOUR, micros_between
from milepost.functions.json_text import json_type, parse_json_object
from milepost.operators.joins import join_lookup
from milepost.operators.timeline import Timeline, lag_columns
from milepost.sources.scratch import materialize

_OFFSET_TIMELINE = Timeline(("bus_partition",), "bus_offset", slice_width=100_000)


def count_rows_by_layer(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count ``n`` for each ``layer``."""
    counts = [
        df.select(F.lit(layer).alias("layer"), F.count("*").alias("n"))
        for layer, df in layers.items()
    ]
    return reduce(DataFrame.union, counts)


def count_rejects_by_reason(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("reason").agg(F.count("*").alias("n"))


def reconcile_trucks(
    bronze: DataFrame, quarantine: DataFrame, silver: DataFrame, positions: DataFrame
) -> DataFrame:
    """Break down each truck's bronze row count into quarantined rows, silver rows and dropped duplicates."""
    layers = {"bronze_rows": bronze, "quarantined": quarantine, "silver_rows": silver}
    tagged = [
        df.select("truck_id", F.lit(layer).alias("layer"))
        for layer, df in layers.items()
    ]
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("truck_id")
        .agg(*(F.count_if(F.col("layer") == layer).alias(layer) for layer in layers))
        .withColumn("duplicates", F.expr("bronze_rows - quarantined - silver_rows"))
        .join(
            positions.selectExpr("truck_id", "event_ts AS last_event_ts", "region"),
            "truck_id",
            "left",
        )
    )


def reconcile_runs(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count the outcomes of merging ``bronze`` into ``silver`` per ingest run, parsing each row only once."""
    file_counts = bronze.groupBy("_ingested_at", "_source_file").agg(
        F.count("*").alias("lines")
    )
    # Existing keys count in every run; new keys are inserted by their first. The window sees one row per key and run.
    first_run = F.min("_ingested_at").over(Window.partitionBy(*PING_KEY))
    key_counts = (
        select_valid_pings(classify(bronze))
        .groupBy(*PING_KEY, "_ingested_at")
        .agg(F.count("*").alias("copies"))
        .join(
            silver.select(*PING_KEY, F.lit(True).alias("stored")),
            list(PING_KEY),
            "left",
        )
        .select(
            "_ingested_at",
            "copies",
            "stored",
            (F.col("_ingested_at") == first_run).alias("first"),
        )
    )
    return (
        file_counts.unionByName(key_counts, allowMissingColumns=True)
        .groupBy("_ingested_at")
        .agg(
            F.count("_source_file").alias("files"),
            F.sum("lines").alias("bronze_rows"),
            F.expr("sum(lines) - coalesce(sum(copies), 0) AS quarantined"),
            F.expr("count_if(first AND stored IS NULL) AS inserted"),
            F.expr("sum(if(stored, copies, 0)) AS already_stored"),
        )
        .withColumn(
            "duplicates",
            F.expr("bronze_rows - quarantined - inserted - already_stored"),
        )
    )


def summarize_file_quality(classified: DataFrame) -> DataFrame:
    """Compute quality metrics per source file, to trace a spike in rejects or stale pings to its gateway."""
    valid_event_ts = F.when(F.isnull("reason"), F.col("event_ts"))
    return (
        select_typed_columns(classified)
        .groupBy("_source_file")
        .agg(
            F.min("_ingested_at").alias("first_ingested_at"),
            F.count("*").alias("received"),
            F.count("reason").alias("quarantined"),
            F.count("_rescued_data").alias("rescued"),
            F.count_distinct("truck_id").alias("trucks"),
            F.min(valid_event_ts).alias("first_event_ts"),
            F.max(valid_event_ts).alias("last_event_ts"),
        )
    )


def check_key_uniqueness(silver: DataFrame, backlog: DataFrame) -> DataFrame:
    """Count duplicate (truck, event time) keys in silver, in a backlog of valid pings, and in their union."""
    silver_keys = silver.selectExpr(*PING_KEY, "true AS stored")
    return (
        silver_keys.union(backlog.selectExpr(*PING_KEY, "false"))
        .groupBy(*PING_KEY)
        .agg(F.count_if("stored").alias("old"), F.count("*").alias("total"))
        .selectExpr(
            "stack(3, 'silver', old, 'backlog', total - old, 'appended', total) AS (layer, copies)"
        )
        # Add a zero-count row per layer so that empty layers are still reported.
        .union(
            silver.sparkSession.range(1).selectExpr(
                "explode(array('silver', 'backlog', 'appended'))", "0L"
            )
        )
        .groupBy("layer")
        .agg(
            F.sum("copies").alias("n"),
            F.expr("count_if(copies > 0) AS distinct_keys"),
            F.expr("count_if(copies > 1) AS repeated_keys"),
            F.max("copies").alias("max_copies"),
        )
    )


def reconcile_window_totals(windows: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the window table's totals for each window size alongside the silver row count."""
    totals = windows.groupBy("window_minutes").agg(
        F.count("*").alias("region_windows"),
        F.sum("pings").alias("pings_in_gold"),
        F.sum("trucks").alias("truck_windows"),
    )
    return totals.withColumn("rows_in_silver", silver.agg(F.count("*")).scalar())


def find_position_mismatches(positions: DataFrame, silver: DataFrame) -> DataFrame:
    """Return trucks whose stored position differs from their latest silver ping; ``finding`` is the mismatch type."""

    def select_position_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "truck_id", f"struct(event_ts, latitude, longitude) AS {alias}"
        )

    finding_sql = """
        CASE WHEN stored IS NULL THEN 'no position'
             WHEN latest IS NULL THEN 'no pings'
             WHEN stored.event_ts IS NULL THEN 'no time'
             WHEN stored.event_ts < latest.event_ts THEN 'behind'
             WHEN stored.event_ts > latest.event_ts THEN 'ahead'
             ELSE 'elsewhere' END
    """
    return (
        select_position_struct(positions, "stored")
        .join(
            select_position_struct(get_latest_pings(silver), "latest"),
            "truck_id",
            "full",
        )
        .filter("stored IS DISTINCT FROM latest")
        .selectExpr(
            "truck_id",
            f"{finding_sql} AS finding",
            "stored.event_ts AS stored_ts",
            "latest.event_ts AS latest_ts",
        )
    )


def find_conflicting_duplicates(silver: DataFrame, backlog: DataFrame) -> DataFrame:
    """Return (truck, event time) keys with conflicting positions, of which deduplication silently keeps one."""
    # Silver keys are unique, so every conflict involves the backlog and a semi join on its keys is enough. The join
    # keys are deduplicated because a tracker with a stuck clock can send many positions under the same key.
    silver_matches = silver.join(
        backlog.select(*PING_KEY).distinct(), list(PING_KEY), "left_semi"
    )
    return (
        silver_matches.selectExpr(*PING_COLUMNS, "true AS in_silver")
        .union(backlog.selectExpr(*PING_COLUMNS, "false"))
        .groupBy(*PING_COLUMNS)
        .agg(F.count("*").alias("copies"), F.bool_or("in_silver").alias("in_silver"))
        .groupBy(*PING_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("positions"),
            *(
                F.expr(f"max({axis}) - min({axis}) AS {axis}_spread")
                for axis in ("latitude", "longitude")
            ),
            F.bool_or("in_silver").alias("in_silver"),
        )
        .filter("positions > 1")
    )


def summarize_rescued_fields(bronze: DataFrame) -> DataFrame:
    """Summarize schema drift: row count, truck count and first/last seen times per rescued field and JSON type."""
    typed_fields = F.transform(
        F.map_entries(parse_json_object(F.col("_rescued_data"), "variant")),
        lambda entry: F.struct(
            entry.key.alias("field_name"), json_type(entry.value).alias("value_type")
        ),
    )
    malformed = F.expr("array(struct('' AS field_name, 'malformed' AS value_type))")
    return (
        bronze.filter("_rescued_data IS NOT NULL")
        .select(
            "truck_id",
            "_ingested_at",
            F.inline(F.coalesce(F.array_distinct(typed_fields), malformed)),
        )
        .groupBy("field_name", "value_type")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("truck_id").alias("trucks"),
            F.min("_ingested_at").alias("first_seen"),
            F.max("_ingested_at").alias("last_seen"),
        )
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Count missing and redelivered messages per bus partition."""
    offsets = records.groupBy("bus_partition", "bus_offset").agg(
        F.count("*").alias("deliveries")
    )
    return (
        _OFFSET_TIMELINE.annotate(offsets, **lag_columns("bus_offset"))
        .withColumn("skipped", F.expr("coalesce(bus_offset - prev_bus_offset - 1, 0)"))
        .groupBy("bus_partition")
        .agg(
            F.min("bus_offset").alias("first_offset"),
            F.max("bus_offset").alias("last_offset"),
            F.count("*").alias("records"),
            F.expr("sum(deliveries - 1) AS redelivered"),
            F.expr("count_if(skipped > 0) AS gaps"),
            F.sum("skipped").alias("missing"),
            F.max("skipped").alias("largest_gap"),
        )
    )


def coverage(
    pings: DataFrame, truck_details: DataFrame, silent_hours: int = 24
) -> DataFrame:
    """Compare the truck list with the feed and classify each truck as unlisted, never seen, silent or reporting."""
    ping_stats = pings.groupBy("truck_id").agg(
        F.count("*").alias("pings"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    last_ingested_at = pings.agg(F.max("_ingested_at")).scalar()
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("pings"), "never_seen")
        .when(
            micros_between("last_event_ts", last_ingested_at) > silent_hours * HOUR,
            "silent",
        )
        .otherwise("reporting")
    )
    trucks = truck_details.selectExpr("truck_id", "region", "true AS listed").join(
        ping_stats, "truck_id", "full"
    )
    return trucks.withColumn("status", status).drop("listed").fillna({"pings": 0})


def find_duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Return uploads that duplicate an earlier file under a different name, each with its ``original_file``.

    Files are compared by an XOR of their line hashes, so no file has to be reassembled.
    """
    digest = F.md5(F.concat_ws(":", "line_no", "raw_line"))
    fingerprint_parts = [
        F.bit_xor(F.conv(F.substring("digest", start, 15), 16, 10).cast("long"))
        for start in (1, 17)
    ]
    uploads = materialize(
        lines.withColumn("digest", digest)
        .groupBy("source_file")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("lines"),
            F.array(*fingerprint_parts).alias("fingerprint"),
        )
    )
    originals = (
        uploads.groupBy("fingerprint")
        .agg(
            F.min(F.struct("landed_at", "source_file")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        join_lookup(uploads, originals, ["fingerprint"])
        .filter("source_file != original.source_file")
        .selectExpr(
            "source_file", "landed_at", "lines", "original.source_file AS original_file"
        )
    )


def find_stale_details(positions: DataFrame, truck_details: DataFrame) -> DataFrame:
    """Return one row per truck attribute that differs between the stored position and the truck list.

    A position's attributes are only refreshed by the truck's next ping, so they stay stale if it stops reporting.
    """
    stack_args = ", ".join(
        f"'{name}', string({name}), string(listed.{name})" for name in ATTRIBUTES
    )
    return (
        positions.join(
            truck_details.select("truck_id", F.struct(*ATTRIBUTES).alias("listed")),
            "truck_id",
        )
        .selectExpr(
            "truck_id",
            "event_ts",
            f"stack({len(ATTRIBUTES)}, {stack_args}) AS (attribute, shown, on_record)",
        )
        .filter("shown IS DISTINCT FROM on_record")
    )
