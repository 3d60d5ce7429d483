"""Tests for parsing and validating tracker payloads. All lines are synthetic, and some are deliberately malformed."""

import json
from datetime import datetime

import pytest

from milepost.fleet.validation import (
    select_valid_pings,
    classify,
    repair_and_reclassify,
    deduplicate_pings,
    extract_rescued_number,
    unpack_json,
)
from tests.support import (
    assert_same_rows,
    at_minute,
    collect_sorted,
    create_df,
    parametrize_plan,
    make_bronze_row,
    run_duckdb_query,
)

PING_FIELDS = ("truck_id", "latitude", "longitude", "event_ts")


def unpack_line(spark, line):
    return collect_sorted(
        unpack_json(create_df(spark, "line STRING", [(line,)]), "line")
    )[0]


@pytest.mark.parametrize(
    ("value", "text"),
    [
        ("41.850000", "41.850000"),
        ("1e2", "1e2"),
        ("-0", "-0"),
        ('" 41.5 "', " 41.5 "),
        (r'"4\"1: 2"', '4"1: 2'),
        ('"[not nested"', "[not nested"),
        ('{"deg": 41, "min": [1, "2"]}', '{"deg":41,"min":[1,"2"]}'),
        ("[1, 2]", "[1,2]"),
        ("true", "true"),
        ("null", None),
    ],
)
def test_unpack_json_preserves_raw_values(spark, value, text):
    row = unpack_line(spark, f'{{"truck_id": "A", "latitude" : {value} }}')
    assert (row.truck_id, row.latitude, row.longitude, row._rescued_data) == (
        "A",
        text,
        None,
        None,
    )


def test_extra_fields_are_rescued_with_types_preserved(spark):
    extra_fields = {
        "tower": {"latitude": 1.5},
        "Latitude": 2,
        "note": '"latitude": 3',
        "codes": [4],
        "ok": True,
        "fw": None,
    }
    row = unpack_line(spark, json.dumps(extra_fields | {"longitude": 5}))
    assert (row.latitude, row.longitude) == (None, "5")
    assert json.loads(row._rescued_data) == extra_fields


def test_unpack_json_handles_duplicate_keys_and_very_long_lines(spark):
    row = unpack_line(
        spark,
        '{"fw": 1, "fw": 1, "log": "'
        + r"\"a\": 1, " * 50_000
        + '", "latitude": 41.50}',
    )
    assert (row.latitude, set(json.loads(row._rescued_data))) == (
        "41.50",
        {"fw", "log"},
    )


@pytest.mark.parametrize(
    "line",
    [
        '{"truck_id": "A"',
        '{"truck_id": "A',
        '{"truck_id": "A"} and more',
        '{"truck_id": "A"}}',
        '{"truck_id": "A"}]',
        '{"truck_id": "A"},{"truck_id": "B"}',
        '{"truck_id": "A"}{"truck_id": "B"}',
        '[{"truck_id": "A"}]',
        "{'truck_id': 'A'}",
        '{"truck_id": "A", "latitude": 041}',
        '"A"',
        "null",
    ],
)
def test_entire_line_is_rescued_when_not_a_single_json_object(spark, line):
    assert unpack_line(spark, line).asDict() == dict.fromkeys(PING_FIELDS) | {
        "_rescued_data": line
    }


@parametrize_plan("bronze_ingest", "awkward", "small", "empty")
def test_bronze_ingest_matches_reference_parser(rows, data_dir):
    def normalize_json(rescued_data):
        try:
            return json.dumps(json.loads(rescued_data, parse_int=float), sort_keys=True)
        except (TypeError, ValueError):
            return rescued_data

    def parse_line(line):
        try:
            values = json.loads(line)
            literals = json.loads(line, parse_float=str, parse_int=str)
            extra_fields = {
                name: value for name, value in values.items() if name not in PING_FIELDS
            }
        except (AttributeError, ValueError):
            return None, None, None, None, normalize_json(line)
        compact_json = {
            name: json.dumps(value, separators=(",", ":"))
            for name, value in values.items()
        }
        raw_values = compact_json | {
            name: text
            for name, text in literals.items()
            if isinstance(text, str | None)
        }
        return *map(raw_values.get, PING_FIELDS), (
            normalize_json(json.dumps(extra_fields)) if extra_fields else None
        )

    lines = run_duckdb_query(
        data_dir, "SELECT raw_line, source_file FROM landing_lines"
    )
    expected = [
        (*parse_line(line), source_file) for line, source_file in lines if line.strip()
    ]
    assert_same_rows(
        [
            (*row[:4], normalize_json(row._rescued_data), row._source_file)
            for row in rows
        ],
        expected,
    )


def test_rejection_reason_is_first_failed_rule(either_spark):
    cases = {
        make_bronze_row(truck_id=""): None,
        make_bronze_row(latitude="90.0", longitude=" -1.8e2 "): None,
        make_bronze_row(
            truck_id=None, latitude=None, event_ts="soon"
        ): "missing truck_id",
        make_bronze_row(latitude=None, event_ts=None): "unparseable event_ts",
        make_bronze_row(latitude="41,9", longitude="999"): "missing coordinates",
        make_bronze_row(longitude=""): "missing coordinates",
        make_bronze_row(latitude="-90.000001"): "coordinates out of range",
        make_bronze_row(latitude="NaN"): "coordinates out of range",
        make_bronze_row(longitude="-Infinity"): "coordinates out of range",
    }
    assert {
        row[:7]: row.reason
        for row in collect_sorted(
            classify(create_df(either_spark, "bronze_backlog", cases))
        )
    } == cases


def test_timestamp_parsing_is_independent_of_session_time_zone(either_spark):
    noon_variants = [
        "2025-11-03 12:00:00",
        " 2025-11-03T12:00Z ",
        "2025-11-03T06:00:00-06:00",
        "2025-11-03T17:45:00+0545",
    ]
    invalid_timestamps = [
        "12:30",
        "2025-02-29",
        "2025-11-03T25:00:00",
        "11/03/2025 12:00:00",
        "1762171200000",
        "now",
        "",
    ]
    cases = dict.fromkeys(noon_variants, at_minute(0)) | dict.fromkeys(
        invalid_timestamps
    )
    cases |= {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-11-03T12:00:00.000001+00:00": at_minute(0).replace(microsecond=1),
    }
    bronze_df = create_df(
        either_spark,
        "bronze_backlog",
        [make_bronze_row(event_ts=text) for text in cases],
    )
    assert (
        dict(collect_sorted(classify(bronze_df), "event_ts", "typed_event_ts")) == cases
    )


def test_deduplication_keeps_earliest_ingested_row_intact(spark):
    duplicates = [
        make_bronze_row(latitude="1", longitude="1", run=5),
        make_bronze_row("A", "3", "2", "2025-11-03 06:00:00-06:00", run=1),
    ]
    deduplicated_df = deduplicate_pings(
        select_valid_pings(classify(create_df(spark, "bronze_backlog", duplicates)))
    )
    assert collect_sorted(deduplicated_df, "latitude", "longitude", "_source_file") == [
        (3, 2, "upload-1.json")
    ]


def test_only_known_formats_are_repaired(either_spark):
    rejected_rows = [
        make_bronze_row("both", "41,5", "-87,25", "1762171200000"),
        make_bronze_row("seconds", event_ts="1762171200"),
        make_bronze_row("thousands", latitude="1,041.5"),
        make_bronze_row("still out of range", latitude="91,5"),
    ]
    repaired_df = select_valid_pings(
        repair_and_reclassify(create_df(either_spark, "bronze_backlog", rejected_rows))
    )
    assert collect_sorted(
        repaired_df, "truck_id", "event_ts", "latitude", "longitude"
    ) == [("both", at_minute(0), 41.5, -87.25)]


def test_extract_rescued_number_requires_top_level_decimal(spark):
    cases = {
        '{"kph":5.5}': 5.5,
        '{"kph":"7"}': 7,
        '{"kph":1e2}': 100,
        '{"kph":"NaN"}': None,
        '{"kph":"5d"}': None,
    }
    cases |= dict.fromkeys(
        [
            '{"engine":{"kph":1}}',
            '{"KPH":1}',
            '{"kph":true}',
            '{"kph":1',
            '{"kph":1} x',
            None,
        ]
    )
    rescued_df = create_df(spark, "_rescued_data STRING", [(text,) for text in cases])
    assert (
        dict(
            collect_sorted(rescued_df.withColumn("kph", extract_rescued_number("kph")))
        )
        == cases
    )
