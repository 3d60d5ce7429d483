"""Approximate results stay within their stated error bounds of the exact results."""

from collections import Counter
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from milepost.fleet import sketches
from milepost.fleet.dashboard import sample_trucks_by_region
from tests.support import collect_sorted, create_df, parametrize_plan, run_duckdb_query


@pytest.fixture(scope="module")
def large_fleet(spark):
    """Build one day of pings from too many trucks to sketch exactly. Three trucks send 1%, 0.51% and 0.39% of the pings."""
    truck_id_expr = "CASE WHEN n < 100 THEN 'loud' WHEN n < 151 THEN 'over' WHEN n < 190 THEN 'under' ELSE string(id) END"
    pings_df = spark.range(200_000).withColumn("n", F.expr("id % 10000"))
    timestamp_expr = "timestamp_millis(id * 400)"
    return pings_df.selectExpr(
        f"{truck_id_expr} AS truck_id",
        f"{timestamp_expr} AS event_ts",
        f"{timestamp_expr} AS _ingested_at",
    )


@parametrize_plan("approx_active_trucks", "awkward", "medium", "empty")
def test_active_truck_estimates_are_within_tolerance(rows, data_dir):
    exact_rows = run_duckdb_query(
        data_dir,
        """
        SELECT region, event_date, count(*) AS pings, count(DISTINCT truck_id) AS trucks
        FROM (SELECT *, event_ts::DATE AS event_date FROM regional_pings)
        GROUP BY CUBE (region, event_date)
        """,
    )
    assert len(rows) == len(exact_rows)
    exact_counts = {row[:3]: row.trucks for row in exact_rows}
    assert {row[:3]: row.trucks_estimate for row in rows} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_active_truck_sketches_stay_small_and_accurate_for_large_fleet(
    spark, large_fleet
):
    hourly_df = sketches.build_hourly_truck_sketches(
        large_fleet, create_df(spark, "truck_details", [])
    )
    assert all(len(row.trucks) < 17_000 for row in collect_sorted(hourly_df))
    estimates = [
        row.trucks_estimate
        for row in collect_sorted(
            sketches.estimate_active_trucks(hourly_df.repartition(40))
        )
    ]
    assert estimates == pytest.approx([196_203] * 4, rel=0.03)


@parametrize_plan("approx_lag_percentiles", "awkward", "medium", "empty")
def test_lag_percentiles_are_within_rank_error(rows, data_dir):
    lag_expr = "(epoch_us(_ingested_at) - epoch_us(event_ts)) / 1e6"
    groups = run_duckdb_query(
        data_dir,
        f"SELECT region, _ingested_at::DATE, list({lag_expr}) FROM regional_pings GROUP BY ALL",
    )
    lags = {(region, date): sorted(values) for region, date, values in groups}
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(values)) for key, values in lags.items()
    )
    for row in rows:
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = max(floor((quantile - 0.002) * row.pings), 1)
            max_rank = min(ceil((quantile + 0.002) * row.pings), row.pings)
            assert (
                lags[row[:2]][min_rank - 1] <= estimate <= lags[row[:2]][max_rank - 1]
            )


@parametrize_plan("approx_chatty_trucks", "awkward", "medium", "empty")
def test_heavy_hitter_estimates_are_within_tolerance(rows, data_dir):
    pings = run_duckdb_query(data_dir, "SELECT _ingested_at::DATE, truck_id FROM pings")
    exact_counts = Counter(pings)
    daily_totals = Counter(day for day, _ in pings)
    assert {
        key
        for key, count in exact_counts.items()
        if count > 0.005 * daily_totals[key[0]]
    } <= {row[:2] for row in rows}
    for row in rows:
        assert row.day_pings == daily_totals[row.ingest_date]
        assert exact_counts[row[:2]] >= 0.004 * row.day_pings
        assert abs(row.pings_estimate - exact_counts[row[:2]]) <= 0.001 * row.day_pings


def test_finds_heavy_hitters_in_large_fleet(large_fleet):
    estimates = dict(
        collect_sorted(
            sketches.find_heavy_hitter_trucks(large_fleet), "truck_id", "pings_estimate"
        )
    )
    assert estimates == pytest.approx({"loud": 2000, "over": 1020}, abs=200)


@parametrize_plan("approx_seen_keys", "awkward", "medium", "empty")
def test_seen_keys_have_no_false_negatives_and_few_false_positives(rows, data_dir):
    backlog_keys = run_duckdb_query(
        data_dir, "SELECT DISTINCT truck_id, event_ts FROM clean_backlog"
    )
    existing_keys = set(backlog_keys) & set(
        run_duckdb_query(data_dir, "SELECT truck_id, event_ts FROM pings")
    )
    flagged_keys = {row[:2] for row in rows if row.maybe_stored}
    assert sorted(row[:2] for row in rows if row.maybe_stored is not None) == sorted(
        backlog_keys
    )
    assert existing_keys <= flagged_keys
    assert (
        len(flagged_keys - existing_keys)
        <= 0.01 * (len(backlog_keys) - len(existing_keys)) + 10
    )


@parametrize_plan("map_points_sample", "awkward", "small", "empty")
def test_map_samples_ten_percent_of_each_region(rows, data_dir):
    positions = run_duckdb_query(
        data_dir,
        """
        SELECT truck_id, region, latitude, longitude
        FROM regional_pings SEMI JOIN latest_pings USING (truck_id, event_ts)
        """,
    )
    truck_counts = Counter(position.region for position in positions)
    sample_counts = Counter(row.region for row in rows)
    assert sample_counts == {
        region: ceil(count / 10) for region, count in truck_counts.items()
    }
    assert len({row[:4] for row in rows} & set(positions)) == len(rows)
    assert all(
        row.weight == truck_counts[row.region] / sample_counts[row.region]
        for row in rows
    )


def test_map_sample_of_large_region_is_unbiased_and_deterministic(spark):
    positions_df = spark.range(8000).selectExpr(
        "string(id) AS truck_id",
        "'North' AS region",
        "id AS latitude",
        "0 AS longitude",
    )
    sample = collect_sorted(sample_trucks_by_region(positions_df))
    assert sample == collect_sorted(
        sample_trucks_by_region(positions_df.orderBy(F.desc("latitude")).repartition(3))
    )
    assert len(sample) == 500
    assert sum(row.weight for row in sample if row.latitude >= 4000) == pytest.approx(
        4000, rel=0.15
    )
