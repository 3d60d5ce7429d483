"""Duty periods are computed from merged driving spans and match those computed from unmerged spans."""

import re

from milepost.fleet.duty import duty_periods
from milepost.fleet.movement import get_driving_spans, merge_consecutive_spans
from milepost.plans import movement
from milepost.sources.inputs import load_all
from tests.support import at_minute, collect_sorted, listed, make_ping, write_data_set

TABLES = ("ping_history", "truck_details", "truck_updates")


def make_driving_pings(truck_id, minutes):
    """Build pings for a truck driving north at about 67 km/h."""
    return [
        make_ping(truck_id, minute, (30 + minute / 100, -87.6)) for minute in minutes
    ]


def make_driver_update(update_id, truck_id, driver, minute):
    return (update_id, *listed(truck_id, driver=driver)[:-1], at_minute(minute))


def test_rest_audit_uses_merged_spans(spark, tmp_path, monkeypatch):
    session, captured_spans = spark.newSession(), []

    def duty_periods_spy(spans_df):
        if spans_df.sparkSession is session:
            captured_spans.extend(
                collect_sorted(spans_df, "start_ts", "end_ts", "driver")
            )
        return duty_periods(spans_df)

    monkeypatch.setattr(movement, "duty_periods", duty_periods_spy)
    pings = make_driving_pings("A", [*range(21), 40, 41])
    updates = [make_driver_update(1, "A", "Lee", 9.5)]
    data_dir = write_data_set(
        tmp_path, ping_history=pings, truck_details=[listed("A")], truck_updates=updates
    )
    periods_df = movement.driver_rest_audit(session, data_dir)
    assert collect_sorted(periods_df, "driver", "driving_seconds") == [
        ("Kim", 600),
        ("Lee", 660),
    ]
    assert captured_spans == [
        (at_minute(0), at_minute(10), "Kim"),
        (at_minute(10), at_minute(20), "Lee"),
        (at_minute(40), at_minute(41), "Lee"),
    ]


def test_merging_spans_adds_no_shuffle_sort_or_rescan_of_updates(
    spark, data_dirs, capsys
):
    def get_expensive_operators(df):
        df.explain()
        return re.findall(r"- (Exchange|Sort|FileScan) ", capsys.readouterr().out)

    spans_df = get_driving_spans(*load_all(spark, data_dirs["small"], *TABLES))
    assert (
        get_expensive_operators(merge_consecutive_spans(spans_df))
        == get_expensive_operators(spans_df)
        != []
    )
    assert not any("truck_updates" in file for file in spans_df.inputFiles())


def test_merging_spans_preserves_duty_periods_for_edge_cases(either_spark, tmp_path):
    pings = (
        make_driving_pings("long", range(0, 800, 7))
        + make_driving_pings("long", range(1500, 1530))
        + make_driving_pings("lone", [0])
    )
    pings += (
        make_driving_pings("flooding", [100 + n / 6 for n in range(300)])
        + make_driving_pings("repeated", range(790, 820)) * 2
    )
    pings += (
        make_driving_pings(None, range(30))
        + make_driving_pings("unlisted", range(30))
        + [make_ping("long", 3)._replace(event_ts=None)]
    )
    details = [
        listed("long"),
        listed("flooding"),
        listed("repeated"),
        listed("lone"),
        listed(None, driver=""),
    ]
    updates = [
        make_driver_update(1, "flooding", "Lee", 110),
        make_driver_update(2, "flooding", None, 120),
        make_driver_update(3, None, "Sam", 0),
    ]
    updates += [make_driver_update(4, "flooding", "Lee", 130.1)] * 2
    data_dir = write_data_set(
        tmp_path, ping_history=pings, truck_details=details, truck_updates=updates
    )

    periods = collect_sorted(movement.driver_rest_audit(either_spark, data_dir))
    assert periods == collect_sorted(
        duty_periods(get_driving_spans(*load_all(either_spark, data_dir, *TABLES)))
    )
    expected = [
        ("", 0, None),
        ("Kim", 3, at_minute(660)),
        ("Kim", 1, None),
        ("Lee", 1, None),
    ]
    assert [
        (period.driver, period.trucks, period.limit_ts) for period in periods
    ] == expected
