"""A small data set with as many edge cases as the input schemas allow.

All of it is synthetic, including the names and the deliberately corrupted text. It has a hot-key truck that sends
a third of the pings within one hour, ids that differ only in case or whitespace, convoys across midnight and the
antimeridian, late and misdated pings, heavy duplication, self-intersecting geofences and plenty of nulls.
"""

import json
import math
import random
from datetime import datetime, timedelta
from itertools import pairwise

from tests.support import Ping

TRUCK_IDS = ["T1", "t1", " T1", "", "Ｔ1", "\U0001f69a", 'q"uo\\te', "T2", "T3", "T4"]
HOT_KEY_TRUCK_ID = "FLOOD"
SITES = [
    (41.82, -87.72),
    (41.90, -87.62),
    (41.99, -87.70),
    (41.74, -87.60),
    (41.86, -87.88),
]
REGIONS = ["North", "north", "North ", "", "unknown", None, "Côte"]
SHIFT_STARTS = [
    datetime(2025, 10, 31, 13, 30),
    datetime(2025, 11, 2, 5, 20),
    datetime(2025, 11, 2, 23, 30),
    datetime(2025, 11, 4, 13, 20),
]


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    history = _generate_ping_history(rng)
    backlog = _generate_backlog(rng, history)
    lines = _generate_raw_lines(rng)
    all_truck_ids = [*TRUCK_IDS, HOT_KEY_TRUCK_ID, "LEAD", "NEVER-SEEN"]
    return {
        "ping_history": history + _make_truck_id_variant_pings(history),
        "bronze_backlog": backlog,
        "landing_lines": _make_landing_lines(lines),
        "bus_records": _generate_bus_records(rng, lines),
        "truck_details": [
            (
                truck,
                *_generate_truck_attributes(rng),
                rng.choice([datetime(2025, 1, 1)] * 3 + [datetime(2025, 9, 1), None]),
            )
            for truck in all_truck_ids[1:]
        ],
        "truck_updates": _generate_truck_updates(rng, history),
        "position_store": _generate_stored_positions(rng, history),
        "geofences": _generate_geofences(rng),
        "tracker_inspections": _generate_inspections(rng, all_truck_ids) * 2,
        "depots": [
            *(
                (f"Yard {n}", 41 + rng.random() * 2, -89 + rng.random() * 3)
                for n in range(150)
            ),
            *((name, *SITES[0]) for name in ("Twin", "twin", "\U0001f3ed")),
            ("Dateline", 10.0, -179.9),
            ("Nowhere", None, -87.0),
        ],
    }


def _make_truck_id_variant_pings(history: list[Ping]) -> list[Ping]:
    """Return pings for case and whitespace variants of T3, at its latest timestamp and one minute later."""
    latest_ping = max(ping for ping in history if ping.truck_id == "T3")
    return [
        latest_ping._replace(
            truck_id=variant,
            event_ts=latest_ping.event_ts + timedelta(minutes=offset),
            latitude=latitude,
        )
        for variant, latitude in (
            ("t3", latest_ping.latitude),
            ("T3 ", latest_ping.latitude + 0.001),
        )
        for offset in (0, 1)
    ]


def _get_next_run_time(ts: datetime) -> datetime:
    return ts - (ts - datetime.min) % timedelta(minutes=15) + timedelta(minutes=15)


def _generate_shift_track(
    rng: random.Random, start: datetime, stops: list[tuple[float, float]]
) -> list[tuple]:
    """Generate timestamped GPS fixes for a route through the stops, dwelling at each before departing."""
    fixes, ts = [], start
    for origin, destination in pairwise(stops):
        jitter = rng.choice([0, 1e-5])
        steps = math.ceil(math.dist(origin, destination) / rng.choice([0.012, 0.035]))
        dwell_points = [
            tuple(coord + rng.uniform(-jitter, jitter) for coord in origin)
            for _ in range(rng.randint(2, 7))
        ]
        waypoints = [
            tuple(
                a + (b - a) * n / steps
                for a, b in zip(origin, destination, strict=True)
            )
            for n in range(1, steps)
        ]
        for latitude, longitude in dwell_points + waypoints:
            ts += timedelta(
                seconds=rng.choices(
                    [60, 90.25, 600, 601, 1800, 1801], [30, 30, 1, 1, 1, 1]
                )[0]
            )
            fixes.append(
                (ts, round(latitude, 6), round((longitude + 180) % 360 - 180, 6))
            )
    return fixes


def _generate_ping_history(rng: random.Random) -> list[Ping]:
    tracks = {
        truck: [
            fix
            for start in SHIFT_STARTS
            for fix in _generate_shift_track(rng, start, rng.sample(SITES, 4))
        ]
        for truck in TRUCK_IDS
    }
    # Adjacent convoy trucks are within range of each other, but the first and the last are too far apart.
    convoy = _generate_shift_track(
        rng, datetime(2025, 11, 1, 23, 40), SITES
    ) + _generate_shift_track(
        rng, datetime(2025, 11, 3, 9), [(10.0, 179.8), (10.1, 180.2)]
    )
    for index, truck in enumerate(["LEAD", "\U0001f69b", "Ａ"]):
        tracks[truck] = [
            (ts + timedelta(seconds=index * 20), y + index * 0.0012, x)
            for ts, y, x in convoy
        ]
    burst_start = datetime(2025, 11, 4, 14)
    winding_route = [
        (round(41.7 + min(n, 700) * 3e-4, 6), round(-87.62 + math.sin(n / 25) / 99, 6))
        for n in range(1000)
    ]
    tracks[HOT_KEY_TRUCK_ID] = [
        (burst_start + timedelta(seconds=3.5 * n), *point)
        for n, point in enumerate(winding_route)
    ]
    boundary_points = [
        (0.0, 0.0),
        (90.0, 0.0),
        (90.0, 180.0),
        (-90.0, -180.0),
        (41.80, -87.75),
        (41.95, -87.55),
        (0.0, 0.0),
    ]
    tracks["EDGES"] = [
        (datetime(2025, 11, 4, 19, 57) + timedelta(minutes=n), *point)
        for n, point in enumerate(boundary_points)
    ]
    tracks["ONCE"] = [(datetime(2025, 10, 29), 41.95, -87.75)]
    tracks["T2"][20] = (tracks["T2"][20][0], 44.0, -80.0)

    def generate_ingest_time(ts: datetime) -> datetime:
        return _get_next_run_time(
            ts
            + timedelta(
                minutes=rng.choices([0, -20, 50, 200, 2000], [40, 1, 2, 2, 1])[0]
            )
        )

    pings = [
        Ping(truck, *fix, "history.json", generate_ingest_time(fix[0]))
        for truck, track in tracks.items()
        for fix in track
    ]
    for ts in (
        burst_start - timedelta(weeks=1024),
        datetime(1969, 12, 31, 23, 58, 30),
        datetime(1970, 1, 1, 0, 1),
    ):
        pings.append(
            Ping("T3", ts, *SITES[1], "history.json", _get_next_run_time(burst_start))
        )
    rng.shuffle(pings)
    return pings


def _generate_raw_ping_fields(
    rng: random.Random, truck: str, ts: datetime, latitude: float, longitude: float
) -> tuple:
    """Return the four raw fields of a ping in a random mix of valid and malformed formats."""
    ts_variants = [
        ts.isoformat(" "),
        f" {ts.isoformat()}Z ",
        f"{(ts - timedelta(hours=6)).isoformat()}-06:00",
        f"{(ts + timedelta(minutes=345)).isoformat()}+05:45",
        ts.date().isoformat(),
        str((ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1)),
        ts.strftime("%m/%d/%Y %H:%M:%S"),
        *("2025-02-30T10:00:00Z", "0000-00-00T00:00:00", "12:30", "no clock", "", None),
    ]

    def format_coordinate(value: float) -> str | None:
        edge_cases = [f" {value} ", f"{value:.8e}", str(value).replace(".", ",")]
        edge_cases += ["NaN", "-Infinity", "181", "", "no fix", None]
        return rng.choice(edge_cases) if rng.random() < 0.15 else f"{value:.6f}"

    event_ts = (
        rng.choice(ts_variants) if rng.random() < 0.3 else f"{ts.isoformat()}+00:00"
    )
    return (
        None if rng.random() < 0.03 else truck,
        format_coordinate(latitude),
        format_coordinate(longitude),
        event_ts,
    )


def _generate_backlog(rng: random.Random, history: list[Ping]) -> list[tuple]:
    start = datetime(2025, 11, 5, 23, 20)
    new_pings = [
        (truck, *fix)
        for truck in TRUCK_IDS
        for fix in _generate_shift_track(rng, start, rng.sample(SITES, 4))
    ]
    duplicates = rng.sample(new_pings, 80) + [ping[:4] for ping in history[:60]]
    conflicts = [
        (truck, ts, latitude + 0.01, longitude)
        for truck, ts, latitude, longitude in duplicates[::4]
    ]
    all_pings = new_pings + duplicates + conflicts + new_pings[:1] * 300
    extras = [
        *(
            '{"speed_kph":5.50,"sats":4}',
            '{"speed_kph":"61.5"}',
            '{"speed_kph":"fast"}',
            '{"speed_kph":null}',
        ),
        *(
            '{"engine":{"speed_kph":1},"ok":true,"codes":[1]}',
            '{"Speed_kph":1e2}',
            '{"speed_kph":"NaN"}',
            "{}",
        ),
        *(
            '{"speed_kph":7',
            '{"speed_kph":7} and more',
            '[{"speed_kph":7}]',
            "carrier lost",
            "",
            "7",
        ),
    ]
    return [
        (
            *_generate_raw_ping_fields(rng, *ping),
            rng.choice(extras) if rng.random() < 0.3 else None,
            f"backlog-{rng.randrange(5)}.json",
            start + timedelta(minutes=15 * rng.randrange(16)),
        )
        for ping in all_pings
    ]


def _generate_raw_lines(rng: random.Random) -> list[str]:
    lines = [
        "",
        "  ",
        "\t",
        "carrier lost",
        '{"truck_id": "T1", "lat',
        '{"truck_id": "T1"} and more',
        "[1]",
        "7",
        "{}",
    ]
    extras = [
        {},
        {},
        {"Latitude": 1.5},
        {"tower": {"latitude": 2.5}},
        {"note": '"latitude": 3'},
    ]
    for truck in [*TRUCK_IDS, "NEW"]:
        for ts, latitude, longitude in _generate_shift_track(
            rng, datetime(2025, 11, 7, 13), rng.sample(SITES, 3)
        ):
            raw_values = _generate_raw_ping_fields(rng, truck, ts, latitude, longitude)
            fields = dict(
                zip(
                    ("truck_id", "latitude", "longitude", "event_ts"),
                    raw_values,
                    strict=True,
                )
            )
            fields |= rng.choice(
                [
                    {},
                    {"latitude": latitude, "longitude": longitude},
                    {"latitude": {"deg": 41}},
                ]
            )
            fields |= rng.choice(extras)
            shuffled = dict(rng.sample(list(fields.items()), len(fields)))
            line = json.dumps(shuffled, ensure_ascii=rng.random() < 0.5)
            lines += [line] * rng.choice([1, 1, 1, 2])
    rng.shuffle(lines)
    return lines


def _make_landing_lines(lines: list[str]) -> list[tuple]:
    names = [
        "plain.json",
        "_hidden.json",
        ".dot",
        "a b+c%20.json",
        "é=1:2.json",
        "x[1]*{y}.json.gz",
    ]
    files = {name: lines[n :: len(names)] for n, name in enumerate(names)}
    files |= {"plain-retry.json": files["plain.json"], "blank.json": ["", " "]}
    return [
        (name, line_no, datetime(2025, 11, 7, 11 + n, 0, line_no % 2), line)
        for n, (name, content) in enumerate(files.items())
        for line_no, line in enumerate(content, start=1)
    ]


def _generate_bus_records(rng: random.Random, lines: list[str]) -> list[tuple]:
    payloads = [line.encode() for line in lines] + [
        None,
        b"\xff\xfe",
        b'{"truck_id": "\xe9"}',
    ]
    offsets = {0: 99_990, 1: 2**40, 7: -1}
    records = []
    for n, payload in enumerate(payloads):
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choices([1, 3, 250_000], [30, 2, 1])[0]
        records.append(
            (
                partition,
                offsets[partition],
                datetime(2025, 11, 8, 23) + timedelta(minutes=n),
                payload,
            )
        )
    return (
        records
        + rng.sample(records, 20)
        + records[:1] * 100
        + [(9, 5, datetime(2025, 11, 8), None)]
    )


def _generate_truck_attributes(rng: random.Random) -> tuple:
    capacity = rng.choice([None, 19_999, 20_000, 2**31 - 1])
    depot = rng.choice(["Twin", "Yard 3", "Nowhere", "Closed", "unknown", None])
    return (
        "Make",
        None,
        capacity,
        depot,
        rng.choice(REGIONS),
        rng.choice(["Kim", "kim", "Zoë", None]),
    )


def _generate_truck_updates(rng: random.Random, history: list[Ping]) -> list[tuple]:
    """Generate truck updates, most of which take effect at the exact timestamp of one of the truck's pings."""
    attribute_sets = [_generate_truck_attributes(rng) for _ in range(5)] + [(None,) * 6]
    update_keys = [ping[:2] for ping in history[:70]] + [
        (truck, datetime(2025, 11, 3)) for truck in (None, "NEW", "T4")
    ]
    update_keys += update_keys[::5]
    updates = [
        (n, truck, *rng.choice(attribute_sets), ts)
        for n, (truck, ts) in enumerate(update_keys)
    ]
    return updates + updates[::7]


def _generate_stored_positions(rng: random.Random, history: list[Ping]) -> list[tuple]:
    latest_ts = {ping.truck_id: ping.event_ts for ping in sorted(history)}
    positions = [(41.80, -87.55), (41.85, -87.70), (None, -87.6), (None, 0.0)]
    positions += [(math.nan, -87.6), (41.99, -87.65), (None, None)]
    rows = [
        (
            "RETIRED",
            datetime(2024, 1, 1),
            *SITES[0],
            *_generate_truck_attributes(rng),
            None,
        )
    ]
    for n, truck in enumerate([*TRUCK_IDS, HOT_KEY_TRUCK_ID, "LEAD"]):
        ts = [
            latest_ts[truck],
            latest_ts[truck] + timedelta(hours=1),
            latest_ts[truck] - timedelta(microseconds=1),
            None,
        ][n % 4]
        rows.append(
            (
                truck,
                ts,
                *positions[n % len(positions)],
                *_generate_truck_attributes(rng),
                datetime(2025, 10, 1),
            )
        )
    return rows


def _generate_inspections(rng: random.Random, truck_ids: list[str]) -> list[tuple]:
    return [
        (
            n,
            rng.choice([*truck_ids, None]),
            datetime(2025, 11, 5 + n % 6),
            rng.choice([True, False, None]),
        )
        for n in range(40)
    ]


def _generate_geofences(rng: random.Random) -> list[tuple]:
    def make_star_polygon(
        latitude: float,
        longitude: float,
        radius: float,
        num_vertices: int,
        turns: int = 1,
    ) -> list[tuple]:
        rays = [
            (radius * rng.uniform(0.4, 1), turns * math.tau * n / num_vertices)
            for n in range(num_vertices)
        ]
        return [
            (latitude + length * math.sin(angle), longitude + length * math.cos(angle))
            for length, angle in rays
        ]

    square = [(41.82, -87.72), (41.82, -87.62), (41.90, -87.62), (41.90, -87.72)]
    geofences = [
        ("zone", 41.80, 41.95, -87.75, -87.55, square),
        ("zone", 41.80, 41.95, -87.75, -87.55, [*square, square[0], square[0]]),
        (
            "territory",
            41.0,
            43.0,
            -89.0,
            -87.0,
            make_star_polygon(41.86, -87.66, 0.2, 200),
        ),
        (
            "territory",
            -math.inf,
            math.inf,
            -180.0,
            180.0,
            make_star_polygon(41.86, -87.66, 0.2, 7, turns=3),
        ),
        ("Customer", 9.9, 10.2, 179.9, 180.0, square[:2]),
        ("customer", 10.0, 10.2, -180.0, -179.7, []),
        ("customer", 42.0, 41.0, -88.0, -87.0, [*square[:3], None]),
        ("yard", 41.0, 42.0, -87.0, -87.0, [*square[:3], (None, 1.0)]),
        (None, None, 42.0, -88.0, -87.0, [square[0]] * 3),
    ]
    for latitude, longitude in SITES:
        for kind, radius in (("customer", 0.002), ("yard", 0.02)):
            bbox = (
                latitude - radius,
                latitude + radius,
                longitude - radius,
                longitude + radius,
            )
            geofences += [
                (kind, *bbox, make_star_polygon(latitude, longitude, radius, 6))
            ] * rng.choice([1, 3])
    rng.shuffle(geofences)
    return [(n - 3, None, *geofence) for n, geofence in enumerate(geofences)]
