"""Small boundary test cases for each job, with hand-calculated expected results.

The results do not depend on reference SQL or a second implementation. Unless a case overrides them,
cameras 1 to 4 are 10 miles apart on highway 1 with a 60 mph limit, so a segment under 600 seconds
is speeding.
"""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from milepost.jobs import JOBS
from tests.support import assert_same_rows, at, write_tables

TICK, HOUR, DAY = 0.000001, 3600, 86400

ROAD_TABLES = {
    "highways": [(1, 30.0, 60)],
    "cameras": [
        (1, 1, 0.0, True),
        (2, 1, 10.0, True),
        (3, 1, 20.0, False),
        (4, 1, 30.0, None),
    ],
}

EXAMPLES = {}


def example(job_name, expected, **tables):
    EXAMPLES[job_name] = ROAD_TABLES | tables, expected


def day(number):
    return at(days=number).date()


def owner(key, violations=None, fine=None, start=None, expiry=None):
    return key[0], key[1:], None, None, start, expiry, violations, fine


def make_exit(highway, number, mile_marker, is_open):
    return highway, number, None, mile_marker, None, None, is_open


def make_vehicle_photos(plate, start, *sightings):
    """Build photo rows for one vehicle in state A from ``(camera, seconds after start)`` tuples."""
    return [(camera, "A", plate, at(start + offset)) for camera, offset in sightings]


def make_service_calls(operation, *arguments):
    return [
        (n, at(n), operation, value, value, value) for n, value in enumerate(arguments)
    ]


def uploads(photos):
    return [(n, *photo, photo[-1]) for n, photo in enumerate(photos)]


# Lookups and data quality checks

EXITS = [
    make_exit(1, 1, 5.0, True),
    make_exit(1, 3, 10.0, False),
    make_exit(1, 2, 10.0, False),
    make_exit(1, 4, 11.0, None),
    make_exit(1, 5, 12.0, False),
    make_exit(1, 0, 15.0, True),
    make_exit(1, 6, None, False),
    make_exit(9, 1, 1.0, False),
]
example(
    "camera_by_id",
    [(3, 1, 20, False)],
    service_calls=[
        *make_service_calls("camera_report", 3, 3, 9, None),
        (7, at(), "open_exits", 1),
    ],
)
example(
    "photos_by_camera",
    [(9, None, None, at())],
    photos=[(9, None, None, at()), (1, "A", "P", at())],
    service_calls=make_service_calls("camera_report", 9, 9, 2),
)
example(
    "photo_counts",
    [(1, 1), (9, 2)],
    photos=make_vehicle_photos(None, 0, (1, 0), (9, 0), (9, 1)),
)
example(
    "highway_by_number",
    [(1, 30, 60)],
    service_calls=make_service_calls("open_exits", 1, 1, 2, None),
)
example(
    "closed_exits",
    EXITS[-1:],
    exits=EXITS,
    service_calls=make_service_calls("open_exits", 9, 9),
)
example("closed_exit_counts", [(1, 4), (9, 1)], exits=EXITS)
example(
    "locate_photos",
    [(3, "A", None, at(-TICK), 1, 20, day(-1))],
    photos=make_vehicle_photos(None, -TICK, (3, 0), (9, 0)),
)
example(
    "check_foreign_keys",
    [
        ("exits_highway", "9", "", 1),
        ("interchanges_exit2", "1", "7", 1),
        ("photos_camera", "8", "", 1),
        ("photos_vehicle", "A", "p", 2),
        ("vehicles_owner", "A", "X", 1),
    ],
    exits=EXITS,
    interchanges=[(9, 1, 1, 7)],
    vehicles=[("A", "P", "A", "X"), ("A", "Q", "A", None)],
    photos=make_vehicle_photos("P", 0, (8, 0))
    + make_vehicle_photos("p", 0, (1, 0), (2, 0))
    + make_vehicle_photos(None, 0, (3, 0)),
)
example(
    "audit_implausible_values",
    [
        ("limit_not_positive", 2, 1, 1),
        ("exit_off_highway", 6, 1, 2),
        ("camera_off_highway", 4, 2, 0),
        ("expires_before_start", 2, 1, 1),
        ("negative_fine", 3, 1, 0),
        ("fine_off_tier", 2, 1, 1),
        ("impossible_year", 4, 2, 1),
    ],
    highways=[(1, 12.0, 1), (2, None, 0), (3,)],
    exits=EXITS,
    owners=[
        owner("AX", 2, 40, day(0), day(0)),
        owner("AY", 2, 100, day(1), day(0)),
        owner("AZ", None, -1),
    ],
    vehicles=[
        ("A", str(year), None, None, year) for year in (1899, 1900, 2025, 2026, None)
    ],
)

# Stored fines

STORED_OWNERS = [
    owner(key, fine=fine)
    for key, fine in zip("AV AW AX AY AZ BX BY".split(), [150, 40, 40, 10, -5, None, 0])
]
example(
    "fines_descending",
    list(enumerate([None, 150, 40, 40, 10, 0, -5], 1)),
    owners=STORED_OWNERS,
)
example(
    "capped_fine_total",
    [(0, -1), (150, 150), (165, 155), (None, 0)],
    owners=STORED_OWNERS,
    service_calls=make_service_calls("assess_fines", 0, 150, 165, 165, None),
)
example(
    "fines_within_cap",
    [
        ("A", "V", 150, 120, False, 0),
        ("A", "W", 40, 120, True, 40),
        ("A", "X", 40, 120, True, 80),
        ("A", "Y", 10, 120, True, 90),
        ("A", "Z", -5, 120, True, 85),
    ],
    owners=STORED_OWNERS,
)
example(
    "capped_fines_by_state",
    [("A", 50, 50, 2, 2), ("A", 51, 45, 2, 2), ("B", 50, 0, 0, 0), ("B", 51, 0, 0, 0)],
    owners=STORED_OWNERS,
    service_calls=make_service_calls("assess_fines", 50, 51, 51, 0, None),
)

# Fines computed from photos. Owner X drives vehicle P at 120 mph on day 0 and 80 mph on day 3, and
# vehicle Q at 75 mph on a trip ending on day 1. Y and Z each drive once at 72 mph, with Y passing a
# broken camera. W drives exactly at the speed limit, and vehicle U has no matching owner.

OFFENCE_TABLES = {
    "owners": [
        owner("AX", 1, 10),
        owner("AY", None, 0),
        owner("AZ", 1, 10),
        owner("BW", 2, None),
    ],
    "vehicles": [
        ("A", plate, *key) for plate, key in zip("PQRSTU", "AX AX AY AZ BW CC".split())
    ],
    "photos": [
        *make_vehicle_photos(
            "P", 0, (1, 0), (2, 300), (2, 3 * DAY), (1, 3 * DAY + 450)
        ),
        *make_vehicle_photos("Q", DAY, (3, -480), (4, 0)),
        *make_vehicle_photos("R", HOUR, (2, 0), (3, 500)),
        *make_vehicle_photos("S", 2 * HOUR, (1, 0), (2, 500)),
        *make_vehicle_photos("T", 3 * HOUR, (1, 0), (2, 600)),
        *make_vehicle_photos("U", 4 * HOUR, (1, 0), (2, 100)),
    ],
}
example(
    "stale_fines_audit",
    [
        ("A", "X", 1, 10, 3, 150, "changed"),
        ("A", "Y", None, 0, 1, 10, "new"),
        ("B", "W", 2, None, 0, 0, "stale"),
    ],
    **OFFENCE_TABLES,
)
example(
    "fine_revenue_cube",
    [
        ("all", None, None, 3, 5, 170),
        ("state", "A", None, 3, 5, 170),
        ("state_tier", "A", 1, 2, 2, 20),
        ("state_tier", "A", 3, 1, 3, 150),
        ("tier", None, 1, 2, 2, 20),
        ("tier", None, 3, 1, 3, 150),
    ],
    **OFFENCE_TABLES,
)
example(
    "speed_margin_what_if",
    [(0, 5, 3, 170), (5, 5, 3, 170), (10, 5, 3, 170), (15, 2, 1, 40), (20, 1, 1, 10)],
    **OFFENCE_TABLES,
)
example(
    "fines_without_broken_cameras",
    [("A", "X", 3, 2, 150, 40), ("A", "Y", 1, 0, 10, 0)],
    **OFFENCE_TABLES,
)
example(
    "top_offenders_per_state",
    [
        ("A", 1, "X", None, 3, 2, 0.6),
        ("A", 2, "Y", None, 1, 1, 0.2),
        ("A", 3, "Z", None, 1, 1, 0.2),
    ],
    **OFFENCE_TABLES,
)
example("repeat_offender_streaks", [("A", "X", day(0), day(1), 2, 2)], **OFFENCE_TABLES)
example(
    "owner_fine_statements",
    [
        ("A", "X", None, None, 3, 150, [("A", "P", 2, day(3)), ("A", "Q", 1, day(1))]),
        ("A", "Y", None, None, 1, 10, [("A", "R", 1, day(0))]),
        ("A", "Z", None, None, 1, 10, [("A", "S", 1, day(0))]),
    ],
    **OFFENCE_TABLES,
)
example(
    "violations_by_owner_at_time",
    [("A", "X", 1, 10), ("A", "Y", 1, 10), ("B", "W", 2, 40)],
    vehicle_changes=[
        (1, at(300), "upsert", "A", "P", "A", "Z"),
        (2, at(300), "upsert", "A", "P", "B", "W"),
        (3, at(HOUR + 500 + TICK), "delete", "A", "R"),
        (4, at(), "delete", "A", "S"),
        (5, at(), "DELETE", "A", "Q"),
    ],
    **OFFENCE_TABLES,
)
example("highway_speeding_summary", [(1, 60, 6, 5, 6, 5 / 6, 360.0)], **OFFENCE_TABLES)
example(
    "stream_owner_fines",
    [("A", "X", 3, 150), ("A", "Y", 1, 10), ("A", "Z", 1, 10), ("B", "W", 2, None)],
    **OFFENCE_TABLES,
)

# Investigations

example(
    "cloned_plate_suspects",
    [("A", "FASTER", 1, 0, 1, at(HOUR)), ("A", "TWICE", 1, 1, 1, at(DAY))],
    cameras=[(1, 1, 0.0), (2, 1, 0.9), (3, 1, 1.0)],
    photos=[
        *make_vehicle_photos("AT200", 0, (1, 0), (3, 18)),
        *make_vehicle_photos("FASTER", HOUR, (3, 0), (1, 18 - TICK)),
        *make_vehicle_photos("TWICE", DAY, (1, 0), (2, 0), (3, 0)),
    ],
)
example(
    "expired_license_sightings",
    [("A", "X", day(0), 2, 1, at(DAY), at(DAY + 5))],
    owners=[owner("AX", expiry=day(0)), owner("AY")],
    vehicles=OFFENCE_TABLES["vehicles"],
    photos=make_vehicle_photos("P", DAY, (9, -TICK), (9, 0), (1, 5))
    + make_vehicle_photos("R", DAY, (2, 0)),
)
example(
    "match_misread_plates",
    [("A", "AB1", 2, 3, "AB3"), ("A", "ZZZ", 1, 0, None)],
    vehicles=[*(("A", plate) for plate in "AB2 AB3 aB1 AB BA1".split()), ("B", "AB1")],
    photos=[
        (1, "A", plate, at(n)) for n, plate in enumerate("AB1 AB1 AB3 aB1 ZZZ".split())
    ],
)

# Traffic

JOURNEY_PHOTOS = make_vehicle_photos(
    "P", 0, (3, 0), (1, HOUR), (9, HOUR + 1), (2, HOUR + 2), (4, 2 * HOUR + 2 + TICK)
)
example(
    "vehicle_trips",
    [
        ("A", "P", 1, at(), at(HOUR + 2), 3, 2, 4, 20),
        ("A", "P", 2, *[at(2 * HOUR + 2 + TICK)] * 2, 4, 4, 1, 0),
    ],
    photos=JOURNEY_PHOTOS,
)
example(
    "origin_destination_matrix",
    [(3, 2, 2, 1, (3602 + 0.5) / 2), (2, 3, 1, 1, 0.0)],
    photos=JOURNEY_PHOTOS
    + make_vehicle_photos("P", DAY, (3, 0), (2, 0.5))
    + make_vehicle_photos("Q", 7, (3, 0), (2, 0)),
)
example(
    "highway_transfers",
    [(1, 2, 1, 1, True), (2, 3, 1, 1, False)],
    cameras=[(1, 1), (2, 2), (3, 3), (4,)],
    interchanges=[(2, 1, 1, 1), (2, 2, 1, 2)],
    photos=make_vehicle_photos(
        "P", 0, (1, 0), (4, 5), (2, HOUR), (3, HOUR), (1, 2 * HOUR + TICK)
    ),
)
example(
    "frequent_camera_routes",
    [("1>9>1", 3, 5, 9)],
    photos=[
        *(
            p
            for n in range(4)
            for p in make_vehicle_photos(
                f"P{n}", 10 * n, *zip([1, 9, 1, 9, 1], range(5))
            )
        ),
        *make_vehicle_photos(
            "Q", 100, (1, 0), (9, HOUR), (1, HOUR + 1), (9, 2 * HOUR + 2)
        ),
    ],
)
example(
    "traffic_rollup",
    [
        ("all", None, None, None, 4, 1, 1),
        ("highway", 1, None, None, 4, 1, 1),
        ("camera", 1, 1, None, 2, 0, 1),
        ("camera", 1, 2, None, 2, 1, 1),
        ("day", 1, 1, day(-1), 1, 0, 1),
        ("day", 1, 1, day(0), 1, 0, 1),
        ("day", 1, 2, day(0), 2, 1, 1),
    ],
    photos=make_vehicle_photos("P", 0, (1, -TICK), (1, 0), (2, 0), (9, 0))
    + make_vehicle_photos(None, 5, (2, 0)),
)
example(
    "segment_speed_percentiles",
    [(2, 1, 1, 4, 40.0, 360.0)],
    photos=[
        photo
        for n, seconds in enumerate([HOUR + TICK, HOUR, 900, 600, 100])
        for photo in make_vehicle_photos(f"P{n}", n, (2, 0), (1, seconds))
    ],
)
example(
    "congestion_episodes",
    [(1, at(), at(2 * HOUR), 6, 24.0)],
    photos=[
        photo
        for hour, (leg_count, seconds) in enumerate(
            [(3, 1200), (3, 1800), (3, 1000), (2, 1800)]
        )
        for n in range(leg_count)
        for photo in make_vehicle_photos(
            f"P{hour}{n}", hour * HOUR + n, (1, -seconds), (2, 0)
        )
    ],
)

# Camera health

example(
    "camera_peak_hour",
    [(9, at(HOUR), 3, 5)],
    photos=make_vehicle_photos(
        None, 0, (9, 0), (9, HOUR), (9, HOUR + 1), (9, 2 * HOUR - TICK), (9, 2 * HOUR)
    ),
)
example(
    "camera_outages",
    [(2, at(), at(DAY + TICK), 1, 101, True), (4, at(), at(DAY + 5), 1, 102, None)],
    photos=make_vehicle_photos(
        None,
        0,
        *((1, 60 * n) for n in range(101)),
        (1, DAY + 5),
        (2, DAY + TICK),
        (3, DAY),
    ),
)
example(
    "camera_miss_rates",
    [
        (1, True, 1, 0, 0.0),
        (2, True, 1, 1, 0.5),
        (3, False, 1, 0, 0.0),
        (4, None, 0, 0, None),
    ],
    photos=make_vehicle_photos("P", 0, (3, 0), (1, HOUR), (2, 3 * HOUR))
    + make_vehicle_photos(None, 5, (1, 0), (4, 9)),
)
example(
    "camera_volume_anomalies",
    [(1, day(3), 11, 6.0, 1.0, "high"), (1, day(4), 0, 6.0, 1.0, "low")],
    photos=[
        *(
            (1, None, None, at(n, days=days))
            for days, count in enumerate([5, 6, 7, 11, 0, 40])
            for n in range(count)
        ),
        *((2, None, None, at(n, days=4)) for n in range(4)),
    ],
)
example(
    "camera_coverage_gaps",
    [(1, 2, 0, 10, 10), (2, 0, 0, Decimal("0.1"), Decimal("0.1"))],
    highways=[(1, 20.0), (2, 0.1), (3, 0.0), (4,)],
    cameras=[*ROAD_TABLES["cameras"], (5, 1, 20.1, True), (6, 1, 5.0, None)],
)

# Road network

example(
    "closed_exits_by_highway",
    [(1, 7, 4, 1, [2, 3, 5, 6]), (2, 0, 0, 0, [])],
    highways=[(1,), (2,)],
    exits=EXITS,
)
example(
    "closed_exit_detours",
    [
        (1, 2, 10, 0, 5),
        (1, 3, 10, 0, 5),
        (1, 5, 12, 0, 3),
        (1, 6, None, None, None),
        (9, 1, 1, None, None),
    ],
    exits=EXITS,
)
example("closed_exit_stretches", [(1, 2, 3, 2, 10, 10)], exits=EXITS)
example(
    "traffic_past_closed_exits",
    [(1, 2, 1, 1), (1, 3, 1, 1), (1, 5, 2, 1), (1, 6, 0, 0), (9, 1, 0, 0)],
    exits=EXITS,
    photos=make_vehicle_photos(
        "P", 0, (1, 0), (3, 100), (2, 200), (4, 200 + HOUR + TICK)
    ),
)
example(
    "highway_components",
    [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    highways=[(1,), (2,), (3,), (4,)],
    exits=[*EXITS, *(make_exit(highway, 1, None, True) for highway in (2, 3, 4, 5))],
    interchanges=[
        (3, 1, 1, 4),
        (2, 1, 3, 1),
        (1, 2, 4, 1),
        (4, 1, 5, 1),
        (5, 1, 2, 1),
        (4, 2, 2, 1),
    ],
)

# Incremental loads and streaming

VEHICLE_CHANGE_TABLES = {
    "vehicles": [("A", "P", "A", "X", 2000), ("A", "Q", None, None, 2001)],
    "vehicle_changes": [
        (1, at(10), "upsert", "A", "P", "A", "X", 2005),
        (2, at(30), "delete", "A", "P"),
        *[(3, at(30), "upsert", "A", "P", "A", "X")] * 2,
        (4, at(20), "delete", "A", "P"),
        (5, None, "delete", "A", "Q"),
        (6, at(), "delete", "A", "R"),
    ],
}
example(
    "merge_vehicle_changes",
    [("A", "P", "A", "X", None, None, 3), ("A", "Q", None, None, 2001, None, None)],
    **VEHICLE_CHANGE_TABLES,
)
example(
    "vehicle_ownership_history",
    [
        ("A", "P", 1, "A", "X", None, at(20)),
        ("A", "P", 2, "A", "X", at(30), None),
        ("A", "Q", 1, None, None, None, None),
    ],
    **VEHICLE_CHANGE_TABLES,
)
DELAYED_PHOTOS = [
    *[(1, 1, "A", "P", at(), at(HOUR))] * 2,
    (2, 1, "A", "Q", at(), at()),
    (3, 1, "A", "P", at(-1), at(HOUR - 0.5)),
    (4, 1, "A", "P", at(900), at(900 - TICK)),
    (5, 1, "A", "P", None, at()),
    (6, 1, "A", "P", at(900), at(900)),
]
example("feed_delay_report", [(1, 5, 1, 1, 1, 1, 3600.5)], photo_feed=DELAYED_PHOTOS)
example(
    "stream_highway_volume",
    [
        (1, at(900 * n), at(900 * n + HOUR), count)
        for n, count in enumerate([1, 2, 2, 2, 1], start=-3)
    ],
    photo_feed=DELAYED_PHOTOS,
)
example(
    "stream_camera_photo_counts",
    [(1, 1, 0, 2, 1, at(9)), *((n + 1, 1, 10 * n, 0, 0, None) for n in (1, 2, 3))],
    photos=make_vehicle_photos(None, 9, (1, 0), (9, 0))
    + make_vehicle_photos("P", 0, (1, 0)),
)
example(
    "stream_vehicle_sessions",
    [("A", "P", 1, at(TICK), at(1800), 2), ("A", "P", 1, at(HOUR), at(HOUR), 1)],
    photos=make_vehicle_photos("P", 0, (1, TICK), (2, 1800), (9, 2000), (3, HOUR)),
)
example(
    "stream_fined_vehicle_watch",
    [("A", "P", "A", "X", 10, at(5), 2, 1, 10)],
    owners=OFFENCE_TABLES["owners"],
    vehicles=OFFENCE_TABLES["vehicles"],
    photo_feed=[
        *uploads(
            make_vehicle_photos("P  ", 0, (3, 5), (2, 5), (1, 0), (9, 8))
            + make_vehicle_photos("R", 0, (1, 1))
        ),
        (9, 4, "A", "P", at(9), at(9 - TICK)),
    ],
)
example(
    "stream_speeding_alerts",
    [("A", "P", 1, at(), 2, at(300), 1, 120.0)],
    photo_feed=uploads(
        make_vehicle_photos("P ", 0, (2, 300))
        + make_vehicle_photos("P", 0, (1, 0), (2, 300), (3, 1200))
    ),
)
example(
    "stream_exit_reopenings",
    [(1, number, 1, at(1)) for number in (2, 3, 5, 6)],
    exits=EXITS,
    service_calls=make_service_calls("open_exits", 9, 1, 1, None)[::-1],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name, data_dir):
        return JOBS[name](spark, write_tables(data_dir, **EXAMPLES[name][0])).collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
