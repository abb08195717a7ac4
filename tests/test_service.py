"""Tests for the three service operations, using a scenario with hand-calculated results."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from milepost.operators.fines import apply_fines
from milepost.plans import loading, service
from milepost.plans.enforcement import apply_fines_snapshot
from milepost.schema import DATABASE_TABLES
from milepost.sources.snapshots import SnapshotStore
from milepost.sources.tables import read_table
from tests.support import at, create_df, collect_sorted_rows, write_file, write_tables


def owner(state, license_id, violations=0, fine=0):
    return state, license_id, None, None, None, None, violations, fine


def make_exit(highway, number, is_open):
    return highway, number, None, float(number), None, None, is_open


def make_vehicle_photos(state, plate, start_hour, *sightings):
    """Build photo rows for one vehicle from ``(camera, minutes after start_hour)`` tuples."""
    return [
        (camera, state, plate, at(hours=start_hour, minutes=offset))
        for camera, offset in sightings
    ]


# Cameras 1 to 3 are 10 miles apart with a 60 mph limit, so a segment under 10 minutes is speeding.
# The owners have 3, 2, 2, 1 and 0 violations, giving fines of 150, 40, 40, 10 and 0.
SCENARIO = {
    "highways": [(10, 50.0, 60), (20, 9.0, 30), (30, 9.0, 30), (40, 9.0, 30)],
    "exits": [
        *(
            make_exit(10, number, is_open)
            for number, is_open in enumerate([True, False, False, None])
        ),
        make_exit(30, 1, False),
        make_exit(40, 1, False),
        make_exit(99, 1, False),
    ],
    "cameras": [
        (1, 10, 0.0, True),
        (2, 10, 10.0, False),
        (3, 10, 20.0),
        (4, 20, 25.0),
        (5,),
    ],
    "owners": [owner(*key) for key in ["AX", "BX", "AY", "AZ", "BZ"]],
    "vehicles": [
        ("A", "CAR", "A", "X"),
        ("B", "CAR", "B", "X"),
        ("A", "VAN", "B", "X"),
        ("A", "BUS", "A", "Y"),
        ("A", "CAB", "A", "Z"),
        ("B", "CAB", "B", "Z"),
    ],
    "photos": [
        *make_vehicle_photos("A", "CAR", 0, (3, 0), (2, 5), (1, 10)),
        *make_vehicle_photos("B", "CAR", 1, (1, 0), (2, 9)),
        *make_vehicle_photos("A", "VAN", 2, (2, 0), (3, 9)),
        *make_vehicle_photos("A", "BUS", 3, (1, 0), (2, 12), (3, 19)),
        *make_vehicle_photos("A", "CAB", 4, (1, 0), (3, 15)),
        *make_vehicle_photos("B", "CAB", 5, (1, 0), (2, 10), (9, 11)),
    ],
}
FINES = [
    ("A", "X", 3, 150),
    ("A", "Y", 2, 40),
    ("A", "Z", 1, 10),
    ("B", "X", 2, 40),
    ("B", "Z", 0, 0),
]


@pytest.fixture(scope="module")
def scenario(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("scenario"), **SCENARIO)


def make_single_column_df(spark, column, *values):
    return create_df(spark, [(value,) for value in values], f"{column} bigint")


def read_stored_fines(spark, store_dir, version=None):
    return [
        row[:2] + row[-2:]
        for row in collect_sorted_rows(
            SnapshotStore(spark, store_dir).read("owners", version)
        )
    ]


def test_camera_report_distinguishes_unknown_cameras_from_zero_counts(spark, scenario):
    requests_df = make_single_column_df(spark, "camera_id", 1, 1, 4, 5, 9, None)
    assert collect_sorted_rows(
        service.camera_photo_report(spark, scenario, requests_df)
    ) == [
        (1, 10, Decimal("0.0"), 5, 0, "Camera 1, on 10 at 0.0 has taken 5 photos."),
        (4, 20, Decimal("25.0"), 0, 0, "Camera 4, on 20 at 25.0 has taken 0 photos."),
        (5, None, None, 0, 0, "Camera 5, on  at  has taken 0 photos."),
        (9, None, None, None, -1, "No camera exists whose id is 9"),
    ]


def test_camera_report_accepts_single_id(spark, scenario):
    assert service.camera_photo_report(spark, scenario, 3).first().photo_count == 4


def test_camera_report_raises_on_missing_table(spark, tmp_path):
    write_file(tmp_path / "photos.parquet", "photos", [])
    with pytest.raises(AnalysisException):
        service.camera_photo_report(spark, tmp_path, 3).collect()


def test_open_all_exits_is_idempotent(spark, scenario, tmp_path):
    requests_df = make_single_column_df(spark, "highway_num", 99, 20, 10, 30)
    assert collect_sorted_rows(
        service.open_all_exits(spark, scenario, requests_df, tmp_path)
    ) == [
        (10, 2, "2 exits were opened by openAllExits"),
        (20, 0, "0 exits were opened by openAllExits"),
        (30, 1, "1 exits were opened by openAllExits"),
        (99, -1, "There is no highway whose number is 99"),
    ]
    open_flags = [
        row[-1]
        for row in collect_sorted_rows(SnapshotStore(spark, tmp_path).read("exits"))
    ]
    assert open_flags == [True, True, True, None, True, False, False]
    assert (
        service.open_all_exits(spark, scenario, 10, tmp_path).first().exits_opened == 0
    )


def test_exits_snapshot_rejects_existing_version(spark, scenario, tmp_path):
    service.open_exits_snapshot(spark, scenario, 10, tmp_path, version=1)
    with pytest.raises(FileExistsError):
        service.open_exits_snapshot(spark, scenario, 30, tmp_path, version=1)


def test_capped_total_skips_fines_exceeding_remaining_cap_and_continues(
    spark, scenario, tmp_path
):
    caps_df = make_single_column_df(spark, "max_fine_total", 300, 240, 210, 165, 0)
    assert collect_sorted_rows(
        service.assess_speeding_fines(spark, scenario, caps_df, tmp_path)
    ) == [
        (0, -1, "error in stored Function for maxtotalfine 0"),
        (165, 160, "Total fines for maxFineTotal 165 is 160"),
        (210, 200, "Total fines for maxFineTotal 210 is 200"),
        (240, 240, "Total fines for maxFineTotal 240 is 240"),
        (300, 240, "Total fines for maxFineTotal 300 is 240"),
    ]
    assert read_stored_fines(spark, tmp_path) == FINES


@pytest.mark.parametrize("cap", [5, None])
def test_stores_all_fines_when_capped_total_is_zero(spark, scenario, tmp_path, cap):
    caps_df = make_single_column_df(spark, "max_fine_total", cap)
    assert (
        service.assess_speeding_fines(spark, scenario, caps_df, tmp_path)
        .first()
        .total_fines
        == 0
    )
    assert read_stored_fines(spark, tmp_path) == FINES


def test_invalid_cap_skips_assessment(spark, scenario, tmp_path):
    assert (
        service.assess_speeding_fines(spark, scenario, -5, tmp_path).first().total_fines
        == -1
    )
    assert SnapshotStore(spark, tmp_path).version == 0


def test_overwrites_fines_for_offenders_only(spark, make_data, tmp_path):
    owners = [owner("A", "Z", 3, 150), owner("B", "Z", None, -7)]
    data_dir = make_data(**SCENARIO | {"owners": owners})
    apply_fines_snapshot(spark, data_dir, tmp_path)
    apply_fines_snapshot(spark, data_dir, tmp_path)
    expected = [("A", "Z", 1, 10), ("B", "Z", None, -7)]
    assert (
        read_stored_fines(spark, tmp_path, 1)
        == read_stored_fines(spark, tmp_path, 2)
        == expected
    )


@pytest.mark.parametrize("fine", [10, 5 * 10**10])
def test_apply_fines_preserves_value_in_bigint_columns(spark, scenario, fine):
    schema = "owner_state string, owner_license_id string, speeding_violations bigint, fine bigint"
    fines_df = create_df(spark, [("A", "X", 1, fine)], schema)
    updated_owners_df = apply_fines(read_table(spark, scenario, "owners"), fines_df)
    assert [row[-1] for row in collect_sorted_rows(updated_owners_df)] == [
        fine,
        0,
        0,
        0,
        0,
    ]
    assert updated_owners_df.dtypes[-2:] == [
        ("speeding_violations", "bigint"),
        ("fine", "bigint"),
    ]


def test_fine_overflowing_int32_is_not_truncated(spark, make_data, tmp_path):
    """With a speed limit of 0, 7,000 photos at each of two cameras yield 49 million violations."""
    photos = [(1 + n % 2, "A", "CAR", at(n)) for n in range(14_000)]
    data_dir = make_data(**SCENARIO | {"highways": [(10, 50.0, 0)], "photos": photos})
    result_df = apply_fines_snapshot(spark, data_dir, tmp_path)
    with pytest.raises(Exception, match="fine does not fit 32 bits: 2450000000"):
        result_df.collect()
    loading.create_schema_tables(spark, tmp_path, "fined")
    assert (
        max(row.fine for row in spark.table("fined.owners").collect()) == 2_450_000_000
    )


def test_service_calls_are_processed_in_order_exactly_once_across_runs(spark, tmp_path):
    initial_calls = [
        (1, at(), "open_exits", None, 10),
        (2, at(), "open_exits", None, 10),
        (3, at(), "camera_report", 9),
        (4, at(), "ping", 1, 30, 300),
    ]
    new_calls = [
        (5, at(), "open_exits", None, 10),
        (6, at(), "open_exits", None, 30),
        (7, at(), "assess_fines", None, None, 165),
    ]
    data_dir = write_tables(tmp_path, **SCENARIO, service_calls=initial_calls)
    output_dir = tmp_path / "output"

    def run_calls():
        return [
            row[-1]
            for row in collect_sorted_rows(
                service.run_service_calls(spark, data_dir, output_dir)
            )
        ]

    assert run_calls() == [2, 0, -1, None]
    assert {row[-1] for row in read_stored_fines(spark, output_dir)} == {0}
    write_file(
        tmp_path / "service_calls.parquet/1.parquet",
        "service_calls",
        initial_calls + new_calls,
    )
    assert run_calls() == run_calls() == [2, 0, -1, None, 0, 1, 160]
    assert read_stored_fines(spark, output_dir) == FINES
    assert SnapshotStore(spark, output_dir).version == 2


def test_service_operations_end_to_end_from_sql_dump(spark, scenario, tmp_path):
    exported_rows = collect_sorted_rows(
        loading.export_delimited_tables(spark, scenario)
    )
    with open(tmp_path / "load.sql", "w") as script:
        for name in DATABASE_TABLES:
            lines = [line for table, line in exported_rows if table == name]
            print(f"COPY {name} FROM stdin;", *lines, "\\.", sep="\n", file=script)
    database_dir = tmp_path / "database"
    loading.load_dumps_with_quarantine(spark, tmp_path / "load.sql", database_dir)

    report_df = service.camera_photo_report(spark, database_dir, [1, 4, 9])
    assert collect_sorted_rows(report_df.select("camera_id", "photo_count")) == [
        (1, 5),
        (4, 0),
        (9, None),
    ]
    opened_df = service.open_all_exits(spark, database_dir, [10, 20, 99], database_dir)
    assert collect_sorted_rows(opened_df.drop("message")) == [
        (10, 2),
        (20, 0),
        (99, -1),
    ]
    totals_df = service.assess_speeding_fines(
        spark, database_dir, [165, 300], database_dir
    )
    assert collect_sorted_rows(totals_df.drop("message")) == [(165, 160), (300, 240)]
    assert read_stored_fines(spark, database_dir) == FINES
