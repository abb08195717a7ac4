"""Tests for photo pairing and speeding violation rules, using one plate per rule."""

from collections import Counter
from datetime import datetime
from math import comb

import pytest
from pyspark.sql import functions as F

from milepost.functions.clock import hours_between
from milepost.functions.fines import tiered_fine
from milepost.functions.speed import average_speed
from milepost.operators.speeding import violation_counts, violations_and_speeds
from milepost.plans import enforcement
from milepost.plans.evidence import read_speeding_inputs
from milepost.sources.tables import read_database
from tests.support import at, collect_sorted_rows, write_tables

HIGHWAYS = [(1, 99.0, 60), (2, 99.0, 0), (3, 99.0, None), (4, 99.0, -1)]
CAMERAS = [
    *(
        (10 * highway + n, highway, 10.0 * n, False)
        for highway in range(1, 6)
        for n in range(3)
    ),
    (18, 1, None),
    (19, None, 50.0),
]
SECONDS_PER_YEAR = 365 * 86400

# Maps each plate to its (camera, second) sightings and its expected pair and violation counts.
SPEEDING_CASES = {
    "all pairs count": ([(10, 0), (11, 300), (12, 600)], 3, 3),
    "either direction": ([(12, 0), (10, 600)], 1, 1),
    "only the ends are too fast": ([(10, 0), (18, 100), (11, 200)], 3, 1),
    "there and back": ([(10, 0), (11, 300), (10, 600)], 3, 2),
    "same instant": ([(10, 0), (11, 0)], 0, 0),
    "exactly the limit": ([(10, 0), (12, 1200)], 1, 0),
    "a microsecond faster": ([(10, 0), (12, 1199.999999)], 1, 1),
    "different highways": ([(10, 0), (22, 1)], 0, 0),
    "camera on no highway": ([(10, 0), (19, 1)], 0, 0),
    "limit of zero": ([(20, 0), (20, 1), (21, SECONDS_PER_YEAR)], 3, 2),
    "null limit": ([(30, 0), (31, 1)], 1, 0),
    "negative limit": ([(40, 0), (40, SECONDS_PER_YEAR)], 1, 1),
    "unknown highway": ([(50, 0), (51, 1)], 1, 0),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    photos = [
        (camera, "AA", plate, at(second, hours=case_index))
        for case_index, (plate, (sightings, _, _)) in enumerate(SPEEDING_CASES.items())
        for camera, second in sightings
    ]
    photos += [(10, "AA", "two states", at(-9)), (11, "BB", "two states", at(-8))]
    photos += [(10, None, "no state", at(-7)), (11, None, "no state", at(-6))]
    data_dir = tmp_path_factory.mktemp("rules")
    return write_tables(data_dir, highways=HIGHWAYS, cameras=CAMERAS, photos=photos)


def count_by_plate(df):
    return Counter(row.vehicle_license_plate for row in df.collect())


def test_photo_pairs_are_registered_as_sql_view(spark, data):
    enforcement.distances_and_intervals(spark, data)
    pairs_df = spark.sql("SELECT * FROM distances_and_intervals")
    assert count_by_plate(pairs_df) == Counter(
        {plate: case[1] for plate, case in SPEEDING_CASES.items()}
    )


@pytest.mark.parametrize("tile_rows", [1, 1024])
def test_counts_violations_per_plate(spark, data, tile_rows):
    session = spark.newSession()
    session.conf.set("spark.milepost.tileRows", tile_rows)
    expected = {plate: case[2] for plate, case in SPEEDING_CASES.items() if case[2]}
    assert count_by_plate(enforcement.speeding_violations(session, data)) == expected
    for count_fn in (violation_counts, violations_and_speeds):
        grouped = count_fn(*read_speeding_inputs(session, data)).groupBy(
            "vehicle_license_plate"
        )
        assert dict(collect_sorted_rows(grouped.sum("violations"))) == expected


def make_skewed_plate_tables(spark, data_dir, photo_count, camera_count):
    """Read the tables, replacing photos with one plate cycling through one camera per second."""
    photos_df = spark.range(photo_count).selectExpr(
        f"id % {camera_count} AS camera_id",
        "'AA' AS vehicle_state",
        "'NOPLATE' AS vehicle_license_plate",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + INTERVAL 1 SECOND * id AS photo_timestamp",
    )
    return read_database(spark, data_dir) | {"photos": photos_df}


@pytest.mark.parametrize("cameras", [2, 2000])
def test_counts_skewed_plate_without_materializing_pairs(spark, make_data, cameras):
    """With a speed limit of 0, every pair of photos from different cameras is a violation."""
    data_dir = make_data(
        highways=[(1, 200.0, 0)], cameras=[(n, 1, n / 10) for n in range(cameras)]
    )
    tables = make_skewed_plate_tables(spark, data_dir, 100_000, cameras)
    summary = enforcement.highway_speeding_summary(spark, tables).first()
    assert summary.violations == comb(100_000, 2) - cameras * comb(
        100_000 // cameras, 2
    )
    assert summary.top_mph == pytest.approx((cameras - 1) * 360)


def test_clone_detection_and_audit_sampling_scale_to_thousands_of_cameras(
    spark, make_data
):
    """On a single trip at 360 mph, every pair of photos is a violation."""
    data_dir = make_data(
        highways=[(1, 300.0, 60)], cameras=[(n, 1, n / 10) for n in range(3000)]
    )
    tables = make_skewed_plate_tables(spark, data_dir, 3000, 3000)
    assert collect_sorted_rows(enforcement.cloned_plate_suspects(spark, tables)) == [
        ("AA", "NOPLATE", comb(3000 - 9, 2), 0, 1, datetime(2024, 3, 1))
    ]
    sample = enforcement.violation_audit_sample(spark, tables).collect()
    assert len(set(sample)) == 20
    assert {row.highway_violations for row in sample} == {comb(3000, 2)}
    assert all(row.first_camera_id < row.second_camera_id for row in sample)


def test_fine_tiers(spark):
    fines_df = spark.range(6).select(tiered_fine(F.col("id")))
    assert collect_sorted_rows(fines_df) == [(0,), (10,), (40,), (150,), (200,), (250,)]


def test_hours_between_ignores_dst_transition(spark):
    timestamps = [
        (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30, 0, 360_000))
    ]
    df = spark.createDataFrame(timestamps, "a timestamp_ntz, b timestamp_ntz")
    assert df.select(hours_between("a", "b")).first()[0] == 2.0001


def test_average_speed_is_null_for_zero_duration(spark):
    assert collect_sorted_rows(
        spark.range(2).select(average_speed(F.lit(5), F.col("id")))
    ) == [(None,), (5.0,)]
