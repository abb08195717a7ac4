"""Test the ML jobs for accuracy on held-out data and for data leakage into training."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from milepost.models import DEFAULT_CUTOFF
from milepost.models.camera_faults import camera_fault_model
from milepost.models.clock_offsets import (
    camera_clock_offsets,
    fines_with_corrected_clocks,
)
from milepost.models.next_camera import next_camera_model
from milepost.models.segments import driver_segments
from milepost.models.speeding_risk import speeding_risk_model
from milepost.models.travel_times import travel_time_model
from milepost.models.volumes import highway_volume_forecast
from milepost.plans.common_sql import LEGS_CTE, VIOLATIONS_CTE, steps
from milepost.schema import OWNER_KEY
from milepost.sources.tables import read_database
from tests import by_hand
from tests.support import assert_same_rows, at, collect_sorted_rows, run_sql

CUTOFF_SQL = f"TIMESTAMP '{DEFAULT_CUTOFF}'"


def area_under_curve(scored_rows):
    """Return the ROC AUC of ``(label, score)`` rows."""
    labels, scores = map(pd.Series, zip(*scored_rows))
    assert scores.between(0, 1).all()
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~labels).sum()
    )


def truncate_photos_after_cutoff(spark, data_dir, days_after_cutoff):
    """Return the tables, keeping only photos taken before the cutoff plus ``days_after_cutoff``."""
    tables = read_database(spark, data_dir)
    end = DEFAULT_CUTOFF + timedelta(days=days_after_cutoff)
    return tables | {
        "photos": tables["photos"].where(f"photo_timestamp < TIMESTAMP_NTZ '{end}'")
    }


def test_travel_times(spark, medium_data):
    rows = collect_sorted_rows(travel_time_model(spark, medium_data))
    query = f"""WITH {LEGS_CTE}
        SELECT from_camera_id, from_timestamp, camera_id, micros / 1e6,
            miles * (
                SELECT sum(micros) / 1e6 / sum(miles) FROM legs WHERE photo_timestamp < {CUTOFF_SQL})
        FROM legs WHERE from_timestamp >= {CUTOFF_SQL}"""
    baseline_rows = run_sql(medium_data, query)[1]
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in baseline_rows])
    model_error, baseline_error = (
        sum(abs(row[4] - row[3]) for row in preds) for preds in (rows, baseline_rows)
    )
    assert model_error < 0.5 * baseline_error

    truncated_rows = collect_sorted_rows(
        travel_time_model(spark, truncate_photos_after_cutoff(spark, medium_data, 2))
    )
    retained_keys = {row[:2] for row in truncated_rows}
    assert_same_rows(truncated_rows, [row for row in rows if row[:2] in retained_keys])


def test_volume_forecast(spark, medium_data):
    rows = collect_sorted_rows(highway_volume_forecast(spark, medium_data))
    query = """SELECT highway_num, date_trunc('hour', photo_timestamp), count(*)
        FROM photos JOIN cameras USING (camera_id) WHERE highway_num IS NOT NULL GROUP BY ALL"""
    counts = {row[:2]: row[2] for row in run_sql(medium_data, query)[1]}
    highways = {highway for highway, hour in counts if hour < DEFAULT_CUTOFF}
    forecast_keys = [
        (h, DEFAULT_CUTOFF + timedelta(hours=n))
        for h in sorted(highways)
        for n in range(168)
    ]
    assert [row[:3] for row in rows] == [
        (*key, counts.get(key, 0)) for key in forecast_keys
    ]
    seasonal_naive_sse = sum(
        (n - counts.get((h, hour - timedelta(7)), 0)) ** 2 for h, hour, n, _ in rows
    )
    assert sum((row[2] - row[3]) ** 2 for row in rows) < 0.75 * seasonal_naive_sse

    no_holdout_df = highway_volume_forecast(
        spark, truncate_photos_after_cutoff(spark, medium_data, 0)
    ).drop("actual_photos")
    assert_same_rows(no_holdout_df, [(*row[:2], row[3]) for row in rows])


def test_forecast_is_robust_to_spikes_and_outlier_timestamps(spark, make_data):
    """The baseline is two photos per hour for three weeks, so the weekly forecast should be 336."""
    timestamps = [
        DEFAULT_CUTOFF - timedelta(minutes=30 * n + 1) for n in range(21 * 48)
    ]
    timestamps += [
        DEFAULT_CUTOFF - timedelta(days=4, seconds=n + 0.5) for n in range(500)
    ]
    timestamps += [DEFAULT_CUTOFF - timedelta(days=100 + n) for n in range(30)]
    data = make_data(
        cameras=[(1, 1)],
        photos=[(1, None, None, timestamp) for timestamp in timestamps],
    )
    weekly_total = (
        highway_volume_forecast(spark, data).agg(F.sum("forecast_photos")).first()[0]
    )
    assert weekly_total == pytest.approx(336, rel=0.05)


def test_speeding_risk(spark, medium_data):
    rows = collect_sorted_rows(speeding_risk_model(spark, medium_data))
    query = f"""WITH {VIOLATIONS_CTE}
        SELECT vehicle_state, vehicle_license_plate,
            count(*) FILTER (first_timestamp >= {CUTOFF_SQL}) > 0
        FROM vehicles LEFT JOIN violations USING (vehicle_state, vehicle_license_plate)
        SEMI JOIN (FROM photos WHERE photo_timestamp < {CUTOFF_SQL})
            USING (vehicle_state, vehicle_license_plate)
        GROUP BY ALL"""
    assert_same_rows([row[:3] for row in rows], run_sql(medium_data, query)[1])
    assert area_under_curve(row[2:] for row in rows) > 0.7

    no_holdout_rows = collect_sorted_rows(
        speeding_risk_model(spark, truncate_photos_after_cutoff(spark, medium_data, 0))
    )
    assert [row[3] for row in no_holdout_rows] == pytest.approx(
        [row[3] for row in rows]
    )


def test_camera_faults(spark, medium_data):
    rows = collect_sorted_rows(camera_fault_model(spark, medium_data))
    assert (
        area_under_curve(
            (not is_working, p) for _, is_working, p in rows if is_working is not None
        )
        > 0.8
    )

    camera, _, probability = next(row for row in rows if row[1])
    tables = read_database(spark, medium_data)
    flipped_label = F.expr(f"is_camera_working AND camera_id != {camera}")
    tables["cameras"] = tables["cameras"].withColumn("is_camera_working", flipped_label)
    rescored = camera_fault_model(spark, tables).where(f"camera_id = {camera}").first()
    assert rescored.fault_probability == pytest.approx(probability)


def test_next_camera(spark, medium_data):
    rows = collect_sorted_rows(next_camera_model(spark, medium_data))
    query = f"""WITH {steps()} SELECT from_camera_id, from_timestamp, camera_id FROM steps
        WHERE micros <= 3600000000 AND from_timestamp >= {CUTOFF_SQL}"""
    assert_same_rows([row[:3] for row in rows], run_sql(medium_data, query)[1])
    assert sum(row[2] == row[3] for row in rows) > 0.8 * len(rows)
    assert set(
        collect_sorted_rows(
            next_camera_model(
                spark, truncate_photos_after_cutoff(spark, medium_data, 2)
            )
        )
    ) < set(rows)


@pytest.mark.parametrize("folder", ["medium_data", "awkward_data"])
def test_driver_segments(spark, request, folder):
    folder = request.getfixturevalue(folder)
    profiles = {}
    for vehicle, photos in sorted(by_hand.photos_by_vehicle(folder).items()):
        time_buckets = [
            timestamp.hour // 6 + 4 * (timestamp.weekday() >= 5)
            for timestamp, _ in photos
        ]
        if len(time_buckets) >= 5:
            profiles[(*vehicle, len(time_buckets))] = np.bincount(
                time_buckets, minlength=8
            ) / len(time_buckets)
    rows = collect_sorted_rows(driver_segments(spark, folder))
    assert [row[:3] for row in rows] == list(profiles)

    features = pd.DataFrame(profiles.values())
    segments = np.array([row[3] for row in rows])
    distances = np.linalg.norm(
        features - features.groupby(segments).transform("mean"), axis=1
    )
    assert set(segments) == {0, 1, 2, 3}
    assert [row[4] for row in rows] == pytest.approx(distances)
    assert (distances**2).sum() < 0.65 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


def test_identical_driving_profiles_form_one_segment(spark, make_data):
    photos = [(camera, "AA", str(camera), at(n)) for camera in (1, 2) for n in range(5)]
    segments_df = driver_segments(spark, make_data(photos=photos))
    assert collect_sorted_rows(segments_df) == [
        ("AA", "1", 5, 0, 0.0),
        ("AA", "2", 5, 0, 0.0),
    ]


def test_detects_clock_offsets_without_flagging_adjacent_cameras(spark, make_data):
    """Traffic is slow and mostly up the highway in the morning, fast and mostly down in the evening."""
    rng = random.Random(0)
    offsets = {2: 45, 3: -30, 7: 80}
    photos = []
    for vehicle_id in range(600):
        is_morning = rng.random() < 0.5
        is_ascending = rng.random() < (0.8 if is_morning else 0.2)
        start = at(
            rng.uniform(0, 600), days=vehicle_id % 5, hours=8 if is_morning else 20
        )
        leg_seconds = (300 if is_morning else 200) * rng.uniform(0.9, 1.1)
        for position, camera in enumerate(sorted(range(8), reverse=not is_ascending)):
            timestamp = start + timedelta(
                seconds=position * leg_seconds + offsets.get(camera, 0)
            )
            photos.append((camera, "AA", str(vehicle_id), timestamp))
    cameras = [(camera, 1, 3.0 * camera) for camera in range(9)]
    data = make_data(highways=[(1, 30.0, 60)], cameras=cameras, photos=photos)

    *active_rows, idle_row = sorted(camera_clock_offsets(spark, data).collect())
    assert {row.camera_id for row in active_rows if row.is_suspect} == set(offsets)
    expected_offsets = [offsets.get(camera, 0) for camera in range(8)]
    assert [row.offset_seconds for row in active_rows] == pytest.approx(
        expected_offsets, abs=6
    )
    assert (idle_row.offset_seconds, idle_row.leg_count, idle_row.is_suspect) == (
        None,
        0,
        False,
    )


def generate_bidirectional_photos(cameras, offsets, num_vehicles=30):
    """Yield photos of vehicles passing all cameras about 200 seconds apart, half in each direction."""
    rng = random.Random(1)
    for vehicle_id in range(num_vehicles):
        elapsed_seconds = vehicle_id * 1000.5
        for camera in sorted(cameras, reverse=vehicle_id % 2):
            elapsed_seconds += rng.uniform(195, 205)
            yield camera, "AA", str(vehicle_id), at(
                elapsed_seconds + offsets.get(camera, 0)
            )


def test_idle_cameras_do_not_affect_clock_offsets(spark, make_data):
    active = [(camera, 1, 100.0 + 3 * camera) for camera in range(8)]
    idle = [(100 + n, 1, n / 10) for n in range(195)]
    photos = list(generate_bidirectional_photos(range(8), {3: 80, 4: 80}))
    without_idle, with_idle = (
        collect_sorted_rows(
            camera_clock_offsets(spark, make_data(cameras=cameras, photos=photos))
        )[:8]
        for cameras in (active, active + idle)
    )
    assert_same_rows(without_idle, with_idle)
    assert [row[0] for row in without_idle if row[-1]] == [3, 4]


def test_detects_clock_offsets_among_500_cameras(spark, make_data):
    """The highway is split after cameras 166 and 333, with offsets on both sides of each boundary."""
    offsets = {0: 60, 90: -45, 166: 80, 167: 80, 333: -70, 335: 50, 499: 90}
    cameras = [(camera, 1, 3.0 * camera - 750) for camera in range(500)]
    data = make_data(
        cameras=cameras, photos=list(generate_bidirectional_photos(range(500), offsets))
    )
    suspect_rows = camera_clock_offsets(spark, data).where("is_suspect").collect()
    assert {row.camera_id: row.offset_seconds for row in suspect_rows} == pytest.approx(
        offsets, abs=3
    )


def test_sparse_legs_are_used_without_flagging_a_stop_as_clock_offset(spark, make_data):
    photos = [
        (1, "AA", "STOP", at()),
        (2, "AA", "STOP", at(3000)),
        (1, "AA", "STOP", at(3200)),
    ]
    cameras = [(camera, 1, 3.0 * camera) for camera in range(1, 6)]
    data = make_data(
        cameras=cameras,
        photos=[*photos, *generate_bidirectional_photos(range(2, 6), {})],
    )
    first_camera = min(camera_clock_offsets(spark, data).collect())
    assert (first_camera.leg_count, first_camera.is_suspect) == (2, False)
    assert abs(first_camera.offset_seconds) < 1


def test_clock_correction_removes_false_violations(spark, make_data):
    """Baseline traffic takes 200 seconds per three miles, but the middle clock is a minute ahead."""
    photos = [
        (
            camera,
            "AA",
            str(vehicle_id),
            at(7 * vehicle_id + 200 * position + 60 * (camera == 1)),
        )
        for vehicle_id in range(200)
        for position, camera in enumerate(sorted(range(3), reverse=vehicle_id % 2))
    ]
    photos += [(0, "AA", "0", at(days=1)), (2, "AA", "0", at(100, days=1))]
    data = make_data(
        highways=[(1, 9.0, 60)],
        cameras=[(camera, 1, 3.0 * camera) for camera in range(3)],
        photos=photos,
        vehicles=[("AA", "0", "AA", "FAST"), ("AA", "1", "AA", "SLOW")],
        owners=[("AA", "FAST"), ("AA", "SLOW")],
    )
    comparison_cols = (
        "recorded_violations recorded_fine corrected_violations corrected_fine"
    )
    changed_df = fines_with_corrected_clocks(spark, data).select(
        *OWNER_KEY, *comparison_cols.split()
    )
    assert collect_sorted_rows(changed_df) == [
        ("AA", "FAST", 2, 40, 1, 10),
        ("AA", "SLOW", 1, 10, 0, 0),
    ]
