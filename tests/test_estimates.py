"""Test sketch-based estimates and sampling against exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from milepost.operators.membership import build_bloom_filter, filter_not_in_bloom
from milepost.plans import enforcement, estimates
from milepost.plans.common_sql import LEGS_CTE, UPLOADS_CTE
from milepost.plans.enforcement_sql import SPEEDING_VIOLATIONS
from milepost.sources.snapshots import SnapshotStore
from milepost.sources.tables import read_database
from tests.support import at, read_rows, collect_sorted_rows, run_sql

SIGHTINGS_SQL = """
SELECT highway_num, photo_timestamp::DATE, vehicle_state, vehicle_license_plate
FROM photos JOIN cameras USING (camera_id)
WHERE highway_num IS NOT NULL AND vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL
"""


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_vehicles(spark, data, tmp_path):
    sightings = defaultdict(list)
    for highway, day, *vehicle in run_sql(data, SIGHTINGS_SQL)[1]:
        sightings[highway, day.toordinal()].append(tuple(vehicle))

    def expected_distinct_count(highway, day, window_days):
        end_day = day.toordinal()
        count = len(
            {
                v
                for offset in range(window_days)
                for v in sightings.get((highway, end_day - offset), [])
            }
        )
        return pytest.approx(count, rel=0.05, abs=2)

    rows = collect_sorted_rows(
        estimates.approx_distinct_vehicles(spark, data, tmp_path)
    )
    assert len(rows) == len(sightings)
    for highway, day, photo_count, daily, weekly in rows:
        assert photo_count == len(sightings[highway, day.toordinal()])
        assert (daily, weekly) == (
            expected_distinct_count(highway, day, 1),
            expected_distinct_count(highway, day, 7),
        )
    rolling_df = estimates.estimate_rolling_vehicle_counts(
        SnapshotStore(spark, tmp_path).read("daily_vehicles"), 30
    )
    assert all(
        row[-1] == expected_distinct_count(*row[:2], 30)
        for row in collect_sorted_rows(rolling_df)
    )


def test_speed_quantiles(spark, data):
    query = f"""WITH {LEGS_CTE}
        SELECT highway_num, hour(photo_timestamp), list(mph ORDER BY mph) FROM legs GROUP BY ALL"""
    exact_speeds = {row[:2]: row[2] for row in run_sql(data, query)[1]}
    rows = collect_sorted_rows(estimates.approx_speed_quantiles(spark, data))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(speeds) for key, speeds in exact_speeds.items()
    }
    for highway, hour, count, *estimated_speeds in rows:
        speeds = exact_speeds[highway, hour]
        for quantile, speed in zip([0.5, 0.85, 0.95], estimated_speeds):
            lower_bound = speeds[max(math.floor((quantile - 0.01) * count), 1) - 1]
            upper_bound = speeds[
                min(math.ceil((quantile + 0.01) * count) + 1, count) - 1
            ]
            assert lower_bound * (1 - 1e-9) <= speed <= upper_bound * (1 + 1e-9)


def test_frequent_vehicles(spark, data):
    counts = Counter((row[0], *row[2:]) for row in run_sql(data, SIGHTINGS_SQL)[1])
    totals = Counter(key[0] for key in counts.elements())
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(estimates.approx_frequent_vehicles(spark, data))
    }
    heavy_hitters = {
        k for k, n in counts.items() if totals[k[0]] >= 200 and n >= 0.02 * totals[k[0]]
    }
    assert heavy_hitters and heavy_hitters <= set(actual)
    for key, (total, estimate) in actual.items():
        assert total == totals[key[0]] >= 200
        assert counts[key] >= 0.01 * total >= abs(estimate - counts[key])


def test_highway_overlap(spark, data):
    vehicles = defaultdict(set)
    for highway, _, *vehicle in run_sql(data, SIGHTINGS_SQL)[1]:
        vehicles[highway].add(tuple(vehicle))
    highway_pairs = {
        (min(a, b), max(a, b))
        for a, _, b, _ in read_rows(data, "interchanges")
        if a != b
    }
    rows = collect_sorted_rows(estimates.approx_highway_overlap(spark, data))
    assert [row[:2] for row in rows] == sorted(
        pair for pair in highway_pairs if set(pair) <= set(vehicles)
    )
    for a, b, union_estimate, intersection_estimate in rows:
        union_size = len(vehicles[a] | vehicles[b])
        errors = union_estimate - union_size, intersection_estimate - len(
            vehicles[a] & vehicles[b]
        )
        assert max(map(abs, errors)) <= max(0.05 * union_size, 3)


def test_sketches_stay_accurate_at_high_cardinality(spark, make_data):
    """Two highways have 196,001 vehicles each, 98,001 in common. One vehicle has 2% of the photos."""
    tables = read_database(
        spark, make_data(cameras=[(0, 0), (1, 1)], interchanges=[(0, 1, 1, 1)])
    )
    tables["photos"] = spark.range(400_000).selectExpr(
        "id div 200000 AS camera_id",
        "'AA' AS vehicle_state",
        "if(id % 50 = 0, 'SHUTTLE', string(id % 300000)) AS vehicle_license_plate",
        "TIMESTAMP_NTZ '2024-03-01 00:00:00' + INTERVAL '0.1' SECOND * id AS photo_timestamp",
    )
    daily = estimates.approx_distinct_vehicles(spark, tables).collect()
    assert [row.day_vehicles for row in daily] == pytest.approx([196_001] * 2, rel=0.04)
    overlap = estimates.approx_highway_overlap(spark, tables).first()
    assert overlap[2:] == pytest.approx((294_001, 98_001), abs=0.04 * 294_001)
    frequent = estimates.approx_frequent_vehicles(spark, tables).collect()
    assert [row.estimated_photos for row in frequent] == pytest.approx(
        [4000] * 2, abs=1000
    )


def test_registry_screen(spark, data):
    query = f"""WITH {UPLOADS_CTE}
        SELECT vehicle_state, vehicle_license_plate, count(*) FROM uploads
        ANTI JOIN vehicles USING (vehicle_state, vehicle_license_plate)
        WHERE vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL GROUP BY ALL"""
    unregistered = set(run_sql(data, query)[1])
    flagged = set(collect_sorted_rows(estimates.approx_registry_screen(spark, data)))
    assert flagged and flagged <= unregistered
    assert len(unregistered - flagged) <= max(0.02 * len(unregistered), 3)


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    bloom = build_bloom_filter(spark.range(100_000), ["id"])
    unmatched_df = filter_not_in_bloom(spark.range(200_000), bloom, ["id"])
    min_id, unmatched_count = unmatched_df.agg(F.min("id"), F.count("*")).first()
    assert min_id >= 100_000 and unmatched_count > 99_600
    assert bloom.count() * len(bloom.columns) * 8 < 3 * 100_000


def test_audit_sample(spark, data):
    violations = defaultdict(list)
    for row in sorted(run_sql(data, SPEEDING_VIOLATIONS)[1], key=lambda row: row[3]):
        violations[row[4]].append(row[:4])
    sample = collect_sorted_rows(enforcement.violation_audit_sample(spark, data))
    sample_sizes = Counter(row[4] for row in set(sample))
    assert sample_sizes == {
        highway: min(len(pairs), 20) for highway, pairs in violations.items()
    }
    assert all(
        row[5:] == (len(violations[row[4]]), row[5] / sample_sizes[row[4]])
        for row in sample
    )
    in_first_half = [violations[row[4]].index(row[:4]) < row[5] / 2 for row in sample]
    assert 0.35 < sum(in_first_half) / len(in_first_half) < 0.65

    repartitioned = {
        name: df.repartition(5) for name, df in read_database(spark, data).items()
    }
    assert (
        collect_sorted_rows(enforcement.violation_audit_sample(spark, repartitioned))
        == sample
    )


def test_skewed_plate_is_sampled_uniformly(splitting_spark, make_data):
    """Each of 40 highways has 100 violations from one skewed plate and 100 from distinct plates."""
    photos = []
    for highway in range(40):
        for position in (0, 1):
            camera_id = 2 * highway + position
            photos += [
                (camera_id, "AA", "ALL", at(100 * position + n))
                for n in range(50 - 48 * position)
            ]
            photos += [
                (camera_id, "AA", str(n), at(1000 + n + position)) for n in range(100)
            ]
    data = make_data(
        highways=[(highway, 20.0, 60) for highway in range(40)],
        cameras=[
            (camera_id, camera_id // 2, 10.0 * (camera_id % 2))
            for camera_id in range(80)
        ],
        photos=photos,
    )
    sample = collect_sorted_rows(
        enforcement.violation_audit_sample(splitting_spark, data)
    )
    violations = {row[:4] for row in run_sql(data, SPEEDING_VIOLATIONS)[1]}
    assert len({row[:4] for row in sample} & violations) == len(sample) == 800
    skewed_plate_seconds = [row[1].second for row in sample if row[1] < at(1000)]
    assert len(skewed_plate_seconds) == pytest.approx(400, abs=45)
    assert sum(skewed_plate_seconds) / len(skewed_plate_seconds) == pytest.approx(
        24.5, abs=2.5
    )
