"""Tests that each job's saved output is visible to downstream jobs. Totals are hand-calculated.

Cameras 1 to 3 are 10 miles apart with a 60 mph limit, so a segment under 10 minutes is speeding.
"""

import pytest
from pyspark.errors import AnalysisException

from milepost.plans import enforcement, feeds, lookups, service, upkeep
from milepost.sources.files import HadoopFileSystem
from milepost.sources.snapshots import SnapshotStore
from milepost.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    read_rows,
    collect_sorted_rows,
    write_file,
)

# The car is sold to the second owner, and the van is new. The uploads give the car three violations
# and the van one, so the fines become 150 and 10. The first owner's existing fine of 7 is unchanged.
TABLES = {
    "highways": [(10, 50.0, 60)],
    "exits": [(10, 1, None, 1.0, None, None, False)],
    "cameras": [(1, 10, 0.0), (2, 10, 10.0), (3, 10, 20.0)],
    "owners": [
        ("A", license_id, *[None] * 4, 0, fine)
        for license_id, fine in zip("XYZ", (7, 0, None))
    ],
    "vehicles": [("A", "CAR", "A", "X")],
    "photos": [(1, "A", "CAR", at())],
    "vehicle_changes": [
        (1, at(), "upsert", "A", "CAR", "A", "Y"),
        (2, at(), "upsert", "A", "VAN", "A", "Z"),
    ],
    "photo_feed": [
        (1, 2, "A", "CAR ", at(minutes=5), at(hours=1)),
        (2, 3, "A", "CAR", at(minutes=10), at(hours=1)),
        (3, 1, "A", "VAN", at(minutes=20), at(hours=1)),
        (4, 2, "A", "VAN", at(minutes=29), at(hours=1)),
    ],
    "service_calls": [
        (cap, at(), "assess_fines", None, None, cap) for cap in (100, 1000)
    ],
}
EXPECTED_AFTER_CYCLE = [
    ("A", "X", 0, 7, 0),
    ("A", "Y", 3, 150, 3),
    ("A", "Z", 1, 10, 2),
]


@pytest.mark.parametrize("in_place", [False, True])
def test_downstream_jobs_read_upstream_output(spark, make_data, tmp_path, in_place):
    """The uploads are merged before the van is registered, so its photos are rejected."""
    data_dir = make_data(**TABLES)
    output_dir = data_dir if in_place else tmp_path
    feeds.merge_photo_feed(spark, data_dir, output_dir)
    feeds.merge_vehicle_changes(spark, data_dir, output_dir)
    assert (
        service.assess_speeding_fines(spark, data_dir, 1000, output_dir)
        .first()
        .total_fines
        == 157
    )
    totals_df = service.capped_fine_total_sql(spark, output_dir)
    assert collect_sorted_rows(totals_df) == [(100, 100, 7), (1000, 1000, 157)]


def test_chained_outputs_resolve_all_upstream_tables(spark, make_data, tmp_path):
    feeds.merge_vehicle_changes(spark, make_data(**TABLES), tmp_path / "first")
    feeds.merge_photo_feed(spark, tmp_path / "first", tmp_path / "second")
    offenders_df = enforcement.owner_violation_fines(spark, tmp_path / "second")
    assert collect_sorted_rows(offenders_df) == [("A", "Y", 3, 150), ("A", "Z", 1, 10)]


def test_incremental_load_requires_only_feed_table(spark, make_data, tmp_path):
    database_dir = tmp_path / "database"
    feeds.merge_vehicle_changes(spark, make_data(**TABLES), database_dir)
    for day, feed_slice in {"monday": slice(2), "tuesday": slice(2, 4)}.items():
        write_file(
            tmp_path / day / "photo_feed.parquet",
            "photo_feed",
            TABLES["photo_feed"][feed_slice],
        )
        feeds.merge_photo_feed(spark, tmp_path / day, database_dir)
    assert read_table(spark, database_dir, "photos").count() == 5
    assert len(SnapshotStore(spark, database_dir).sources) == 2
    with pytest.raises(AnalysisException):
        feeds.merge_vehicle_changes(spark, tmp_path / "tuesday", database_dir)
    with pytest.raises(AnalysisException):
        enforcement.apply_fines_snapshot(spark, tmp_path / "misspelt", database_dir)


def test_lookups_accept_single_key_and_read_saved_tables(spark, make_data, tmp_path):
    data_dir = make_data(**TABLES)
    assert (
        collect_sorted_rows(upkeep.run_enforcement_cycle(spark, data_dir, tmp_path))
        == EXPECTED_AFTER_CYCLE
    )
    assert collect_sorted_rows(lookups.photos_by_camera(spark, tmp_path, 3)) == [
        (3, "A", "CAR", at(600))
    ]
    assert lookups.photos_by_camera(spark, data_dir, 3).isEmpty()
    assert collect_sorted_rows(
        lookups.capped_fine_total(spark, tmp_path, [17, 159])
    ) == [(17, 17), (159, 157)]
    assert lookups.closed_exits(spark, tmp_path, 10).count() == 1
    service.open_all_exits(spark, tmp_path, 10, tmp_path)
    assert lookups.closed_exits(spark, tmp_path, 10).isEmpty()


def test_failed_enforcement_cycle_recovers_on_rerun(
    spark, make_data, tmp_path, monkeypatch
):
    data_dir = make_data(**TABLES)
    original_create_text = HadoopFileSystem.create_text

    def fail_on_owners_commit(fs, path, text):
        if '"owners"' in text:
            raise OSError("power cut")
        original_create_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "create_text", fail_on_owners_commit)
        upkeep.run_enforcement_cycle(spark, data_dir, tmp_path)
    assert "owners" not in SnapshotStore(spark, tmp_path)
    assert (
        collect_sorted_rows(upkeep.run_enforcement_cycle(spark, data_dir, tmp_path))
        == EXPECTED_AFTER_CYCLE
    )


def test_purge_retains_recent_photos_and_violation_pairs(spark, make_data):
    photos = [
        (1, "A", "LAWFUL", at(-9000)),
        (2, "A", "LAWFUL", at(-8400)),
        (9, None, None, at(-0.000001)),
        (1, "A", "FAST", at(-60)),
        (2, "A", "FAST", at(60)),
        (9, None, None, at()),
    ]
    retained_df = upkeep.purge_expired_photos(
        spark, make_data(**TABLES | {"photos": photos}), at()
    )
    assert collect_sorted_rows(retained_df) == [
        (*photos[3], "evidence"),
        (*photos[4], "recent"),
        (*photos[5], "recent"),
    ]


def test_purge_preserves_violations_and_input_data(spark, awkward_data, tmp_path):
    input_rows = read_rows(awkward_data, "photos")
    retained_rows = collect_sorted_rows(
        upkeep.purge_expired_photos(spark, awkward_data, output=tmp_path)
    )
    assert (
        len(retained_rows)
        == read_table(spark, tmp_path, "photos").count()
        < len(input_rows)
    )
    assert read_rows(awkward_data, "photos") == input_rows
    assert_same_rows(
        *(
            enforcement.speeding_violations(spark, path)
            for path in (tmp_path, awkward_data)
        )
    )
    assert (
        collect_sorted_rows(
            upkeep.purge_expired_photos(spark, tmp_path, output=tmp_path)
        )
        == retained_rows
    )
