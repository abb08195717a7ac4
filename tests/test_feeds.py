"""Test the stored output and idempotency of the feed jobs."""

import re
from collections import Counter

from milepost.operators.history import build_date_filter
from milepost.operators.increments import prune_photo_history
from milepost.plans import enforcement_sql, feeds, feeds_sql
from milepost.plans.evidence import read_speeding_inputs
from milepost.sources.snapshots import SnapshotStore
from milepost.sources.tables import read_dated_photos, read_table, read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    read_rows,
    collect_sorted_rows,
    run_sql,
)


def test_photo_feed_merge_is_idempotent(spark, awkward_data, tmp_path):
    def merge_and_count_verdicts():
        verdicts_df = feeds.merge_photo_feed(spark, awkward_data, tmp_path)
        return Counter(row.verdict for row in verdicts_df.collect())

    first_run = merge_and_count_verdicts()
    second_run = merge_and_count_verdicts()
    assert first_run["inserted"] > 0 == second_run["inserted"]

    store = SnapshotStore(spark, tmp_path)
    initial_photos = read_rows(awkward_data, "photos")
    photos = collect_sorted_rows(read_table(spark, tmp_path, "photos"))
    assert set(initial_photos) < set(photos)
    assert len({(row[0], row[3]) for row in photos}) == len(photos)
    assert len(photos) == len(initial_photos) + first_run["inserted"]
    rejection_reasons = ["null_key", "too_long", "unknown_camera", "unknown_vehicle"]
    rejected_counts = Counter(
        row.verdict for row in store.read("rejected_uploads").collect()
    )
    assert rejected_counts == {
        verdict: first_run[verdict] for verdict in rejection_reasons
    }


def test_reassessment_upserts_changed_owners_idempotently(
    spark, awkward_data, tmp_path
):
    changed = collect_sorted_rows(
        feeds.reassess_fines_after_feed(spark, awkward_data, tmp_path)
    )
    assert feeds.reassess_fines_after_feed(spark, awkward_data, tmp_path).isEmpty()

    store = SnapshotStore(spark, tmp_path)
    _, initial_fines = run_sql(awkward_data, enforcement_sql.OWNER_VIOLATION_FINES)
    assert_same_rows(store.read("assessment", version=1), initial_fines)
    updated_fines = {row[:2]: row for row in initial_fines} | {
        r[:2]: (*r[:2], r[3], r[5]) for r in changed
    }
    assert_same_rows(store.read("assessment"), list(updated_fines.values()))


def test_vehicle_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_data, tmp_path
):
    vehicles_df, changes_df = read_tables(
        spark, awkward_data, "vehicles", "vehicle_changes"
    )
    for batch_filter in ("change_id >= 80", "change_id < 80", "change_id < 80"):
        tables = {
            "vehicles": vehicles_df,
            "vehicle_changes": changes_df.filter(batch_filter),
        }
        registry_df = feeds.merge_vehicle_changes(spark, tables, tmp_path)
    assert_matches_sql(registry_df, awkward_data, feeds_sql.MERGE_VEHICLE_CHANGES)

    invalid_rows = {
        row
        for row in read_rows(awkward_data, "vehicle_changes")
        if None in row[:5] or row[2] not in ("upsert", "delete")
    }
    rejected_df = SnapshotStore(spark, tmp_path).read("rejected_changes")
    assert_same_rows(rejected_df.drop("problem"), list(invalid_rows))


ROAD_TABLES = {
    "highways": [(1, 9.0, 60), (2, 9.0, 0)],
    "cameras": [(10, 1, 0.0), (11, 1, 9.0), (20, 2, 0.0), (21, 2, 9.0)],
    "owners": [("A", "X")],
    "vehicles": [("A", "CAR", "A", "X")],
    "photos": [
        (10, "A", "CAR", at(-60, days=-365)),
        (20, "A", "CAR", at(days=-200)),
        *((10, "A", "CAR", at(days=day)) for day in range(30)),
    ],
}


def test_late_arriving_upload_is_matched_by_event_time(spark, make_data, tmp_path):
    """New photos pair with stored ones: one across midnight, one months later at speed limit 0."""
    events = [(10, at(-60, days=-365)), (11, at(60, days=-365)), (21, at(days=40))]
    feed = [
        (n, camera, "A", "CAR", timestamp, at())
        for n, (camera, timestamp) in enumerate(events)
    ]
    for data in (make_data(**ROAD_TABLES), make_data(**ROAD_TABLES, photo_feed=feed)):
        verdicts_df = feeds.merge_photo_feed(spark, data, tmp_path)
        changed_df = feeds.reassess_fines_after_feed(spark, data, tmp_path)
    assert collect_sorted_rows(verdicts_df) == [
        (0, "already_stored"),
        (1, "inserted"),
        (2, "inserted"),
    ]
    assert collect_sorted_rows(changed_df) == [("A", "X", 0, 2, 0, 40)]


def test_batch_date_filter_is_pushed_down_to_history_scan(
    spark, make_data, tmp_path, capsys
):
    data = make_data(**ROAD_TABLES)
    feeds.merge_photo_feed(spark, data, tmp_path)
    photos_df, speed_traps = read_speeding_inputs(spark, data)
    batch_df = photos_df.filter("date(photo_timestamp) = DATE '2024-03-10'")
    history_df = prune_photo_history(
        batch_df, read_dated_photos(spark, tmp_path), speed_traps
    )
    history_df.explain("formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert "GreaterThanOrEqual(photo_date,2024-03-09)" in pushed_filters
    assert "LessThanOrEqual(photo_date,2024-03-11)" in pushed_filters
    assert history_df.count() == 3


def test_date_filter_covers_batch_with_many_distinct_dates(spark):
    dates_df = spark.range(3000).selectExpr("id", "date_from_unix_date(int(id)) AS day")
    batch_df = dates_df.filter("id % 7 = 0 AND id < 1000")
    matched_ids = {
        row.id
        for row in dates_df.filter(
            build_date_filter(batch_df, "day", margin=1)
        ).collect()
    }
    assert (
        {n for n in range(996) if n % 7 in (6, 0, 1)} <= matched_ids < set(range(996))
    )
