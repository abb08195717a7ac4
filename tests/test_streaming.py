"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from milepost.jobs import JOBS
from milepost.plans.service_sql import OPEN_EXITS_SNAPSHOT
from milepost.sources.files import HadoopFileSystem
from milepost.sources.scratch import new_scratch_folder
from milepost.sources.snapshots import SnapshotStore
from milepost.streaming import ingest, monitoring
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    read_rows,
    collect_sorted_rows,
    get_reference_sql,
    write_file,
    write_tables,
)

STREAM_SOURCES = {
    "stream_photo_ingest": "photo_feed",
    "stream_exit_reopenings": "service_calls",
    "stream_camera_photo_counts": "photos",
    "stream_highway_volume": "photo_feed",
    "stream_vehicle_sessions": "photos",
    "stream_fined_vehicle_watch": "photo_feed",
    "stream_speeding_alerts": "photo_feed",
    "stream_owner_fines": "photos",
}


def write_source_batch(data_dir, source, number, rows):
    path = Path(data_dir, f"{source}.parquet", f"{number}.parquet")
    write_file(path, source, rows)
    os.utime(path, (1000 + number, 1000 + number))


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_output_is_independent_of_batching_and_restarts(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    source = STREAM_SOURCES[name]
    rows = tables.pop(source)
    random.Random(0).shuffle(rows)
    batch_size = len(rows) // 3
    data_dir = write_tables(tmp_path, **tables)
    output_dir = tmp_path / "output"
    original_create_text = HadoopFileSystem.create_text

    def fail_at_batch(number, after_publishing):
        def failing_create_text(fs, path, text):
            is_target_batch = f'"batch": {number}' in text
            if after_publishing or not is_target_batch:
                original_create_text(fs, path, text)
            if is_target_batch:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(HadoopFileSystem, "create_text", failing_create_text)
            JOBS[name](spark, data_dir, output_dir, files_per_batch=1)

    write_source_batch(data_dir, source, 0, rows[:batch_size])
    write_source_batch(data_dir, source, 1, rows[batch_size:-batch_size])
    fail_at_batch(1, after_publishing=True)
    write_source_batch(data_dir, source, 2, rows[-batch_size:])
    fail_at_batch(2, after_publishing=False)
    assert_matches_sql(
        JOBS[name](spark, data_dir, output_dir), data_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", ["stream_photo_ingest", "stream_speeding_alerts"])
def test_empty_source_creates_empty_output_table(spark, tmp_path, name):
    write_file(tmp_path / "cameras.parquet", "cameras", [])
    write_file(tmp_path / "highways.parquet", "highways", [])
    (tmp_path / "photo_feed.parquet").mkdir()
    assert JOBS[name](spark, tmp_path).isEmpty()


def test_quarantines_invalid_uploads_with_reason(spark, make_data, tmp_path):
    feed = [
        (1, 1, "AA ", "1234567  ", at(), at()),
        (2, 1, "AA", "12345678", at(1), at()),
        (3, 2, "AA", "1", at(), at()),
        *[(4, 1, "AA", "1", None, at())] * 2,
    ]
    ingest.stream_photo_ingest(
        spark, make_data(cameras=[(1,)], photo_feed=feed), tmp_path
    )
    rejected_df = (
        SnapshotStore(spark, tmp_path)
        .read("rejected_uploads")
        .select("upload_id", "problem")
    )
    assert collect_sorted_rows(rejected_df) == [
        (2, "too_long"),
        (3, "unknown_camera"),
        (4, "null_key"),
    ]


def test_reopening_requests_update_exits_snapshot(spark, awkward_data, tmp_path):
    ingest.stream_exit_reopenings(spark, awkward_data, tmp_path)
    assert_matches_sql(
        SnapshotStore(spark, tmp_path).read("exits"), awkward_data, OPEN_EXITS_SNAPSHOT
    )


def test_quarantines_late_and_future_dated_uploads(spark, awkward_data, tmp_path):
    monitoring.stream_highway_volume(spark, awkward_data, tmp_path)
    feed = read_rows(awkward_data, "photo_feed")
    delays = {row[0]: (row[5] - row[4]).total_seconds() for row in feed if row[4]}
    quarantined_df = SnapshotStore(spark, tmp_path).read("set_aside")
    assert collect_sorted_rows(quarantined_df.select("upload_id", "problem")) == sorted(
        (upload_id, "future" if delay < 0 else "late")
        for upload_id, delay in delays.items()
        if not 0 <= delay <= 3600
    )


def test_highway_volume_counts_out_of_order_files(spark, make_data, tmp_path):
    data_dir = make_data(cameras=[(1, 1)])

    def ingest_and_get_counts(*days_by_file):
        for number, day in days_by_file:
            upload = number, 1, None, None, at(days=day), at(days=day)
            write_source_batch(data_dir, "photo_feed", number, [upload])
        volumes_df = monitoring.stream_highway_volume(
            spark, data_dir, tmp_path, files_per_batch=1
        )
        return [row.photo_count for row in volumes_df.collect()]

    assert ingest_and_get_counts((0, 5), (1, 6), (2, 1)) == [1] * 12
    assert ingest_and_get_counts() == [1] * 12
    assert ingest_and_get_counts((3, 1), (4, -20_000)) == [1] * 16


def test_micro_batches_clean_up_staged_tables(spark, awkward_data, tmp_path):
    scratch_dir = Path(new_scratch_folder(spark).removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    JOBS["stream_speeding_alerts"](spark, awkward_data, tmp_path)
    assert set(scratch_dir.iterdir()) == paths_before
