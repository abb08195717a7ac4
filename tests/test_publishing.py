"""Test the tables that jobs publish for downstream consumers."""

import pyarrow.parquet as pq

from milepost.plans.enforcement import locate_photos
from milepost.plans.enforcement_sql import LOCATE_PHOTOS
from milepost.plans.revenue import owner_fine_statements
from milepost.sources.snapshots import SnapshotStore
from tests.support import assert_matches_sql


def test_locate_photos_is_idempotent(spark, small_data, tmp_path):
    locate_photos(spark, small_data, tmp_path)
    locate_photos(spark, small_data, tmp_path)
    assert_matches_sql(
        SnapshotStore(spark, tmp_path).read("sightings"), small_data, LOCATE_PHOTOS
    )


def test_statements_are_partitioned_by_owner_state(spark, small_data, tmp_path):
    statements_df = owner_fine_statements(spark, small_data, tmp_path)
    written_rows = [
        (file.parent.name, state)
        for file in tmp_path.glob("statements/*/*.parquet")
        for state in pq.ParquetFile(file).read()["owner_state"].to_pylist()
    ]
    assert len(written_rows) == statements_df.count() > 0
    assert all(
        partition_dir == f"state={state}" for partition_dir, state in written_rows
    )
