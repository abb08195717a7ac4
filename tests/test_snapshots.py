import pytest
from pyspark.sql import functions as F

from milepost.sources import snapshots
from milepost.sources.scratch import stage
from milepost.sources.snapshots import Append, SnapshotStore, Upsert
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, list(values), "key int, value string")


def test_publish_preserves_previous_versions_and_unchanged_tables(
    spark, rows, tmp_path
):
    SnapshotStore(spark, tmp_path).publish(
        {"a": rows((1, "old")), "b": rows((2, None))}
    )
    SnapshotStore(spark, tmp_path).publish({"a": rows((1, ""))}).publish(
        {"b": Append(rows((2, None)))}
    )
    store = SnapshotStore(spark, tmp_path)
    assert collect_sorted_rows(store.read("a")) == [(1, "")]
    assert collect_sorted_rows(store.read("a", version=1)) == [(1, "old")]
    assert collect_sorted_rows(store.read("b")) == [(2, None), (2, None)]


def test_publish_is_atomic_on_write_failure(spark, rows, tmp_path):
    store = SnapshotStore(spark, tmp_path).publish({"a": rows((1, "old"))})
    failing_df = spark.range(1).select(F.raise_error("disk full").cast("string"))
    with pytest.raises(Exception, match="disk full"):
        store.publish({"a": rows((1, "new")), "b": failing_df})
    reopened_store = SnapshotStore(spark, tmp_path)
    assert (reopened_store.version, "b" in reopened_store) == (1, False)
    assert collect_sorted_rows(reopened_store.read("a")) == [(1, "old")]


def test_publish_rejects_stale_concurrent_writer(spark, rows, tmp_path):
    stale_writer = SnapshotStore(spark, tmp_path)
    first_writer = SnapshotStore(spark, tmp_path)
    first_writer.publish({"a": rows((1, "quick"))})
    with pytest.raises(FileExistsError):
        stale_writer.publish({"a": rows((1, "slow"))})
    assert collect_sorted_rows(SnapshotStore(spark, tmp_path).read("a")) == [
        (1, "quick")
    ]


@pytest.mark.parametrize("parts_per_merge", [2, 3, snapshots.PARTS_PER_MERGE])
def test_upsert_keeps_latest_record_per_key(
    spark, rows, tmp_path, monkeypatch, parts_per_merge
):
    monkeypatch.setattr(snapshots, "PARTS_PER_MERGE", parts_per_merge)
    store = SnapshotStore(spark, tmp_path)
    store.publish({"a": Upsert(rows((1, "a"), (2, "b"), (3, "c"), (4, "d")), ["key"])})
    store.publish(
        {"a": Upsert(rows((1, "x"), (5, "e")), ["key"], deleted=rows((2,), (3,)))}
    )
    store.publish(
        {"a": Upsert(rows((1, None), (2, "back")), ["key"], deleted=rows((5,)))}
    )
    store.publish({"a": Upsert(rows((6, "f")), ["key"])})
    assert collect_sorted_rows(store.read("a")) == [
        (1, None),
        (2, "back"),
        (4, "d"),
        (6, "f"),
    ]
    store.publish({"a": Upsert(rows((7, "g")), ["key"], deleted=rows((4,)))})
    store.publish({"a": Upsert(rows((7, "h")), ["key"])})
    assert collect_sorted_rows(store.read("a")) == [
        (1, None),
        (2, "back"),
        (6, "f"),
        (7, "h"),
    ]
    with pytest.raises(ValueError):
        store.publish({"a": Append(rows((1, "again")))})


def test_repeated_appends_are_compacted(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "PARTS_PER_MERGE", 3)
    store = SnapshotStore(spark, tmp_path)
    for key in range(10):
        store.publish({"a": Append(rows((key, "")))})
    assert collect_sorted_rows(store.read("a")) == [(key, "") for key in range(10)]
    assert len({path.rsplit("/", 1)[0] for path in store.read("a").inputFiles()}) == 2


def test_stage_writes_to_shared_checkpoint_dir(spark, rows):
    staged_path = stage(rows((1, "a"))).inputFiles()[0]
    assert spark.sparkContext.getCheckpointDir().removeprefix("file:") in staged_path
