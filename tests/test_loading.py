"""Test the stored output of the loading jobs. The malformed lines are synthetic test data."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import count

import pytest
from pyspark.sql import functions as F

from milepost.operators import admission
from milepost.operators.validation import check_foreign_keys, check_primary_keys
from milepost.plans import loading
from milepost.plans.enforcement_sql import DISTANCES_AND_INTERVALS
from milepost.schema import DATABASE_TABLES
from milepost.settings import TILE_ROWS
from milepost.sources.delimited import MalformedLineError, load_delimited
from milepost.sources.dumps import load_copy_dump, read_dump_files
from milepost.sources.files import HadoopFileSystem
from milepost.sources.snapshots import SnapshotStore
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    read_rows,
    collect_sorted_rows,
)


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    files = [[f"{size} é {n}" * (n % 3) for n in range(size)] for size in (900, 3, 40)]
    for name, lines in zip("abc", files):
        (tmp_path / f"{name}.sql").write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    assert collect_sorted_rows(
        read_dump_files(session, str(tmp_path)).drop("file")
    ) == [
        (dump_id, line_no, line)
        for dump_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]


SAMPLE_SQL_SCRIPT = """-- roads first
COPY Highways FROM stdin USING DELIMITERS '|';
007|12.25|\\N
\\.
COPY Cameras FROM stdin USING DELIMITERS '|';
1|7|0|TRUE
2|8|0|TRUE
\\.
"""


def test_jobs_accept_directory_of_sql_scripts(spark, tmp_path):
    (tmp_path / "district.sql").write_text(SAMPLE_SQL_SCRIPT)
    strict_df = loading.load_dumps_strict(spark, tmp_path)
    assert collect_sorted_rows(strict_df.select("start_line", "status")) == [
        (2, "loaded"),
        (5, "orphan"),
    ]
    lenient_df = loading.load_dumps_with_quarantine(spark, tmp_path).select(
        "line_no", "verdict"
    )
    assert collect_sorted_rows(lenient_df) == [
        (3, "loaded"),
        (6, "loaded"),
        (7, "orphan"),
    ]


def test_load_copy_dump_returns_typed_tables(spark, tmp_path):
    (tmp_path / "district.sql").write_text(SAMPLE_SQL_SCRIPT)
    tables = load_copy_dump(spark, tmp_path / "district.sql")
    assert collect_sorted_rows(tables["highways"]) == [(7, Decimal("12.3"), None)]
    assert tables["photos"].isEmpty()


def test_strict_load_stores_exactly_the_loaded_blocks(spark, awkward_data, tmp_path):
    report_df = loading.load_dumps_strict(spark, awkward_data, tmp_path)
    loaded_blocks = set(
        collect_sorted_rows(
            report_df.filter("status = 'loaded'").select("dump_id", "start_line")
        )
    )
    expected = defaultdict(list)
    for block in by_hand.blocks(awkward_data):
        if (block.dump_id, block.start_line) in loaded_blocks:
            rows = [
                by_hand.parse_line(block.table_name, text) for _, text in block.lines
            ]
            expected[block.table_name] += [
                (block.dump_id, *row.values()) for row in rows
            ]
    for name in DATABASE_TABLES:
        assert_same_rows(SnapshotStore(spark, tmp_path).read(name), expected[name])


def test_each_line_is_loaded_or_quarantined_exactly_once(spark, small_data, tmp_path):
    loading.load_dumps_with_quarantine(spark, small_data, tmp_path)
    verdicts = loading.load_dumps_with_quarantine(spark, small_data, tmp_path).collect()
    store = SnapshotStore(spark, tmp_path)
    counts_by_table = Counter(
        row.table_name if row.verdict == "loaded" else "quarantine" for row in verdicts
    )
    assert counts_by_table == {
        name: store.read(name).count() for name in [*DATABASE_TABLES, "quarantine"]
    }

    tables = {name: store.read(name) for name in DATABASE_TABLES}
    assert check_primary_keys(tables).isEmpty() and check_foreign_keys(tables).isEmpty()
    quarantined_rows = collect_sorted_rows(
        store.read("quarantine").select("dump_id", "line_no", "line_text")
    )
    assert set(quarantined_rows) <= set(read_rows(small_data, "dump_lines"))


def test_split_lines_are_written_unchanged(spark, awkward_data, tmp_path):
    loading.split_dump_blocks(spark, awkward_data, tmp_path)
    written_lines = Counter(
        (file.parent.name, line)
        for file in tmp_path.glob("*/part-*")
        for line in file.read_bytes().decode().split("\n")[:-1]
    )
    lines = by_hand.iter_data_lines(awkward_data)
    assert written_lines == Counter(
        (name, text) for _, _, name, text in lines if name in DATABASE_TABLES
    )


def test_delimited_export_round_trips(spark, small_data, tmp_path):
    loading.export_delimited_tables(spark, small_data, tmp_path)
    for name in DATABASE_TABLES:
        loaded_df = load_delimited(spark, f"{tmp_path}/{name}", name, strict=True)
        assert_same_rows(loaded_df, read_rows(small_data, name))


def test_strict_mode_fails_on_malformed_line(spark, awkward_data):
    with pytest.raises(MalformedLineError):
        loading.load_delimited_tables(spark, awkward_data, strict=True)


def test_create_schema_tables_resets_namespace_and_creates_pair_view(
    spark, small_data, awkward_data, tmp_path
):
    loading.create_schema_tables(spark, small_data, "roads", tmp_path)
    initial_files = set(tmp_path.rglob("*.parquet"))
    spark.sql("CREATE VIEW roads.leftover AS SELECT 1 AS one")
    loading.create_schema_tables(spark, awkward_data, "roads", tmp_path)

    table_names = {
        row.tableName
        for row in spark.sql("SHOW TABLES IN roads").collect()
        if row.namespace
    }
    assert table_names == {*DATABASE_TABLES, "distances_and_intervals"}
    assert initial_files < set(tmp_path.rglob("*.parquet"))
    view_df = spark.newSession().table("roads.distances_and_intervals")
    assert_matches_sql(view_df, awkward_data, DISTANCES_AND_INTERVALS)


def test_namespace_with_managed_tables_is_not_dropped(spark, empty_data, tmp_path):
    spark.sql(f"CREATE NAMESPACE payroll LOCATION '{tmp_path}/pay roll'")
    spark.range(1).write.saveAsTable("payroll.staff")
    with pytest.raises(FileExistsError):
        loading.create_schema_tables(spark, empty_data, "payroll")
    assert spark.table("payroll.staff").count() == 1


@pytest.mark.parametrize(
    ("namespace", "reset"), [(loading.OWN_NAMESPACE, False), ("depot", True)]
)
def test_reset_drops_managed_tables_and_keeps_their_files(
    spark, empty_data, tmp_path, namespace, reset
):
    loading.create_schema_tables(spark, empty_data, namespace, tmp_path)
    notes_df = spark.range(2).selectExpr("id", "'a/b' AS kind")
    notes_df.write.saveAsTable(f"{namespace}.notes", partitionBy="kind")
    files = set(tmp_path.rglob("notes/*/*.parquet"))
    loading.create_schema_tables(spark, empty_data, namespace, tmp_path, reset)
    assert not spark.catalog.tableExists(f"{namespace}.notes")
    assert files and all(file.exists() for file in files)


def test_stored_view_distributes_skewed_plate_across_partitions(spark, make_data):
    session = spark.newSession()
    session.conf.set(TILE_ROWS.key, 50)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    photos = [(n % 2, "AA", "NOPLATE", at(n)) for n in range(600)]
    data = make_data(cameras=[(0, 1, 0.0), (1, 1, 5.0)], photos=photos)
    loading.create_schema_tables(session, data, "crowded")
    by_partition = session.table("crowded.distances_and_intervals").groupBy(
        F.spark_partition_id()
    )
    pair_counts = [row["count"] for row in by_partition.count().collect()]
    assert sum(pair_counts) == 600 * 599 // 2
    assert max(pair_counts) < sum(pair_counts) / 3


def test_long_chain_of_key_conflicts_resolves_in_few_passes(
    spark, make_data, monkeypatch
):
    """Each block duplicates a key from the previous block, so only every other block loads."""
    script = [
        line
        for n in range(1000)
        for line in ("COPY highways", f"{n}|1|1", f"{n + 1}|1|1", "\\.")
    ]
    lines = [(1, *line) for line in enumerate(script)]
    lines += [(2, *line) for line in enumerate(script[:8])]
    original_func, calls = admission._faults_given, []
    monkeypatch.setattr(
        admission,
        "_faults_given",
        lambda *tables: calls.append(1) or original_func(*tables),
    )
    report_df = loading.load_dumps_strict(spark, make_data(dump_lines=lines))
    assert [row[4] for row in collect_sorted_rows(report_df)] == [
        "loaded",
        "bad_key",
    ] * 501
    assert len(calls) <= 4


@pytest.mark.parametrize("renames_before_stop", [0, 3])
def test_interrupted_export_can_be_retried(
    spark, small_data, tmp_path, monkeypatch, renames_before_stop
):
    original_rename = HadoopFileSystem.rename
    rename_counter = count()

    def rename_or_fail(*args):
        if next(rename_counter) == renames_before_stop:
            raise OSError("power cut")
        original_rename(*args)

    monkeypatch.setattr(HadoopFileSystem, "rename", rename_or_fail)
    with pytest.raises(OSError, match="power cut"):
        loading.export_delimited_tables(spark, small_data, tmp_path)
    lines_df = loading.export_delimited_tables(spark, small_data, tmp_path)
    assert lines_df.count() == sum(
        len(read_rows(small_data, name)) for name in DATABASE_TABLES
    )
    with pytest.raises(FileExistsError):
        loading.export_delimited_tables(spark, small_data, tmp_path)
