"""Test physical plan properties that matter on large tables."""

import re

import pytest

from milepost.jobs import JOBS
from milepost.operators.joins import materialize_dimension
from milepost.plans import service
from milepost.sources.tables import read_database


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "distances_and_intervals",
        "speeding_violations",
        "owner_violation_fines",
        "capped_fine_total_sql",
        "capped_fines_by_state",
        "fines_within_cap",
        "check_column_types",
        "camera_volume_anomalies",
        "traffic_past_closed_exits",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_data, capsys, name):
    plan = get_query_plan(JOBS[name](spark, small_data), capsys)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_camera_filter_is_pushed_down_to_scan(spark, small_data, capsys):
    plan = get_query_plan(service.camera_photo_report(spark, small_data, 7001), capsys)
    scan = plan[plan.index("photos.parquet") :].split("\n\n")[0]
    assert "EqualTo(camera_id,7001)" in scan
    assert "ReadSchema: struct<camera_id:bigint>" in scan


@pytest.mark.parametrize("name", ["speeding_violations", "vehicle_trips"])
def test_final_plan_scans_and_shuffles_photos_once(spark, small_data, capsys, name):
    plan = get_query_plan(JOBS[name](spark, small_data), capsys)
    assert plan.count("photos.parquet") == 1
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        len(
            [columns for columns in exchange_inputs if re.search(r"\bmicros#", columns)]
        )
        == 1
    )


@pytest.mark.parametrize(("session", "scans"), [("spark", 2), ("splitting_spark", 3)])
def test_assessment_adds_one_scan_each_to_detect_and_fetch_skewed_keys(
    request, session, scans, small_data
):
    spark = request.getfixturevalue(session)
    tables = read_database(spark, small_data)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = tables["photos"].mapInArrow(count_rows, tables["photos"].schema)
    service.assess_speeding_fines(
        spark, tables | {"photos": instrumented_df}, 100
    ).collect()
    assert rows_read.value == scans * tables["photos"].count()


def test_dimension_with_large_strings_is_not_broadcast(splitting_spark):
    def has_broadcast_hint(length):
        dim_df = materialize_dimension(
            splitting_spark.range(1).selectExpr(f"repeat('P', {length}) AS plate")
        )
        return "broadcast" in dim_df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(7) and not has_broadcast_hint(500)


@pytest.mark.parametrize("name", ["assess_speeding_fines", "highway_components"])
def test_results_do_not_depend_on_persisted_rdds(spark, small_data, name):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    result_df = JOBS[name](spark, small_data)
    assert set(get_persistent_rdds()) <= initial_rdd_ids
    assert not result_df.isEmpty()
