"""Test every job on typical, edge-case and empty tables, and with splitting forced for all keys.

Exact results are compared with the job's DuckDB SQL or sequential reference implementation.
Approximate jobs and models must return finite values and the same row count regardless of
key splitting; their accuracy is tested elsewhere.
"""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from milepost.jobs import JOBS
from tests import by_hand
from tests.result_columns import RESULT_COLUMNS
from tests.support import assert_matches_sql, assert_same_rows, get_reference_sql

# Session and dataset fixture names for each test case.
CASES = {
    "small": ("spark", "small_data"),
    "awkward": ("spark", "awkward_data"),
    "awkward_split": ("splitting_spark", "awkward_data"),
    "empty": ("spark", "empty_data"),
}


def compare(spark, plain_spark, folder, name):
    result = JOBS[name](spark, folder)
    if name in RESULT_COLUMNS:
        expected = spark.createDataFrame([], RESULT_COLUMNS[name])
        assert result.dtypes == expected.dtypes
    if get_reference_sql(name):
        assert_matches_sql(result, folder, get_reference_sql(name))
    elif hasattr(by_hand, name):
        assert_same_rows(result, getattr(by_hand, name)(folder))
    else:
        rows = result.collect()
        float_values = [
            value for row in rows for value in row if isinstance(value, float)
        ]
        assert all(map(math.isfinite, float_values))
        if spark is not plain_spark:
            assert len(rows) == JOBS[name](plain_spark, folder).count()
            # These tables have no clock skew, so clock correction does not change any fines.
            assert bool(rows) == (name != "fines_with_corrected_clocks")


@pytest.fixture(scope="module", params=CASES)
def comparisons(request, spark):
    """Run a case's selected comparisons concurrently, since each leaves most cores idle."""
    session, folder = map(request.getfixturevalue, CASES[request.param])
    items = request.session.items
    selected = [item.callspec.params for item in items if item.module is request.module]
    job_names = [
        params["name"] for params in selected if params["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare, session, spark, folder, name) for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_expected_result(comparisons, name):
    comparisons[name].result()
