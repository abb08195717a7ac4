"""Test capped fine totals against a sequential reference implementation."""

import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from milepost.operators.capping import (
    capped_fine_total,
    fines_within_cap,
    register_fines_function,
)
from milepost.settings import FINES_PER_PAGE
from tests.support import create_df, collect_sorted_rows


def reference_capped_total(fines, cap):
    if cap is None or cap <= 0:
        return 0 if cap is None else -1
    total = 0
    for fine in sorted((fine for fine in fines if fine is not None), reverse=True):
        if total != cap and total + fine <= cap:
            total += fine
    return total


def make_owners_df(spark, fines):
    rows = [("AA", f"{index:04d}", fine) for index, fine in enumerate(fines)]
    return create_df(
        spark, rows, "owner_state string, owner_license_id string, fine int"
    )


def assert_capped_totals(spark, fines, caps):
    requests = create_df(spark, [(cap,) for cap in caps], "max_fine_total bigint")
    totals = capped_fine_total(make_owners_df(spark, fines), requests)
    assert dict(collect_sorted_rows(totals)) == {
        cap: reference_capped_total(fines, cap) for cap in caps
    }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(fines=st.lists(st.none() | st.integers(-10, 40), max_size=20))
@example(fines=[200, 150, 150])
@example(fines=[None, 40, -5])
def test_matches_reference_for_every_cap(spark, fines):
    assert_capped_totals(spark, fines, [None, *range(-1, 820)])


@pytest.mark.parametrize("page_fines", [200, FINES_PER_PAGE.default])
def test_matches_reference_with_many_distinct_fines(spark, page_fines):
    session = spark.newSession()
    session.conf.set(FINES_PER_PAGE.key, page_fines)
    rng = random.Random(0)
    fines = [rng.randrange(-20, 900) for _ in range(1500)]
    fines_desc = sorted(fines, reverse=True)
    prefix_sums = [sum(fines_desc[:count]) for count in range(1500)]
    assert_capped_totals(
        session, fines, [*prefix_sums, *rng.sample(range(700_000), 500), 2**63 - 1]
    )


def test_multi_page_query_plan_has_single_subquery(spark):
    session = spark.newSession()
    session.conf.set(FINES_PER_PAGE.key, 5)
    caps = create_df(session, [(100,)], "max_fine_total bigint")
    totals = capped_fine_total(make_owners_df(session, range(1, 21)), caps)
    assert collect_sorted_rows(totals) == [
        (100, reference_capped_total(range(1, 21), 100))
    ]
    assert totals._jdf.queryExecution().analyzed().subqueriesAll().size() == 1


def test_reregistering_function_replaces_it(spark):
    query = "SELECT fits(165), fits(0), fits(NULL)"
    register_fines_function(make_owners_df(spark, [150, 40, 40, 10]), "fits")
    assert collect_sorted_rows(spark.sql(query)) == [(160, -1, 0)]
    register_fines_function(make_owners_df(spark, [7]), "fits")
    assert collect_sorted_rows(spark.sql(query)) == [(7, -1, 0)]


@pytest.mark.parametrize(
    ("cap", "totals"),
    [
        (0, [0, 0, 0, 0, 0]),
        (200, [150, 190, 190, 200, 200]),
        (210, [150, 190, 190, 200, 195]),
    ],
)
def test_returns_counted_flag_and_running_total_for_each_owner(spark, cap, totals):
    rows = collect_sorted_rows(
        fines_within_cap(make_owners_df(spark, [150, 40, 40, 10, -5, 0, None]), cap)
    )
    counted_flags = [
        total != prev_total for prev_total, total in zip([0, *totals], totals)
    ]
    assert [row[-2:] for row in rows] == list(zip(counted_flags, totals))
