"""Compute fine totals subject to a cap.

The rule is a greedy scan: take fines in descending order, add each one that keeps the total within
the cap, skip the others, and stop once the total equals the cap. Whether a fine fits depends on all
earlier skips, so this cannot be expressed as a window function.

Equal fines are interchangeable, so owners are aggregated into one bucket (``rung``) per distinct
positive fine, plus a final bucket for the rest, and each cap scans the buckets independently.
Buckets are grouped into chunks (``flights``) that can usually be added or skipped whole, and chunks
into fixed-size pages, which bounds the row size. There is normally a single page: filling one takes
two billion in fines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import lookup, spread
from milepost.operators.ordering import ChunkedWindow
from milepost.schema import OWNER_KEY
from milepost.settings import FINES_PER_PAGE
from milepost.sources.scratch import counted, release_staged, stage

# Sentinel returned for a cap of 0 or less.
INVALID_CAP = -1

_FINES_PER_CHUNK = 64
_INITIAL_STATE_SQL = "named_struct('total', 0L, 'counted', 0L)"


class SortedFines:
    """Distinct stored fines in descending order, grouped by the ``by`` columns."""

    def __init__(self, owners: DataFrame, by: Sequence[str] = ()):
        self.by = list(by)
        self.rungs, bucket_count = counted(
            owners.groupBy(*by, F.expr("greatest(fine, 0) AS rung")).agg(
                F.count("*").alias("owners"), F.expr("coalesce(sum(fine), 0) AS amount")
            )
        )
        page_size = FINES_PER_PAGE.get(owners.sparkSession)
        buckets = self.rungs.withColumn("negated", -F.col("rung"))
        chunks = (
            ChunkedWindow(buckets, by, ["negated"], bucket_count)
            .numbered(buckets, "place")
            .groupBy(
                *by,
                F.expr(f"(place - 1) div {page_size} AS page"),
                F.expr(f"(place - 1) div {_FINES_PER_CHUNK}"),
            )
            .agg(
                F.struct(
                    F.max("rung").alias("top"),
                    F.min("rung").alias("bottom"),
                    F.sum("owners").alias("owners"),
                    F.sum("amount").alias("amount"),
                    _collect_descending(F.struct("rung", "owners", "amount")).alias(
                        "rungs"
                    ),
                ).alias("flight")
            )
        )
        sorted_chunks = _collect_descending(F.col("flight")).alias("flights")
        self.pages = [
            chunks.filter(F.col("page") == page).groupBy(*by).agg(sorted_chunks)
            for page in range(math.ceil(bucket_count / page_size))
        ]

    def walk(self, requests: DataFrame, lower_bound: str = "-1") -> DataFrame:
        """Add ``total_fines`` and ``fines_counted`` for each non-negative ``max_fine_total``.

        ``lower_bound`` names a column that ends the scan early: only fines above it are considered.
        The scan state is staged between pages, so no query sends more than one page to its tasks.
        """
        state_df = staged_df = requests.withColumn("_walk", F.expr(_INITIAL_STATE_SQL))
        for page_index, page in enumerate(self.pages):
            if page_index:
                state_df = stage(state_df)
                release_staged(staged_df)
                staged_df = state_df
            if self.by:
                state_df = lookup(state_df, page, self.by)
            else:
                state_df = state_df.withColumn("flights", page.scalar())
            scan_sql = _aggregate_page_sql(
                "coalesce(flights, array())", "_walk", "max_fine_total", lower_bound
            )
            state_df = state_df.withColumn("_walk", F.expr(scan_sql)).drop("flights")
        return state_df.selectExpr(
            *requests.columns,
            "_walk.total AS total_fines",
            "_walk.counted AS fines_counted",
        )


def capped_fine_total(owners: DataFrame, caps: DataFrame) -> DataFrame:
    """Return ``total_fines`` per distinct ``max_fine_total``: -1 for a cap below 1, 0 for null."""
    totals = SortedFines(owners).walk(spread(caps.select("max_fine_total").distinct()))
    return totals.selectExpr(
        "max_fine_total",
        f"{_capped_total_sql('max_fine_total', 'total_fines')} AS total_fines",
    )


def register_fines_function(owners: DataFrame, name: str = "capped_fine_total") -> None:
    """Register a temporary SQL function ``name(cap)`` that returns the owners' capped fine total."""
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain function name")
    scan_sql = "start"
    inputs = [f"{_INITIAL_STATE_SQL} AS start"]
    for page_index, page in enumerate(SortedFines(owners).pages):
        page.createOrReplaceTempView(f"{name}_page_{page_index}")
        inputs.append(
            f"(SELECT flights FROM {name}_page_{page_index}) AS page_{page_index}"
        )
        scan_sql = _aggregate_page_sql(f"page_{page_index}", scan_sql, "cap")
    owners.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(cap BIGINT) RETURNS BIGINT "
        f"RETURN SELECT {_capped_total_sql('cap', f'{scan_sql}.total')} FROM (SELECT {', '.join(inputs)})"
    )


def fines_within_cap(owners: DataFrame, cap: int | None = None) -> DataFrame:
    """Return each owner's non-zero fine, whether it is counted, and the running total after it.

    Ties are ordered by state and licence id. The cap defaults to half the sum of positive fines.
    """
    if cap is not None and cap < 0:
        raise ValueError("the cap cannot be negative")
    fined_owners = owners.filter("fine != 0").selectExpr(
        *OWNER_KEY, "fine", "greatest(fine, 0) AS rung", "-bigint(fine) AS negated"
    )
    fines = SortedFines(fined_owners)
    positive_total, owner_count = fines.rungs.selectExpr(
        "coalesce(sum(greatest(amount, 0)), 0)", "coalesce(sum(owners), 0)"
    ).first()
    cap = positive_total // 2 if cap is None else cap

    prior_totals = fines.walk(
        fines.rungs.selectExpr("rung", f"{cap}L AS max_fine_total"), "rung"
    )
    running_totals = ChunkedWindow(
        fined_owners, ["rung"], ["negated", *OWNER_KEY], owner_count
    ).running(fined_owners, asked=(F.sum, F.col("fine")))
    return (
        lookup(running_totals, prior_totals, ["rung"], "inner")
        .withColumn("room", F.expr("max_fine_total - total_fines"))
        .withColumn("is_counted", F.expr("room > 0 AND asked <= room"))
        .selectExpr(
            *OWNER_KEY,
            "fine",
            "max_fine_total",
            "is_counted",
            "total_fines + if(is_counted, asked, room - room % fine) AS running_total",
        )
    )


def _collect_descending(value: Column) -> Column:
    return F.sort_array(F.collect_list(value), asc=False)


def _capped_total_sql(cap: str, total: str) -> str:
    return f"CASE WHEN {cap} > 0 THEN {total} WHEN {cap} <= 0 THEN {INVALID_CAP} ELSE 0 END"


def _aggregate_page_sql(
    chunks: str, initial_state: str, cap: str, lower_bound: str = "-1"
) -> str:
    """Build SQL that accumulates the total and the count of positive fines over one page."""

    def update_state_sql(state: str, amount: str, owner_count: str) -> str:
        total = f"{state}.total + {amount}"
        count = f"{state}.counted + {owner_count}"
        return f"named_struct('total', {total}, 'counted', {count})"

    count_within_cap = f"least(r.owners, ({cap} - here.total) div r.rung)"
    bucket_scan_sql = f"""aggregate(f.rungs, so_far, (here, r) -> CASE
        WHEN r.rung <= {lower_bound} OR here.total >= {cap} THEN here
        WHEN r.rung = 0 THEN {update_state_sql("here", "r.amount", "0")}
        ELSE {update_state_sql("here", f"r.rung * {count_within_cap}", count_within_cap)} END)"""
    return f"""aggregate({chunks}, {initial_state}, (so_far, f) -> CASE
        WHEN f.top <= {lower_bound} OR so_far.total + f.bottom > {cap} THEN so_far
        WHEN f.bottom > greatest({lower_bound}, 0) AND so_far.total + f.amount <= {cap}
            THEN {update_state_sql("so_far", "f.amount", "f.owners")}
        ELSE {bucket_scan_sql} END)"""
