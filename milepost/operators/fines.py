"""Attribute violations to vehicle owners and compute their fines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.fines import tiered_fine
from milepost.operators.joins import broadcast_if_small, union_all
from milepost.operators.ordering import ChunkedWindow
from milepost.operators.ranges import explode_range
from milepost.operators.speeding import violation_counts
from milepost.schema import OWNER_KEY, VEHICLE_KEY
from milepost.sources.scratch import counted

# Owner columns that an assessment overwrites.
ASSESSMENT_COLUMNS = ["speeding_violations", "fine"]


def violations_with_owner(
    violations: DataFrame,
    vehicles: DataFrame,
    owners: DataFrame,
    keep_ownerless: bool = False,
) -> DataFrame:
    """Add the owner key to each row whose vehicle is registered to a known owner."""
    owned_vehicles = vehicles.select(*VEHICLE_KEY, *OWNER_KEY).join(
        owners, OWNER_KEY, "left_semi"
    )
    joined = violations.join(
        owned_vehicles, VEHICLE_KEY, "left" if keep_ownerless else "inner"
    )
    return joined.select(*violations.columns, *OWNER_KEY)


def violations_per_owner(
    counts: DataFrame, vehicles: DataFrame, owners: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``speeding_violations`` and ``fine`` per known offender and ``by`` columns."""
    return _sum_by_registered_owner(counts, vehicles, by).join(
        owners.select(*OWNER_KEY), OWNER_KEY
    )


def compare_assessments(
    vehicles: DataFrame, owners: DataFrame, **counts: DataFrame
) -> DataFrame:
    """Return owners whose violation counts differ between two named inputs, with counts and fines."""
    first_col, second_col = count_cols = [f"{name}_violations" for name in counts]
    combined = union_all(
        df.select(*VEHICLE_KEY, F.col("violations").alias(count_col))
        for df, count_col in zip(counts.values(), count_cols)
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({count_col}), 0) AS {count_col}")
        for count_col in count_cols
    ]
    return (
        combined.groupBy(*VEHICLE_KEY)
        .agg(*sum_exprs)
        .join(vehicles, VEHICLE_KEY)
        .groupBy(*OWNER_KEY)
        .agg(*sum_exprs)
        .filter(F.col(first_col) != F.col(second_col))
        .join(owners.select(*OWNER_KEY), OWNER_KEY)
        .withColumns(
            {
                f"{name}_fine": tiered_fine(F.col(f"{name}_violations"))
                for name in counts
            }
        )
    )


def apply_fines(owners: DataFrame, assessments: DataFrame) -> DataFrame:
    """Overwrite the violation count and fine of assessed owners, leaving the others unchanged.

    Both columns are always cast to 64-bit, since a very large fleet's fine can overflow 32 bits.
    """
    new_values, offender_count = counted(
        assessments.select(*OWNER_KEY, F.struct(*ASSESSMENT_COLUMNS).alias("fresh"))
    )
    updates = {name: F.coalesce(f"fresh.{name}", name) for name in ASSESSMENT_COLUMNS}
    joined = owners.join(
        broadcast_if_small(new_values, offender_count), OWNER_KEY, "left"
    )
    return cast_fines_to_long(joined.withColumns(updates).select(*owners.columns))


def cast_fines_to_long(owners: DataFrame) -> DataFrame:
    """Cast the assessment columns to ``bigint``, the type in which they are saved."""
    return owners.withColumns(
        {name: F.col(name).cast("bigint") for name in ASSESSMENT_COLUMNS}
    )


def cast_fines_to_int(owners: DataFrame) -> DataFrame:
    """Cast the assessment columns to the source table's 32-bit type, raising on overflow."""

    def checked_cast(name: str) -> Column:
        int_value = F.col(name).try_cast("int")
        overflow = F.raise_error(
            F.concat(F.lit(f"{name} does not fit 32 bits: "), F.col(name))
        )
        return F.when(int_value.eqNullSafe(F.col(name)), int_value).otherwise(overflow)

    return owners.withColumns({name: checked_cast(name) for name in ASSESSMENT_COLUMNS})


def assess_owners(
    owners: DataFrame, vehicles: DataFrame, photos: DataFrame, traps: DataFrame
) -> DataFrame:
    """Return the owners updated with violation counts and fines computed from all the photos."""
    return apply_fines(
        owners, _sum_by_registered_owner(violation_counts(photos, traps), vehicles)
    )


def fines_descending(owners: DataFrame) -> DataFrame:
    """Return every stored fine with its ``sort_position``, in descending order with nulls first.

    Equal fines are interchangeable, so only the distinct values are sorted and the owners are
    never shuffled.
    """
    fine_counts, distinct_count = counted(
        owners.groupBy("fine")
        .count()
        .withColumn("negated", -F.col("fine").cast("bigint"))
    )
    running_counts = ChunkedWindow(
        fine_counts, [], ["negated"], distinct_count
    ).running(fine_counts, last=(F.sum, F.col("count")))
    numbered = explode_range(
        running_counts, "sort_position", F.expr("last - count + 1"), F.col("last")
    )
    return numbered.select("sort_position", "fine")


def _sum_by_registered_owner(
    counts: DataFrame, vehicles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum violations per vehicle, then per registered owner, so joins see one row per key."""
    return (
        counts.groupBy(*VEHICLE_KEY, *by)
        .agg(F.sum("violations").alias("violations"))
        .join(vehicles.select(*VEHICLE_KEY, *OWNER_KEY).dropna(), VEHICLE_KEY)
        .groupBy(*OWNER_KEY, *by)
        .agg(F.sum("violations").alias("speeding_violations"))
        .withColumn("fine", tiered_fine(F.col("speeding_violations")))
    )
