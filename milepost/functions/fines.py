"""Column expressions for calculating violation fines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fine per violation for an owner with one, two, or three or more violations.
PRICE_BY_TIER = {1: 10, 2: 20, 3: 50}


def fine_tier(violation_count: Column) -> Column:
    max_tier = max(PRICE_BY_TIER)
    return (
        F.when(violation_count > max_tier, max_tier)
        .otherwise(violation_count)
        .cast("int")
    )


def tiered_fine(violation_count: Column) -> Column:
    """Return the total fine: 10 for one violation, 40 for two, otherwise 50 per violation."""
    unit_price = (
        F.when(violation_count == 1, PRICE_BY_TIER[1])
        .when(violation_count == 2, PRICE_BY_TIER[2])
        .otherwise(PRICE_BY_TIER[3])
    )
    return violation_count.cast("bigint") * unit_price
