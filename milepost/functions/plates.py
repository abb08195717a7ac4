"""Column expressions for the vehicle key (state and license plate)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.schema import PHOTOS, VEHICLE_KEY


def plate_is_readable() -> Column:
    """Return whether both the state and the license plate are non-null."""
    return F.expr("vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL")


def plate_is_too_long() -> Column:
    """Return whether the state or the plate exceeds its column width in the photos table."""
    state_too_long, plate_too_long = (
        F.length(name) > PHOTOS.field(name).width for name in VEHICLE_KEY
    )
    return state_too_long | plate_too_long


def vehicle_hash() -> Column:
    """Return a 64-bit hash of the vehicle key, for sketches that can tolerate collisions."""
    return F.xxhash64(*VEHICLE_KEY)
