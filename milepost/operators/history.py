"""Prune historical data to the dates that an incoming batch can affect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.schema import PHOTOS

DATED_PHOTO_COLUMNS = [*PHOTOS.columns, "photo_date"]

# Maximum number of date ranges per filter. Beyond that, ranges are merged across the shortest gaps.
_MAX_DATE_RANGES = 32


def with_photo_date(photos: DataFrame) -> DataFrame:
    return photos.select(*PHOTOS.columns, F.expr("date(photo_timestamp) AS photo_date"))


def sort_by_photo_date(photos: DataFrame) -> DataFrame:
    """Add ``photo_date`` and sort each partition by it, so saved files support data skipping."""
    return with_photo_date(photos).sortWithinPartitions("photo_date")


def build_date_filter(batch: DataFrame, date_col: str, margin: int = 0) -> Column:
    """Build a predicate matching at least the dates within ``margin`` days of any batch row.

    It compares against literals, so it is pushed down to the Parquet scan. Only distinct dates are
    collected, which bounds their number.
    """
    days = sorted(
        row[0]
        for row in batch.select(F.unix_date(date_col)).dropna().distinct().collect()
    )
    gaps = [(next_day - day, day, next_day) for day, next_day in zip(days, days[1:])]
    skipped_gaps = sorted(
        gap[1:]
        for gap in sorted(gaps)[1 - _MAX_DATE_RANGES :]
        if gap[0] > 2 * margin + 1
    )
    bounds = [*days[:1], *(bound for gap in skipped_gaps for bound in gap), *days[-1:]]
    predicates = [
        f"{date_col} BETWEEN date_from_unix_date({start - margin})"
        f" AND date_from_unix_date({end + margin})"
        for start, end in zip(bounds[::2], bounds[1::2])
    ]
    return F.expr(" OR ".join(predicates) or "false")


def filter_to_batch_dates(
    history: DataFrame, batch: DataFrame, date_col: str, margin: int = 0
) -> DataFrame:
    """Return the historical rows that match ``build_date_filter`` or have a null date."""
    return history.filter(
        F.col(date_col).isNull() | build_date_filter(batch, date_col, margin)
    )
