import random

import pytest

from milepost.plans.investigations import convoy_pairs
from milepost.plans.investigations_sql import CONVOY_PAIRS
from tests.support import assert_matches_sql, at, collect_sorted_rows


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_aggregates_meetings_across_high_and_low_volume_cameras(
    request, make_data, session
):
    """The first four cameras take a photo every few seconds, the rest about every 30 seconds."""
    rng = random.Random(0)
    photos = [
        (camera, "AA", str(rng.choice([0, 0, 0, *range(25)])), at(second))
        for camera, duration in enumerate([100, 120, 140, 160, 1000, 1000, 1000])
        for second in rng.sample(range(duration), 60 - 4 * camera)
    ]
    data_dir = make_data(photos=photos)
    result = convoy_pairs(request.getfixturevalue(session), data_dir)
    assert 20 < result.count() < 280
    assert_matches_sql(result, data_dir, CONVOY_PAIRS)


def test_meeting_window_is_five_seconds_inclusive(spark, make_data):
    offsets = {"LEAD": 0, "CLOSE": 5, "FAR": -5.000001}
    photos = [
        (c, "AA", plate, at(60 * c + offsets[plate]))
        for c in range(3)
        for plate in offsets
    ]
    result = convoy_pairs(spark, make_data(photos=photos))
    assert collect_sorted_rows(result) == [("AA", "CLOSE", "AA", "LEAD", 3, 3)]
