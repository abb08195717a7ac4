"""DuckDB SQL equivalents of the jobs in ``upkeep``."""

from milepost.plans.common_sql import OFFENDERS_CTE, UPLOADS_CTE, VIOLATIONS_CTE
from milepost.plans.feeds_sql import MERGE_PHOTO_FEED, MERGE_VEHICLE_CHANGES

_UPLOAD_VERDICTS_QUERY = MERGE_PHOTO_FEED.replace("FROM vehicles", "FROM registry")
_CYCLE_OFFENDERS_CTE = OFFENDERS_CTE.replace("FROM photos", "FROM saved").replace(
    "JOIN vehicles", "JOIN registry"
)

RUN_ENFORCEMENT_CYCLE = f"""
WITH registry AS MATERIALIZED ({MERGE_VEHICLE_CHANGES}), {UPLOADS_CTE},
saved AS MATERIALIZED (
    SELECT * FROM photos
    UNION ALL
    SELECT camera_id, vehicle_state, vehicle_license_plate, photo_timestamp
    FROM uploads JOIN ({_UPLOAD_VERDICTS_QUERY}) USING (upload_id) WHERE verdict = 'inserted'),
{_CYCLE_OFFENDERS_CTE},
photographed AS (
    SELECT owner_state, owner_license_id, count(*) AS photo_count
    FROM saved JOIN registry USING (vehicle_state, vehicle_license_plate) GROUP BY ALL)
SELECT owner_state, owner_license_id,
    coalesce(n, speeding_violations)::BIGINT AS speeding_violations,
    coalesce(due, fine)::BIGINT AS fine, coalesce(photo_count, 0) AS photo_count
FROM owners LEFT JOIN offenders USING (owner_state, owner_license_id)
LEFT JOIN photographed USING (owner_state, owner_license_id)
"""

PURGE_EXPIRED_PHOTOS = f"""
WITH {VIOLATIONS_CTE},
evidence(camera_id, photo_timestamp, is_evidence) AS (
    SELECT first_camera_id, first_timestamp, true FROM violations
    UNION
    SELECT second_camera_id, second_timestamp, true FROM violations)
SELECT photos.*, if(photo_timestamp >= TIMESTAMP '2024-03-11', 'recent', 'evidence') AS kept_as
FROM photos LEFT JOIN evidence USING (camera_id, photo_timestamp)
WHERE is_evidence OR kept_as = 'recent'
"""
