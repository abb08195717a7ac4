"""DuckDB SQL reference queries for ``feeds``."""

from milepost.plans.common_sql import OFFENDERS_CTE, UPLOADS_CTE, VALID_CHANGES_CTE

MERGE_PHOTO_FEED = f"""
WITH {UPLOADS_CTE},
checked AS (
    SELECT *, CASE
        WHEN camera_id IS NULL OR photo_timestamp IS NULL THEN 'null_key'
        WHEN length(vehicle_state) > 2 OR length(vehicle_license_plate) > 7 THEN 'too_long'
        WHEN camera_id NOT IN (SELECT camera_id FROM cameras) THEN 'unknown_camera'
        WHEN vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL AND NOT EXISTS (
            FROM vehicles v WHERE v.vehicle_state = u.vehicle_state
                AND v.vehicle_license_plate = u.vehicle_license_plate) THEN 'unknown_vehicle'
        WHEN EXISTS (
            FROM photos p WHERE p.camera_id = u.camera_id
                AND p.photo_timestamp = u.photo_timestamp) THEN 'already_stored'
        END AS problem
    FROM uploads u)
SELECT upload_id, coalesce(problem,
    if(upload_id = min(upload_id) OVER (PARTITION BY problem, camera_id, photo_timestamp),
        'inserted', 'duplicate')) AS verdict
FROM checked
"""

_OFFENDERS_WITH_FEED_CTE = OFFENDERS_CTE.replace("FROM photos", "FROM all_photos")

REASSESS_FINES_AFTER_FEED = f"""
WITH {UPLOADS_CTE},
all_photos AS (
    SELECT * FROM photos
    UNION ALL
    SELECT camera_id, vehicle_state, vehicle_license_plate, photo_timestamp
    FROM uploads ANTI JOIN photos USING (camera_id, photo_timestamp)
    WHERE camera_id IS NOT NULL AND photo_timestamp IS NOT NULL
    QUALIFY upload_id = min(upload_id) OVER (PARTITION BY camera_id, photo_timestamp))
SELECT owner_state, owner_license_id, coalesce(was.n, 0) AS old_violations,
    now.n AS new_violations, coalesce(was.due, 0) AS old_fine, now.due AS new_fine
FROM (WITH {_OFFENDERS_WITH_FEED_CTE} SELECT * FROM offenders) now
LEFT JOIN (WITH {OFFENDERS_CTE} SELECT * FROM offenders) was USING (owner_state, owner_license_id)
WHERE old_violations != new_violations
"""

FEED_DELAY_REPORT = """
WITH uploads AS (
    SELECT upload_id, camera_id, photo_timestamp, count(*) AS deliveries,
        epoch_us(received_at) - epoch_us(photo_timestamp) AS delay
    FROM photo_feed WHERE camera_id IS NOT NULL AND photo_timestamp IS NOT NULL GROUP BY ALL)
SELECT camera_id, count(*) AS uploads, sum(deliveries - 1)::BIGINT AS redeliveries,
    count(*) FILTER (delay > 3600000000) AS late_uploads,
    count(*) FILTER (delay < 0) AS future_uploads,
    count(*) FILTER (photo_timestamp < newest_before) AS out_of_order,
    max(delay) / 1e6 AS max_delay_seconds
FROM (
    SELECT *, max(photo_timestamp) OVER (PARTITION BY camera_id ORDER BY upload_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM uploads)
GROUP BY ALL
"""

MERGE_VEHICLE_CHANGES = f"""
WITH {VALID_CHANGES_CTE},
deciding AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_state, vehicle_license_plate
        ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT * EXCLUDE (change_id, changed_at, change_kind), change_id AS last_change_id
FROM deciding WHERE change_kind = 'upsert'
UNION ALL
SELECT *, NULL FROM vehicles ANTI JOIN deciding USING (vehicle_state, vehicle_license_plate)
"""

VEHICLE_OWNERSHIP_HISTORY = f"""
WITH {VALID_CHANGES_CTE},
standings AS (
    SELECT vehicle_state, vehicle_license_plate, changed_at,
        if(change_kind = 'upsert', struct_pack(owner_state, owner_license_id), NULL) AS holder
    FROM usable
    QUALIFY change_id = max(change_id) OVER (
        PARTITION BY vehicle_state, vehicle_license_plate, changed_at)
    UNION ALL
    SELECT vehicle_state, vehicle_license_plate, NULL, struct_pack(owner_state, owner_license_id)
    FROM vehicles),
turns AS (
    SELECT * FROM standings
    QUALIFY holder IS DISTINCT FROM lag(holder) OVER (
        PARTITION BY vehicle_state, vehicle_license_plate ORDER BY changed_at NULLS FIRST))
SELECT vehicle_state, vehicle_license_plate, (count(holder) OVER w)::INT AS period_no,
    holder.owner_state, holder.owner_license_id, changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to
FROM turns
WINDOW w AS (PARTITION BY vehicle_state, vehicle_license_plate ORDER BY changed_at NULLS FIRST)
QUALIFY holder IS NOT NULL
"""
