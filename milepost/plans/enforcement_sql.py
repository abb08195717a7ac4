"""DuckDB reference queries for the ``enforcement`` jobs."""

from milepost.plans.common_sql import (
    FINED_OWNERS_CTE,
    OFFENDERS_CTE,
    PAIRS_CTE,
    VALID_CHANGES_CTE,
    VIOLATIONS_CTE,
    fine_amount_sql,
)

LOCATE_PHOTOS = """
SELECT photos.*, highway_num, mile_marker, photo_timestamp::DATE AS photo_date
FROM photos JOIN cameras USING (camera_id)
"""

PHOTO_PAIRS = f"WITH {PAIRS_CTE} SELECT * EXCLUDE (miles, micros, elapsed_hours, is_sound) FROM pairs"

DISTANCES_AND_INTERVALS = f"""
WITH {PAIRS_CTE}
SELECT highway_num, vehicle_state, vehicle_license_plate,
    miles AS dist_between_camera_mile_markers, elapsed_hours AS photo_interval_in_hours
FROM pairs
"""

SPEEDING_VIOLATIONS = f"""
WITH {VIOLATIONS_CTE}
SELECT first_camera_id, first_timestamp, second_camera_id, second_timestamp, highway_num,
    vehicle_state, vehicle_license_plate, miles, elapsed_hours, average_mph, speed_limit,
    o.owner_state, o.owner_license_id
FROM violations
LEFT JOIN vehicles v USING (vehicle_state, vehicle_license_plate)
LEFT JOIN owners o ON o.owner_state = v.owner_state AND o.owner_license_id = v.owner_license_id
"""

OWNER_VIOLATION_FINES = f"""
WITH {OFFENDERS_CTE}
SELECT owner_state, owner_license_id, n AS speeding_violations, due AS fine FROM offenders
"""

APPLY_FINES_SNAPSHOT = f"WITH {FINED_OWNERS_CTE} SELECT * FROM fined_owners"

VIOLATIONS_BY_OWNER_AT_TIME = f"""
WITH {VIOLATIONS_CTE}, {VALID_CHANGES_CTE},
attributed AS (
    SELECT c.change_kind,
        if(c.change_id IS NULL, v.owner_state, c.owner_state) AS owner_state,
        if(c.change_id IS NULL, v.owner_license_id, c.owner_license_id) AS owner_license_id
    FROM violations x
    LEFT JOIN vehicles v USING (vehicle_state, vehicle_license_plate)
    LEFT JOIN usable c ON c.vehicle_state = x.vehicle_state
        AND c.vehicle_license_plate = x.vehicle_license_plate AND changed_at <= second_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY first_camera_id, first_timestamp, second_camera_id, second_timestamp
        ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT owner_state, owner_license_id, count(*) AS speeding_violations, {fine_amount_sql("count(*)")} AS fine
FROM attributed SEMI JOIN owners USING (owner_state, owner_license_id)
WHERE change_kind IS DISTINCT FROM 'delete'
GROUP BY ALL
"""

HIGHWAY_SPEEDING_SUMMARY = f"""
WITH {VIOLATIONS_CTE},
seen AS (
    SELECT highway_num, count(DISTINCT (vehicle_state, vehicle_license_plate)) AS vehicles
    FROM sightings WHERE vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL
    GROUP BY ALL),
caught AS (
    SELECT highway_num, count(DISTINCT (vehicle_state, vehicle_license_plate)) AS vehicles,
        count(*) AS n, max(average_mph) AS top_mph
    FROM violations GROUP BY ALL)
SELECT highway_num, speed_limit, coalesce(seen.vehicles, 0) AS vehicles_seen,
    coalesce(caught.vehicles, 0) AS vehicles_speeding, coalesce(n, 0) AS violations,
    vehicles_speeding / seen.vehicles AS speeding_share, top_mph
FROM highways LEFT JOIN seen USING (highway_num) LEFT JOIN caught USING (highway_num)
"""

CLONED_PLATE_SUSPECTS = """
WITH sightings AS MATERIALIZED (SELECT * FROM photos JOIN cameras USING (camera_id))
SELECT vehicle_state, vehicle_license_plate, count(*) AS impossible_pairs,
    count(*) FILTER (a.photo_timestamp = b.photo_timestamp) AS simultaneous_pairs,
    count(DISTINCT highway_num) AS highway_count,
    min(least(a.photo_timestamp, b.photo_timestamp)) AS first_seen
FROM sightings a JOIN sightings b USING (highway_num, vehicle_state, vehicle_license_plate)
WHERE b.mile_marker - a.mile_marker >= 1
    AND ((b.mile_marker - a.mile_marker) * 10)::HUGEINT * 360000000
        > 200::HUGEINT * abs(epoch_us(b.photo_timestamp) - epoch_us(a.photo_timestamp))
GROUP BY ALL
"""
