"""DuckDB SQL equivalents of the final tables produced by ``monitoring``."""

from milepost.plans.common_sql import UPLOADS_CTE

STREAM_CAMERA_PHOTO_COUNTS = """
SELECT camera_id, highway_num, mile_marker, count(photo_timestamp) AS photo_count,
    count(photo_timestamp) FILTER (vehicle_state IS NULL OR vehicle_license_plate IS NULL)
        AS unread_count,
    max(photo_timestamp) AS last_photo_at
FROM cameras LEFT JOIN photos USING (camera_id) GROUP BY ALL
"""

STREAM_HIGHWAY_VOLUME = """
WITH timely AS (
    SELECT DISTINCT highway_num, camera_id, photo_timestamp
    FROM photo_feed JOIN cameras USING (camera_id)
    WHERE highway_num IS NOT NULL
        AND epoch_us(received_at) - epoch_us(photo_timestamp) BETWEEN 0 AND 3600000000),
windowed AS (
    SELECT highway_num,
        time_bucket(INTERVAL 15 MINUTE, photo_timestamp) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM timely)
SELECT highway_num, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS photo_count
FROM windowed GROUP BY ALL
"""

STREAM_VEHICLE_SESSIONS = """
WITH flagged AS (
    SELECT *, coalesce(epoch_us(photo_timestamp) - epoch_us(lag(photo_timestamp) OVER (
        PARTITION BY vehicle_state, vehicle_license_plate, highway_num ORDER BY photo_timestamp))
        >= 1800000000, true) AS is_first
    FROM photos JOIN cameras USING (camera_id)
    WHERE vehicle_state IS NOT NULL AND vehicle_license_plate IS NOT NULL
        AND highway_num IS NOT NULL)
SELECT vehicle_state, vehicle_license_plate, highway_num, min(photo_timestamp) AS session_start,
    max(photo_timestamp) AS session_end, count(*) AS photo_count
FROM (
    SELECT *, sum(is_first::INT) OVER (
        PARTITION BY vehicle_state, vehicle_license_plate, highway_num ORDER BY photo_timestamp)
        AS stay
    FROM flagged)
GROUP BY vehicle_state, vehicle_license_plate, highway_num, stay
"""

STREAM_FINED_VEHICLE_WATCH = f"""
WITH {UPLOADS_CTE}
SELECT vehicle_state, vehicle_license_plate, owner_state, owner_license_id, fine,
    photo_timestamp AS last_seen, camera_id, highway_num, mile_marker
FROM uploads
JOIN cameras USING (camera_id)
JOIN vehicles USING (vehicle_state, vehicle_license_plate)
JOIN owners USING (owner_state, owner_license_id)
WHERE fine > 0 AND photo_timestamp <= received_at
QUALIFY row_number() OVER (
    PARTITION BY vehicle_state, vehicle_license_plate ORDER BY photo_timestamp DESC, camera_id) = 1
"""
